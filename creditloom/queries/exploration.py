"""Exploratory data analysis: frequencies, distributions and default rates."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.keys import cohort
from creditloom.operators import distributions, rates
from creditloom.operators.columns import numeric_columns, columns_except, text_columns
from creditloom.operators.grouping import CategoryGrouping, with_group
from creditloom.operators.summaries import union_with_label
from creditloom.queries.workspace import (
    features,
    read_labelled,
    numeric_features,
    get_output_location,
    read_unlabelled,
)
from creditloom.session import checkpoint_table, run_concurrently
from creditloom.sources.raw import read_raw
from creditloom.sources.schemas import APPLICATION_DATE, CUSTOMER_KEY, ID_PREFIX, TARGET

TRACKED_FEATURES = ("name_education_type", "occupation_type", "region_rating_client")
GROUPED_FEATURES = ("organization_type", "occupation_type")


def _report_per_table(
    spark: SparkSession,
    folder: str,
    table_names: list[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the same report on several raw tables concurrently and union the results."""

    def run_report(table_name: str) -> DataFrame:
        return report_fn(read_raw(spark, folder, table_name))

    reports = run_concurrently(
        spark, [partial(run_report, table_name) for table_name in table_names]
    )
    return union_with_label(dict(zip(table_names, reports, strict=True)), "table_name")


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of each bureau status, credit state and currency."""
    bureau_df = read_raw(spark, folder, "bureau").selectExpr(
        "upper(credit_active) AS credit_active",
        "upper(credit_currency) AS credit_currency",
    )
    status_shares_df = rates.category_shares(
        read_raw(spark, folder, "bureau_balance"), ["status"]
    )
    return status_shares_df.union(rates.category_shares(bureau_df, bureau_df.columns))


def category_counts_with_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count previous applications by contract type and status, with a total row."""
    previous_df = read_raw(spark, folder, "previous_application")
    return rates.counts_with_total(
        previous_df, ["name_contract_type", "name_contract_status"]
    )


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank values by frequency for each low-cardinality string column in current and previous applications."""
    table_names = ["application_train", "previous_application"]
    return _report_per_table(
        spark,
        folder,
        table_names,
        lambda df: rates.category_frequencies(df, text_columns(df)),
    )


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram of each numeric application and payment column, excluding IDs and the target."""

    def compute_histograms(df: DataFrame) -> DataFrame:
        return distributions.histograms(
            df, numeric_columns(df, columns_except(df, [TARGET], ID_PREFIX))
        ).drop("density")

    return _report_per_table(
        spark,
        folder,
        ["application_train", "installments_payments"],
        compute_histograms,
    )


def box_stats_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature, overall and per class."""
    train_df = read_labelled(spark, folder)
    return distributions.box_statistics(train_df, numeric_features(train_df), TARGET)


def kde_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of each numeric feature per class."""
    train_df = read_labelled(spark, folder)
    return distributions.density_curves(train_df, numeric_features(train_df), [TARGET])


def event_rate_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate for each value of every feature treated as categorical."""
    train_df = read_labelled(spark, folder)
    return rates.event_rates_by_value(train_df, features(train_df), TARGET)


def target_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate each low-cardinality string feature against the target."""
    train_df = read_labelled(spark, folder)
    return rates.target_shares(train_df, text_columns(train_df), TARGET)


def cohort_event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume and default rate by application month."""
    monthly_df = rates.event_rates(
        read_labelled(spark, folder), [cohort(APPLICATION_DATE).alias("cohort")], TARGET
    )
    return monthly_df.withColumn("non_event_rate", 1 - F.col("event_rate"))


def cohort_category_event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly default rates per category, to check that the risk ranking is stable over time."""
    counts_df = rates.cohort_counts(
        read_labelled(spark, folder), TRACKED_FEATURES, cohort(APPLICATION_DATE), TARGET
    )
    return rates.cohort_rates(counts_df)


def cohort_grouped_event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Group categories by analyst-defined rules, save the mapping, and compute monthly default rates per group."""
    counts_df = rates.cohort_counts(
        read_labelled(spark, folder), GROUPED_FEATURES, cohort(APPLICATION_DATE), TARGET
    )
    mapped_df = checkpoint_table(
        with_group(counts_df, read_raw(spark, folder, "category_groups"))
    )
    mapping_df = mapped_df.select("feature", "category", "group_name").distinct()
    get_output_location(spark, "cohort_grouped_event_rate").write_table(mapping_df)
    grouped_counts = mapped_df.groupBy("feature", "cohort", "group_name")
    return rates.cohort_rates(
        grouped_counts.agg(
            F.sum("volume").alias("volume"), F.sum("events").alias("events")
        )
    )


def apply_category_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the category grouping on the training data, save it, and apply it to new applicants."""
    rules_df = read_raw(spark, folder, "category_groups")
    grouping = CategoryGrouping.fit(
        read_labelled(spark, folder), GROUPED_FEATURES, rules_df
    )
    saved_grouping = grouping.save(
        get_output_location(spark, "apply_category_grouping")
    )
    return saved_grouping.transform(
        read_unlabelled(spark, folder).select(CUSTOMER_KEY, *GROUPED_FEATURES)
    )
