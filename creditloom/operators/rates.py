"""Volumes, shares and event rates by category and by cohort. An event is a row whose target is 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.keys import format_number_label
from creditloom.functions.rounding import percent_half_up
from creditloom.functions.sqltext import column
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.columns import split_numeric_and_categorical
from creditloom.operators.statistics import outcome_counts, value_counts
from creditloom.operators.summaries import with_group_aggregates

TOTAL_LABEL = "Total"


def with_event_rate(counts: DataFrame) -> DataFrame:
    """Add ``event_rate`` to a DataFrame with ``volume`` and ``events``."""
    return counts.withColumn("event_rate", F.col("events") / F.col("volume"))


def event_rates(df: DataFrame, by: Sequence[str | Column], target: str) -> DataFrame:
    """Return ``volume``, ``events`` and ``event_rate`` per group, treating null as a separate group."""
    return with_event_rate(df.groupBy(*by).agg(*outcome_counts(target)))


def category_shares(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each value's volume and percentage of all rows, treating null as a separate category."""
    counts = (
        melt(df, features, "string", keep_nulls=True)
        .groupBy("feature_no", "value")
        .count()
    )
    shares = with_group_aggregates(counts, ["feature_no"], total=F.sum("count")).select(
        "feature_no",
        F.col("value").alias("category"),
        F.col("count").alias("volume"),
        percent_half_up(F.col("count"), F.col("total")).alias("vol_percent"),
    )
    return with_feature_names(shares, features)


def counts_with_total(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per ``by`` group and append a total row. Keys are cast to string; rows with a null key are dropped."""
    keys_df = df.select(
        F.lit(False).alias("is_total"),
        *(column(name).cast("string").alias(name) for name in by)
    )
    counts = keys_df.dropna().groupBy("is_total", *by).agg(F.count("*").alias("volume"))
    total = counts.agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"))
    total_row = total.withColumns(
        {"is_total": F.lit(True), by[0]: F.lit(TOTAL_LABEL), "percentage": F.lit(100.0)}
    )
    shares = counts.withColumn("percentage", 100 * F.col("volume") / total.scalar())
    return shares.unionByName(total_row, allowMissingColumns=True)


def category_frequencies(
    df: DataFrame, features: Sequence[str], max_distinct: int = 30
) -> DataFrame:
    """Rank values by frequency for each feature with at most ``max_distinct`` distinct values."""
    counts = value_counts(
        df, features, "string", max_distinct=max_distinct
    ).withColumnRenamed("value", "category")
    window = Window.partitionBy("feature").orderBy(F.desc("volume"), "category")
    return counts.withColumn("place", F.row_number().over(window))


def event_rates_by_value(
    df: DataFrame, features: Sequence[str], target: str, max_distinct: int = 20
) -> DataFrame:
    """Return the event rate per value for categorical features and low-cardinality numeric features."""
    numeric_cols, categorical_cols = split_numeric_and_categorical(df, features)
    numeric_counts = (
        value_counts(df, numeric_cols, "double", target, max_distinct)
        .groupBy("feature", format_number_label(F.col("value")).alias("value"))
        .agg(F.sum("volume").alias("volume"), F.sum("events").alias("events"))
    )
    counts = value_counts(df, categorical_cols, "string", target).unionByName(
        numeric_counts
    )
    return with_event_rate(counts.withColumnRenamed("value", "category"))


def target_shares(
    df: DataFrame, features: Sequence[str], target: str, max_distinct: int = 10
) -> DataFrame:
    """Cross-tabulate features with at most ``max_distinct`` values against the target, as shares per value."""
    return value_counts(df, features, "string", target, max_distinct).selectExpr(
        "feature",
        "value AS category",
        "volume - events AS count_0",
        "events AS count_1",
        "(volume - events) / volume AS share_0",
        "events / volume AS share_1",
    )


def cohort_counts(
    df: DataFrame, features: Sequence[str], cohort: Column, target: str
) -> DataFrame:
    """Count rows and events per feature, cohort and category, excluding null feature values."""
    melted = melt(
        df.withColumn("cohort", cohort), features, "string", keep=["cohort", target]
    )
    counts = melted.groupBy(
        "feature_no", "cohort", F.col("value").alias("category")
    ).agg(*outcome_counts(target))
    return with_feature_names(counts, features)


def cohort_rates(counts: DataFrame) -> DataFrame:
    """Add event rates and the total volume per feature and cohort to :func:`cohort_counts`, dropping null cohorts."""
    rates = with_event_rate(counts.filter("cohort IS NOT NULL"))
    return with_group_aggregates(
        rates, ["feature", "cohort"], cohort_volume=F.sum("volume")
    )
