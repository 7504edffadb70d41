"""Validation, parsing and profiling of raw data."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import profiling
from creditloom.operators.columns import numbered_names, rename_columns
from creditloom.operators.narrowing import column_ranges, downcast_columns
from creditloom.operators.quantiles import approximate_quantiles
from creditloom.operators.summaries import union_with_label, create_summary_df
from creditloom.queries.workspace import read_labelled, get_output_location
from creditloom.session import run_concurrently
from creditloom.sources.csv_lines import infer_types, ingest_lines
from creditloom.sources.raw import RawTables, read_raw
from creditloom.sources.schemas import (
    BUREAU_CREDIT_KEY,
    CUSTOMER_KEY,
    DELIVERY_SCHEMAS,
    LOAN_KEY,
    TARGET,
)


def ingest_bureau_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw bureau CSV lines into a typed table; return each line's values or error."""
    schema = DELIVERY_SCHEMAS["bureau"]
    lines_df = read_raw(spark, folder, "bureau_csv_lines")
    result = ingest_lines(
        lines_df,
        schema,
        [BUREAU_CREDIT_KEY, CUSTOMER_KEY],
        get_output_location(spark, "ingest_bureau_csv"),
    )
    return result.malformed.select("line_id", "problem").unionByName(
        result.records, allowMissingColumns=True
    )


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer field types per bureau file, showing where malformed values turn numeric fields into strings."""
    return infer_types(
        read_raw(spark, folder, "bureau_csv_lines"), len(DELIVERY_SCHEMAS["bureau"])
    )


def raw_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, columns, keys and customers in each raw table."""
    return profiling.table_shapes(
        RawTables(spark, folder).read_all(DELIVERY_SCHEMAS), CUSTOMER_KEY
    )


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column's role, type, nulls and exact cardinality, flagging those over the null threshold."""
    return profiling.profile_tables(
        RawTables(spark, folder).read_all(DELIVERY_SCHEMAS)
    ).select(
        "table_name",
        "feature",
        profiling.role(
            F.col("feature"), [CUSTOMER_KEY, LOAN_KEY, BUREAU_CREDIT_KEY], [TARGET]
        ).alias("role"),
        "data_type",
        "null_count",
        "null_pct",
        "cardinality",
        profiling.exceeds_null_threshold().alias("too_sparse"),
    )


def profile_raw_tables_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw column's exact null count and approximate cardinality, without shuffling any values."""
    return profiling.profile_tables_approx(
        RawTables(spark, folder).read_all(DELIVERY_SCHEMAS)
    ).drop("data_type", "filled")


def quantile_edges_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate deciles of the amount and day columns in the payment and credit card histories."""
    tables = RawTables(spark, folder).read_all(
        ["installments_payments", "credit_card_balance"]
    )
    deciles = {
        name: approximate_quantiles(
            df,
            [column for column in df.columns if column.startswith(("amt_", "days_"))],
        )
        for name, df in tables.items()
    }
    return union_with_label(deciles, "table_name")


def narrow_numeric_types(
    spark: SparkSession, folder: str, standard: bool = False
) -> DataFrame:
    """Write applications and payments downcast to the narrowest (or ``standard``) types; return ranges and types."""
    output = get_output_location(spark, "narrow_numeric_types")

    def downcast_and_write(table_name: str) -> list[tuple]:
        df = read_raw(spark, folder, table_name)
        ranges = column_ranges(df)
        (output / table_name).write_table(downcast_columns(df, ranges, standard))
        return [
            (table_name, *astuple(column_range), column_range.standard_type)
            for column_range in ranges
        ]

    reports = run_concurrently(
        spark,
        [
            partial(downcast_and_write, name)
            for name in ("application_train", "installments_payments")
        ],
    )
    schema = """
        table_name string, feature string, min_value double, max_value double, narrow_type string, standard_type string
    """
    return create_summary_df(
        spark, [row for report in reports for row in report], schema
    )


def rename_features_as_var(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymize the application column names by numbering them, and save the mapping to the original names."""
    train_df = read_labelled(spark, folder)
    name_mapping = numbered_names(train_df, keep=[TARGET])
    mapping_df = create_summary_df(
        spark, name_mapping.items(), "original string, renamed string"
    )
    get_output_location(spark, "rename_features_as_var").write_table(
        mapping_df, files=1
    )
    return rename_columns(train_df, name_mapping)
