"""Helpers for moving small summaries between Spark and the Python driver.

Raw rows stay on the executors. Only summaries with one row per feature or report group, such as bin
edges or means, are collected to the driver, subject to the size check in this module.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions.sqltext import column

MAX_SUMMARY_ROWS = 200_000
# Assumes narrow rows of a few keys and numbers, which keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


class SummaryTooLargeError(ValueError):
    """Raised when a result that must be small, such as a list of pivot values, exceeds its size limit."""


def collect_summary(
    df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a summary to the driver, raising an error instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SummaryTooLargeError(f"Found more than {limit} {description}")
    return rows


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``rows`` is within the limit; otherwise a join will shuffle it."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it has size statistics and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_group_summary_df(
    df: DataFrame, by: Sequence[str], rows: Iterable[Sequence], fields_ddl: str
) -> DataFrame:
    """Call :func:`create_summary_df` with a schema of ``df``'s ``by`` columns followed by ``fields_ddl``."""
    schema = StructType(
        [*(df.schema[name] for name in by), *StructType.fromDDL(fields_ddl)]
    )
    return create_summary_df(df.sparkSession, rows, schema)


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``by`` columns using null-safe equality, so null keys match each other."""
    aliases = {name: f"_right_{name}" for name in by}
    join_conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_summary(
    df: DataFrame, by: Sequence[str], rows: Sequence[Sequence], fields_ddl: str
) -> DataFrame:
    """Join ``df`` to per-group summary ``rows``, in the format of :func:`create_group_summary_df`.

    The summary is already on the driver, so it is small enough to broadcast. Rows without a matching
    group are dropped.
    """
    if not by:
        schema = StructType.fromDDL(fields_ddl)
        values = rows[0] if rows else [None] * len(schema)
        literals = {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(schema, values, strict=True)
        }
        return df.where(F.lit(bool(rows))).withColumns(literals)
    summary = F.broadcast(create_group_summary_df(df, by, rows, fields_ddl))
    has_null_key = any(value is None for row in rows for value in row[: len(by)])
    return (
        null_safe_join(df, summary, by) if has_null_key else df.join(summary, list(by))
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would pull a whole group into one task. This aggregates first and joins the result back,
    which adaptive query execution converts to a broadcast join based on runtime statistics.
    """
    aggregated_df = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(df, aggregated_df, by, "left")


def with_row_number(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a one-based row number, ``place``, to a small report with one row per feature, term or model."""
    return report.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def union_with_label(parts: dict[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label_col`` column that holds each one's key."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(label_col), "*") for key, df in parts.items()),
    )
