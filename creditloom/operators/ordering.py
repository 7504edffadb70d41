"""Distributed running totals and ranks for tables of any size.

A window ordered over a whole group runs in a single task. Here rows are range-partitioned by sort key
and summed in parallel; each range is then offset by the totals of the preceding ranges, which form a
small table. A row's range is a pure function of its values, so task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from creditloom.functions.bins import count_below
from creditloom.functions.sqltext import column, nested_literal
from creditloom.operators.summaries import collect_summary
from creditloom.session import get_parallelism

RANGES_PER_SLOT = 4
MAX_RANGES = 8192
SAMPLES_PER_RANGE = 16


def _range_count(spark: SparkSession) -> int:
    return min(RANGES_PER_SLOT * get_parallelism(spark), MAX_RANGES)


def balanced_ranges(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return a range ID that increases with ``order_by`` and distributes its distinct values evenly.

    Boundaries come from a single-pass sample of the distinct values, taking the value with the lowest hash
    in each of a fixed number of hash buckets. They affect only the partitioning, never the result.
    """
    sort_cols = [column(name) for name in order_by]
    bucket = F.pmod(
        F.hash(*sort_cols), F.lit(_range_count(df.sparkSession) * SAMPLES_PER_RANGE)
    )
    sample_df = df.groupBy(bucket.alias("_bucket")).agg(
        *(F.min_by(col, F.xxhash64(*sort_cols)) for col in sort_cols)
    )
    sampled_keys = sorted(
        tuple(row[1:])
        for row in collect_summary(sample_df, "range cuts")
        if None not in tuple(row)
    )
    bounds = sampled_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    if len(order_by) == 1:
        sort_key, bounds, key_type = (
            sort_cols[0],
            [bound for (bound,) in bounds],
            df.schema[order_by[0]].dataType,
        )
    else:
        sort_key, bounds = F.struct(*sort_cols), [
            dict(zip(order_by, bound, strict=True)) for bound in bounds
        ]
        key_type = StructType([df.schema[name] for name in order_by])
    return count_below(
        sort_key, nested_literal(bounds, ArrayType(key_type)), len(bounds)
    )


def uniform_ranges(spark: SparkSession, random_col: str) -> Column:
    """Return range IDs for a uniformly distributed 64-bit column without scanning the data."""
    return F.shiftright(column(random_col), 64 - _range_count(spark).bit_length())


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    range_id: Column | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``cum_<name>`` (including the current row) and ``total_<name>`` for ``sum_cols`` within each ``by`` group.

    ``order_by`` must be unique within a group, so aggregate tied rows first. Pass ``range_id`` when it
    is cheaper to compute from the rows that ``df`` was aggregated from.
    """
    range_id = balanced_ranges(df, order_by) if range_id is None else range_id
    direction = F.desc if descending else F.asc
    ranged_df = df.withColumn(
        "_range", F.struct(*map(column, by), range_id.alias("_number"))
    )

    running_frame = (Window.unboundedPreceding, Window.currentRow)
    range_window = (
        Window.partitionBy("_range")
        .orderBy(*(direction(column(name)) for name in order_by))
        .rowsBetween(*running_frame)
    )
    partial_sums_df = ranged_df.withColumns(
        {f"cum_{name}": F.sum(name).over(range_window) for name in sum_cols}
    )

    group_window = Window.partitionBy(*(F.col("_range")[name] for name in by)).orderBy(
        direction("_range._number")
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_range",
            *(
                (
                    F.sum(name).over(group_window.rowsBetween(*running_frame))
                    - F.col(name)
                ).alias(f"_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(unbounded_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    # The join reuses the window's partitioning, so only the offsets are shuffled.
    return (
        partial_sums_df.join(offsets_df.hint("shuffle_hash"), "_range")
        .withColumns(
            {
                f"cum_{name}": F.col(f"cum_{name}") + F.col(f"_{name}")
                for name in sum_cols
            }
        )
        .drop("_range", *(f"_{name}" for name in sum_cols))
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    range_id: Column | None = None,
) -> DataFrame:
    """Add each row's zero-based ``rank`` and its group's ``total_rows``. ``order_by`` must be unique per group."""
    cumulative_df = running_totals(
        df.withColumn("rows", F.lit(1)), order_by, ["rows"], by, range_id
    )
    return cumulative_df.withColumn("rank", F.col("cum_rows") - 1).drop(
        "rows", "cum_rows"
    )
