"""Exact quantiles without sorting, and approximate quantiles in a single pass.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module builds a
histogram instead, and iteratively refines only the few buckets that contain a requested rank. Two scans
are enough for millions of rows, and each additional scan handles 2,000 times as many.
Only bucket counts are shuffled, and the ranks of a heavily repeated value are resolved immediately.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column, nested_literal
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.columns import integer_columns
from creditloom.operators.summaries import join_summary, collect_summary
from creditloom.session import get_parallelism

# The first pass buckets values by this many significant bits, regardless of magnitude.
LEADING_BITS = 7
# Refinement splits a bucket into this many sub-buckets, or counts by value once it has few enough rows.
PARTS_PER_BUCKET = 2048
ROWS_TO_COUNT_BY_VALUE = 20_000
SKETCHES_PER_SLOT = 4

Group = tuple


@dataclass
class OrderStatistics:
    """A group's size and its values at selected zero-based ranks in ascending order."""

    size: int
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: Fraction) -> Fraction:
        """Return the exact, linearly interpolated quantile."""
        return interpolate(self.at.__getitem__, self.size, probability)


def interpolate(
    value_at: Callable[[int], float | Fraction], size: int, probability: Fraction
) -> Fraction:
    """Linearly interpolate at position ``probability * (size - 1)`` among ``size`` sorted values."""
    position = probability * (size - 1)
    lower = Fraction(value_at(math.floor(position)))
    upper = Fraction(value_at(math.ceil(position)))
    return lower + (upper - lower) * (position % 1)


def quantile_ranks(size: Column, parts: int) -> Column:
    """Return the lower and upper ranks for each quantile 0/parts, 1/parts, ... of ``size`` values."""
    steps = F.sequence(F.lit(0), F.lit(parts))
    lower_ranks = F.transform(
        steps, lambda step: F.call_function("div", step * (size - 1), F.lit(parts))
    )
    return F.concat(lower_ranks, F.transform(lower_ranks, lambda rank: rank + 1))


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of ``rows`` values in ``[low, high]``, starting at rank ``below`` within its group."""

    group: Group
    leading: float
    low: float
    high: float
    rows: int
    below: int
    ranks: Sequence[int]

    def known_value(self, rank: int) -> float | None:
        if self.low == self.high or rank == self.below:
            return self.low
        return self.high if rank == self.below + self.rows - 1 else None

    def part_width(self) -> float | None:
        """Return the sub-bucket width for the next pass, or None to count by value."""
        width = (float(self.high) - float(self.low)) / PARTS_PER_BUCKET
        return (
            width
            if self.rows > ROWS_TO_COUNT_BY_VALUE and 0 < width < math.inf
            else None
        )


def _truncate_to_leading_bits(value: Column) -> Column:
    """Keep a double's leading bits using Veltkamp splitting, which preserves order."""
    clamped = F.least(F.greatest(value.cast("double"), F.lit(-1e290)), F.lit(1e290))
    scaled = clamped * float(2 ** (53 - LEADING_BITS) + 1)
    return scaled - (scaled - clamped)


def _find_buckets_with_ranks(
    df: DataFrame,
    by: Sequence[str],
    parts: Sequence[Column],
    below: Column,
    ranks: Callable[[Column], Column],
) -> list[Row]:
    """Bucket each group by the ``parts`` expressions and collect the buckets that contain requested ranks."""
    histogram = df.groupBy(*by, *parts).agg(
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    window = Window.partitionBy(*by).orderBy("_low")
    offsets_df = histogram.withColumns(
        {
            "_below": below + F.sum("_rows").over(window) - F.col("_rows"),
            "_size": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    bucket_ranks = F.filter(
        ranks(F.col("_size")),
        lambda rank: (rank - F.col("_below")).between(0, F.col("_rows") - 1),
    )
    return collect_summary(
        offsets_df.withColumn("_ranks", bucket_ranks).filter("size(_ranks) > 0"),
        "quantiles",
    )


def _refine_buckets(
    df: DataFrame, by: Sequence[str], buckets: Sequence[_Bucket]
) -> list[_Bucket]:
    """Split the given buckets and return the sub-buckets that contain requested ranks."""
    dtype = df.schema["_value"].dataType.simpleString()
    bounds = [
        (*b.group, b.leading, i, b.low, b.high, b.part_width())
        for i, b in enumerate(buckets)
    ]
    joined = join_summary(
        df,
        [*by, "_leading"],
        bounds,
        f"_no int, _from {dtype}, _to {dtype}, _width double",
    )
    parts = [
        F.expr("floor((_value - _from) / _width)"),
        F.expr("IF(_width IS NULL, _value, NULL)"),
    ]
    lookup = nested_literal(
        [{"below": b.below, "ranks": b.ranks} for b in buckets],
        "array<struct<below: bigint, ranks: array<bigint>>>",
    )[F.col("_no")]
    bucket_rows = _find_buckets_with_ranks(
        joined.filter("_value >= _from AND _value <= _to"),
        ["_no"],
        parts,
        lookup["below"],
        lambda _: lookup["ranks"],
    )
    return [
        _bucket(buckets[row["_no"]].group, buckets[row["_no"]].leading, row)
        for row in bucket_rows
    ]


def _bucket(group: Group, leading: float, row: Row) -> _Bucket:
    return _Bucket(
        group,
        leading,
        row["_low"],
        row["_high"],
        row["_rows"],
        row["_below"],
        row["_ranks"],
    )


def order_statistics(
    df: DataFrame, value_col: str, by: Sequence[str], ranks: Callable[[Column], Column]
) -> dict[Group, OrderStatistics]:
    """Compute order statistics per ``by`` group, ignoring nulls. ``ranks`` maps a group's size to the ranks to find."""
    dtype = "bigint" if integer_columns(df, [value_col]) else "double"
    values_df = df.select(*by, column(value_col).cast(dtype).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    values_df = values_df.withColumn(
        "_leading", _truncate_to_leading_bits(F.col("_value"))
    )
    bucket_rows = _find_buckets_with_ranks(
        values_df, by, [F.col("_leading")], F.lit(0), ranks
    )
    result = {
        tuple(row[: len(by)]): OrderStatistics(row["_size"]) for row in bucket_rows
    }
    buckets = [
        _bucket(tuple(row[: len(by)]), row["_leading"], row) for row in bucket_rows
    ]
    while buckets:
        unresolved = []
        for bucket in buckets:
            value_by_rank = {rank: bucket.known_value(rank) for rank in bucket.ranks}
            if None in value_by_rank.values():
                unresolved.append(bucket)
            else:
                result[bucket.group].at.update(value_by_rank)
        buckets = _refine_buckets(values_df, by, unresolved) if unresolved else []
    return result


def exact_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], parts: int
) -> dict[Group, list[Fraction]]:
    """Return each group's quantiles 0/parts to parts/parts as exact fractions."""
    by_group = order_statistics(
        df, value_col, by, lambda size: quantile_ranks(size, parts)
    )
    return {
        group: [stats.quantile(Fraction(k, parts)) for k in range(parts + 1)]
        for group, stats in by_group.items()
    }


def approximate_quantiles(
    df: DataFrame, features: Sequence[str], parts: int = 10, accuracy: int = 10_000
) -> DataFrame:
    """Return ``feature, k, volume, edge`` for k = 0 to ``parts``, from one scan with mergeable sketches.

    Every edge is an observed value of the feature. The minimum and maximum are exact; the other edges
    have a rank error of at most ``volume / accuracy``.
    """
    inner_edges = F.percentile_approx(
        "value", [k / parts for k in range(1, parts)], accuracy
    )
    edges = F.concat(F.array(F.min("value")), inner_edges, F.array(F.max("value")))
    # Each task emits one sketch per feature. Coalesce so the sketch count scales with cluster size, not table size.
    melted = melt(
        df.coalesce(SKETCHES_PER_SLOT * get_parallelism(df.sparkSession)), features
    )
    edges_df = melted.groupBy("feature_no").agg(
        F.count("*").alias("volume"), edges.alias("edges")
    )
    exploded = edges_df.select(
        "feature_no", "volume", F.posexplode("edges").alias("k", "edge")
    )
    return with_feature_names(exploded, features).select(
        "feature", "k", "volume", "edge"
    )
