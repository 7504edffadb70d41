"""Per-column statistics for fitted transformers and feature selection, computed for many columns at once."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.summaries import collect_summary, with_group_aggregates


@dataclass(frozen=True)
class Moments:
    """The count, range, mean and population variance of a column's non-null values."""

    filled: int
    minimum: float
    maximum: float
    mean: float
    variance: float

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct values."""
        return self.minimum < self.maximum

    @property
    def deviation(self) -> float:
        """The population standard deviation."""
        return math.sqrt(self.variance)


@dataclass(frozen=True)
class CategorySummary:
    """The cardinality and mode of a column. Ties for the mode resolve to the smallest value."""

    cardinality: int
    mode: str


def moments(df: DataFrame, features: Sequence[str]) -> dict[str, Moments]:
    """Summarise numeric columns in one scan, preserving their order and omitting all-null columns."""
    if not features:
        return {}
    min_value = F.min("value")
    max_value = F.max("value")
    summary = (
        melt(df, features)
        .groupBy("feature_no")
        .agg(
            F.count("*"),
            min_value,
            max_value,
            # Clamp the mean so that it stays exact for a constant column despite floating-point error.
            F.least(F.greatest(F.avg("value"), min_value), max_value),
            F.when(min_value < max_value, F.var_pop("value")).otherwise(0.0),
        )
    )
    return {
        features[row[0]]: Moments(*row[1:])
        for row in sorted(collect_summary(summary, "features"))
    }


def category_summaries(
    df: DataFrame, features: Sequence[str]
) -> dict[str, CategorySummary]:
    """Summarise string columns of any cardinality, preserving their order and omitting all-null columns."""
    if not features:
        return {}
    counts = melt(df, features, "string").groupBy("feature_no", "value").count()
    most_frequent = F.min(F.struct(-F.col("count"), "value"))["value"]
    summary = counts.groupBy("feature_no").agg(F.count("*"), most_frequent)
    return {
        features[row[0]]: CategorySummary(*row[1:])
        for row in sorted(collect_summary(summary, "features"))
    }


def outcome_counts(target: str) -> list[Column]:
    """Return the aggregates ``volume`` (rows) and ``events`` (rows whose target is 1)."""
    return [
        F.count("*").alias("volume"),
        F.count_if(column(target) == 1).alias("events"),
    ]


def distinct_count_lower_bound(value_col: str) -> Column:
    """Return a lower bound on the distinct count: the number of non-empty hash buckets out of 64."""
    return F.expr(f"bit_count(bit_or(shiftleft(1L, hash({value_col}))))")


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    dtype: str,
    target: str | None = None,
    max_distinct: int | None = None,
) -> DataFrame:
    """Return ``feature, value, volume`` (and ``events``) for each non-null value, cast to ``dtype``.

    If ``max_distinct`` is set, features with more distinct values are excluded. The check is exact, but a
    cheap initial scan avoids shuffling columns that clearly exceed the limit, such as free text.
    """
    if max_distinct is not None:
        bounds = (
            melt(df, features, dtype)
            .groupBy("feature_no")
            .agg(distinct_count_lower_bound("value"))
        )
        features = [
            features[i]
            for i, bound in sorted(collect_summary(bounds, "features"))
            if bound <= max_distinct
        ]
    aggregates = outcome_counts(target) if target else [F.count("*").alias("volume")]
    counts = (
        melt(df, features, dtype, keep=[target] if target else [])
        .groupBy("feature_no", "value")
        .agg(*aggregates)
    )
    if max_distinct is not None:
        counts = with_group_aggregates(
            counts, ["feature_no"], _distinct=F.count_if(F.col("volume") > 0)
        )
        counts = counts.filter(F.col("_distinct") <= max_distinct).drop("_distinct")
    return with_feature_names(counts, features)


def get_low_cardinality_counts(
    df: DataFrame, features: Sequence[str], dtype: str, max_distinct: int
) -> dict[str, int]:
    """Return the exact cardinality of each feature that has 1 to ``max_distinct`` distinct values."""
    if not features:
        return {}
    cardinalities = (
        value_counts(df, features, dtype, max_distinct=max_distinct)
        .groupBy("feature")
        .count()
    )
    return dict(collect_summary(cardinalities, "features"))
