"""Quantile and equal-width binning for many features or report groups at once."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.bins import bin_index, bin_index_from_array
from creditloom.functions.sqltext import column
from creditloom.operators.cells import melt
from creditloom.operators.columns import require_columns
from creditloom.operators.fitted import FittedTransformer
from creditloom.operators.quantiles import Group, exact_quantiles
from creditloom.operators.summaries import join_summary, collect_summary

# Bin edges per group, in ascending order from the group's minimum to its maximum.
Edges = Mapping[Group, Sequence[float]]


def _floor_to_double(exact: Fraction) -> float:
    """Round down to a double, so a value exceeds the result if and only if it exceeds the exact edge."""
    nearest = float(exact)
    return nearest if nearest <= exact else math.nextafter(nearest, -math.inf)


def quantile_edges(
    df: DataFrame, value_col: str, by: Sequence[str], n_bins: int
) -> Edges:
    """Return each group's distinct exact quantiles as edges. Ties give fewer bins; a constant group gets one."""
    edges = {}
    for group, quantiles in exact_quantiles(df, value_col, by, n_bins).items():
        distinct_edges = [_floor_to_double(edge) for edge in sorted(set(quantiles))]
        edges[group] = distinct_edges if len(distinct_edges) > 1 else distinct_edges * 2
    return edges


def split_range_evenly(low: float, high: float, n_bins: int) -> list[float]:
    """Return equal-width bin edges for a range; a zero-width range gets a single bin."""
    if low == high:
        return [low, high]
    return [low + i * ((high - low) / n_bins) for i in range(n_bins)] + [high]


def equal_width_edges(
    df: DataFrame, value_col: str, by: Sequence[str], n_bins: int
) -> Edges:
    """Return equal-width bin edges between each group's minimum and maximum."""
    value = column(value_col).cast("double")
    ranges = collect_summary(
        df.groupBy(*by).agg(F.min(value), F.max(value)), "groups to bin"
    )
    return {
        tuple(group): split_range_evenly(low, high, n_bins)
        for *group, low, high in ranges
        if low is not None
    }


def with_edges(df: DataFrame, by: Sequence[str], edges: Edges) -> DataFrame:
    """Add each group's ``edges`` as an array column."""
    return join_summary(
        df,
        by,
        [(*group, list(bounds)) for group, bounds in edges.items()],
        "edges array<double>",
    )


def with_bin(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    edges: Edges,
    right_closed: bool = True,
) -> DataFrame:
    """Add a zero-based ``bin`` index to rows whose group has edges. The first and last bins are unbounded."""
    inner_edges = {group: bounds[1:-1] for group, bounds in edges.items()}
    bin_expr = bin_index_from_array(
        value_col, "edges", max(map(len, inner_edges.values()), default=0), right_closed
    )
    return with_edges(df, by, inner_edges).withColumn("bin", bin_expr).drop("edges")


@dataclass(frozen=True)
class Binner(FittedTransformer):
    """Replaces each feature with its bin index ``{prefix}{feature}``: the number of inner edges below the value.

    Values outside the training range fall into the first or last bin. Nulls stay null, and a feature
    with no training values (its edges are None) is null in every row.
    """

    inner_edges: dict[str, list[float] | None]
    prefix: str
    right_closed: bool = True

    @classmethod
    def fit_quantiles(
        cls,
        df: DataFrame,
        features: Sequence[str],
        n_bins: int = 10,
        prefix: str = "bin_",
    ) -> Self:
        """Fit bin edges from exact quantiles."""
        edges = quantile_edges(melt(df, features), "value", ["feature_no"], n_bins)
        return cls(
            {
                name: edges[i,][1:-1] if (i,) in edges else None
                for i, name in enumerate(features)
            },
            prefix,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the bin columns and drop the original features."""
        require_columns(df, self.inner_edges)
        bin_cols = {
            self.prefix
            + name: (
                F.lit(None).cast("int")
                if edges is None
                else bin_index(name, edges, self.right_closed)
            )
            for name, edges in self.inner_edges.items()
        }
        return df.withColumns(bin_cols).drop(*self.inner_edges)
