"""Aggregations for distribution charts: histograms, box plots and density curves."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column
from creditloom.operators.binning import equal_width_edges, with_bin
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.summaries import (
    join_summary,
    collect_summary,
    create_group_summary_df,
    null_safe_join,
)

WHISKER_IQR_MULTIPLIER = 1.5
ALL_ROWS_LABEL = "all"

# A density curve extends this many bandwidths beyond the minimum and maximum values.
CURVE_MARGIN = 3
# Buckets per bandwidth. The values in each bucket are aggregated into one weighted point at their mean.
POINTS_PER_BANDWIDTH = 64
# Truncation radius in bandwidths, beyond which a kernel is below 1e-17 of its peak.
KERNEL_RADIUS = 9
_GRID_FIELDS = "size bigint, bandwidth double, start double, step double"


def histograms(
    df: DataFrame, features: Sequence[str], bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Return equal-width, left-closed bins over the range of each feature and group, including empty bins.

    ``density`` is normalized to a total area of 1 per group. A constant feature has one bin with null density.
    """
    group_cols = ["feature_no", *by]
    melted_df = melt(df, features, keep=by)
    edges = equal_width_edges(melted_df, "value", group_cols, bins)
    bounds = [
        (*group, bin_index, lower, upper, (group_edges[-1] - group_edges[0]) / bins)
        for group, group_edges in edges.items()
        for bin_index, (lower, upper) in enumerate(pairwise(group_edges))
    ]
    all_bins_df = create_group_summary_df(
        melted_df,
        group_cols,
        bounds,
        "bin int, lower_edge double, upper_edge double, width double",
    )
    binned_df = with_bin(melted_df, "value", group_cols, edges, right_closed=False)
    counts_df = binned_df.groupBy(*group_cols, "bin").agg(F.count("*").alias("volume"))
    histogram_df = null_safe_join(
        all_bins_df, counts_df, [*group_cols, "bin"], "left"
    ).fillna(0, ["volume"])
    density = F.try_divide(
        "volume", F.sum("volume").over(Window.partitionBy(*group_cols)) * F.col("width")
    )
    return with_feature_names(
        histogram_df.withColumn("density", density).drop("width"), features
    )


def box_statistics(
    df: DataFrame, features: Sequence[str], target: str | None = None
) -> DataFrame:
    """Return exact quartiles, whiskers and outlier counts per feature, for all rows and each target value."""
    segments = [
        F.lit(ALL_ROWS_LABEL),
        *([column(target).cast("string")] if target else []),
    ]
    group_cols = ["feature_no", "segment"]
    melted_df = melt(df, features, keep=[target] if target else []).withColumn(
        "segment", F.explode(F.array(*segments))
    )
    quantiles = exact_quantiles(melted_df, "value", group_cols, 4)
    quartiles = [
        (*group, *map(float, group_quantiles[1:-1]))
        for group, group_quantiles in quantiles.items()
    ]
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    upper_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    stats_df = (
        join_summary(
            melted_df, group_cols, quartiles, "q1 double, median double, q3 double"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("volume"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(F.least(F.when(value >= lower_fence, value), q1)).alias(
                "whisker_low"
            ),
            F.max(F.greatest(F.when(value <= upper_fence, value), q3)).alias(
                "whisker_high"
            ),
            F.count_if((value < lower_fence) | (value > upper_fence)).alias("outliers"),
        )
    )
    return with_feature_names(stats_df, features)


def _compute_grids(
    melted_df: DataFrame, group_cols: Sequence[str], grid_points: int
) -> list[tuple]:
    """Return the group key and ``_GRID_FIELDS`` values for each non-constant group."""
    stats_df = melted_df.groupBy(*group_cols).agg(
        F.count("*"), F.stddev_samp("value"), F.min("value"), F.max("value")
    )
    grids = []
    for *group, size, stddev, min_value, max_value in collect_summary(
        stats_df, "density curves"
    ):
        if min_value < max_value:
            bandwidth = stddev * size**-0.2
            start = min_value - CURVE_MARGIN * bandwidth
            end = max_value + CURVE_MARGIN * bandwidth
            grids.append(
                (*group, size, bandwidth, start, (end - start) / (grid_points - 1))
            )
    return grids


def _evaluate_kernels(points_df: DataFrame, grid_points: int) -> DataFrame:
    """Compute each weighted point's kernel ``mass`` at every ``grid_point`` within the kernel radius."""
    first_index = F.expr(
        f"int(greatest(0, floor((offset - {KERNEL_RADIUS} * bandwidth) / step)))"
    )
    last_index = F.expr(
        f"int(least({grid_points - 1}, ceil((offset + {KERNEL_RADIUS} * bandwidth) / step)))"
    )
    distance = F.expr("(grid_point * step - offset) / bandwidth")
    exploded_df = points_df.withColumn(
        "grid_point", F.explode(F.sequence(first_index, last_index))
    )
    return exploded_df.withColumn(
        "mass", F.col("weight") * F.exp(-0.5 * distance * distance)
    )


def density_curves(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    grid_points: int = 200,
) -> DataFrame:
    """Return Gaussian kernel density estimates with Scott's bandwidth on a uniform grid, skipping constant groups.

    Nearby values are pre-aggregated before kernel evaluation, so apart from two scans the cost is nearly
    independent of table size. Pre-aggregation changes a density by less than 0.3% of the curve's peak.
    """
    group_cols = ["feature_no", *by]
    melted_df = melt(df, features, keep=by)
    grids = _compute_grids(melted_df, group_cols, grid_points)
    points_df = (
        join_summary(melted_df, group_cols, grids, _GRID_FIELDS)
        .groupBy(
            *group_cols,
            F.expr(f"floor((value - start) / bandwidth * {POINTS_PER_BANDWIDTH})"),
        )
        .agg(
            F.count("*").alias("weight"), F.avg(F.expr("value - start")).alias("offset")
        )
    )
    kernels_df = _evaluate_kernels(
        join_summary(points_df, group_cols, grids, _GRID_FIELDS), grid_points
    )
    masses_df = kernels_df.groupBy(*group_cols, "grid_point").agg(
        F.sum("mass").alias("mass")
    )
    grid_index = F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1)))
    full_grid_df = create_group_summary_df(
        melted_df, group_cols, grids, _GRID_FIELDS
    ).withColumn("grid_point", grid_index)
    curves_df = null_safe_join(
        full_grid_df, masses_df, [*group_cols, "grid_point"], "left"
    ).select(
        *group_cols,
        "grid_point",
        "bandwidth",
        F.expr("start + grid_point * step AS x"),
        F.expr("coalesce(mass, 0D) / (size * bandwidth * sqrt(2 * pi())) AS density"),
    )
    return with_feature_names(curves_df, features)
