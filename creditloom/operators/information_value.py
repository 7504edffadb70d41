"""Weight of evidence and information value (IV): how well a feature's bins separate the two classes.

The ``*_counts`` functions aggregate a table to ``feature, bin, events, non_events`` for all features at
once, excluding nulls. The reports are derived from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.rounding import (
    basis_points,
    divide_half_even,
    percent_half_even,
)
from creditloom.functions.sqltext import column
from creditloom.operators.binning import (
    quantile_edges,
    equal_width_edges,
    with_bin,
    with_edges,
)
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.columns import split_numeric_and_categorical
from creditloom.operators.summaries import create_summary_df, with_row_number

# Replaces a zero share when a bin has no rows of a class.
ZERO_SHARE_EPSILON = 0.000001

# Predictive strength labels and their exclusive upper bounds on IV.
STRENGTH_THRESHOLDS = {
    "Inútil para a predição": 0.02,
    "Preditor Fraco": 0.1,
    "Preditor Moderado": 0.3,
}
STRONGEST_LABEL = "Preditor Forte"


def _class_counts(binned_df: DataFrame, target: str) -> DataFrame:
    return binned_df.groupBy("feature_no", "bin").agg(
        F.count_if(column(target) == 1).alias("events"),
        F.count_if(column(target) == 0).alias("non_events"),
    )


def _melt_labelled_rows(
    df: DataFrame, features: Sequence[str], value_type: str, target: str
) -> DataFrame:
    return melt(
        df.filter(column(target).isNotNull()), features, value_type, keep=[target]
    )


def quantile_counts(
    df: DataFrame, features: Sequence[str], target: str, bins: int = 10
) -> DataFrame:
    """Return class counts per category, or per exact quantile bin (with its edges) for numeric features."""
    numeric_cols, categorical_cols = split_numeric_and_categorical(df, features)
    numeric_df = _melt_labelled_rows(df, numeric_cols, "double", target)
    edges = quantile_edges(numeric_df, "value", ["feature_no"], bins)
    bin_counts_df = _class_counts(
        with_bin(numeric_df, "value", ["feature_no"], edges), target
    )
    bin_counts_df = with_edges(bin_counts_df, ["feature_no"], edges).selectExpr(
        "feature_no",
        "string(bin)",
        "edges[bin] AS lower_edge",
        "edges[bin + 1] AS upper_edge",
        "events",
        "non_events",
    )
    categorical_df = _melt_labelled_rows(df, categorical_cols, "string", target)
    category_counts_df = _class_counts(
        categorical_df.withColumnRenamed("value", "bin"), target
    )
    return with_feature_names(bin_counts_df, numeric_cols).unionByName(
        with_feature_names(category_counts_df, categorical_cols),
        allowMissingColumns=True,
    )


def _history_class_counts(
    binned_df: DataFrame, labels_df: DataFrame, join_key: str, target: str
) -> DataFrame:
    """Count history rows per bin and class, pre-aggregating by join key so that hot keys don't skew the join."""
    key_counts_df = (
        binned_df.groupBy(join_key, "feature_no", "bin")
        .count()
        .join(labels_df.select(join_key, target), join_key)
    )
    return key_counts_df.groupBy("feature_no", "bin").agg(
        F.sum(F.when(column(target) == 1, F.col("count")).otherwise(0)).alias("events"),
        F.sum(F.when(column(target) == 0, F.col("count")).otherwise(0)).alias(
            "non_events"
        ),
    )


def history_category_counts(
    history_df: DataFrame,
    features: Sequence[str],
    labels_df: DataFrame,
    join_key: str,
    target: str,
) -> DataFrame:
    """Count history rows per category and class, taking the target from an inner join with ``labels_df``."""
    melted_df = melt(history_df, features, "string", keep=[join_key]).withColumnRenamed(
        "value", "bin"
    )
    return with_feature_names(
        _history_class_counts(melted_df, labels_df, join_key, target), features
    )


def history_width_counts(
    history_df: DataFrame,
    features: Sequence[str],
    labels_df: DataFrame,
    join_key: str,
    target: str,
    bins: int = 10,
) -> DataFrame:
    """Like :func:`history_category_counts`, but with equal-width bins over the range of the labelled rows."""
    melted_df = melt(history_df, features, keep=[join_key])
    key_bounds_df = melted_df.groupBy(join_key, "feature_no").agg(
        F.array(F.min("value"), F.max("value")).alias("extremes")
    )
    bounds_df = key_bounds_df.join(labels_df, join_key, "left_semi").select(
        "feature_no", F.explode("extremes").alias("value")
    )
    binned_df = with_bin(
        melted_df,
        "value",
        ["feature_no"],
        equal_width_edges(bounds_df, "value", ["feature_no"], bins),
    )
    return with_feature_names(
        _history_class_counts(binned_df, labels_df, join_key, target), features
    )


def _with_feature_totals(counts_df: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Add per-feature totals with a broadcast join; a categorical feature can have too many bins for a window."""
    totals_df = counts_df.groupBy("feature").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return counts_df.join(F.broadcast(totals_df), "feature")


def _with_class_totals(counts_df: DataFrame) -> DataFrame:
    return _with_feature_totals(
        counts_df, all_events=F.sum("events"), all_non_events=F.sum("non_events")
    )


def weight_of_evidence(counts_df: DataFrame) -> DataFrame:
    """Add each bin's ``woe`` and ``iv_term``; both are null for a feature that is missing either class."""

    def class_share(count_col: str, total_col: str) -> Column:
        return F.when(F.col(count_col) > 0, F.col(count_col) / F.col(total_col)).when(
            F.col(total_col) > 0, ZERO_SHARE_EPSILON
        )

    event_share = class_share("events", "all_events")
    non_event_share = class_share("non_events", "all_non_events")
    woe = F.ln(event_share / non_event_share)
    woe_df = _with_class_totals(counts_df).withColumns(
        {"woe": woe, "iv_term": (event_share - non_event_share) * woe}
    )
    return woe_df.drop("all_events", "all_non_events")


def rank_by_information_value(
    df: DataFrame, features: Sequence[str], target: str, bins: int = 10
) -> DataFrame:
    """Return ``feature, volume, iv, strength, place``; a feature that is missing either class has an IV of 0."""
    woe_df = weight_of_evidence(quantile_counts(df, features, target, bins))
    defaults_df = create_summary_df(
        df.sparkSession,
        [(name, 0, 0.0) for name in features],
        "feature string, n bigint, iv double",
    )
    iv_df = (
        defaults_df.union(
            woe_df.selectExpr("feature", "events + non_events", "iv_term")
        )
        .groupBy("feature")
        .agg(F.sum("n").alias("volume"), F.sum("iv").alias("iv"))
    )
    strength_cases = (
        F.when(F.col("iv") < threshold, label)
        for label, threshold in STRENGTH_THRESHOLDS.items()
    )
    strength_df = iv_df.withColumn(
        "strength", F.coalesce(*strength_cases, F.lit(STRONGEST_LABEL))
    )
    return with_row_number(strength_df, F.round("iv", 9).desc(), "feature")


def bivariate_report(counts_df: DataFrame) -> DataFrame:
    """Return the bivariate report for display, deriving each metric from the preceding two-decimal values.

    Values are computed in integer hundredths with half-even rounding. A non-event percentage or odds of
    zero becomes 0.01, and a bin with odds of 0.01 contributes no IV. Features missing a class are excluded.
    """
    events = F.col("events")
    non_events = F.col("non_events")
    percentages = {
        "pct_rows": basis_points(
            events + non_events, F.col("all_events") + F.col("all_non_events")
        ),
        "pct_events": basis_points(events, F.col("all_events")),
        "pct_non_events": F.greatest(
            basis_points(non_events, F.col("all_non_events")), F.lit(1)
        ),
        "event_pct": basis_points(events, events + non_events),
    }
    iv = divide_half_even(
        F.expr("(pct_events - pct_non_events) * ln_odds"), F.lit(10_000)
    )
    fixed_point_df = (
        _with_class_totals(counts_df)
        .filter("all_events > 0 AND all_non_events > 0")
        .withColumns(percentages)
        .withColumn(
            "odds",
            F.greatest(
                divide_half_even(100 * F.col("pct_events"), F.col("pct_non_events")),
                F.lit(1),
            ),
        )
        .withColumn("ln_odds", F.rint(100 * F.ln(F.col("odds") / 100)).cast("bigint"))
        .withColumn("iv", F.when(F.col("odds") > 1, iv).otherwise(0))
    )
    metric_cols = [*percentages, "odds", "ln_odds", "iv", "feature_iv"]
    return _with_feature_totals(fixed_point_df, feature_iv=F.sum("iv")).select(
        "feature",
        "bin",
        "events",
        "non_events",
        *((F.col(name) / 100).alias(name) for name in metric_cols),
    )


def odds_report(counts_df: DataFrame) -> DataFrame:
    """Return two-decimal percentages per bin, and the unrounded odds and IV derived from them."""
    events = F.col("events")
    non_events = F.col("non_events")
    percentages = {
        "pct_events": percent_half_even(events, F.col("all_events")),
        "pct_non_events": percent_half_even(non_events, F.col("all_non_events")),
        "event_pct": percent_half_even(events, events + non_events),
    }
    return (
        _with_class_totals(counts_df)
        .withColumns(percentages)
        .withColumn("odds", F.try_divide("pct_events", "pct_non_events"))
        .withColumn(
            "iv",
            F.expr("IF(odds > 0, (pct_events - pct_non_events) / 100 * ln(odds), 0D)"),
        )
        .drop("all_events", "all_non_events")
    )
