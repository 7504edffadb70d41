"""Exact model evaluation metrics, computed per ``by`` group.

Rows are first aggregated by distinct score, so ties are never split and results don't depend on row order.
Scores are neither rounded nor sampled, and no group is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.bins import probability_band
from creditloom.functions.rounding import ratio_or_zero
from creditloom.functions.sqltext import column, quoted
from creditloom.operators.cells import melt
from creditloom.operators.ordering import balanced_ranges, running_totals
from creditloom.operators.summaries import create_summary_df, with_row_number

CUTOFF = 0.5
# Keeps the log loss finite for probabilities of exactly 0 or 1.
PROBABILITY_CLIP = 2.0**-52
LEADERBOARD_METRICS = ("accuracy", "precision", "recall", "f1", "auc", "gini", "ks")


def cumulative_gains(
    df: DataFrame,
    score: str,
    target: str,
    by: Sequence[str] = (),
    add_row_number: bool = False,
) -> DataFrame:
    """Return the ``events`` and ``non_events`` counts for each distinct score (``threshold``).

    ``cum_*`` columns count rows at or above the threshold, and ``total_*`` columns cover the whole group.
    If ``add_row_number`` is set, ``line`` numbers each group's thresholds from 1 in descending order.
    """
    scored_df = df.select(
        *by, column(score).alias("threshold"), column(target).alias("_label")
    )
    scored_df = scored_df.filter("threshold IS NOT NULL AND _label IS NOT NULL")
    counts_df = scored_df.groupBy(*by, "threshold").agg(
        F.expr("count_if(_label = 1) AS events"),
        F.expr("count_if(_label = 0) AS non_events"),
    )
    range_id = balanced_ranges(scored_df, ["threshold"])
    sum_cols = ["events", "non_events", *(["_line"] if add_row_number else [])]
    gains_df = running_totals(
        counts_df.withColumn("_line", F.lit(1)),
        ["threshold"],
        sum_cols,
        by,
        range_id,
        descending=True,
    )
    return gains_df.drop("_line", "total__line").withColumnRenamed("cum__line", "line")


def curves(gains_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every point of the ROC and precision-recall curves from the output of :func:`cumulative_gains`."""
    return gains_df.select(
        *by,
        "threshold",
        "cum_events",
        "cum_non_events",
        F.try_divide("cum_events", "total_events").alias("tpr"),
        F.try_divide("cum_non_events", "total_non_events").alias("fpr"),
        F.expr("cum_events / (cum_events + cum_non_events)").alias("precision"),
    )


def _cutoff_metrics(cutoff: float) -> dict[str, Column]:
    def count_outcomes(count_col: str, predicted_positive: bool) -> Column:
        return F.sum(
            F.when(
                (F.col("threshold") > cutoff) == predicted_positive, F.col(count_col)
            ).otherwise(0)
        )

    tp = count_outcomes("events", True)
    fp = count_outcomes("non_events", True)
    fn = count_outcomes("events", False)
    tn = count_outcomes("non_events", False)
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _ranking_metrics() -> dict[str, Column]:
    """Build ranking metrics from whole pair counts, dividing once so that equivalent scores give identical results."""
    total_events = F.col("total_events").cast("double")
    total_non_events = F.col("total_non_events").cast("double")
    num_pairs = F.max(total_events * total_non_events)
    auc = F.try_divide(
        F.sum(F.expr("non_events * (cum_events - events / 2)")), num_pairs
    )
    separation = (
        F.col("cum_events") * total_non_events - F.col("cum_non_events") * total_events
    )
    precision = F.expr("cum_events / (cum_events + cum_non_events)")
    return {
        "auc": auc,
        "gini": 2 * auc - 1,
        "ks": F.try_divide(F.max(F.abs(separation)), num_pairs),
        "ks_signed": F.try_divide(F.max(separation), num_pairs),
        "average_precision": ratio_or_zero(
            F.sum(F.col("events") * precision), F.sum("events")
        ),
    }


def _probability_metrics() -> dict[str, Column]:
    def mean_loss(event_loss: Column, non_event_loss: Column) -> Column:
        total_loss = F.sum(
            F.col("events") * event_loss + F.col("non_events") * non_event_loss
        )
        return total_loss / F.sum(F.expr("events + non_events"))

    score = F.col("threshold")
    clipped = F.least(
        F.greatest(score, F.lit(PROBABILITY_CLIP)), F.lit(1 - PROBABILITY_CLIP)
    )
    return {
        "brier": mean_loss((1 - score) ** 2, score**2),
        "log_loss": mean_loss(-F.ln(clipped), -F.ln(1 - clipped)),
    }


def summarise_gains(
    gains_df: DataFrame, by: Sequence[str] = (), cutoff: float = CUTOFF
) -> DataFrame:
    """Compute :func:`classifier_metrics` from the output of :func:`cumulative_gains`."""
    count_metrics = {
        "volume": F.sum(F.expr("events + non_events")),
        "events": F.sum("events"),
    }
    metrics = (
        count_metrics
        | _cutoff_metrics(cutoff)
        | _ranking_metrics()
        | _probability_metrics()
    )
    return gains_df.groupBy(*by).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def classifier_metrics(
    df: DataFrame,
    score: str,
    target: str,
    by: Sequence[str] = (),
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Return one row of metrics per group; column pruning skips any metrics that are not selected.

    * Counts: ``volume``, ``events``.
    * Threshold metrics, predicting an event above ``cutoff``: ``tp``, ``fp``, ``fn``, ``tn``, and
      ``accuracy``, ``precision``, ``recall``, ``f1``, which are 0 where undefined.
    * Ranking metrics: ``auc`` (ties count as half), ``gini``, ``ks`` and the one-sided ``ks_signed``,
      all null if either class is missing, and ``average_precision``.
    * Probability metrics: ``brier``, ``log_loss``.
    """
    return summarise_gains(cumulative_gains(df, score, target, by), by, cutoff)


def leaderboard(
    metrics_df: DataFrame, model_col: str, model_names: Sequence[str]
) -> DataFrame:
    """Rank models by the AUC in their :func:`classifier_metrics`, and list the metrics on which each is best."""
    models_df = create_summary_df(
        metrics_df.sparkSession, zip(model_names), f"{quoted(model_col)} string"
    )
    leaderboard_df = models_df.join(
        metrics_df.select(model_col, "volume", *LEADERBOARD_METRICS), model_col, "left"
    )
    leaderboard_df = leaderboard_df.fillna(
        0, ["volume", "accuracy", "precision", "recall", "f1"]
    )
    best_metrics = (
        F.when(F.col(metric) == F.max(metric).over(Window.partitionBy()), metric)
        for metric in LEADERBOARD_METRICS
    )
    return with_row_number(leaderboard_df, F.desc("auc"), model_col).withColumn(
        "best_in", F.concat_ws(",", *best_metrics)
    )


def confusion_matrix(
    df: DataFrame,
    score: str,
    target: str,
    by: Sequence[str] = (),
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Count rows by ``actual`` and ``predicted`` class."""
    class_cols = column(target).alias("actual"), (column(score) > cutoff).cast(
        "int"
    ).alias("predicted")
    return (
        df.filter(column(score).isNotNull())
        .groupBy(*by, *class_cols)
        .agg(F.count("*").alias("volume"))
    )


def calibration(
    df: DataFrame, score: str, target: str, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare the mean predicted probability with the event rate in each non-empty equal-width bin."""
    grouped = df.filter(column(score).between(0, 1)).groupBy(
        *by, probability_band(score, bins).alias("bin")
    )
    return grouped.agg(
        F.count("*").alias("volume"),
        F.avg(column(score)).alias("mean_score"),
        F.avg(column(target)).alias("event_rate"),
    )


def regression_metrics(
    df: DataFrame, prediction: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return R-squared, MAE, MSE, RMSE and MAPE; MAPE excludes rows with a target of 0, counted in ``zero_rows``."""
    actual = column(target).cast("double")
    error = actual - column(prediction)
    mse = F.avg(error * error)
    return (
        df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("volume"),
            F.count_if(actual == 0).alias("zero_rows"),
            F.when(F.min(actual) < F.max(actual), 1 - mse / F.var_pop(actual)).alias(
                "r2"
            ),
            F.avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            (100 * F.avg(F.abs(F.try_divide(error, actual)))).alias("mape"),
        )
    )


def lorenz_gini(df: DataFrame, prediction: str, target: str) -> DataFrame:
    """Return one row with the Gini of ``target`` ordered by prediction and by itself, and their ratio.

    Tied rows are assigned their average rank.
    """
    non_null_df = df.select(
        column(prediction).alias("prediction"),
        column(target).cast("double").alias("truth"),
    ).dropna()
    melted_df = melt(non_null_df, ["prediction", "truth"], keep=["truth"])
    totals_df = melted_df.groupBy("feature_no", "value").agg(
        F.count("*").alias("rows"), F.sum("truth").alias("amount")
    )
    ranked_df = running_totals(
        totals_df,
        ["value"],
        ["rows", "amount"],
        ["feature_no"],
        balanced_ranges(melted_df, ["value"]),
    )
    gini_term = F.expr(
        "try_divide(amount * (2 * cum_rows - rows - total_rows), total_rows * total_amount)"
    )
    return ranked_df.agg(
        F.coalesce(F.max("total_rows"), F.lit(0)).alias("volume"),
        F.sum(F.when(F.col("feature_no") == 0, gini_term)).alias("gini_prediction"),
        F.sum(F.when(F.col("feature_no") == 1, gini_term)).alias("gini_truth"),
    ).withColumn("normalized", F.try_divide("gini_prediction", "gini_truth"))
