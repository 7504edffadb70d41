"""Evaluation of the three external credit scores, and of amounts due as a predictor of amounts paid."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.keys import cohort, split_by_last_digit
from creditloom.operators import metrics, score_bands
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.distributions import histograms
from creditloom.queries.workspace import read_labelled
from creditloom.sources.raw import read_raw
from creditloom.sources.schemas import (
    APPLICATION_DATE,
    CUSTOMER_KEY,
    EXTERNAL_SCORES,
    TARGET,
)

BY_SCORE = ("score_name",)
BY_SCORE_AND_SPLIT = ("score_name", "split")
DENSITY_BINS = 50


def _unpivot_scores(applicants: DataFrame) -> DataFrame:
    """Return one row per applicant and non-null external score."""
    long_df = melt(
        applicants, EXTERNAL_SCORES, keep=[CUSTOMER_KEY, TARGET, APPLICATION_DATE]
    )
    scores_df = with_feature_names(
        long_df, EXTERNAL_SCORES, "score_name"
    ).withColumnRenamed("value", "score")
    return scores_df.withColumns(
        {"split": split_by_last_digit(CUSTOMER_KEY), "cohort": cohort(APPLICATION_DATE)}
    )


def split_classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's confusion counts and classification metrics on the training and holdout sets."""
    metrics_df = metrics.classifier_metrics(
        _unpivot_scores(read_labelled(spark, folder)),
        "score",
        TARGET,
        BY_SCORE_AND_SPLIT,
    )
    count_columns = ("tp", "fp", "fn", "tn")
    return metrics_df.select(
        *BY_SCORE_AND_SPLIT,
        *count_columns,
        "accuracy",
        "precision",
        "recall",
        "auc",
        "gini",
        "ks"
    )


def confusion_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's confusion matrix on the training and holdout sets, one row per matrix cell."""
    return metrics.confusion_matrix(
        _unpivot_scores(read_labelled(spark, folder)),
        "score",
        TARGET,
        BY_SCORE_AND_SPLIT,
    )


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the scores on applicants who have all three, flagging the best score for each metric."""
    scores_df = _unpivot_scores(
        read_labelled(spark, folder).dropna(subset=EXTERNAL_SCORES)
    )
    metrics_df = metrics.classifier_metrics(scores_df, "score", TARGET, BY_SCORE)
    return metrics.leaderboard(metrics_df, "score_name", EXTERNAL_SCORES)


def probability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each score as a predicted probability, ignoring values outside [0, 1]."""
    probabilities_df = _unpivot_scores(read_labelled(spark, folder)).filter(
        "score BETWEEN 0 AND 1"
    )
    metrics_df = metrics.classifier_metrics(probabilities_df, "score", TARGET, BY_SCORE)
    return metrics_df.select(
        *BY_SCORE, "volume", "auc", "brier", "average_precision", "log_loss"
    )


def ks_gini_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's one-sided KS and Gini, as percentages, by monthly cohort."""
    metrics_df = metrics.classifier_metrics(
        _unpivot_scores(read_labelled(spark, folder)),
        "score",
        TARGET,
        [*BY_SCORE, "cohort"],
    )
    return metrics_df.selectExpr(
        *BY_SCORE,
        "cohort",
        "volume",
        "events",
        "100 * ks_signed AS ks",
        "100 * gini AS gini"
    )


def roc_pr_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return every point on each score's ROC, precision-recall and gains curves."""
    gains_df = metrics.cumulative_gains(
        _unpivot_scores(read_labelled(spark, folder)), "score", TARGET, BY_SCORE
    )
    return metrics.curves(gains_df, BY_SCORE)


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each score with the observed default rate in ten uniform bins."""
    return metrics.calibration(
        _unpivot_scores(read_labelled(spark, folder)), "score", TARGET, BY_SCORE
    )


def score_bands_equal_width(spark: SparkSession, folder: str) -> DataFrame:
    """Tabulate ten equal-width bands of each score on the training and holdout sets."""
    scores_df = _unpivot_scores(read_labelled(spark, folder))
    return score_bands.equal_width_bands(
        scores_df, "score", TARGET, BY_SCORE_AND_SPLIT
    ).drop("events")


def _compute_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return score_bands.quantile_bands(
        _unpivot_scores(read_labelled(spark, folder)),
        "score",
        TARGET,
        BY_SCORE_AND_SPLIT,
    )


def score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each score's decile table for the training and holdout sets."""
    return _compute_deciles(spark, folder).withColumnRenamed("band", "decile")


def decile_train_test_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each score's training and holdout deciles side by side."""
    return score_bands.side_by_side(
        _compute_deciles(spark, folder), BY_SCORE
    ).withColumnRenamed("band", "decile")


def score_deciles_tiebreak(spark: SparkSession, folder: str) -> DataFrame:
    """Split each score into ten equal-frequency bins, breaking ties by customer key."""
    bands_df = score_bands.equal_size_bands(
        _unpivot_scores(read_labelled(spark, folder)),
        "score",
        TARGET,
        CUSTOMER_KEY,
        BY_SCORE,
    )
    return bands_df.withColumnRenamed("band", "decile")


def score_density_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's density histogram for defaulters and for non-defaulters."""
    histogram_df = histograms(
        read_labelled(spark, folder), EXTERNAL_SCORES, DENSITY_BINS, [TARGET]
    )
    return histogram_df.withColumnRenamed("feature", "score_name")


def normalized_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the normalized Gini of amounts due as a predictor of amounts paid, over the full payment history."""
    return metrics.lorenz_gini(
        read_raw(spark, folder, "installments_payments"),
        "amt_instalment",
        "amt_payment",
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for amounts due as a predictor of amounts paid, for training and holdout customers."""
    payments_df = read_raw(spark, folder, "installments_payments").withColumn(
        "split", split_by_last_digit(CUSTOMER_KEY)
    )
    return metrics.regression_metrics(
        payments_df, "amt_instalment", "amt_payment", ["split"]
    )
