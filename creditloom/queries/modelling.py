"""Training, tuning and scoring of credit default models."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.keys import TEST, TRAIN, split_by_last_digit
from creditloom.models.assessment import as_one_table, assess
from creditloom.models.logit import Logit
from creditloom.models.permutation import METRIC, permutation_importances
from creditloom.models.scorecard import Scorecard, Terms
from creditloom.models.search import trial_table
from creditloom.models.trees import SCREENING_FOREST, above_share_of_top, by_importance
from creditloom.operators.books import join_books
from creditloom.operators.columns import drop_columns, select_columns
from creditloom.operators.imputation import Imputer
from creditloom.operators.selection import encode_text
from creditloom.operators.summaries import (
    union_with_label,
    create_summary_df,
    with_row_number,
)
from creditloom.operators.tree_bins import fit_tree_bins
from creditloom.plans.boosted import (
    CHALLENGER,
    PRODUCTION,
    BoostedVersion,
    Matrix,
    latest_boosted,
    train_boosted,
)
from creditloom.plans.feature_store import FeatureStore
from creditloom.plans.scorecard import (
    ScorecardVersion,
    latest_scorecard,
    shortlist,
    train_scorecard,
)
from creditloom.plans.scoring import score_applicants
from creditloom.queries.preparation import FREE_TEXT
from creditloom.queries.screening import NON_LINEAR_FEATURES
from creditloom.queries.workspace import (
    features,
    read_labelled,
    numeric_features,
    get_output_location,
    get_shared_store,
    read_unlabelled,
)
from creditloom.session import checkpoint_table, run_concurrently
from creditloom.sources.raw import RawTables
from creditloom.sources.schemas import CUSTOMER_KEY, EXTERNAL_SCORES, TARGET

LINEAR_FEATURES = (*EXTERNAL_SCORES, "days_birth")
# Manually selected regression predictors; var_1 is noise and serves as a no-effect baseline.
CHOSEN_PREDICTORS = (
    *LINEAR_FEATURES,
    "days_registration",
    "days_last_phone_change",
    "amt_goods_price",
    "cnt_children",
    "var_1",
)
# Minimum rows per class for a bin to get its own coefficient.
MIN_BIN_ROWS = 5
RUN_DATE = date(2024, 2, 1)


def _split_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_labelled(spark, folder).withColumn(
        "split", split_by_last_digit(CUSTOMER_KEY)
    )


def forest_importance_select(spark: SparkSession, folder: str) -> DataFrame:
    """Rank preprocessed application features by random forest importance and save those above the threshold."""
    output = get_output_location(spark, "forest_importance_select")
    matrix = Matrix.prepare(
        read_labelled(spark, folder).withColumn("split", F.lit(TRAIN)), output
    )
    feature_labels = matrix.preparation.labels
    importances = {
        feature_labels[name]: importance
        for name, importance in matrix.fit(SCREENING_FOREST).importances.items()
    }
    selected = above_share_of_top(importances, PRODUCTION.min_importance_share)
    (output / "selected.json").write_json(selected)
    rows = [
        (name, importances[name], rank, name in selected)
        for rank, name in enumerate(by_importance(importances), start=1)
    ]
    return create_summary_df(
        spark,
        rows,
        "matrix_column string, importance double, place int, selected boolean",
    )


def balanced_forest_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select and save the top 30 scorecard candidates from the application and bureau features."""
    bureau_book = get_shared_store(spark, folder).table("book_bureau")
    train_df = read_labelled(spark, folder).drop(FREE_TEXT)
    candidates_df = join_books(
        encode_text(train_df, features(train_df), TARGET), CUSTOMER_KEY, [bureau_book]
    )
    top_features = shortlist(candidates_df, features(candidates_df))
    (
        get_output_location(spark, "balanced_forest_top_features") / "shortlist.json"
    ).write_json(list(top_features))
    rows = [
        (rank, name, importance)
        for rank, (name, importance) in enumerate(top_features.items(), start=1)
    ]
    return create_summary_df(
        spark, rows, "place int, feature string, importance double"
    )


def compare_tree_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a decision tree, a random forest and boosted trees on the same training and holdout applications."""
    output = get_output_location(spark, "compare_tree_models")
    return Matrix.prepare(_split_applicants(spark, folder), output).compare_models(
        output
    )


def tune_boosted_model(
    spark: SparkSession, folder: str, budget_seconds: float | None = None
) -> DataFrame:
    """Tune boosting hyperparameters on the application features by cross-validated AUC; return every trial."""
    output = get_output_location(spark, "tune_boosted_model")
    matrix = Matrix.prepare(_split_applicants(spark, folder), output)
    raw_fingerprint = RawTables(spark, folder).locate("application_train").fingerprint()
    return trial_table(
        spark,
        matrix.tune(PRODUCTION.within(budget_seconds).search, output, raw_fingerprint),
    )


def logit_wald_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a logit on ``CHOSEN_PREDICTORS``; return each term's coefficient, p-value and Wald statistic."""
    model = Logit.fit(read_labelled(spark, folder), CHOSEN_PREDICTORS, TARGET)
    return model.save(get_output_location(spark, "logit_wald_table")).table(spark)


def logit_significant_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logit on all numeric features except flags, then refit on the significant ones and save that model."""
    train_df = drop_columns(read_labelled(spark, folder), prefix="flag_")
    full_model = Logit.fit(train_df, numeric_features(train_df), TARGET)
    reduced_model = Logit.fit(train_df, full_model.significant(), TARGET).save(
        get_output_location(spark, "logit_significant_refit")
    )
    full_model_wald = F.element_at(
        F.lit([full_model.wald(term) for term in reduced_model.ranked_terms]),
        F.col("place"),
    )
    return (
        reduced_model.table(spark)
        .withColumn("first_wald", full_model_wald)
        .drop("place")
    )


def binned_scorecard_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a small scorecard on application features only, and use it to score new applicants."""
    train_df = read_labelled(spark, folder)
    imputer = Imputer.fit(train_df, [*LINEAR_FEATURES, *NON_LINEAR_FEATURES])
    binner = fit_tree_bins(
        imputer.transform(train_df), NON_LINEAR_FEATURES, TARGET
    ).binner()
    terms = Terms.fit(
        train_df, TARGET, imputer, binner, LINEAR_FEATURES, min_class_rows=MIN_BIN_ROWS
    )
    model = Scorecard(terms, Logit.fit(terms.transform(train_df), terms.names, TARGET))
    saved_model = model.save(get_output_location(spark, "binned_scorecard_scores"))
    return saved_model.transform(read_unlabelled(spark, folder)).select(
        CUSTOMER_KEY, "probability", "score_1", "score_0"
    )


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logit on ``CHOSEN_PREDICTORS`` and compute their permutation importances on the holdout set."""
    applicants_df = _split_applicants(spark, folder)
    model = Logit.fit(
        applicants_df.filter(F.col("split") == TRAIN), CHOSEN_PREDICTORS, TARGET
    )
    holdout_df = applicants_df.filter(F.col("split") == TEST).select(
        CUSTOMER_KEY, TARGET, *CHOSEN_PREDICTORS
    )
    return permutation_importances(
        model, holdout_df, CHOSEN_PREDICTORS, CUSTOMER_KEY, TARGET
    )


def scorecard_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train and publish a scorecard on the ABT; return every labelled applicant's score."""
    return train_scorecard(get_shared_store(spark, folder)).scores


def boosted_model_train(
    spark: SparkSession, folder: str, budget_seconds: float | None = None
) -> DataFrame:
    """Train and publish the production model on the ABT; return every labelled applicant's score."""
    return train_boosted(
        get_shared_store(spark, folder), PRODUCTION.within(budget_seconds)
    ).scores


def boosted_model_explore(
    spark: SparkSession, folder: str, budget_seconds: float | None = None
) -> DataFrame:
    """Train and publish a smaller challenger model; return its risk ranking across 16 score bands."""
    return train_boosted(
        get_shared_store(spark, folder), CHALLENGER.within(budget_seconds)
    ).bands


def score_new_applicants(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score new applicants with the latest production model and publish the scores under ``run_date``."""
    return score_applicants(get_shared_store(spark, folder), run_date)


def model_evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest scorecard's full evaluation report on its train and test sets, in long format."""
    version = latest_scorecard(get_shared_store(spark, folder))
    return as_one_table(
        assess(
            version.scores,
            version.score_column,
            TARGET,
            CUSTOMER_KEY,
            version.model.importances,
        )
    )


def boosted_model_review(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the train and test sets with the latest saved production model; return its full evaluation report."""
    store = get_shared_store(spark, folder)
    version = latest_boosted(store)
    model = version.model
    applicants_df = version.with_split(store.table("abt_train"))
    scored_df = model.transform(
        applicants_df, in_training=F.col("split") == TRAIN
    ).select(CUSTOMER_KEY, TARGET, "split", "score")
    return as_one_table(
        assess(
            checkpoint_table(scored_df),
            "score",
            TARGET,
            CUSTOMER_KEY,
            model.importances,
        )
    )


def saved_model_permutation_importance(
    spark: SparkSession, folder: str, metric: str = METRIC
) -> DataFrame:
    """Compute permutation importances for the saved scorecard and production model on their holdout sets."""
    store = get_shared_store(spark, folder)

    def compute_importances(
        load_latest: Callable[[FeatureStore], ScorecardVersion | BoostedVersion],
    ) -> DataFrame:
        version = load_latest(store)
        model = version.model.trimmed()
        applicants_df = version.with_split(store.table("abt_train"))
        holdout_df = select_columns(
            applicants_df.filter(F.col("split") == TEST),
            [CUSTOMER_KEY, TARGET, *model.required_columns],
        )
        options = {"score": version.score_column, "metric": metric}
        importance_df = permutation_importances(
            model, holdout_df, model.features, CUSTOMER_KEY, TARGET, **options
        )
        return with_row_number(
            importance_df.withColumn("feature", F.upper("feature")),
            F.desc("importance"),
            "feature",
        )

    model_loaders = {"scorecard": latest_scorecard, "boosted": latest_boosted}
    importance_dfs = run_concurrently(
        spark,
        [
            partial(compute_importances, load_latest)
            for load_latest in model_loaders.values()
        ],
    )
    return union_with_label(
        dict(zip(model_loaders, importance_dfs, strict=True)), "model"
    )
