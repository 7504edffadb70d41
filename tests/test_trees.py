import threading
from dataclasses import replace

import pytest
from creditloom.queries import modelling
from tests import brute_force

COLUMNS = ["noise", "risk"]


@pytest.fixture
def rare_events(spark):
    """Return data where events are the minority class at every risk level, so no leaf predicts an event."""
    return spark.range(4000).selectExpr(
        "id",
        "id % 5 AS fold",
        "pmod(hash(id), 9) noise",
        "id % 4 risk",
        "int(pmod(hash(-id), 100) < 10 * (id % 4)) y",
    )


def test_forest_selects_external_scores(spark, delivery):
    importances = (
        modelling.forest_importance_select(spark, delivery)
        .toPandas()
        .sort_values("place")
    )
    assert importances["matrix_column"].is_unique
    assert importances["importance"].sum() == pytest.approx(1)
    assert importances["importance"].is_monotonic_decreasing
    assert (
        importances["selected"]
        == (importances["importance"] > 0.06 * importances["importance"].max())
    ).all()
    assert importances["matrix_column"].head(5).str.startswith("ext_score").any()
    assert importances.set_index("matrix_column").loc["flag_mobil", "importance"] == 0


def test_balanced_forest_top_features_include_external_scores(spark, delivery):
    top_features = (
        modelling.balanced_forest_top_features(spark, delivery)
        .toPandas()
        .sort_values("place")
    )
    assert top_features["place"].tolist() == list(range(1, 31))
    assert top_features["importance"].is_monotonic_decreasing
    assert top_features["feature"].str.startswith("ext_score").sum() >= 2


def test_ensembles_outperform_random_baseline_on_holdout(spark, delivery):
    metrics = (
        modelling.compare_tree_models(spark, delivery)
        .toPandas()
        .set_index(["split", "model"])
    )
    train = brute_force.read(delivery, "application_train")
    assert (
        metrics.groupby("model")[["volume", "events"]].sum().to_numpy().tolist()
        == [[3000, train["target"].sum()]] * 3
    )
    assert (
        metrics.loc["test"].loc[["random_forest", "gradient_boosting"], "auc"] > 0.55
    ).all()


def test_hyperparameter_search_stops_early_and_reports_every_trial(spark, delivery):
    trials = modelling.tune_boosted_model(spark, delivery).toPandas()
    assert trials["trial"].tolist() == list(
        range(trials.loc[trials["best"], "trial"].item() + 11)
    )
    assert trials["mean_auc"].tolist() == pytest.approx(
        [sum(aucs) / 5 for aucs in trials["fold_aucs"]]
    )
    assert (
        trials.loc[trials["best"], "mean_auc"].item() == trials["mean_auc"].max() > 0.55
    )
