"""End-to-end tests for the training jobs, from raw data to published scores."""

import pytest
from creditloom.queries import modelling
from creditloom.queries.workspace import get_shared_store
from tests import brute_force


@pytest.fixture(scope="module")
def store(spark, delivery):
    return get_shared_store(spark, delivery)


@pytest.fixture(scope="module")
def scorecard_scores(spark, delivery):
    return modelling.scorecard_train(spark, delivery).toPandas()


@pytest.fixture(scope="module")
def boosted_scores(spark, delivery):
    return modelling.boosted_model_train(spark, delivery, budget_seconds=0).toPandas()


def assert_reports_agree(version, scores, abt_df):
    score_col = version.score_column
    assert scores["sk_id_curr"].is_unique
    assert scores["split"].value_counts().to_dict() == {"train": 2100, "test": 900}
    assert scores[score_col].between(0, 1).all()
    metrics = version.metrics.toPandas().set_index("split")
    bands = version.bands.toPandas().groupby("split")[["volume", "events"]].sum()
    for split, group in scores.groupby("split"):
        assert metrics.loc[split, "auc"] == pytest.approx(
            brute_force.auc(group["target"], group[score_col])
        )
        assert metrics.loc[split, "ks"] == pytest.approx(
            brute_force.ks(group["target"], group[score_col])
        )
        assert bands.loc[split].tolist() == [len(group), group["target"].sum()]
    assert metrics.loc["test", "auc"] > 0.55
    # Training rows are scored with out-of-fold encodings, so a reloaded model only has to reproduce holdout scores.
    reloaded_scores = (
        version.model.transform(abt_df).select("sk_id_curr", score_col).toPandas()
    )
    assert (
        len(
            scores[scores["split"] == "test"].merge(
                reloaded_scores, on=["sk_id_curr", score_col]
            )
        )
        == 900
    )


def test_scorecard_handles_few_events_and_edge_case_rows(spark, odd_delivery):
    scores = modelling.scorecard_train(spark, odd_delivery).toPandas()
    train = scores[scores["split"] == "train"]
    assert scores["score_1"].notna().sum() == 300
    assert train["score_1"].mean() == pytest.approx(train["target"].mean(), abs=0.001)


def test_evaluation_report_uses_latest_scorecard(spark, delivery, scorecard_scores):
    report = modelling.model_evaluation_report(spark, delivery).toPandas()
    assert not report.duplicated(["section", "split", "line", "metric"]).any()
    assert report["section"].nunique() == 7
    test = scorecard_scores[scorecard_scores["split"] == "test"]
    metrics = report[report["split"] == "test"].groupby(["section", "metric"])["value"]
    assert metrics.sum()["ranking", "auc"] == pytest.approx(
        brute_force.auc(test["target"], test["score_1"])
    )
    assert (
        metrics.sum()["confusion", "volume"]
        == metrics.sum()["deciles", "volume"]
        == len(test)
    )
    assert metrics.size()["roc", "tpr"] == test["score_1"].nunique()


def test_permutation_importance_uses_holdout_of_each_model(
    spark, delivery, store, boosted_scores, scorecard_scores
):
    importances = (
        modelling.saved_model_permutation_importance(spark, delivery)
        .toPandas()
        .sort_values("place")
    )
    assert set(importances["feature"]) <= {
        name.upper() for name in store.table("abt_train").columns
    }
    for model, scores, score_col in (
        ("boosted", boosted_scores, "score"),
        ("scorecard", scorecard_scores, "score_1"),
    ):
        ranking = importances[importances["model"] == model]
        test = scores[scores["split"] == "test"]
        assert ranking["baseline"].to_numpy() == pytest.approx(
            brute_force.average_precision(test["target"], test[score_col])
        )
        assert (
            ranking["place"].tolist() == list(range(1, len(ranking) + 1))
            and ranking["importance"].is_monotonic_decreasing
        )
        assert (
            ranking["feature"].is_unique
            and ranking["feature"].head(5).str.startswith("EXT_SCORE").any()
        )


def test_challenger_bands_are_ordered_and_cover_all_rows(spark, odd_delivery):
    bands = (
        modelling.boosted_model_explore(spark, odd_delivery, budget_seconds=0)
        .toPandas()
        .sort_values("band")
    )
    train = brute_force.read(odd_delivery, "application_train")
    assert bands[["volume", "events"]].sum().tolist() == [
        len(train),
        train["target"].sum(),
    ]
    for _, split_bands in bands.groupby("split"):
        assert split_bands["band"].between(0, 15).all()
        assert (
            split_bands["max_score"].to_numpy()[:-1]
            < split_bands["min_score"].to_numpy()[1:]
        ).all()
        assert split_bands["event_share"].sum() == pytest.approx(1)
