"""Run the batch commands in order on a delivery with enough loan defaults to validate model performance."""

import os
from functools import partial
from pathlib import Path

import pytest

from creditloom.cli import main
from creditloom.session import run_concurrently
from creditloom.sources.files import Location
from creditloom.sources.registry import ModelVersion
from tests import brute_force

# Maximum allowed AUC shortfall relative to the best single external score.
AUC_MARGIN = 0.02


@pytest.fixture(scope="module")
def large_delivery():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Location(spark, str(tmp_path_factory.mktemp("output")))


@pytest.fixture(scope="module")
def run(spark, large_delivery, output):
    return lambda *command: main(
        [*command, "--raw", large_delivery, "--output", output.path], spark
    )


@pytest.fixture(scope="module")
def models(spark, run, output):
    """Train all three models. A zero tuning budget is the worst case, as more trials can only improve the result."""
    names = ("scorecard", "production", "challenger")
    run_concurrently(
        spark, [partial(run, "train", name, "--budget-seconds", "0") for name in names]
    )
    return {name: ModelVersion(output / "models" / name / "v1") for name in names}


def external_score_auc(version, split, large_delivery, min_events):
    scores = version.scores.toPandas()
    split_scores = scores[scores["split"] == split].merge(
        brute_force.read(large_delivery, "application_train")
    )
    assert split_scores["target"].sum() >= min_events
    split_scores = split_scores.dropna(subset="ext_score_2")
    return brute_force.auc(
        split_scores["target"].to_numpy(), split_scores["ext_score_2"].to_numpy()
    )


def test_refresh_and_preselect(run, output, capsys):
    run("refresh")
    assert "book_previous_null_cut" in capsys.readouterr().out
    assert (output / "abt_test").read_table().count() == 6000
    run("preselect")
    selected_features = (output / "preselected_features.json").read_json()["columns"]
    assert (
        "ext_score_2" in selected_features
        and "commonarea_medi" not in selected_features
    )


@pytest.mark.parametrize("name", ["scorecard", "production"])
def test_model_meets_auc_baseline_and_assess_reproduces_training_auc(
    run, output, models, large_delivery, name
):
    auc_by_split = dict(models[name].metrics.select("split", "auc").collect())
    assert (
        auc_by_split["test"]
        > external_score_auc(models[name], "test", large_delivery, 500) - AUC_MARGIN
    )
    run("assess", name)
    assert (
        dict(
            (output / "assessments" / name / "ranking")
            .read_table()
            .select("split", "auc")
            .collect()
        )
        == auc_by_split
    )


def test_scorecard_is_saved_with_dropped_terms(models):
    location = models["scorecard"].location
    dropped_terms = (location / "dropped_terms.json").read_json()
    assert dropped_terms and not set(dropped_terms) & set(
        (location / "coefficients").read_table().toPandas()["term"]
    )


def test_ensembles_and_best_tuning_trial_meet_auc_baseline(models, large_delivery):
    version = models["production"]
    comparison_metrics = (
        (version.location / "comparison" / "metrics")
        .read_table()
        .where("split = 'test'")
        .toPandas()
    )
    ensemble_aucs = comparison_metrics.set_index("model").loc[
        ["random_forest", "gradient_boosting"], "auc"
    ]
    assert (
        ensemble_aucs.min()
        > external_score_auc(version, "test", large_delivery, 500) - AUC_MARGIN
    )
    best_trial_auc = (
        (version.location / "trials").read_table().where("best").first()["mean_auc"]
    )
    assert (
        best_trial_auc
        > external_score_auc(version, "train", large_delivery, 1500) - AUC_MARGIN
    )


def test_challenger_first_four_bands_have_above_average_default_rate(models):
    bands = models["challenger"].bands.where("split = 'test'").toPandas()
    high_risk, overall = (
        subset[["events", "volume"]].sum()
        for subset in (bands[bands["band"] <= 3], bands)
    )
    assert overall["events"] >= 200
    assert (
        high_risk["events"] / high_risk["volume"]
        > overall["events"] / overall["volume"]
    )
