from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from creditloom.queries import modelling
from creditloom.queries.screening import NON_LINEAR_FEATURES
from tests import brute_force


@pytest.fixture
def awkward(spark):
    noisy_df = spark.range(300).selectExpr(
        "id", "id x", "pmod(hash(id), 7) noise", "int(pmod(hash(-id), 300) < id) y"
    )
    return noisy_df.selectExpr(
        "*",
        "2 * x + 1 AS copy",
        "y + noise / 10 AS giveaway",
        "int(y = 1 AND id % 40 = 0) AS rare",
        "5 AS constant",
    )


def assert_same_terms(actual, expected):
    actual = actual.toPandas().set_index("term").loc[expected.index]
    assert actual[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(), rel=1e-6
    )
    p_values = [
        max(2 * NormalDist().cdf(-(wald**0.5)), 1e-9) for wald in expected["wald"]
    ]
    assert actual["p_value"].tolist() == pytest.approx(p_values, rel=1e-5)
    return actual


def test_wald_table_equals_newtons_method(spark, odd_delivery):
    train = brute_force.read(odd_delivery, "application_train")
    predictors = train[list(modelling.CHOSEN_PREDICTORS)]
    expected = brute_force.logit(predictors.fillna(predictors.mean()), train["target"])
    actual = assert_same_terms(
        modelling.logit_wald_table(spark, odd_delivery), expected
    )
    assert actual["place"].tolist() == expected["wald"].rank(ascending=False).tolist()


def test_refit_keeps_the_significant_terms(spark, delivery):
    train = brute_force.read(delivery, "application_train")
    predictors = train.select_dtypes("number").drop(
        columns=["sk_id_curr", "target", "flag_mobil", "flag_email"]
    )
    predictors = predictors.fillna(predictors.mean())
    initial_fit = brute_force.logit(predictors, train["target"])
    significant_cols = [
        name
        for name in predictors
        if initial_fit.loc[name, "wald"] >= NormalDist().inv_cdf(0.975) ** 2
    ]
    result = modelling.logit_significant_refit(spark, delivery)
    actual = assert_same_terms(
        result, brute_force.logit(predictors[significant_cols], train["target"])
    )
    assert result.count() == len(significant_cols) + 1
    assert actual["first_wald"].tolist() == pytest.approx(
        initial_fit.loc[actual.index, "wald"].tolist(), rel=1e-6
    )


def test_binned_scorecard_matches_reference_implementation(spark, delivery):
    train = brute_force.read(delivery, "application_train")
    test = brute_force.read(delivery, "application_test")
    applicants = pd.concat([train, test], ignore_index=True).fillna(
        train.mean(numeric_only=True)
    )
    features = applicants[list(modelling.LINEAR_FEATURES)].copy()
    is_train = applicants.index < len(train)
    for name, bins in NON_LINEAR_FEATURES.items():
        splits = brute_force.tree_cuts(
            applicants.loc[is_train, name], train["target"], bins
        )
        bin_indices = np.searchsorted(splits, applicants[name])
        class_counts = pd.crosstab(bin_indices[is_train], train["target"])
        for bin_index in class_counts.index[class_counts.min(axis=1) >= 5][1:]:
            features[f"{name}_{bin_index}"] = (bin_indices == bin_index).astype(float)
    expected = brute_force.predict(
        brute_force.logit(features[is_train], train["target"]), features[~is_train]
    )
    actual = test.merge(modelling.binned_scorecard_scores(spark, delivery).toPandas())
    assert actual["probability"].to_numpy() == pytest.approx(expected, rel=1e-7)
    assert actual["score_1"].tolist() == actual["probability"].round(4).tolist()
    assert actual["score_0"].tolist() == (1 - actual["score_1"]).tolist()


@pytest.mark.parametrize(
    ("query", "customer", "name", "value"),
    [
        (modelling.logit_significant_refit, 101910, "amt_credit", 3e12),
        (modelling.logit_wald_table, 101910, "var_1", 1e9),
        (modelling.permutation_importance, 103095, "var_1", 1e9),
    ],
)
def test_fit_handles_single_extreme_outlier(
    spark, delivery, tmp_path, query, customer, name, value
):
    # Deliberately inject an outlier into a single cell.
    table = pq.read_table(f"{delivery}/application_train.parquet")
    corrupted_col = pc.if_else(
        pc.equal(table["sk_id_curr"], customer), value, table[name]
    )
    assert pc.max(corrupted_col).as_py() == value
    pq.write_table(
        table.drop_columns(name).append_column(name, corrupted_col),
        tmp_path / "application_train.parquet",
    )
    compare_with_newtons_method = {
        modelling.logit_significant_refit: test_refit_keeps_the_significant_terms,
        modelling.logit_wald_table: test_wald_table_equals_newtons_method,
        modelling.permutation_importance: test_permutation_baseline_is_the_holdout_average_precision,
    }[query]
    compare_with_newtons_method(spark, str(tmp_path))


def test_permutation_baseline_is_the_holdout_average_precision(spark, delivery):
    applicants = brute_force.read(delivery, "application_train")
    predictors = applicants[list(modelling.CHOSEN_PREDICTORS)]
    is_holdout = applicants["sk_id_curr"] % 10 >= 7
    predictors = predictors.fillna(predictors[~is_holdout].mean())
    terms = brute_force.logit(
        predictors[~is_holdout], applicants.loc[~is_holdout, "target"]
    )
    scores = brute_force.predict(terms, predictors[is_holdout])
    actual = modelling.permutation_importance(spark, delivery).toPandas()
    assert sorted(actual["feature"]) == sorted(predictors)
    baseline = brute_force.average_precision(applicants["target"][is_holdout], scores)
    assert actual["baseline"].to_numpy() == pytest.approx(baseline)
    assert actual["importance"].tolist() == pytest.approx(
        [sum(drops) / 5 for drops in actual["drops"]]
    )
    assert actual.loc[actual["importance"].idxmax(), "feature"].startswith("ext_score")
