import math
from fractions import Fraction

import numpy as np
import pytest

from creditloom.operators import quantiles
from creditloom.operators.binning import Binner, quantile_edges
from creditloom.operators.summaries import create_summary_df
from creditloom.queries.intake import quantile_edges_approx
from tests import brute_force
from tests.comparison import collect_sorted_rows


def make_edge_case_samples():
    rng = np.random.default_rng(3)
    return {
        "normal": rng.normal(size=3001),
        "one hot value": np.where(
            rng.random(3000) < 1 / 3, 7.0, rng.uniform(6.9, 7.1, 3000)
        ),
        "all magnitudes": rng.choice([-1, 1], 2000)
        * 10.0 ** rng.uniform(-300, 308, 2000),
        "neighbouring doubles": 1 + rng.integers(0, 50, 2000) * 2.0**-52,
        "zeros": np.array([-0.0, 0.0, 0.0, 1.0]),
        "single": np.array([4.2]),
        None: rng.integers(0, 5, 100).astype(float),
    }


@pytest.mark.parametrize("rows_by_value", [quantiles.ROWS_TO_COUNT_BY_VALUE, 2])
def test_quantiles_are_exact(spark, monkeypatch, rows_by_value):
    monkeypatch.setattr(quantiles, "ROWS_TO_COUNT_BY_VALUE", rows_by_value)
    monkeypatch.setattr(quantiles, "PARTS_PER_BUCKET", 16)
    samples = make_edge_case_samples()
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ] + [("empty", None)]
    actual = quantiles.exact_quantiles(
        create_summary_df(spark, rows, "name string, x double"), "x", ["name"], 10
    )
    assert set(actual) == {(name,) for name in samples}
    for name, values in samples.items():
        sorted_values = [Fraction(value) for value in sorted(values)]
        for k, quantile in enumerate(actual[name,]):
            index, weight = divmod(Fraction(k * (len(values) - 1), 10), 1)
            assert (
                quantile
                == sorted_values[index] * (1 - weight)
                + sorted_values[index + math.ceil(weight)] * weight
            )


def test_quantiles_are_exact_for_integers_beyond_double_precision(spark):
    actual = quantiles.exact_quantiles(spark.range(2**62, 2**62 + 101), "id", [], 2)
    assert actual == {(): [2**62, 2**62 + 50, 2**62 + 100]}


def test_tied_quantiles_merge_into_fewer_bins(spark):
    rows = [(0.0, 3.0, None)] * 8 + [(1.0, 3.0, None), (5.0, None, None)]
    df = create_summary_df(spark, rows, "a double, b double, c int")
    assert quantile_edges(df, "b", [], 4) == {(): [3.0, 3.0]}
    binned_df = Binner.fit_quantiles(df, ["a", "b", "c"]).transform(df)
    assert collect_sorted_rows(binned_df.distinct()) == [
        (0, 0, None),
        (1, 0, None),
        (2, None, None),
    ]


def test_approx_deciles_are_within_rank_error_bound(spark, delivery):
    edges = quantile_edges_approx(spark, delivery).toPandas().sort_values("k")
    assert edges.groupby(["table_name", "feature"]).ngroups == 9
    for (table, feature), feature_edges in edges.groupby(["table_name", "feature"]):
        values = np.sort(brute_force.read(delivery, table)[feature].dropna())
        expected_ranks = feature_edges["k"] / 10 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert feature_edges["k"].tolist() == list(range(11))
        assert set(feature_edges["volume"]) == {len(values)}
        assert feature_edges["edge"].iloc[[0, -1]].tolist() == [values[0], values[-1]]
        assert feature_edges["edge"].isin(values).all()
        assert feature_edges["edge"].is_monotonic_increasing
        assert (
            np.searchsorted(values, feature_edges["edge"], "left")
            <= expected_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, feature_edges["edge"], "right")
            >= expected_ranks - tolerance
        ).all()
