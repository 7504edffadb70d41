import numpy as np
import pandas as pd
import pytest
from creditloom.queries.screening import (
    NON_LINEAR_FEATURES,
    tree_bins_apply,
    tree_bins_fit,
)
from tests import brute_force


def test_tree_bins_match_reference_implementation(spark, odd_delivery):
    train = brute_force.read(odd_delivery, "application_train")
    test = brute_force.read(odd_delivery, "application_test").merge(
        tree_bins_apply(spark, odd_delivery).toPandas()
    )
    fitted_bins = tree_bins_fit(spark, odd_delivery).toPandas().sort_values("bin")
    assert len(test) == 60
    for name, bins in NON_LINEAR_FEATURES.items():
        values = train[name].fillna(train[name].mean())
        feature_bins = fitted_bins[fitted_bins["feature"] == name]
        thresholds = brute_force.tree_cuts(values, train["target"], bins)
        bin_ids = np.searchsorted(thresholds, values)
        assert feature_bins["upper_bound"].dropna().tolist() == pytest.approx(
            thresholds
        )
        assert feature_bins["lower_bound"].dropna().tolist() == pytest.approx(
            values.groupby(bin_ids).min().tolist()[1:]
        )
        assert feature_bins["volume"].tolist() == np.bincount(bin_ids).tolist()
        assert (
            feature_bins["events"].tolist()
            == np.bincount(bin_ids, train["target"]).tolist()
        )
        assert (
            test[f"tft_{name}"].tolist()
            == np.searchsorted(
                thresholds, test[name].fillna(train[name].mean())
            ).tolist()
        )
