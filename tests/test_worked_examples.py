"""Test feature books and reports against hand-calculated results on small datasets."""

from math import log

import pytest
from pyspark.sql import functions as F

from creditloom.operators.books import build_book_in_slices
from creditloom.operators.distributions import box_statistics
from creditloom.operators.information_value import bivariate_report, odds_report
from creditloom.operators.metrics import calibration, classifier_metrics
from creditloom.operators.rates import category_shares, cohort_counts, cohort_rates
from creditloom.operators.summaries import create_summary_df
from creditloom.plans.books import (
    BUREAU,
    bureau_balance_book,
    bureau_status_book,
    previous_book,
)
from tests.comparison import collect_sorted_rows


def get_non_null_features(book_df):
    """Return each key's non-null features."""
    rows = (row.asDict() for row in book_df.collect())
    return {
        row.pop(book_df.columns[0]): {
            name: value for name, value in row.items() if value is not None
        }
        for row in rows
    }


@pytest.fixture
def balance(spark):
    rows = [
        (1, 0, "C"),
        (1, -3, "0"),
        (1, -3, "0"),
        (1, -4, "1"),
        (1, -12, "c"),
        (1, -13, "X"),
        (1, None, "X"),
    ]
    rows += [(2, -7, "C"), (3, -40, "0")]
    return create_summary_df(
        spark, rows, "sk_id_bureau long, months_balance int, status string"
    )


@pytest.fixture
def class_counts(spark):
    rows = [("f", "a", 1, 5), ("f", "b", 1, 2), ("f", "c", 0, 1), ("f", "d", 1, 0)]
    return create_summary_df(
        spark, rows, "feature string, bin string, events long, non_events long"
    )


def test_previous_book_aggregates_applications_and_loan_features(spark):
    applications_df = create_summary_df(
        spark,
        [
            (10, 1, -90, 100.0, -5),
            (11, 1, -91, 200.01, 7),
            (12, 1, -361, 900.0, 99),
            (13, 2, None, 50.0, 1),
        ],
        "sk_id_prev long, sk_id_curr long, days_decision int, amt_credit double, days_first_due int",
    )
    loans_df = create_summary_df(
        spark,
        [(10, 3, None), (11, 8, 0.5), (12, 30, 9.0)],
        "sk_id_prev long, dpd long, rate double",
    )
    cards_df = create_summary_df(
        spark, [(10, None), (11, -4.0), (99, 1.0)], "sk_id_prev long, `owed.now` double"
    )
    features_3m = {
        "VL_MED_AMT_CREDIT": 100,
        "QT_MAX_DAYS_FIRST_DUE": -5,
        "QT_MAX_DPD": 3,
    }
    features_6m_12m = {
        "VL_MED_AMT_CREDIT": 150.01,
        "QT_MAX_DAYS_FIRST_DUE": 7,
        "QT_MAX_DPD": 8,
    }
    features_6m_12m |= {"VL_MED_RATE": 0.5, "VL_MED_OWED.NOW": -4}
    features_by_window = {
        "U3M": features_3m,
        "U6M": features_6m_12m,
        "U12M": features_6m_12m,
    }
    expected = {
        f"{name}_{window}_PREV_APP": value
        for window, features in features_by_window.items()
        for name, value in features.items()
    }
    assert get_non_null_features(
        previous_book(applications_df, loans_df, cards_df)
    ) == {1: expected, 2: {}}


def test_bureau_balance_book_computes_record_counts_and_status_shares(balance):
    features_by_credit = get_non_null_features(
        bureau_balance_book(balance, status_months=True)
    )

    def get_status_stats(credit_id, status, window):
        aggregations = ("tt", "med", "max", "min", "tot")
        return [
            features_by_credit[credit_id].get(
                f"qt_{agg}_status_{status}_{window}_bureau_bl"
            )
            for agg in aggregations
        ]

    assert get_status_stats(1, "0", "u3m") == [3, 0.67, 1, 0, 2]
    assert get_status_stats(1, "1", "u3m") == [3, 0, 0, 0, 0]
    assert get_status_stats(1, "1", "u6m") == [4, 0.25, 1, 0, 1]
    assert get_status_stats(1, "c", "u12m") == [5, 0.2, 1, 0, 1]
    assert get_status_stats(1, "x", "u12m") == [5, 0, 0, 0, 0]
    assert get_status_stats(2, "c", "u9m") == [1, 1, 1, 1, 1]
    assert (
        get_status_stats(2, "c", "u6m")
        == get_status_stats(3, "0", "u12m")
        == [0, None, None, None, None]
    )
    assert (len(bureau_balance_book(balance).columns), len(features_by_credit[1])) == (
        1 + 64,
        80,
    )


def test_bureau_status_book_deduplicates_credits(spark, balance):
    bureau_df = create_summary_df(
        spark,
        [(1, 7), (2, 7), (2, 7), (3, 8), (4, 9)],
        "sk_id_bureau long, sk_id_curr long",
    )
    features_by_client = get_non_null_features(
        bureau_status_book(bureau_df, bureau_balance_book(balance))
    )
    closed_shares = [
        features_by_client[7][f"vl_med_qt_med_status_c_u{months}m_bureau_bl_all_bureau"]
        for months in (3, 6, 9, 12)
    ]
    assert closed_shares == [0.33, 0.25, 0.63, 0.6]
    assert features_by_client[8] == features_by_client[9] == {}


def test_bureau_book_slices_by_recency_status_and_currency(spark):
    bureau_df = create_summary_df(
        spark,
        [
            (1, 7, "closed", "currency 1", -90, 10, 1.0),
            (2, 7, "Active", "Currency 1", -270, -20, 2.25),
            (3, 7, "Closed ", "currency 2", -360, 30, None),
            (4, 7, "CLOSED", None, None, 40, 8.0),
        ],
        "sk_id_bureau long, sk_id_curr long, credit_active string, credit_currency string, days_credit int, "
        "days_end int, debt double",
    )
    (features,) = get_non_null_features(
        build_book_in_slices(bureau_df, BUREAU)
    ).values()
    expected_by_slice = {
        "u3m": (10, 10, 1, 1),
        "u6m": (10, 10, 1, 1),
        "u9m": (10, -20, 3.25, 1.63),
        "u12m": (30, -20, 3.25, 1.63),
        "cred_act_cld": (40, 10, 9, 4.5),
        "cred_act_act": (-20, -20, 2.25, 2.25),
        "cred_curr_1": (10, -20, 3.25, 1.63),
    }
    names = ("qt_max_days_end", "qt_min_days_end", "vl_tot_debt", "vl_med_debt")
    assert features == {
        f"{names[i]}_{slice_name}_bureau": value
        for slice_name, values in expected_by_slice.items()
        for i, value in enumerate(values)
    }


def test_bivariate_report_uses_rounded_intermediate_values(class_counts):
    # Bin a: 33.33 / 62.5 = 0.53, ln 0.53 = -0.63, and -0.2917 * -0.63 = 0.18. Bin d: 33.33 / 0.01 = 3333.
    assert collect_sorted_rows(
        bivariate_report(class_counts).drop("feature", "events", "non_events")
    ) == [
        ("a", 54.55, 33.33, 62.5, 16.67, 0.53, -0.63, 0.18, 2.9),
        ("b", 27.27, 33.33, 25.0, 33.33, 1.33, 0.29, 0.02, 2.9),
        ("c", 9.09, 0.0, 12.5, 0.0, 0.01, -4.61, 0.0, 2.9),
        ("d", 9.09, 33.33, 0.01, 100.0, 3333.0, 8.11, 2.7, 2.9),
    ]


def test_odds_report_returns_zero_iv_for_single_class_bins(class_counts):
    assert collect_sorted_rows(
        odds_report(class_counts).select("bin", "event_pct", "odds", "iv")
    ) == [
        ("a", 16.67, pytest.approx(0.53328), pytest.approx(-0.2917 * log(0.53328))),
        ("b", 33.33, pytest.approx(1.3332), pytest.approx(0.0833 * log(1.3332))),
        ("c", 0, 0, 0),
        ("d", 100, None, 0),
    ]


def test_box_statistics_whiskers_end_at_values_within_iqr_fences(spark):
    df = create_summary_df(
        spark, [(value,) for value in (1, 2, 3, 4, 5, 20, None)], "x int"
    )
    box_stats_df = box_statistics(df, ["x"]).select(
        "volume", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )
    assert collect_sorted_rows(box_stats_df) == [(6, 2.25, 3.5, 4.75, 1, 5, 1)]


def test_calibration_brier_score_and_log_loss(spark):
    df = create_summary_df(
        spark, [(0.25, 0), (0.25, 1), (0.75, 1), (0.8, 1), (None, 1)], "p double, y int"
    )
    bins_df = calibration(df, "p", "y").select("volume", "mean_score", "event_rate")
    assert collect_sorted_rows(bins_df) == [(2, 0.25, 0.5), (2, 0.775, 1)]
    brier, log_loss = (
        classifier_metrics(df, "p", "y").select("brier", "log_loss").first()
    )
    assert brier == pytest.approx((0.0625 + 0.5625 + 0.0625 + 0.04) / 4)
    assert log_loss == pytest.approx(-log(0.75 * 0.25 * 0.75 * 0.8) / 4)


def test_category_shares_and_cohort_rates(spark):
    rows = [
        (1, "a", 1),
        (1, "a", 0),
        (1, "b", 0),
        (1, None, 1),
        (2, "a", 1),
        (None, "b", 1),
    ]
    df = create_summary_df(spark, rows, "month int, kind string, y int")
    assert collect_sorted_rows(category_shares(df, ["kind"]).drop("feature")) == [
        (None, 1, 16.67),
        ("a", 3, 50),
        ("b", 2, 33.33),
    ]
    rates_df = cohort_rates(cohort_counts(df, ["kind"], F.col("month"), "y"))
    assert collect_sorted_rows(
        rates_df.select("cohort", "category", "volume", "event_rate", "cohort_volume")
    ) == [
        (1, "a", 2, 0.5, 3),
        (1, "b", 1, 0, 3),
        (2, "a", 1, 1, 1),
    ]
