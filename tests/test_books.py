import random
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from creditloom.operators import books
from creditloom.operators.book_spec import (
    DAYS_PER_MONTH,
    BookSpec,
    AggregationRule,
    recent_month_slices,
)
from creditloom.operators.summaries import SummaryTooLargeError, create_summary_df
from creditloom.plans.books import INSTALLMENTS, bureau_balance_book
from creditloom.sources.raw import read_raw
from tests.comparison import get_physical_plan, collect_sorted_rows

SCHEMA = "loan bigint, month int, status string, days int, amount double"
SPEC = BookSpec(
    key="loan",
    suffix="book",
    slices=recent_month_slices("month", (3, 6)),
    rules=(
        AggregationRule({"max": "max", "min": "min"}, words=("DAY",)),
        AggregationRule({"tot": "sum", "med": "mean"}),
    ),
    exclude=("month",),
)
BUILDERS = [books.build_book, books.build_book_in_slices, books.build_sparse_book]


@pytest.fixture
def history(spark):
    rows = [
        (1, -3, "Open", 5, 10.0),
        (1, -3, "Open", 5, 10.0),
        (1, -4, "on\thold", -2, 0.01),
        (1, -7, "Open", 99, 1000.0),
        (1, None, None, 99, 1000.0),
        (2, -7, "Closed", 1, 1.0),
        (3, 0, None, None, None),
    ]
    return create_summary_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("build", BUILDERS)
def test_window_bounds_are_inclusive_and_all_keys_are_preserved(history, build):
    book = build(history, SPEC)
    assert book.columns[:4] == [
        "loan",
        "max_days_u3m_book",
        "min_days_u3m_book",
        "max_days_u6m_book",
    ]
    assert collect_sorted_rows(book) == [
        (1, 5, 5, 5, -2, 20.0, 10.0, 20.01, 6.67),
        (2, *[None] * 8),
        (3, *[None] * 8),
    ]


@pytest.mark.parametrize("build", BUILDERS)
def test_empty_window_count_is_zero(history, build):
    count_spec = replace(
        SPEC, rules=(AggregationRule({"n": "count"}, words=("amount",)),)
    )
    assert collect_sorted_rows(build(history, count_spec)) == [
        (1, 2, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("build", BUILDERS)
def test_sums_and_means_match_decimal_arithmetic(spark, build):
    rng = random.Random(1)
    amounts_by_loan = [[1.005], [-2.675], [0.003, 0.002], [0.01, 0.02], [-0.01, -0.02]]
    amounts_by_loan += [[0.29999999999999993, 0.01], [1e12, 0.005]]
    amounts_by_loan += [
        [rng.randint(-300, 300) / 10 ** rng.randint(2, 4) for _ in range(4)]
        for _ in range(2000)
    ]
    rows = [
        (loan, 0, None, None, amount)
        for loan, amounts in enumerate(amounts_by_loan)
        for amount in amounts
    ]
    book = build(create_summary_df(spark, rows, SCHEMA), SPEC).select(
        "loan", "tot_amount_u3m_book", "med_amount_u3m_book"
    )

    def compute_expected(amounts, divisor):
        return float(
            (sum(Decimal(repr(amount)) for amount in amounts) / divisor).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    assert collect_sorted_rows(book) == [
        (loan, compute_expected(amounts, 1), compute_expected(amounts, len(amounts)))
        for loan, amounts in enumerate(amounts_by_loan)
    ]


def test_hot_key_aggregates_are_exact_and_large_amounts_do_not_overflow(spark):
    ids_df = spark.range(1_000_001)
    history = ids_df.selectExpr(
        "int(id = 0) AS loan", "0 AS month", "IF(id = 0, 1e200, 0.125D) AS amount"
    )
    book = books.build_book(history, SPEC).select(
        "loan", "tot_amount_u3m_book", "med_amount_u3m_book"
    )
    assert collect_sorted_rows(book) == [
        (0, 125_000.0, 0.13),
        (1, pytest.approx(1e200), pytest.approx(1e200)),
    ]


def test_aggregates_by_label_and_pivots_labels_to_columns(history):
    long_df = books.build_book_by_label(history, SPEC, "status")
    assert collect_sorted_rows(
        long_df.select("loan", "status_label", "tot_amount_u6m_book")
    ) == [
        (1, "ON_HOLD", 0.01),
        (1, "OPEN", 20.0),
        (1, "all", 20.01),
        (2, "CLOSED", None),
        (2, "all", None),
        (3, "all", None),
    ]
    wide_df = books.spread_labels(long_df, SPEC)
    assert len(wide_df.columns) == 1 + 8 * 4
    totals = wide_df.select(
        "loan",
        *(
            f"tot_amount_u6m_{label}book"
            for label in ("", "CLOSED_", "ON_HOLD_", "OPEN_")
        ),
    )
    assert collect_sorted_rows(totals) == [
        (1, 20.01, None, 0.01, 20.0),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_pivot_rejects_high_cardinality_status_column(spark):
    history = spark.range(books.MAX_LABELS).selectExpr(
        "id AS loan", "0 AS month", "string(id) AS status", "1 AS days"
    )
    with pytest.raises(SummaryTooLargeError, match="status labels"):
        books.spread_labels(books.build_book_by_label(history, SPEC, "status"), SPEC)


def test_slice_flags_use_thirty_day_months(spark):
    days_df = create_summary_df(spark, [(-90,), (-91,), (-181,), (None,)], "day int")
    flagged_df = books.with_slice_flags(
        days_df, recent_month_slices("day", (3, 6), DAYS_PER_MONTH)
    )
    assert collect_sorted_rows(flagged_df) == [
        (None, 0, 0),
        (-181, 0, 0),
        (-91, 0, 1),
        (-90, 1, 1),
    ]


def test_join_books_preserves_all_rows_without_broadcasting(spark):
    first_book = spark.range(2).withColumn("a", F.lit(1))
    second_book = spark.range(1, 9, 5).withColumn("b", F.lit(2))
    joined_df = books.join_books(spark.range(3), "id", [first_book, second_book])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [(0, 1, None), (1, 1, 2), (2, None, None)]


def test_book_plan_has_one_pruned_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_delivery
):
    plan = get_physical_plan(
        books.build_book(
            read_raw(spark, small_delivery, "installments_payments"), INSTALLMENTS
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_" in plan
    assert "Sort" not in plan
    assert "num_instalment_number" not in plan


@pytest.fixture
def assert_tasks_stay_small(spark, monkeypatch):
    """Return a function asserting that partition size stays bounded when the number of keys quadruples."""
    monkeypatch.setattr(books, "MIN_CELLS_PER_TASK", 1)

    def check_partition_sizes(build, cells_per_row):
        monkeypatch.setattr(books, "MAX_CELLS_PER_TASK", 200 * cells_per_row)
        for scale_factor in (1, 4):
            n_keys = 200 * scale_factor * spark.sparkContext.defaultParallelism
            book = build(spark.range(n_keys, numPartitions=1))
            partition_sizes = (
                book.withColumn("task", F.spark_partition_id())
                .toPandas()["task"]
                .value_counts()
            )
            assert partition_sizes.sum() == n_keys
            assert partition_sizes.max() < 300

    return check_partition_sizes


def make_single_row_loans(keys):
    return keys.selectExpr(
        "id AS loan",
        "0 AS month",
        "string(NULL) AS status",
        "1 AS days",
        "id / 4 AS amount",
    )


def test_bureau_balance_book_has_bounded_partition_size(assert_tasks_stay_small):
    columns = "id AS sk_id_bureau", "0 AS months_balance", "'C' AS status"
    assert_tasks_stay_small(
        lambda keys: bureau_balance_book(keys.selectExpr(*columns)), 64
    )


def test_book_by_label_has_bounded_partition_size(assert_tasks_stay_small):
    assert_tasks_stay_small(
        lambda keys: books.build_book_by_label(
            make_single_row_loans(keys), SPEC, "status"
        ),
        8,
    )


def test_book_in_slices_has_one_shuffle_and_bounded_partition_size(
    history, assert_tasks_stay_small
):
    assert (
        get_physical_plan(books.build_book_in_slices(history, SPEC)).count("Exchange")
        == 1
    )
    assert_tasks_stay_small(
        lambda keys: books.build_book_in_slices(make_single_row_loans(keys), SPEC), 8
    )


def test_join_books_has_bounded_partition_size(assert_tasks_stay_small):
    assert_tasks_stay_small(
        lambda keys: books.join_books(keys, "id", [keys.withColumn("a", F.lit(1))]), 2
    )


def test_sparse_book_with_linked_books_has_bounded_partition_size(
    assert_tasks_stay_small,
):
    spec = replace(SPEC, key="customer", exclude=("loan", "month"))

    def build(keys):
        loans = make_single_row_loans(keys).withColumn("customer", -F.col("loan"))
        fees = keys.selectExpr("id loan", "2 fee")
        return books.build_sparse_book(loans, spec, "loan", [fees])

    assert_tasks_stay_small(build, 3)


def test_sparse_book_clusters_all_null_rows_within_partition(spark):
    loans = make_single_row_loans(spark.range(60)).withColumn(
        "month", F.expr("IF(loan % 2 = 0, 0, -9)")
    )
    is_all_null = (
        books.build_sparse_book(loans, SPEC).drop("loan").toPandas().isna().all(axis=1)
    )
    assert is_all_null.tolist() == [True] * 30 + [False] * 30
