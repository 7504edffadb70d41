import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditloom.operators.columns import MissingColumnsError
from creditloom.operators.profiling import count_non_nulls_by_column
from creditloom.plans.feature_store import JOBS, SORT_SETTING, FeatureStore
from creditloom.queries.statements import load_statements
from creditloom.sources.files import Location
from creditloom.sources.schemas import RAW_SCHEMAS
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_query,
)


def copy_delivery(source, destination, without=()):
    for table_name in set(RAW_SCHEMAS).difference(without):
        shutil.copyfile(
            Path(source, f"{table_name}.parquet"), destination / f"{table_name}.parquet"
        )
    return str(destination)


def get_job_fingerprints(store):
    return {name: (store.location / name).fingerprint() for name in JOBS}


def get_rewritten_tables(store, previous_fingerprints):
    return {
        name
        for name, fingerprint in get_job_fingerprints(store).items()
        if fingerprint != previous_fingerprints[name]
    }


def stop(*tables):
    raise InterruptedError


def test_refresh_resumes_and_rebuilds_corrupted_or_stale_tables(
    spark, small_delivery, tmp_path, monkeypatch
):
    raw_dir = copy_delivery(small_delivery, tmp_path)
    output_dir = str(tmp_path / "store")
    store = FeatureStore(spark, raw_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            JOBS,
            "book_previous_null_cut",
            replace(JOBS["book_previous_null_cut"], build=stop),
        )
        store.refresh()

    previous_fingerprints = get_job_fingerprints(store)
    report = FeatureStore(spark, raw_dir, output_dir).refresh()
    assert get_rewritten_tables(store, previous_fingerprints) == {
        "book_previous_null_cut",
        "abt_train",
        "abt_test",
    }
    assert_same_table(
        report.toArrow(),
        run_duckdb_query(load_statements()["feature_store_refresh"], raw_dir),
    )
    assert (
        store.table("abt_train").drop("target").dtypes == store.table("abt_test").dtypes
    )
    assert (
        store.receipt("abt_train").items()
        >= {"input_rows": 300, "input_columns": 39, "applicants": 300}.items()
    )

    previous_fingerprints = get_job_fingerprints(store)
    FeatureStore(spark, raw_dir, output_dir).refresh()
    assert get_rewritten_tables(store, previous_fingerprints) == set()

    next(Path(output_dir, "book_bureau_balance").glob("*.parquet")).write_bytes(b"")
    applications_path = Path(raw_dir, "application_test.parquet")
    pq.write_table(pq.read_table(applications_path).slice(0, 7), applications_path)
    store = FeatureStore(spark, raw_dir, output_dir)
    store.refresh()
    assert get_rewritten_tables(store, previous_fingerprints) == {
        "book_bureau_balance",
        "abt_test",
    }
    assert store.table("abt_test").count() == 7


def test_refresh_counts_non_null_values_without_rereading_output(
    spark, small_delivery, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "creditloom.plans.feature_store.DELIVERED", ("book_installments",)
    )
    populated_store, empty_store = (
        FeatureStore(spark, small_delivery, str(tmp_path / name))
        for name in ("built", "empty")
    )
    book = populated_store.table("book_installments").toPandas()
    expected = [("book_installments", *book.shape, book.count().sum())]
    assert collect_sorted_rows(populated_store.refresh()) == expected

    original_read_table = Location.read_table
    monkeypatch.setattr(
        Location, "read_table", lambda *args: original_read_table(*args).limit(0)
    )
    assert collect_sorted_rows(empty_store.refresh()) == expected


def test_failed_rebuild_preserves_existing_table(
    spark, small_delivery, tmp_path, monkeypatch
):
    def failing_build(payments):
        return payments.selectExpr(
            "IF(sk_id_prev % 2 = 0, sk_id_prev, raise_error('stopped')) AS sk_id_prev"
        )

    existing_df = FeatureStore(spark, small_delivery, str(tmp_path)).table(
        "book_installments"
    )
    expected_rows = collect_sorted_rows(existing_df)
    monkeypatch.setitem(
        JOBS,
        "book_installments",
        replace(JOBS["book_installments"], build=failing_build),
    )
    with pytest.raises(Exception, match="stopped"):
        FeatureStore(spark, small_delivery, str(tmp_path)).rebuild("book_installments")
    assert collect_sorted_rows(existing_df) == expected_rows
    assert FeatureStore(spark, small_delivery, str(tmp_path)).receipt(
        "book_installments"
    )["rows"] == len(expected_rows)


def test_null_rate_filter_shuffles_counts_but_not_values(spark):
    book = spark.range(10).selectExpr(
        "id AS sk_id_curr", *(f"IF(id < {n}, id / 2, NULL) AS f{n}" for n in (0, 3, 4))
    )
    (count_job_name,) = set(JOBS["book_previous_null_cut"].needs) - {"book_previous"}
    counts = JOBS[count_job_name].build(book)
    shuffle_lines = [
        line
        for line in get_physical_plan(counts).splitlines()
        if "Exchange" in line or "partial_" in line
    ]
    assert shuffle_lines and not any("value" in line for line in shuffle_lines)
    assert JOBS["book_previous_null_cut"].build(book, counts).columns == [
        "sk_id_curr",
        "f4",
    ]


def test_non_null_counts_are_exact_and_use_aggregate_pushdown(spark, location):
    columns = (
        "id",
        "IF(id % 4 = 0, double('NaN'), NULL) AS odd",
        "IF(id < 7, id / 2, NULL) AS few",
        "int(NULL) AS none",
    )
    for n_rows, sparse, expected in (
        (100, True, [100, 25, 7, 0]),
        (9, False, [9, 3, 7, 0]),
        (0, True, [0] * 4),
    ):
        written_df = (location / "book").write_table(
            spark.range(0, n_rows, 1, 3).selectExpr(*columns), sparse=sparse
        )
        pushdown_df = (location / "book").read_for_counts()
        assert count_non_nulls_by_column(pushdown_df, written_df.columns) == expected
        assert "PushedAggregation: [COUNT(few)]" in get_physical_plan(
            pushdown_df.selectExpr("count(few)")
        )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_file_with_multiple_row_groups_is_counted_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1024")
    book = session.range(20_000).selectExpr(
        "id", "IF(id % 4 = 0, id / 2, NULL) AS some"
    )
    pq.write_table(book.toArrow(), tmp_path / "part-0.parquet", row_group_size=7_000)
    assert count_non_nulls_by_column(
        Location(session, str(tmp_path)).read_for_counts(), ["some", "id"]
    ) == [5_000, 20_000]


def test_sort_setting_sorts_books_by_key_within_files(spark, small_delivery, tmp_path):
    session = spark.newSession()
    session.conf.set(SORT_SETTING, "true")
    FeatureStore(session, small_delivery, str(tmp_path)).table("book_installments")
    keys_by_file = [
        pq.read_table(file)["sk_id_prev"].to_pylist()
        for file in tmp_path.glob("book_installments/*.parquet")
    ]
    assert keys_by_file and keys_by_file == list(map(sorted, keys_by_file))


def test_incomplete_delivery_fails_before_writing_output(
    spark, small_delivery, tmp_path
):
    store = FeatureStore(
        spark,
        copy_delivery(small_delivery, tmp_path, without=["bureau"]),
        str(tmp_path / "store"),
    )
    with pytest.raises(FileNotFoundError, match="bureau is missing"):
        store.refresh()
    bureau = pq.read_table(Path(small_delivery, "bureau.parquet"))
    pq.write_table(bureau.drop_columns("amt_annuity"), tmp_path / "bureau.parquet")
    with pytest.raises(
        MissingColumnsError, match="bureau lacks expected columns: amt_annuity"
    ):
        store.refresh()
    assert not store.location.exists()
