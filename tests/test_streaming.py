from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.cli import main
from creditloom.plans.books import INSTALLMENTS
from creditloom.queries.workspace import read_labelled
from creditloom.sources.files import Location
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.raw import read_file_stream
from creditloom.streaming.monitor import cohort_bands, read_monitor
from creditloom.streaming.scoring import read_scores
from creditloom.streaming.upserts import UpsertTable
from tests import brute_force
from tests.comparison import assert_same_table, get_physical_plan, collect_sorted_rows


@pytest.fixture
def follow(spark, odd_delivery, tmp_path):
    """Run a streaming command twice: on two of a table's three files, and again once the third has arrived."""

    def run(table, *command):
        rows = pq.read_table(Path(odd_delivery, f"{table}.parquet"))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        path_args = [
            "--raw",
            odd_delivery,
            "--inbox",
            str(input_dir),
            "--output",
            str(tmp_path),
        ]
        for new_parts in ([0, 1], [2]):
            for part in new_parts:
                pq.write_table(
                    rows.take(list(range(part, len(rows), 3))),
                    input_dir / f"{part}.parquet",
                )
            main([*command, *path_args, "--files-per-batch", "1"], spark)

    return run


def test_monitor_counts_late_undated_and_unscored_rows_once(
    spark, follow, odd_delivery, location
):
    follow("application_train", "follow-outcomes")
    actual = read_monitor(location / "live" / "monitor_ext_score_2").toArrow()
    assert_same_table(
        actual,
        cohort_bands(read_labelled(spark, odd_delivery), "ext_score_2").toArrow(),
    )
    assert sum(actual["volume"].to_pylist()) == 300
    assert actual["cohort"].null_count > 0
    assert actual["band"].null_count == actual["mean_score"].null_count > 0


def test_stream_scores_each_applicant_exactly_once(follow, odd_delivery, location):
    follow("application_test", "follow-applicants", "--run-date", "2024-02-01")
    tables = ("application_train", "application_test", "bureau")
    train, test, bureau = (brute_force.read(odd_delivery, name) for name in tables)
    closed = (
        bureau[bureau["credit_active"].str.upper() == "CLOSED"]
        .groupby("sk_id_curr")["days_credit_enddate"]
        .min()
    )

    def build_predictors(applicants: pd.DataFrame) -> pd.DataFrame:
        application_features = applicants[
            ["ext_score_1", "ext_score_2", "ext_score_3", "days_birth"]
        ]
        return application_features.assign(closed=applicants["sk_id_curr"].map(closed))

    means = build_predictors(train).mean()
    terms = brute_force.logit(build_predictors(train).fillna(means), train["target"])
    actual = test.merge(
        read_scores(location / "live" / "scoring").toPandas(), validate="1:1"
    )
    assert actual["score"].to_numpy() == pytest.approx(
        brute_force.predict(terms, build_predictors(test).fillna(means))
    )
    assert set(actual["data_score"]) == {date(2024, 2, 1)}


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
def test_failed_batch_is_applied_exactly_once_after_restart(
    location, tmp_path, monkeypatch, stored_before_the_stop
):
    (tmp_path / "inbox").mkdir()
    table = UpsertTable(location / "table", ["key"], max_parts=2)
    totals_df = (
        read_file_stream(location / "inbox", {"key": "string", "n": "int"}, "csv", 1)
        .groupBy("key")
        .sum("n")
    )
    table.follow(totals_df).awaitTermination()
    assert collect_sorted_rows(table.read()) == []

    for file_index, lines in enumerate(["a,1\nb,2", "a,10\n,5", "c,3", "a,100\n,5"]):
        (tmp_path / "inbox" / f"{file_index}.csv").write_text(f"key,n\n{lines}\n")
    write_json = Location.write_json

    def fail_on_second_batch(self, document):
        if document["batch"] != 1 or stored_before_the_stop:
            write_json(self, document)
        if document["batch"] == 1:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Location, "write_json", fail_on_second_batch)
        table.follow(totals_df).awaitTermination()
    table.follow(totals_df).awaitTermination()
    assert collect_sorted_rows(table.read()) == [
        (None, 10),
        ("a", 111),
        ("b", 2),
        ("c", 3),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_skips_base_until_deltas_approach_its_size(location, tmp_path):
    (tmp_path / "inbox").mkdir()
    table = UpsertTable(location / "table", ["key"], max_parts=3)
    totals_df = (
        read_file_stream(location / "inbox", {"key": "int"}, "csv", 1)
        .groupBy("key")
        .count()
    )

    def ingest_files(**keys_by_file):
        for name, keys in keys_by_file.items():
            (tmp_path / "inbox" / f"{name}.csv").write_text(
                "\n".join(["key", *map(str, keys)])
            )
        query = table.follow(totals_df)
        query.awaitTermination()
        assert (
            "rocksdbSstFileSize"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
        return (location / "table" / "contents.json").read_json()["parts"]

    assert ingest_files(base=range(1000)) == {"changes-0": 1000}
    parts = ingest_files(**{f"small{key}": [0, key] for key in range(1, 7)})
    assert parts.pop("changes-0") == 1000 and len(parts) <= 2
    assert (
        max(
            (location / "table" / part.name).read_table().count()
            for part in tmp_path.glob("table/merged-*")
        )
        <= 7
    )
    assert "BroadcastHashJoin" in get_physical_plan(table.read())
    assert collect_sorted_rows(table.read().where("count > 1")) == [
        (0, 7),
        *((key, 2) for key in range(1, 7)),
    ]
    assert list(ingest_files(large=range(500, 1100)).values()) == [1100]


@pytest.mark.parametrize("batch_rows", [2, 500])
def test_batch_lookup_does_not_shuffle_keyed_table(spark, location, batch_rows):
    keyed_table = KeyedTable.of(
        spark.range(20_000).selectExpr("id", "-id AS feature"), "id", 2000
    ).save(location)
    batch_df = spark.range(-1, batch_rows - 1)
    joined_df = keyed_table.transform(batch_df)
    assert collect_sorted_rows(joined_df) == [
        (-1, None),
        *((key, -key) for key in range(batch_rows - 1)),
    ]
    plan = get_physical_plan(joined_df)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "PartitionFilters: [key_bucket" in plan
    assert ("In(id, [" if batch_rows == 2 else "LeftSemi, BuildRight") in plan
