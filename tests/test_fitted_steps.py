import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.operators import lookup
from creditloom.operators.grouping import CategoryGrouping
from creditloom.operators.imputation import Imputer
from creditloom.operators.summaries import create_summary_df
from creditloom.operators.target_encoding import TargetEncoder, variance_blend
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_imputer_picks_smallest_tied_mode_and_applies_sentinels_per_column(
    spark, location
):
    rows = [
        (-1, -1, None, "b", None),
        (2, 2, None, "a", None),
        (4, None, None, None, None),
    ]
    df = create_summary_df(
        spark, rows, "rating int, days int, no_number int, tied string, no_text string"
    )
    imputer = Imputer.fit(df, df.columns, sentinels={"rating": -1})
    assert imputer.save(location) == imputer
    assert collect_sorted_rows(imputer.transform(df)) == [
        (2.0, 2.0, None, "a", "VERIFICAR"),
        (3.0, -1.0, None, "b", "VERIFICAR"),
        (4.0, 0.5, None, "a", "VERIFICAR"),
    ]


def test_grouping_applies_rules_once_and_only_to_values_seen_in_training(
    spark, location
):
    rules = [
        ("job", "a", "b"),
        ("job", "b", "c"),
        ("job", "new", "c"),
        ("other", "d", "c"),
    ]
    rules = create_summary_df(
        spark, rules, "feature string, category string, group_name string"
    )
    jobs_df = create_summary_df(
        spark, enumerate(["a", "b", "d", None, "new"]), "id int, job string"
    )
    grouping = CategoryGrouping.fit(jobs_df.where("id < 4"), ["job"], rules).save(
        location
    )
    assert collect_sorted_rows(grouping.transform(jobs_df)) == list(
        enumerate(["b", "c", "d", None, "new"])
    )


@pytest.mark.parametrize(
    ("inline_bytes", "broadcast_bytes", "join"),
    [(10**6, 10**6, None), (0, 10**6, "BroadcastHashJoin"), (0, 0, "SortMergeJoin")],
)
def test_lookup_returns_same_rows_for_each_strategy(
    spark, monkeypatch, inline_bytes, broadcast_bytes, join
):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", inline_bytes)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lookup_df = spark.range(200).selectExpr(
        "'name' AS feature", "string(id) AS category", "2 * id AS entry"
    )
    names_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id) END AS name"
    )
    result_df = lookup.Lookup(["name"], lookup_df).transform(names_df)
    assert (
        join in get_physical_plan(result_df)
        if join
        else "Join" not in get_physical_plan(result_df)
    )
    expected = [
        (row, [14, 2 * row if row < 200 else None, None][row % 3]) for row in range(900)
    ]
    assert collect_sorted_rows(result_df.drop("name")) == expected


def test_salted_lookup_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = session.range(9000).selectExpr(
        "'name' AS feature", "string(id) AS category", "id AS entry"
    )
    df = session.range(0, 9000, 1, 16).selectExpr(
        "IF(id % 3 = 0, '7', string(id)) AS name"
    )
    result = (
        lookup.Lookup(["name"], lookup_df)
        .transform(df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result.loc[result["name"] == "7", "task"].nunique() > 3


def test_shuffled_lookup_partition_size_stays_bounded_as_table_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_CELLS_PER_TASK", 2 * 200)
    for scale_factor in (1, 4):
        ids_df = spark.range(200 * scale_factor * spark.sparkContext.defaultParallelism)
        lookup_df = ids_df.selectExpr(
            "'name' AS feature", "string(id) AS category", "id AS entry"
        )
        joined_df = lookup.Lookup(["name"], lookup_df).transform(
            ids_df.selectExpr("id", "string(id) AS name")
        )
        result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert (
            (result["_entry_name"] == result["id"]).sum()
            == len(result)
            == ids_df.count()
        )
        assert result["task"].value_counts().max() < 300


def test_cross_fitting_returns_null_without_out_of_fold_rows(spark, location):
    df = create_summary_df(
        spark, [(0, "a", 1), (0, "b", 1)], "fold int, name string, y int"
    )
    encoder = TargetEncoder.fit(
        df, ["name"], "y", variance_blend, F.col("fold"), 2
    ).save(location)
    assert collect_sorted_rows(encoder.transform(df, F.col("fold")).select("name")) == [
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(encoder.transform(df).select("name")) == [(1.0,), (1.0,)]


def test_imputer_rejects_unsupported_feature_types(spark):
    with pytest.raises(TypeError, match="flag, day"):
        Imputer.fit(
            spark.range(1).selectExpr("id", "true AS flag", "current_date() AS day"),
            ["id", "flag", "day"],
        )


def test_load_raises_without_saved_state(location):
    with pytest.raises(FileNotFoundError, match="Nothing is saved"):
        Imputer.load(location)
