import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.operators.ordering import balanced_ranges, running_totals, with_rank
from creditloom.operators.summaries import create_summary_df
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_pandas_cumsum(spark, descending):
    rng = np.random.default_rng(0)
    rows = zip(
        rng.choice(["a", "b", None], 5000),
        rng.normal(size=5000),
        rng.integers(0, 9, 5000),
        strict=True,
    )
    df = create_summary_df(spark, rows, "part string, x double, n bigint")
    actual = running_totals(
        df, ["x"], ["n"], ["part"], descending=descending
    ).toPandas()
    actual = actual.sort_values("x", ascending=not descending)
    by_part = actual.groupby("part", dropna=False)["n"]
    assert len(actual) == 5000
    assert actual["cum_n"].tolist() == by_part.cumsum().tolist()
    assert actual["total_n"].tolist() == by_part.transform("sum").tolist()


def test_strings_are_ranked_in_code_point_order(spark):
    texts = [
        "",
        " ",
        "Z",
        "a",
        "é",
        "Ａ",
        "\U0001f3e6",
        *(f"name {number}" for number in range(2000)),
    ]
    ranked_df = with_rank(create_summary_df(spark, zip(texts), "text string"), ["text"])
    assert collect_sorted_rows(ranked_df.select("rank", "text")) == list(
        enumerate(sorted(texts))
    )


def test_tiebreaker_spreads_skewed_value_across_ranges(spark):
    scores_df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, 0.5D, id / 60000) AS score"
    )
    range_sizes = (
        scores_df.groupBy(balanced_ranges(scores_df, ["score", "id"]))
        .count()
        .toPandas()["count"]
    )
    assert range_sizes.max() < 60_000 / 10
    ranked = (
        with_rank(scores_df, ["score", "id"]).toPandas().sort_values(["score", "id"])
    )
    assert ranked["rank"].tolist() == list(range(60_000))


def test_ranges_are_balanced_for_closely_spaced_values(spark):
    df = spark.range(60_000).select((0.5 + F.col("id") * 1e-13).alias("x"))
    assert (
        pd.Series(dict(df.groupBy(balanced_ranges(df, ["x"])).count().collect())).max()
        < 60_000 / 10
    )


def test_grouped_rank_avoids_single_partition_exchange(spark):
    df = spark.range(1000).selectExpr("id % 2 AS part", "id AS x")
    assert "SinglePartition" not in get_physical_plan(with_rank(df, ["x"], ["part"]))


def test_empty_input(spark):
    assert with_rank(spark.range(0), ["id"]).count() == 0
