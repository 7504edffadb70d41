import math

import pytest
from pyspark.sql import functions as F

from creditloom.operators.sampling import sample_exactly, with_folds, with_holdout
from creditloom.queries.preparation import holdout_split_with_folds, sample_fixed_size
from tests import brute_force
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_sample_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    df = spark.range(50_000)
    sample = sample_exactly(df, "id", 777)
    assert "Exchange" not in get_physical_plan(sample)
    assert len(collect_sorted_rows(sample)) == 777
    assert collect_sorted_rows(
        sample_exactly(df.repartition(3).sortWithinPartitions(F.desc("id")), "id", 777)
    ) == collect_sorted_rows(sample)
    assert (
        len(
            set(collect_sorted_rows(sample_exactly(df, "id", 777, seed=1)))
            & set(collect_sorted_rows(sample))
        )
        < 50
    )


@pytest.mark.parametrize(
    ("rows", "size", "expected"), [(0, 5, 0), (3, 5, 3), (3, 0, 0), (3, 1, 1)]
)
def test_sample_size_edge_cases(spark, rows, size, expected):
    assert sample_exactly(spark.range(rows), "id", size).count() == expected


@pytest.mark.parametrize(("rows", "held_out"), [(1, 1), (10, 3), (11, 4)])
def test_holdout_size_is_rounded_up(spark, rows, held_out):
    assert (
        with_holdout(spark.range(rows), "id").where("split = 'test'").count()
        == held_out
    )


def test_class_with_fewer_rows_than_folds_has_at_most_one_row_per_fold(spark):
    folds_df = with_folds(
        spark.range(13).selectExpr("id", "int(id < 3) AS y"), "id", "y"
    )
    assert (
        collect_sorted_rows(folds_df.groupBy("y", "fold").count().select("y", "count"))
        == [(0, 2)] * 5 + [(1, 1)] * 3
    )


def test_fixed_size_samples_are_uniform_and_preserve_row_values(spark, delivery):
    source = brute_force.read(delivery, "previous_application")
    samples = sample_fixed_size(spark, delivery).toPandas().drop_duplicates()
    assert samples.merge(source).groupby("sample_size").size().to_dict() == {
        500: 500,
        85_000: len(source),
    }
    below_median = (
        samples.loc[samples["sample_size"] == 500, "sk_id_prev"]
        < source["sk_id_prev"].median()
    )
    assert below_median.mean() == pytest.approx(0.5, abs=4 * math.sqrt(0.25 / 500))


def test_folds_are_stratified_and_holdout_is_uncorrelated_with_id_and_date(
    spark, delivery
):
    result = (
        holdout_split_with_folds(spark, delivery)
        .toPandas()
        .merge(brute_force.read(delivery, "application_train"))
    )
    is_holdout = result["split"] == "test"
    assert (len(result), is_holdout.sum()) == (3000, 900)
    assert (result["fold"].isna() == is_holdout).all()
    fold_sizes = result.groupby(["target", "fold"]).size().unstack()
    assert list(fold_sizes) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    for sort_column in ("sk_id_curr", "application_date"):
        assert is_holdout[
            result.sort_values(sort_column).index[:1500]
        ].mean() == pytest.approx(0.3, abs=0.04)
