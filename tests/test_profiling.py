import numpy as np
import pytest

from creditloom.operators.columns import drop_columns, numbered_names, rename_columns
from creditloom.operators.distributions import histograms
from creditloom.operators.narrowing import column_ranges, downcast_columns
from creditloom.operators.profiling import (
    drop_profiled_columns,
    profile,
    profile_tables_approx,
    exceeds_null_threshold,
)
from creditloom.operators.statistics import get_low_cardinality_counts
from creditloom.operators.summaries import create_summary_df
from creditloom.queries.exploration import kde_by_target
from creditloom.queries.intake import profile_raw_tables_approx
from creditloom.queries.statements import load_statements
from tests import brute_force
from tests.comparison import collect_sorted_rows, run_duckdb_query


def test_approx_profile_is_within_tolerance_of_exact_profile(spark, odd_delivery):
    exact = run_duckdb_query(
        load_statements()["profile_raw_tables"], odd_delivery
    ).to_pandas()
    merged = profile_raw_tables_approx(spark, odd_delivery).toPandas().merge(exact)
    assert len(merged) == len(exact)
    assert (
        (merged["approx_cardinality"] - merged["cardinality"]).abs()
        <= 0.03 * merged["cardinality"]
    ).all()


def test_approx_cardinality_does_not_exceed_row_count(spark):
    id_profile = profile_tables_approx({"ids": spark.range(1_000_000)}).first()
    assert 970_000 <= id_profile["approx_cardinality"] <= 1_000_000


def test_profile_of_an_empty_table_lists_its_columns(spark):
    assert collect_sorted_rows(profile(spark.range(0))) == [
        ("id", "bigint", 0, None, 0, 0)
    ]


def test_null_threshold_boundary(spark):
    df = spark.range(100).selectExpr(
        "IF(id < 69, NULL, 1) a", "IF(id < 70, NULL, 'x') b", "IF(id < 71, NULL, 1D) c"
    )
    assert drop_profiled_columns(
        df, profile(df).where(exceeds_null_threshold())
    ).columns == ["a", "b"]
    assert drop_profiled_columns(
        df, profile(df).where(exceeds_null_threshold(inclusive=True))
    ).columns == ["a"]


def test_cardinality_limit_is_exact(spark):
    df = spark.range(1000).selectExpr(
        "id % 20 AS twenty", "id % 21 AS one_more", "id AS many", "int(NULL) AS empty"
    )
    assert get_low_cardinality_counts(df, df.columns, "double", 20) == {"twenty": 20}


def test_downcast_treats_type_bounds_as_exclusive(spark):
    rows = [
        (-127, -128, 0, 2**31 - 1, 1.5, 1e39, None, "a"),
        (126, None, 127, 0, None, 0.0, None, None),
    ]
    df = create_summary_df(
        spark,
        rows,
        "a int, b int, c bigint, d int, e double, f double, g bigint, h string",
    )
    ranges = column_ranges(df)
    downcast_df = downcast_columns(df, ranges)
    standard_df = downcast_columns(df, ranges, standard=True)
    assert (
        " ".join(dict(downcast_df.dtypes).values())
        == "tinyint smallint smallint bigint float double bigint string"
    )
    assert (
        " ".join(dict(standard_df.dtypes).values())
        == "int int int bigint float double bigint string"
    )
    assert collect_sorted_rows(downcast_df) == rows


def test_numbered_column_renaming_is_reversible(spark):
    df = create_summary_df(
        spark, [(1, 2, 3, 4)], "id int, target int, var_1 int, var_2 int"
    )
    names = numbered_names(df, keep=["target"])
    renamed_df = rename_columns(df, names)
    assert renamed_df.columns == ["var_1", "target", "var_2", "var_3"]
    assert (
        rename_columns(renamed_df, {new: old for old, new in names.items()})
        .first()
        .asDict()
        == df.first().asDict()
    )
    assert drop_columns(df, ["id", "absent"], prefix="var_").columns == ["target"]


def test_histogram_includes_empty_bins_and_uses_one_bin_for_constant_column(spark):
    df = create_summary_df(
        spark,
        [(0.0, 2, None), (1.0, 2, None), (4.0, None, None)],
        "a double, b int, c int",
    )
    assert collect_sorted_rows(histograms(df, df.columns, bins=4)) == [
        ("a", 0, 0.0, 1.0, 1, 1 / 3),
        ("a", 1, 1.0, 2.0, 1, 1 / 3),
        ("a", 2, 2.0, 3.0, 0, 0.0),
        ("a", 3, 3.0, 4.0, 1, 1 / 3),
        ("b", 0, 2.0, 2.0, 2, None),
    ]


def test_density_curves_match_exact_kde(spark, odd_delivery):
    train = brute_force.read(odd_delivery, "application_train")
    curves = (
        kde_by_target(spark, odd_delivery)
        .toPandas()
        .sort_values("grid_point")
        .groupby(["feature", "target"])
    )
    has_variance = (
        train.drop(columns="sk_id_curr")
        .select_dtypes("number")
        .groupby("target")
        .nunique()
        > 1
    )
    assert curves.ngroups == has_variance.sum().sum()
    for (feature, target), curve in curves:
        values = train.loc[train["target"] == target, feature].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        density = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        assert curve["bandwidth"].to_numpy() == pytest.approx(bandwidth, rel=1e-10)
        assert curve["x"].to_numpy() == pytest.approx(grid, abs=1e-9 * bandwidth)
        assert curve["density"].to_numpy() == pytest.approx(
            density, abs=0.003 * density.max()
        )
