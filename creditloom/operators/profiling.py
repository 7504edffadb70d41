"""Data profiling: statistics with one row per column of the input tables."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from creditloom.functions.rounding import percent_half_even
from creditloom.functions.sqltext import column, nested_literal, quoted
from creditloom.operators.cells import melt
from creditloom.operators.columns import drop_columns, columns_except
from creditloom.operators.summaries import (
    collect_summary,
    union_with_label,
    create_summary_df,
)

# The roles a column can have in a profile.
ROLE_ID = "ID"
ROLE_TARGET = "Target"
ROLE_PREDICTOR = "Explicativa"

MAX_NULL_PCT = 70
# 2^14 HyperLogLog registers give distinct counts a standard error below 1%.
SKETCH_BITS = 14
# Per-partition sketches are merged into this many intermediate groups before the final merge.
SKETCH_MERGERS = 256


def role(
    feature: Column, id_cols: Collection[str] = (), target_cols: Collection[str] = ()
) -> Column:
    """Classify each profiled column as an ID, target or predictor."""
    return (
        F.when(feature.isin(*id_cols), ROLE_ID)
        .when(feature.isin(*target_cols), ROLE_TARGET)
        .otherwise(ROLE_PREDICTOR)
    )


def _get_lossless_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return "double" if isinstance(data_type, FloatType | DoubleType) else "string"


def _unpivot_by_type(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Unpivot all tables to non-null ``table_no, column_no, value`` rows, with one DataFrame per value type.

    Parquet is columnar, so no column is read twice.
    """
    by_type = defaultdict(list)
    for table_no, df in enumerate(tables.values()):
        dtypes, names = [
            _get_lossless_type(field.dataType) for field in df.schema
        ], df.columns
        for dtype in dict.fromkeys(dtypes):
            indices = [
                i for i, column_type in enumerate(dtypes) if column_type == dtype
            ]
            melted = melt(df, [names[i] for i in indices], dtype)
            col_no = nested_literal(indices, "array<int>")[F.col("feature_no")]
            by_type[dtype].append(
                melted.select(
                    F.lit(table_no).alias("table_no"),
                    col_no.alias("column_no"),
                    "value",
                )
            )
    return [reduce(DataFrame.union, dfs) for dfs in by_type.values()]


def _finalize_profile(
    tables: Mapping[str, DataFrame], metrics_df: DataFrame
) -> DataFrame:
    """Add names, types and null counts to ``table_no, column_no, filled, ...``, including all-null columns."""
    schema_dfs = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(table_no).alias("table_no"),
            F.lit(name).alias("table_name"),
            "row_count",
            F.posexplode(nested_literal(df.dtypes, "array<array<string>>")).alias(
                "column_no", "declared"
            ),
        )
        for table_no, (name, df) in enumerate(tables.items())
    ]
    metrics = columns_except(metrics_df, ("table_no", "column_no"))
    joined = (
        reduce(DataFrame.union, schema_dfs)
        .join(metrics_df, ["table_no", "column_no"], "left")
        .fillna(0, metrics)
    )
    null_count = F.col("row_count") - F.col("filled")
    return joined.select(
        "table_name",
        F.col("declared")[0].alias("feature"),
        F.col("declared")[1].alias("data_type"),
        null_count.alias("null_count"),
        percent_half_even(null_count, F.col("row_count")).alias("null_pct"),
        *metrics,
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, feature, data_type, null_count, null_pct, filled`` and the exact ``cardinality``."""
    by_value = (
        melted.groupBy("table_no", "column_no", "value").count()
        for melted in _unpivot_by_type(tables)
    )
    counts = reduce(
        DataFrame.union, (counts_df.drop("value") for counts_df in by_value)
    )
    by_column = counts.groupBy("table_no", "column_no")
    return _finalize_profile(
        tables,
        by_column.agg(
            F.sum("count").alias("filled"), F.count("*").alias("cardinality")
        ),
    )


def profile(df: DataFrame) -> DataFrame:
    """Return :func:`profile_tables` for one table."""
    return profile_tables({"": df}).drop("table_name")


def count_non_nulls_by_column(df: DataFrame, columns: Sequence[str]) -> list[int]:
    """Count the non-null values of each of the given columns."""
    counts = (
        df.selectExpr(*(f"count({quoted(name)})" for name in columns)).first()
        if columns
        else ()
    )
    # With aggregate pushdown, counts read from Parquet footers are null for an empty table.
    return [count or 0 for count in counts]


def null_profile(df: DataFrame) -> DataFrame:
    """Return :func:`profile` without ``cardinality``. Each task shuffles only one count per column."""
    counts = [
        (0, column_no, count)
        for column_no, count in enumerate(count_non_nulls_by_column(df, df.columns))
    ]
    counts_df = create_summary_df(
        df.sparkSession, counts, "table_no int, column_no int, filled bigint"
    )
    return _finalize_profile({"": df}, counts_df).drop("table_name")


def profile_tables_approx(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return :func:`profile_tables` with an ``approx_cardinality``, shuffling HLL sketches instead of values."""
    sketches = []
    for table_no, df in enumerate(tables.values()):
        names = [quoted(name) for name in df.columns]
        hashed = df.selectExpr(
            *(f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in names)
        )
        agg_sql = ", ".join(
            f"struct(count({name}) AS filled, hll_sketch_agg({name}, {SKETCH_BITS}) AS sketch)"
            for name in names
        )
        merged = hashed.groupBy(F.spark_partition_id() % SKETCH_MERGERS).agg(
            F.expr(f"array({agg_sql}) AS columns")
        )
        sketches.append(
            merged.selectExpr(
                f"{table_no} AS table_no", "posexplode(columns) AS (column_no, part)"
            )
        )
    count = F.sum("part.filled")
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("part.sketch")), count)
    by_column = reduce(DataFrame.union, sketches).groupBy("table_no", "column_no")
    return _finalize_profile(
        tables,
        by_column.agg(count.alias("filled"), estimate.alias("approx_cardinality")),
    )


def exceeds_null_threshold(
    max_null_pct: float = MAX_NULL_PCT, inclusive: bool = False
) -> Column:
    """Return a predicate for ``null_pct > max_null_pct``, or ``>=`` if ``inclusive``."""
    return (
        F.col("null_pct") >= max_null_pct
        if inclusive
        else F.col("null_pct") > max_null_pct
    )


def drop_profiled_columns(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Drop the columns listed in a filtered profile."""
    return drop_columns(
        df,
        {
            row["feature"]
            for row in collect_summary(profile_df.select("feature"), "columns")
        },
    )


def table_shapes(tables: Mapping[str, DataFrame], customer_key: str) -> DataFrame:
    """Count each table's rows, columns, distinct keys (its first column) and distinct customers."""

    def compute_shape(df: DataFrame) -> DataFrame:
        customers = (
            F.count_distinct(column(customer_key))
            if customer_key in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_distinct(column(df.columns[0])).alias("distinct_keys"),
            customers.alias("distinct_customers"),
        )

    shapes = union_with_label(
        {name: compute_shape(df) for name, df in tables.items()}, "table_name"
    )
    return shapes.withColumn(
        "key_is_unique", F.col("distinct_keys") == F.col("row_count")
    )


def count_non_nulls_per_row(columns: Sequence[str]) -> Column:
    """Count the non-null values in each row across the given columns."""
    checks_sql = ", ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    return (
        F.expr(f"size(array_remove(array({checks_sql}), false))")
        if columns
        else F.lit(0)
    )
