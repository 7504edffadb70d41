"""Unpivot wide tables to long format, with one row per cell.

Statistics over many columns are computed in long format: one scan and one small aggregation with a map-side
combine handle any number of columns, whereas one aggregate per column would make planning time and
generated code grow with the table's width. Columns are identified by index, because an integer
is much cheaper to hash and shuffle than a long feature name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import nested_literal, quoted


def melt(
    df: DataFrame,
    columns: Sequence[str],
    dtype: str = "double",
    keep: Sequence[str] = (),
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot to the ``keep`` columns, ``feature_no`` (the index in ``columns``) and ``value`` (cast to ``dtype``)."""
    values = ", ".join(f"CAST({quoted(name)} AS {dtype})" for name in columns)
    array_sql = f"array({values})" if columns else f"CAST(array() AS array<{dtype}>)"
    id_cols = [quoted(name) for name in keep]
    # The outer variant stops the optimizer from building the array a second time for a non-empty check.
    explode = "posexplode_outer" if columns else "posexplode"
    melted = df.selectExpr(*id_cols, f"{array_sql} AS _row").selectExpr(
        *id_cols, f"{explode}(_row) AS (feature_no, value)"
    )
    return melted if keep_nulls else melted.filter("value IS NOT NULL")


def with_feature_names(
    df: DataFrame, columns: Sequence[str], alias: str = "feature"
) -> DataFrame:
    """Replace ``feature_no`` with a leading column containing the name at that index in ``columns``."""
    name = nested_literal(list(columns), "array<string>")[F.col("feature_no")]
    return df.select(name.alias(alias), "*").drop("feature_no")
