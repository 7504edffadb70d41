"""Helpers for safely building Spark SQL fragments.

Expressions generated for hundreds of columns are built as SQL strings. This takes one JVM call per
column instead of one per operator, which saves seconds of planning on wide tables.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def quoted(name: str) -> str:
    """Quote a column name; names derived from data may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.expr(quoted(name))


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips exactly."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def fill_null_sql(name: str, fill_value: float | None) -> str:
    """Return SQL that casts a numeric column to double and replaces nulls with ``fill_value``."""
    return f"coalesce(double({quoted(name)}), {double(fill_value)})"


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Return an array or struct literal, passed as a single JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def map_values(
    value: Column, mapping: Mapping[Any, Any], result_type: DataType
) -> Column:
    """Look up a value in a small constant mapping whose keys share one type; return null if it is not found."""
    key_type = {str: "string", int: "bigint", float: "double"}[
        type(next(iter(mapping), ""))
    ]
    index = (
        F.array_position(
            nested_literal(list(mapping), f"array<{key_type}>"), value.cast(key_type)
        ).cast("int")
        - 1
    )
    return F.get(nested_literal(list(mapping.values()), ArrayType(result_type)), index)
