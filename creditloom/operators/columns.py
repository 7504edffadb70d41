"""Helpers to select, validate, drop and rename columns. They use only the schema and never read data."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from creditloom.functions.sqltext import quoted


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by a job or a fitted transformer."""


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "The table"
) -> None:
    """Raise an error listing all ``names`` missing from ``df``. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in present]:
        raise MissingColumnsError(
            f"{description} lacks expected columns: {', '.join(missing)}"
        )


def columns_except(
    df: DataFrame, exclude: Collection[str] = (), prefix: str | None = None
) -> list[str]:
    """List the columns in schema order, omitting those in ``exclude`` or starting with ``prefix``."""
    return [
        name
        for name in df.columns
        if name not in exclude and not (prefix and name.startswith(prefix))
    ]


def _columns_of_type(
    df: DataFrame, subset: Iterable[str] | None, dtype: type[DataType]
) -> list[str]:
    names = df.columns if subset is None else list(subset)
    require_columns(df, names)
    types = {field.name.lower(): field.dataType for field in df.schema}
    return [name for name in names if isinstance(types[name.lower()], dtype)]


def numeric_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """List the numeric columns, optionally restricted to ``subset``."""
    return _columns_of_type(df, subset, NumericType)


def integer_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """List the integer columns, optionally restricted to ``subset``."""
    return _columns_of_type(df, subset, IntegralType)


def text_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """List the string columns, optionally restricted to ``subset``."""
    return _columns_of_type(df, subset, StringType)


def split_numeric_and_categorical(
    df: DataFrame, features: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Split features into numeric and categorical columns; all non-numeric types count as categorical."""
    features = list(features)
    numeric_cols = numeric_columns(df, features)
    return numeric_cols, [name for name in features if name not in numeric_cols]


def split_numeric_and_text(
    df: DataFrame, features: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Split features into numeric and string columns, raising on other types instead of silently dropping them."""
    numeric_cols, categorical_cols = split_numeric_and_categorical(df, features)
    text_cols = text_columns(df, categorical_cols)
    if unsupported := [name for name in categorical_cols if name not in text_cols]:
        raise TypeError(
            f"Cast these features to numbers or text first: {', '.join(unsupported)}"
        )
    return numeric_cols, text_cols


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, raising :class:`MissingColumnsError` if any are missing."""
    names = list(names)
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(
    df: DataFrame, names: Collection[str] = (), prefix: str | None = None
) -> DataFrame:
    """Drop the named columns, if present, and all columns starting with ``prefix``."""
    return select_columns(df, columns_except(df, names, prefix))


def numbered_names(
    df: DataFrame, keep: Collection[str] = (), prefix: str = "var_"
) -> dict[str, str]:
    """Map each column not in ``keep`` to ``var_1``, ``var_2``, ... in schema order."""
    return {
        name: f"{prefix}{i}" for i, name in enumerate(columns_except(df, keep), start=1)
    }


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename all columns in one step, so a new name can reuse another column's old name."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))
