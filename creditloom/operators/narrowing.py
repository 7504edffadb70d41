"""Downcasting of numeric columns to the narrowest type that fits their range."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import column, quoted
from creditloom.operators.columns import integer_columns, numeric_columns

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
FLOAT_LIMIT = 3.4028235e38


@dataclass(frozen=True)
class ColumnRange:
    """A numeric column's minimum and maximum, and the narrowest type that fits them."""

    feature: str
    min_value: float | None
    max_value: float | None
    narrow_type: str

    @property
    def standard_type(self) -> str:
        """The narrow type widened to at least 32 bits, for tools that don't support smaller integers."""
        return "int" if self.narrow_type in INTEGER_BITS else self.narrow_type


def _smallest_integer_type(low: int, high: int) -> str:
    """Return the smallest integer type whose bounds strictly contain the range, falling back to ``bigint``."""
    candidates = (
        dtype
        for dtype, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) < low and high < 2 ** (bits - 1) - 1
    )
    return next(candidates, "bigint")


def column_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute all numeric column ranges in one scan. Types are chosen by range only, so floats may lose precision."""
    numeric_cols = numeric_columns(df)
    integer_cols = integer_columns(df)
    dtypes = dict(df.dtypes)
    if not numeric_cols:
        return []
    bounds = df.selectExpr(
        *(f"struct(min({name}), max({name}))" for name in map(quoted, numeric_cols))
    ).first()
    ranges = []
    for name, (low, high) in zip(numeric_cols, bounds, strict=True):
        if low is None:
            ranges.append(ColumnRange(name, None, None, dtypes[name]))
        elif name in integer_cols:
            ranges.append(
                ColumnRange(
                    name, float(low), float(high), _smallest_integer_type(low, high)
                )
            )
        else:
            fits_float = dtypes[name] == "double" and max(-low, high) < FLOAT_LIMIT
            ranges.append(
                ColumnRange(
                    name,
                    float(low),
                    float(high),
                    "float" if fits_float else dtypes[name],
                )
            )
    return ranges


def downcast_columns(
    df: DataFrame, ranges: list[ColumnRange], standard: bool = False
) -> DataFrame:
    """Cast each column in ``ranges`` to its narrow type, or to its standard type if ``standard`` is set."""
    return df.withColumns(
        {
            r.feature: column(r.feature).cast(
                r.standard_type if standard else r.narrow_type
            )
            for r in ranges
        }
    )
