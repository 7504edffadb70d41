"""Expressions that derive grouping keys from raw columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column

TRAIN = "train"
TEST = "test"


def cohort(date_col: str) -> Column:
    """Return the month of a date as a YYYYMM integer."""
    return F.year(column(date_col)) * 100 + F.month(column(date_col))


def sanitize_label(text_col: str) -> Column:
    """Uppercase a string and replace each whitespace character with ``_``, for use in column names."""
    return F.regexp_replace(F.upper(column(text_col)), r"\p{IsWhite_Space}", "_")


def format_number_label(number: Column) -> Column:
    """Format a number as a category label with exactly four decimal places, rounded half to even."""
    return F.when(
        number.isNotNull(),
        F.format_string("%.4f", F.bround(number.cast("double"), 4) + 0.0),
    )


def split_by_last_digit(key_col: str) -> Column:
    """Assign keys ending in 7, 8 or 9 to the test set, giving a 70/30 split that is easy to reproduce manually."""
    return F.when(F.pmod(column(key_col), F.lit(10)) >= 7, TEST).otherwise(TRAIN)


def seeded_hash(key_col: str, seed: int | Column, salt: str) -> Column:
    """Return a uniform 64-bit hash that depends only on the key, seed and salt.

    Unlike ``rand``, it is deterministic across row orders, file layouts and task retries. Different salts
    give independent hashes, and distinct bigint keys never collide.
    """
    return F.xxhash64(F.lit(salt), F.lit(seed), column(key_col))
