"""Helpers for intermediate tables: materialisation to shared storage, sampling, and joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.summaries import broadcast_if_small, null_safe_join
from creditloom.session import cached
from creditloom.sources.files import scratch_location

SEED = 42
MIN_FILE_ROWS = 50_000


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so the result survives executor loss."""
    return scratch_location(df.sparkSession).write_table(df)


def materialise_compacted(df: DataFrame) -> DataFrame:
    """Materialise a narrow shuffle output with a file count based on its row count, avoiding many small files."""
    with cached(df):
        return scratch_location(df.sparkSession).write_table(
            df, files=df.count() // MIN_FILE_ROWS + 1
        )


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialise a narrow table for a join, adding a broadcast hint only if its row count is small.

    Larger tables are shuffled. Reading from storage makes this side of the join a plain exchange, which
    adaptive query execution requires in order to split a skewed key on the other side across tasks.
    """
    df = materialise_compacted(df)
    return broadcast_if_small(df, df.count())


def join_group_attributes(
    df: DataFrame, attributes: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a narrow ``attributes`` table with one row per group, using null-safe key equality."""
    return null_safe_join(df, prepare_join_side(attributes), by, how)


def uniform(salt: str, *columns: Column | str, seed: int = SEED) -> Column:
    """Return a hash-based uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), *columns), 12) + 0.5
    ) / 2.0**52


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows of a narrow table, taking the lowest ``sample_key`` (see :func:`uniform`)."""
    # Pre-filter so that the number of rows in the final sort does not depend on the number of tasks.
    oversample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < oversample_fraction).orderBy(sample_key).limit(max_rows)
    )
