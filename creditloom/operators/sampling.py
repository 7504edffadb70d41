"""Deterministic samples, holdout splits and cross-validation folds of exact sizes.

Each row is hashed from its unique key and the seed, then compared with a threshold: the hash at the
required rank. The table itself is therefore neither sorted nor shuffled, and the result does not depend
on row order or file layout.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.keys import TEST, TRAIN, seeded_hash
from creditloom.operators.quantiles import order_statistics

SEED = 42
TEST_FRACTION = Fraction(3, 10)
NUM_FOLDS = 5


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div",
        size * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def _is_in_bottom_k(
    df: DataFrame, row_hash: Column, get_k: Callable[[Column], Column]
) -> Column:
    """Return a predicate matching the rows with the k smallest hashes, where k is ``get_k(row count)``."""
    stats = order_statistics(
        df.select(row_hash.alias("draw")), "draw", [], lambda n: F.array(get_k(n) - 1)
    )
    return row_hash <= max(stats[()].at.values()) if stats else F.lit(False)


def in_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> Column:
    """Return a predicate on ``key`` that selects a uniform sample of ``size`` rows, or all rows if there are fewer."""
    return _is_in_bottom_k(
        df, seeded_hash(key, seed, "sample"), lambda n: F.least(n, F.lit(size))
    )


def sample_exactly(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows without replacement."""
    return df.filter(in_sample(df, key, size, seed))


def with_holdout(
    df: DataFrame, key: str, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for a random ``test_fraction`` of the rows, rounded up, and ``train`` for the rest."""
    is_test = _is_in_bottom_k(
        df,
        seeded_hash(key, seed, "holdout"),
        lambda n: _ceil_fraction(n, test_fraction),
    )
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def with_folds(
    df: DataFrame,
    key: str,
    target: str,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    among: Column | None = None,
) -> DataFrame:
    """Add a random zero-based ``fold``, which is null for rows that do not match the ``among`` filter.

    Folds are stratified: within each target value, their sizes differ by at most one.
    """
    row_hash = seeded_hash(key, seed, "folds")
    hashed_df = df.withColumn(
        "_draw", row_hash if among is None else F.when(among, row_hash)
    )

    def get_fold_end_ranks(n: Column) -> Column:
        return F.array(
            *(
                _ceil_fraction(n, Fraction(i, num_folds)) - 1
                for i in range(1, num_folds)
            )
        )

    fold = F.lit(None).cast("int")
    for (label,), stats in order_statistics(
        hashed_df, "_draw", [target], get_fold_end_ranks
    ).items():
        thresholds = (
            stats.at[math.ceil(stats.size * Fraction(i, num_folds)) - 1]
            for i in range(1, num_folds)
        )
        stratum_fold = sum(
            (F.col("_draw") > threshold).cast("int") for threshold in thresholds
        )
        fold = F.when(F.col(target).eqNullSafe(label), stratum_fold).otherwise(fold)
    return hashed_df.withColumn("fold", fold).drop("_draw")
