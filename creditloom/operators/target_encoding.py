"""Target encoding: replace categories with their event rate, smoothed towards the prior (Micci-Barreca, 2001).

The encodings remain a distributed table from fit to transform, so features can have any cardinality.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column, nested_literal
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.fitted import FittedTransformer
from creditloom.operators.lookup import Lookup

# Maps (category row count, category event rate, overall event rate) to the weight of the category's rate.
SmoothingFn = Callable[[Column, Column, float], Column]


def sigmoid_blend(rows: Column, rate: Column, prior: float) -> Column:
    """Weight a category by a sigmoid of its row count: 0.5 at 20 rows and close to 1 from 60."""
    return 1 / (1 + F.exp((20 - rows) / 10))


def variance_blend(rows: Column, rate: Column, prior: float) -> Column:
    """Weight a category by the precision of its rate relative to the target's variance (empirical Bayes)."""
    scaled_variance = rows * (prior * (1 - prior))
    return F.try_divide(scaled_variance, scaled_variance + rate * (1 - rate))


@dataclass(frozen=True)
class TargetEncoder(FittedTransformer):
    """Encodes features in place; categories unseen in training get the prior. Fill nulls first.

    With folds, ``priors`` and each lookup entry hold one out-of-fold value per fold, then the value for all rows.
    """

    encodings: Lookup
    priors: list[float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        smoothing_fn: SmoothingFn = sigmoid_blend,
        fold: Column | None = None,
        num_folds: int = 0,
    ) -> Self:
        """Fit the encodings and, given ``fold`` (0 to ``num_folds`` - 1), out-of-fold encodings in the same pass."""
        df = df.withColumns(
            {
                "_fold": F.lit(None) if fold is None else fold,
                "_event": column(target) == 1,
            }
        )
        train_filters = [
            *(f"_fold != {holdout_fold}" for holdout_fold in range(num_folds)),
            "true",
        ]
        counts = [
            F.expr(
                f"struct(count_if({predicate}) AS rows, count_if({predicate} AND _event) AS events) AS _set{index}"
            )
            for index, predicate in enumerate(train_filters)
        ]
        priors = [
            events / rows if rows else None for rows, events in df.agg(*counts).first()
        ]

        def compute_encoding(index: int, prior: float | None) -> Column:
            if prior is None:
                return F.lit(None).cast("double")
            rate = F.try_divide(f"_set{index}.events", f"_set{index}.rows")
            weight = smoothing_fn(F.col(f"_set{index}.rows"), rate, prior)
            return prior + weight * (rate - prior)

        counts_df = (
            melt(df, features, "string", keep=["_fold", "_event"])
            .groupBy("feature_no", "value")
            .agg(*counts)
        )
        entry = F.array(
            *(compute_encoding(index, prior) for index, prior in enumerate(priors))
        )
        entries_df = counts_df.select(
            "feature_no", F.col("value").alias("category"), entry.alias("entry")
        )
        return cls(
            Lookup(list(features), with_feature_names(entries_df, features)), priors
        )

    def transform(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        """Encode the features. Rows with a non-null ``fold`` get out-of-fold encodings to prevent target leakage."""
        full_data_index = F.lit(len(self.priors) - 1)
        index = (
            full_data_index
            if fold is None
            else F.coalesce(fold.cast("int"), full_data_index)
        )
        prior = F.get(nested_literal(self.priors, "array<double>"), index)
        entry_cols = {
            name: Lookup.entry_column(name) for name in self.encodings.features
        }
        encoded = {
            name: F.coalesce(F.get(column(entry_col), index), prior)
            for name, entry_col in entry_cols.items()
        }
        return (
            self.encodings.transform(df).withColumns(encoded).drop(*entry_cols.values())
        )
