"""Missing value imputation using fill values learned from training data."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column, fill_null_sql
from creditloom.operators.cells import melt
from creditloom.operators.columns import split_numeric_and_text, require_columns
from creditloom.operators.fitted import FittedTransformer
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.statistics import category_summaries, moments
from creditloom.session import run_concurrently

# Flags text values for manual review.
REVIEW_LABEL = "VERIFICAR"


def sentinels_to_null(df: DataFrame, sentinels: Mapping[str, float]) -> DataFrame:
    """Replace sentinel values with null in the given columns only, since they may be valid values elsewhere."""
    return df.withColumns(
        {
            name: F.when(column(name) != value, column(name))
            for name, value in sentinels.items()
        }
    )


def _compute_means(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    return {name: stats.mean for name, stats in moments(df, features).items()}


def _compute_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    quantiles = exact_quantiles(melt(df, features), "value", ["feature_no"], 2)
    return {
        features[index]: float(median) for (index,), (_, median, _) in quantiles.items()
    }


def _compute_modes(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    return {
        name: summary.mode for name, summary in category_summaries(df, features).items()
    }


@dataclass(frozen=True)
class Imputer(FittedTransformer):
    """Replaces nulls and ``sentinels`` with fixed values. Numeric columns become doubles; a None fill keeps nulls."""

    numbers: dict[str, float | None] = field(default_factory=dict)
    texts: dict[str, str] = field(default_factory=dict)
    sentinels: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        center: Literal["mean", "median"] = "mean",
        text_constant: str | None = None,
        sentinels: Mapping[str, float] | None = None,
    ) -> Self:
        """Compute fill values: ``center`` for numeric columns, and the mode (or ``text_constant``) for text columns."""
        sentinels = dict(sentinels or {})
        cleaned_df = sentinels_to_null(df, sentinels)
        numeric_cols, text_cols = split_numeric_and_text(df, features)
        compute_centers = {"mean": _compute_means, "median": _compute_medians}[center]
        centers, modes = run_concurrently(
            df.sparkSession,
            [
                partial(compute_centers, cleaned_df, numeric_cols),
                partial(
                    _compute_modes,
                    cleaned_df,
                    text_cols if text_constant is None else [],
                ),
            ],
        )
        fallback = REVIEW_LABEL if text_constant is None else text_constant
        text_fill_values = {name: modes.get(name, fallback) for name in text_cols}
        return cls(
            {name: centers.get(name) for name in numeric_cols},
            text_fill_values,
            sentinels,
        )

    def only(self, features: Collection[str]) -> Self:
        """Return a copy of this imputer restricted to ``features``."""
        return replace(
            self,
            numbers={
                name: fill_value
                for name, fill_value in self.numbers.items()
                if name in features
            },
            texts={
                name: fill_value
                for name, fill_value in self.texts.items()
                if name in features
            },
            sentinels={
                name: value
                for name, value in self.sentinels.items()
                if name in features
            },
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values, replacing the original feature columns."""
        require_columns(df, [*self.numbers, *self.texts])
        numeric_exprs = {
            name: F.expr(fill_null_sql(name, fill_value))
            for name, fill_value in self.numbers.items()
        }
        text_exprs = {
            name: F.coalesce(column(name), F.lit(fill_value))
            for name, fill_value in self.texts.items()
        }
        return sentinels_to_null(df, self.sentinels).withColumns(
            numeric_exprs | text_exprs
        )
