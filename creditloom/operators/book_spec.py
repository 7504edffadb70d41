"""Specifications for feature books: wide tables of conditional aggregates with one row per key.

Every numeric column of a history table is a source. Rules select statistics by source column name, and each
statistic is computed over every slice of a key's rows, such as the last three months.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.sqltext import quoted
from creditloom.operators.columns import numeric_columns, columns_except

DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class Slice:
    """A row filter defined by an SQL ``condition``, with a ``name`` used in feature names."""

    name: str
    condition: str


@dataclass(frozen=True)
class AggregationRule:
    """The statistics to compute for sources whose name contains any of ``words``, or for all sources if empty.

    ``statistics`` maps a feature prefix to ``sum``, ``mean``, ``max``, ``min`` or ``count``.
    """

    statistics: dict[str, str]
    words: tuple[str, ...] = ()

    def covers(self, source: str) -> bool:
        """Return whether the rule matches a source column name (case-insensitive)."""
        return not self.words or any(
            word.upper() in source.upper() for word in self.words
        )


@dataclass(frozen=True)
class Feature:
    """A single column of a feature book."""

    name: str
    source: str
    statistic: str
    slice_no: int


@dataclass(frozen=True)
class BookSpec:
    """The definition of a book with features named ``{prefix}_{source}_{slice}_{suffix}`` for each ``key``."""

    key: str
    suffix: str
    slices: tuple[Slice, ...]
    rules: tuple[AggregationRule, ...]
    exclude: tuple[str, ...] = ()
    upper_case: bool = False

    def rule_for(self, source: str) -> AggregationRule | None:
        """Return the first rule that matches a source column, or None."""
        return next((rule for rule in self.rules if rule.covers(source)), None)

    def sources(self, history: DataFrame) -> list[str]:
        """List the columns of ``history`` to aggregate into features."""
        numeric_cols = numeric_columns(
            history, columns_except(history, (self.key, *self.exclude))
        )
        return [name for name in numeric_cols if self.rule_for(name)]

    def features(self, sources: Sequence[str]) -> list[Feature]:
        """List the features in column order: by source, then slice, then statistic."""
        apply_case = str.upper if self.upper_case else str
        return [
            Feature(
                apply_case(f"{prefix}_{source}_{slice_.name}_{self.suffix}"),
                source,
                statistic,
                slice_no,
            )
            for source in sources
            for slice_no, slice_ in enumerate(self.slices)
            for prefix, statistic in self.rule_for(source).statistics.items()
        ]

    @property
    def in_any_slice(self) -> str:
        """The SQL predicate matching rows that belong to at least one slice."""
        return " OR ".join(f"({slice_.condition})" for slice_ in self.slices)


def recent_month_slices(
    time_col: str, months: Sequence[int], units_per_month: int = 1
) -> tuple[Slice, ...]:
    """Return nested lookback windows ``u3m``, ``u6m``, ... over a time column relative to the application date."""
    return tuple(
        Slice(f"u{span}m", f"{quoted(time_col)} >= {-span * units_per_month}")
        for span in months
    )
