"""Category grouping based on analyst-defined rules.

Rules are a table ``feature, category, group_name`` with at most one row per feature and category.
They are applied once, not transitively, and a value without a rule maps to itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column
from creditloom.operators.fitted import FittedTransformer
from creditloom.operators.lookup import Lookup
from creditloom.operators.statistics import value_counts


def with_group(counts_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``group_name`` to a DataFrame already aggregated by ``feature`` and ``category``."""
    joined_df = counts_df.join(
        rules.select("feature", "category", "group_name"),
        ["feature", "category"],
        "left",
    )
    return joined_df.withColumn("group_name", F.coalesce("group_name", "category"))


@dataclass(frozen=True)
class CategoryGrouping(FittedTransformer):
    """Replaces each feature with ``{prefix}{feature}``, the group assigned to its value during fitting.

    Values not seen in the training data pass through unchanged, even if a rule exists for them.
    """

    groups: Lookup
    prefix: str = "tfb_"

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], rules: DataFrame) -> Self:
        """Build the category-to-group lookup for every value that occurs in ``df``."""
        categories_df = value_counts(df, features, "string").selectExpr(
            "feature", "value AS category"
        )
        return cls(
            Lookup(
                list(features),
                with_group(categories_df, rules).withColumnRenamed(
                    "group_name", "entry"
                ),
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the group columns and drop the original features."""
        entry_cols = {name: Lookup.entry_column(name) for name in self.groups.features}
        group_exprs = {
            self.prefix
            + name: F.coalesce(column(entry_col), column(name).cast("string"))
            for name, entry_col in entry_cols.items()
        }
        return (
            self.groups.transform(df)
            .withColumns(group_exprs)
            .drop(*entry_cols, *entry_cols.values())
        )
