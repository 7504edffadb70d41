"""Lookups of fitted per-category values, including lookup tables too large to broadcast."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import column, map_values
from creditloom.operators.columns import require_columns
from creditloom.operators.fitted import FittedTransformer
from creditloom.operators.summaries import collect_summary

MAX_INLINE_BYTES = 32 * 1024
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ENTRY_OVERHEAD_BYTES = 64
# Minimum fraction of rows for a value to qualify as a hot key.
MIN_HOT_KEY_FRACTION = 1e-4
# Maximum cells (rows x columns) sorted per shuffle join task. Compressed size is a poor estimate for sparse rows.
MAX_CELLS_PER_TASK = 16_000_000


@dataclass(frozen=True)
class Lookup(FittedTransformer):
    """A lookup table ``feature, category, entry`` with at most one row per feature and category."""

    features: list[str]
    entries: DataFrame

    @staticmethod
    def entry_column(feature: str) -> str:
        """Return the name of the column that :meth:`transform` adds for a feature."""
        return f"_entry_{feature}"

    @cached_property
    def _bytes(self) -> dict[str, int]:
        entry_bytes = (
            F.octet_length("category")
            + F.octet_length(F.col("entry").cast("string"))
            + ENTRY_OVERHEAD_BYTES
        )
        return dict(
            collect_summary(
                self.entries.groupBy("feature").agg(F.sum(entry_bytes)), "features"
            )
        )

    @cached_property
    def _inlined(self) -> dict[str, dict]:
        """The per-feature mappings that are small enough to inline as literals in the query plan."""
        mappings = {
            name: {}
            for name in self.features
            if self._bytes.get(name, 0) <= MAX_INLINE_BYTES
        }
        inline_df = self.entries.filter(F.col("feature").isin(*mappings)).select(
            "feature", "category", "entry"
        )
        for name, category, entry in collect_summary(inline_df, "entries"):
            mappings[name][category] = entry
        return mappings

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each feature's entry (null for unknown values) without dropping or duplicating rows.

        Depending on their measured size, a feature's entries are inlined, broadcast, or added with a salted join.
        """
        require_columns(df, self.features)
        join_features = [name for name in self.features if name not in self._inlined]
        shuffle_features = [
            name for name in join_features if self._bytes[name] > MAX_BROADCAST_BYTES
        ]
        num_tasks = _join_task_count(df) if shuffle_features else 0
        hot_key_hashes = _find_hot_key_hashes(df, shuffle_features, num_tasks)
        for name in join_features:
            lookup_df = self.entries.filter(F.col("feature") == name).select(
                F.col("category").alias("_category"),
                F.col("entry").alias(self.entry_column(name)),
            )
            join_key = column(name).cast("string")
            if name in hot_key_hashes:
                df = _salted_join(
                    df, join_key, lookup_df, hot_key_hashes[name], num_tasks
                )
            else:
                df = df.join(
                    F.broadcast(lookup_df), join_key == F.col("_category"), "left"
                ).drop("_category")
        entry_type = self.entries.schema["entry"].dataType
        return df.withColumns(
            {
                self.entry_column(name): map_values(column(name), mapping, entry_type)
                for name, mapping in self._inlined.items()
            }
        )


def _join_task_count(df: DataFrame) -> int:
    """Return the task count needed to stay within ``MAX_CELLS_PER_TASK``, or the default parallelism if higher."""
    min_tasks = math.ceil(df.count() * len(df.columns) / MAX_CELLS_PER_TASK)
    return max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)


def _find_hot_key_hashes(
    df: DataFrame, features: list[str], num_tasks: int
) -> dict[str, list[int]]:
    """Return, per feature, the hashes of all keys with too many rows for one task. May include false positives."""
    if not features:
        return {}
    support = max(1 / num_tasks / 2, MIN_HOT_KEY_FRACTION)
    hashes_df = df.select(
        *(
            F.xxhash64(column(name).cast("string")).alias(f"_{i}")
            for i, name in enumerate(features)
        )
    )
    return dict(
        zip(
            features,
            hashes_df.freqItems(hashes_df.columns, support).first(),
            strict=True,
        )
    )


def _salted_join(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    hot_key_hashes: list[int],
    num_tasks: int,
) -> DataFrame:
    """Left-join ``lookup_df``, salting hot keys to reduce skew and replicating their entries for every salt value."""
    salt = F.when(
        F.xxhash64(join_key).isin(hot_key_hashes), F.spark_partition_id() % num_tasks
    ).otherwise(0)
    max_salt = F.when(
        F.xxhash64("_category").isin(hot_key_hashes), num_tasks - 1
    ).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), max_salt))
    )
    salted_df = df.withColumn("_salt", salt).repartition(num_tasks, join_key, "_salt")
    conditions = [join_key == F.col("_category"), F.col("_salt") == F.col("_copy")]
    joined_df = salted_df.join(
        replicated_df.repartition(num_tasks, "_category", "_copy").hint("merge"),
        conditions,
        "left",
    )
    return joined_df.drop("_category", "_salt", "_copy")
