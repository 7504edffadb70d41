"""A hash-partitioned table that supports small key lookups without a full scan or shuffle."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.operators.fitted import STATE_FILE, FittedTransformer
from creditloom.operators.summaries import broadcast_if_small, collect_summary
from creditloom.sources.files import Location

ROWS_PER_BUCKET = 4_000_000
MAX_LISTED_KEYS = 200
_BUCKET_COLUMN = "key_bucket"


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(num_buckets))


@dataclass(frozen=True)
class KeyedTable(FittedTransformer):
    """A narrow table with one row per integer ``key``, partitioned by key hash and sorted by key within each bucket."""

    key: str
    buckets: int
    rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> Self:
        """Create a keyed table, deriving the number of buckets from the row count."""
        num_buckets = df.count() // rows_per_bucket + 1
        return cls(
            key,
            num_buckets,
            df.withColumn(_BUCKET_COLUMN, _hash_bucket(key, num_buckets)),
        )

    def write(self, location: Location) -> None:
        """Write one sorted file per bucket."""
        sorted_df = self.rows.repartition(_BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN, self.key
        )
        (location / "rows").write_table(sorted_df, partition_by=[_BUCKET_COLUMN])
        state = {
            "key": self.key,
            "buckets": self.buckets,
            "schema": self.rows.schema.jsonValue(),
        }
        (location / STATE_FILE).write_json(state)

    @classmethod
    def load(cls, location: Location) -> Self:
        """Load a table saved by :meth:`save`."""
        state = (location / STATE_FILE).read_json()
        return cls(
            state["key"],
            state["buckets"],
            (location / "rows").read_table(StructType.fromJson(state["schema"])),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Left-join the stored columns onto a batch, with nulls for unmatched keys.

        Partition pruning limits the scan to the batch's buckets. For a short key list, predicate pushdown also skips
        Parquet pages. Stored rows are filtered to the batch's keys before any shuffle, unless there are too many keys
        to broadcast.
        """
        keys = df.select(self.key).distinct()
        counts = dict(
            collect_summary(
                keys.groupBy(_hash_bucket(self.key, self.buckets)).count(), "buckets"
            )
        )
        lookup_df = self.rows.filter(F.col(_BUCKET_COLUMN).isin(*counts)).drop(
            _BUCKET_COLUMN
        )
        num_keys = sum(counts.values())
        if num_keys <= MAX_LISTED_KEYS:
            lookup_df = lookup_df.filter(
                F.col(self.key).isin([key for (key,) in collect_summary(keys, "keys")])
            )
        else:
            lookup_df = lookup_df.join(
                broadcast_if_small(keys, num_keys), self.key, "left_semi"
            )
        return df.join(broadcast_if_small(lookup_df, num_keys), self.key, "left")
