"""A merge-on-read Parquet table that receives upserts from a streaming aggregation.

Spark's state store aggregates each input row exactly once and emits updated aggregates for the keys that a
batch changed. These are written as a separate part, so write cost scales with the changes rather than the
table size. Readers take the latest row per key. To limit the number of parts, the most recent ones are
compacted; a large older part is rewritten only once subsequent changes approach its size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from creditloom.operators.summaries import broadcast_if_small, null_safe_join
from creditloom.sources.files import Location

MAX_PARTS = 8
# Compaction includes a part if it has at most this many times the total rows of the newer parts already selected.
MERGE_RATIO = 2
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def with_trigger(
    writer: DataStreamWriter, trigger_interval: str | None
) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"1 minute"``, or an available-now trigger if no interval is given."""
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


@dataclass(frozen=True)
class UpsertTable:
    """A table at ``location`` that is unique on ``keys``. The streaming checkpoint is stored in the same directory."""

    location: Location
    keys: Sequence[str]
    max_parts: int = MAX_PARTS

    @property
    def _contents(self) -> Location:
        """The manifest listing the last batch ID, active parts and their row counts. Replacing it commits a batch."""
        return self.location / "contents.json"

    def follow(
        self, aggregated_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting the updated rows of a streaming aggregation, resuming from the checkpoint if it exists."""
        checkpoint = self.location / "checkpoint"
        if not checkpoint.exists():
            self._contents.write_json(
                {"batch": -1, "parts": {}, "schema": aggregated_df.schema.jsonValue()}
            )
        # State is retained for every key ever seen, so default to RocksDB to keep it off the heap.
        if aggregated_df.sparkSession.conf.get(STATE_STORE_SETTING, None) is None:
            aggregated_df.sparkSession.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            self._store
        )
        return with_trigger(
            writer.option("checkpointLocation", checkpoint.path), trigger_interval
        ).start()

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        manifest = self._contents.read_json()
        return self._newest_rows(manifest["parts"], manifest["schema"]).drop("_batch")

    def _newest_rows(self, parts: Mapping[str, int], schema: dict) -> DataFrame:
        """Return the latest row per key across ``parts``, which must be ordered oldest first.

        The oldest part is only filtered, and avoids a shuffle when the changed keys are small enough to broadcast.
        """
        reader = self.location.spark.read.schema(
            StructType.fromJson(schema).add("_batch", "long")
        )
        paths = [(self.location / part).path for part in parts]
        base_df = reader.parquet(*paths[:1])
        updates_df = reader.parquet(*paths[1:])
        if len(parts) <= 1:
            return base_df
        updated_keys_df = broadcast_if_small(
            updates_df.select(*self.keys), sum(list(parts.values())[1:])
        )
        # A key has at most one row per part.
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        latest_df = (
            updates_df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
        )
        return null_safe_join(
            base_df, updated_keys_df, self.keys, "left_anti"
        ).unionByName(latest_df)

    def _write_part(self, name: str, df: DataFrame) -> dict[str, int]:
        return {name: (self.location / name).write_table(df).count()}

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        manifest = self._contents.read_json()
        if batch_id <= manifest["batch"]:
            # Batch replayed after a restart: the rows are already written, but Spark must compute them to commit its state.
            updates_df.write.format("noop").mode("append").save()
            return
        versioned_df = updates_df.withColumn("_batch", F.lit(batch_id).cast("long"))
        parts = manifest["parts"] | self._write_part(
            f"changes-{batch_id}", versioned_df
        )
        if len(parts) > self.max_parts:
            parts_to_compact: dict[str, int] = {}
            for name, row_count in reversed(parts.copy().items()):
                if len(parts_to_compact) >= 2 and row_count > MERGE_RATIO * sum(
                    parts_to_compact.values()
                ):
                    break
                parts_to_compact = {name: parts.pop(name)} | parts_to_compact
            parts |= self._write_part(
                f"merged-{batch_id}",
                self._newest_rows(parts_to_compact, manifest["schema"]),
            )
        self._contents.write_json(manifest | {"batch": batch_id, "parts": parts})
