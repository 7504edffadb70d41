"""Shared utilities for document operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they
need and return one narrow row per input row, so extra columns never cause name collisions. Results include
:data:`KEY` (the id and a text hash), which works as a join key to the input even with null or duplicate ids.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import iter_chunks
from creditloom.llm.tables import prepare_join_side, materialise_compacted

KEY = ("doc_id", "text_hash")
KEY_FIELDS = "doc_id long, text_hash long"
# A task's working memory is tens of times this size, or the size of its longest text if that is larger.
CHUNK_BYTES = 1 << 20
# Spark's default Arrow batch size suits short rows. With whole documents it uses far more off-heap memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Columns = Mapping[str, Any]


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select :data:`KEY` and the given columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def get_key_columns(
    chunk: pa.RecordBatch, row_indices: Any = None
) -> dict[str, pa.Array]:
    """Return the :data:`KEY` columns of a chunk, optionally taking only the rows at ``row_indices``."""
    return {
        name: chunk[name] if row_indices is None else chunk[name].take(row_indices)
        for name in KEY
    }


def id_sort_key(*leading_cols: Column | str) -> Column:
    """Return a sort key that orders keyed rows by ``leading_cols``, then by id with nulls last."""
    return F.struct(*leading_cols, F.isnull("doc_id").alias("unnamed"), *KEY)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    size_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded chunks on the executors; it must return one array per ``schema_ddl`` field."""
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size_col, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _join_on_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = prepare_join_side(keys.select(*KEY).distinct())
    join_condition = docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (
        F.xxhash64(docs["text"]) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on :data:`KEY`, preserving all columns of ``docs``."""
    return _join_on_key(docs, excluded_keys, "left_anti")


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that an operator flagged as ``kept``, deduplicated by id and text."""
    key_counts = keep_flags.groupBy(*KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialise_compacted(key_counts.where("NOT kept OR rows > 1"))
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return exclude_by_key(docs, affected_keys)
    duplicates = select_with_key(
        _join_on_key(docs, duplicate_keys, "left_semi"), F.struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy(*KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return exclude_by_key(docs, affected_keys).union(deduplicated)
