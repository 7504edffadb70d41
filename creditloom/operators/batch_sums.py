"""Distributed sums of small matrices computed with NumPy from each batch of rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Summand = Callable[[np.ndarray], np.ndarray]


def sum_over_batches(
    df: DataFrame, summand: Summand, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``summand(values)`` over all batches; ``values`` has one row per numeric column, with NaN for null.

    Each task uses matrix multiplication on its partition, which is much faster than one aggregate per column
    pair, and Spark sums the partial results element-wise. ``summand`` must be a local function that
    uses only NumPy, because this package is not installed on the executors.
    """

    def unpack(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.array(
            [values.to_numpy(zero_copy_only=False) for values in batch.columns],
            dtype=float,
        )

    return _sum_matrices(_with_positional_names(df), unpack, summand, shape)


def pack_blocks(df: DataFrame) -> DataFrame:
    """Pack each batch of numeric rows into one binary row, so repeated passes avoid per-value conversion."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.array(
                [values.to_numpy(zero_copy_only=False) for values in batch.columns],
                dtype=float,
            )
            yield pa.record_batch({"lines": [len(block)], "block": [block.tobytes()]})

    return _with_positional_names(df).mapInArrow(pack, "lines bigint, block binary")


def sum_over_blocks(
    blocks: DataFrame, summand: Summand, shape: tuple[int, int]
) -> np.ndarray:
    """Like :func:`sum_over_batches`, but for the output of :func:`pack_blocks`."""

    def unpack(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for n_fields, block in zip(*batch.columns, strict=True):
            yield np.frombuffer(block.as_py()).reshape(n_fields.as_py(), -1)

    return _sum_matrices(blocks, unpack, summand, shape)


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def _sum_matrices(
    df: DataFrame,
    unpack: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    summand: Summand,
    shape: tuple[int, int],
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for values in unpack(batch):
                total += summand(values)
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    cells, sums = (
        df.mapInArrow(sum_partition, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
        .columns
    )
    return np.bincount(cells.to_numpy(), sums.to_numpy(), shape[0] * shape[1]).reshape(
        shape
    )
