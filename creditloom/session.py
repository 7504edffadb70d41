"""Spark session configuration, caching, checkpointing and concurrent job submission."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_ENV_VAR = "CREDITLOOM_LOCAL_FOLDER"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Limits on how much data a single shuffle task should sort or aggregate.
MAX_ROWS_PER_SHUFFLE_TASK = 250_000
MAX_CELLS_PER_SHUFFLE_PARTITION = 16_000_000

WIDE_TABLE_DEFAULTS = {
    # Wide tables generate large methods. The JVM won't JIT-compile those over 8000 bytes, so Spark must split them.
    METHOD_LIMIT_SETTING: "8000",
    # Spark sizes partitions by compressed bytes, but history tables and feature books are at least 10x larger in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# These only tune performance and memory use, so the library also works with an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **WIDE_TABLE_DEFAULTS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for wide feature tables. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("creditloom").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_wide_table_defaults(spark: SparkSession) -> None:
    """Apply the wide-table tuning defaults to an existing session without overriding explicit settings."""
    for setting, value in WIDE_TABLE_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets the folder named by the environment
    variable ``CREDITLOOM_LOCAL_FOLDER``, or else one within its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that the whole cluster shares"
        )
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    sc.setCheckpointDir(os.environ.get(LOCAL_FOLDER_ENV_VAR, default_dir))
    return sc.getCheckpointDir()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )


def with_settings(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the configuration of ``spark`` plus ``overrides``, leaving other jobs unaffected."""
    session = spark.newSession()
    for setting, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(setting, value)
    return session


def get_session_for_size(spark: SparkSession, rows: int, columns: int) -> SparkSession:
    """Return a session with enough shuffle partitions to keep tasks bounded for a table of this size.

    Spark coalesces small shuffle partitions, but never splits those of an aggregation or a window. Unlike
    repartitioning, raising the shuffle partition count preserves map-side aggregation.
    """
    partitions = math.ceil(
        max(
            rows / MAX_ROWS_PER_SHUFFLE_TASK,
            rows * columns / MAX_CELLS_PER_SHUFFLE_PARTITION,
        )
    )
    return (
        with_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(partitions)})
        if partitions > get_parallelism(spark)
        else spark
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and truncate its lineage, so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    The jobs inherit the caller's job group, tags and scheduler pool, so cancellation works as usual.
    """
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(1, len(wrapped_jobs))) as pool:
        futures = [pool.submit(job) for job in wrapped_jobs]
        return [future.result() for future in futures]
