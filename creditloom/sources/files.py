"""Storage locations on any file system Spark supports: local, HDFS or an object store."""

import hashlib
import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.session import (
    run_concurrently,
    get_checkpoint_dir,
    get_session_for_size,
    get_parallelism,
    with_settings,
)

HISTORY_FOLDER = "_history"
_HIDDEN_FILE_PREFIXES = ("_", ".")
# Hadoop globs can't negate a prefix, so enumerate the patterns for names that don't start with "part-".
_NON_PART_FILE_GLOB = "{[!p]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"
# With a thousand mostly null columns, dictionary encoding and level histograms are slow and save little space.
_SPARSE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}
_COUNT_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    # With aggregate pushdown each file yields one row, so few tasks are needed and codegen isn't worth the overhead.
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.subexpressionElimination.enabled": "false",
}
_locks: dict[str, AbstractContextManager] = {}


@dataclass(frozen=True)
class Location:
    """A path on shared storage. Use ``location / "name"`` to get a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark has no wrapper for."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def lock(self) -> AbstractContextManager:
        """Return the lock that serializes writes to this path across this application's threads."""
        return _locks.setdefault(self.path, threading.RLock())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def fingerprint(self) -> str | None:
        """Hash the names, sizes and modification times of the data files without reading their contents.

        For a folder, Spark lists the files and aggregates their metadata on the executors, so only one row is collected.
        """
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        status = fs.getFileStatus(path)
        if status.isFile():
            return digest(
                [path.getName(), status.getLen(), status.getModificationTime()]
            )
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        agg_exprs = (
            "count(*)",
            "bit_xor(xxhash64(substring_index(path, '/', -2), length, modificationTime))",
        )
        return digest(
            files.coalesce(get_parallelism(self.spark)).selectExpr(*agg_exprs).collect()
        )

    def write_json(self, document: Any) -> None:
        """Write a small JSON document to a temporary file and rename it, so readers never see a partial write."""
        fs, path = self._resolve()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(fs, temp_path, path, options)

    def read_json(self) -> Any:
        """Read a document written by :meth:`write_json`."""
        fs, path = self._resolve()
        if not fs.exists(path):
            raise FileNotFoundError(f"Nothing is saved at {self.path}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_table(
        self,
        df: DataFrame,
        files: int | None = None,
        partition_by: Sequence[str] = (),
        sparse: bool = False,
    ) -> DataFrame:
        """Write a Parquet table, replacing any existing one, and return a DataFrame that reads from it.

        An existing table stays readable until the new one is fully staged, and is then archived in the sibling
        ``_history`` folder. Raises ``FileExistsError`` if the folder contains anything other than a table. Each task
        writes its own file, so limit ``files`` only for small tables. Use ``sparse`` for tables with many mostly
        null numeric columns.
        """
        allowed_prefixes = (
            *_HIDDEN_FILE_PREFIXES,
            *(f"{name}=" for name in partition_by),
        )
        if unexpected := [
            name
            for name in self._names_but_parts()
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected[0]}, which is not part of a table written by Spark"
            )
        writer = (df.coalesce(files) if files else df).write.partitionBy(*partition_by)
        writer = writer.options(**_SPARSE_OPTIONS) if sparse else writer
        if self.exists():
            parent, _, name = self.path.rstrip("/").rpartition("/")
            history_entry = (
                Location(self.spark, parent or ".")
                / HISTORY_FOLDER
                / f"{name}-{uuid.uuid4().hex}"
            )
            writer.parquet((history_entry / "staged").path)
            self._move_to(history_entry / "replaced")
            (history_entry / "staged")._move_to(self)
            self.spark.catalog.refreshByPath(self.path)
        else:
            writer.parquet(self.path)
        return self.read_table(df.schema)

    def _names_but_parts(self) -> list[str]:
        """List entry names other than ``part-*`` files, which can be numerous and so are filtered out in the JVM."""
        fs, path = self._resolve()
        non_part_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(
            _NON_PART_FILE_GLOB
        )
        statuses = fs.listStatus(path, non_part_filter) if fs.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def _move_to(self, target: "Location") -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently, each to a subfolder named after it."""
        writes = [partial((self / name).write_table, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path. Passing ``schema`` skips the schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def read_for_counts(self) -> DataFrame:
        """Read the table with aggregate pushdown, so that ``count`` uses the exact counts in the Parquet footers.

        Use this only for numeric columns: footers omit statistics for columns with very long strings. The table
        is read in a separate session so that other jobs keep their settings.
        """
        return with_settings(self.spark, _COUNT_PUSHDOWN_SETTINGS).read.parquet(
            self.path
        )

    def read_for_shuffles(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table with the shuffle partition count scaled to its size, keeping the data per task bounded."""
        df = self.read_table(schema)
        session = get_session_for_size(self.spark, df.count(), len(df.columns))
        return (
            df
            if session is self.spark
            else Location(session, self.path).read_table(df.schema)
        )


def digest(value: Any) -> str:
    """Return a short, stable hash of a value composed of lists, numbers, strings and dataclasses."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:20]


def application_location(spark: SparkSession) -> Location:
    """Return this Spark application's folder under the shared checkpoint directory."""
    return (
        Location(spark, get_checkpoint_dir(spark))
        / "creditloom"
        / spark.sparkContext.applicationId
    )


def scratch_location(spark: SparkSession) -> Location:
    """Return a unique scratch location on shared storage."""
    return application_location(spark) / "scratch" / uuid.uuid4().hex
