"""Checkpoint corpus pipeline stages so that an interrupted run resumes after the last completed stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom import __version__
from creditloom.llm.queries import read_table
from creditloom.sources.files import Location, digest

INPUT_TABLES = ("documents", "labels", "benchmark")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Apply the named ``stages`` to the documents in ``corpus_dir``, saving each output under ``checkpoint_dir``.

    A completed stage writes a manifest to ``receipts/<name>.json`` with its output count in ``rows``. It is skipped
    only if the corpus files, upstream stages and its own output files are unchanged, so partial or stale tables
    are never reused. Stages are identified by name: after changing one, rename it or use a new ``checkpoint_dir``.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("Every stage needs a name of its own")
    corpus = Location(spark, corpus_dir)
    checkpoints = Location(spark, checkpoint_dir)
    docs = read_table(spark, corpus_dir, "documents")
    lineage = [
        __version__,
        *((corpus / f"{name}.parquet").fingerprint() for name in INPUT_TABLES),
    ]
    for name, stage in stages:
        target = checkpoints / name
        manifest_file = checkpoints / "receipts" / f"{name}.json"
        manifest = manifest_file.read_json() if manifest_file.exists() else {}
        if (
            manifest.get("origin") == digest(lineage)
            and manifest["files"] == target.fingerprint()
        ):
            docs = target.read_table(StructType.fromJson(manifest["schema"]))
        else:
            docs = target.write_table(stage(spark, docs, corpus_dir))
            metadata = {
                "origin": digest(lineage),
                "files": target.fingerprint(),
                "schema": docs.schema.jsonValue(),
            }
            manifest = {"rows": docs.count()} | metadata
            manifest_file.write_json(manifest)
        lineage += [name, manifest["files"]]
    return docs
