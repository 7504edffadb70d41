"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Run with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT``. The folder contains the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage preserves all input columns, regardless of their
names, and returns an empty result for empty input. With ``--workspace FOLDER``, an interrupted run resumes
after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.exact_dedup import drop_exact_duplicates
from creditloom.llm.mixing import mix_documents
from creditloom.llm.quality import drop_low_quality
from creditloom.llm.queries import (
    WHITESPACE_DEDUP_OPTIONS,
    SOURCE_MIX,
    document_site,
    read_table,
)
from creditloom.llm.resuming import run_with_checkpoints
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.session import build_session
from creditloom.sources.files import scratch_location


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return drop_low_quality(
        docs, read_table(spark, corpus_dir, "labels"), *document_site()
    )


def deduplicate_exactly(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate texts differing only in whitespace, keeping the longest, then the lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs, **WHITESPACE_DEDUP_OPTIONS)


def deduplicate_nearly(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, numbering each document's copies in ``copy``."""
    return mix_documents(docs, SOURCE_MIX)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, with each stage reading the previous output from shared scratch storage."""
    docs = read_table(spark, corpus_dir, "documents")
    workspace = scratch_location(spark)
    for name, stage in STAGES:
        docs = (workspace / name).write_table(stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    """Write the training mix of a corpus folder to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where to write the mix; it must not exist yet")
    parser.add_argument(
        "--workspace",
        help="shared folder that keeps each stage's result, so that a rerun resumes",
    )
    args = parser.parse_args()
    spark = build_session()
    corpus_dir = args.corpus
    workspace = args.workspace
    mixed_df = (
        run_with_checkpoints(spark, STAGES, corpus_dir, workspace)
        if workspace
        else run(spark, corpus_dir)
    )
    mixed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
