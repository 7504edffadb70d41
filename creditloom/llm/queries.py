"""Queries that run each text operator with its production settings, given ``(spark, corpus_dir)``.

The directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every query returns one
row per document, with long outputs replaced by their SHA-256 digests.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.decontamination import find_contamination
from creditloom.llm.exact_dedup import find_exact_duplicates, without_blanks
from creditloom.llm.licenses import scan_licenses
from creditloom.llm.lm_scoring import LanguageModel
from creditloom.llm.mixing import MixConfig, allocate_copies, round_robin_weights
from creditloom.llm.quality import classify_quality
from creditloom.llm.simhash import find_near_duplicates
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.llm.toxicity import ToxicityModel, estimate_toxic_prior
from creditloom.llm.words import WHITESPACE_PATTERN

SQL_FOLDER = Path(__file__).with_name("sql")

WHITESPACE_DEDUP_OPTIONS = {"normalise": without_blanks, "prefer_longest": True}
SOURCE_MIX = MixConfig(round_robin_weights((3, 1, 2)), budget=1.5, max_copies=2)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since the documents have no URL."""
    return F.col("source"), F.col("lang")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its component, linking at Hamming distance <= 2."""
    components = find_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return components.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return sampled word counts per document for round-robin source weights 3, 1, 2 and a 150% corpus budget."""
    allocations = allocate_copies(
        read_table(spark, corpus_dir, "documents"), SOURCE_MIX
    )
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, keeping the longest in each group."""
    digest = F.sha2("content", 256).alias("text_sha256")
    dedup_results = find_exact_duplicates(
        read_table(spark, corpus_dir, "documents"),
        **WHITESPACE_DEDUP_OPTIONS,
        details=[digest],
    )
    return dedup_results.drop("text_hash")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether it is kept."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, *document_site()).drop("text_hash")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence and hash the remaining words, joined by single spaces."""
    cleaned = remove_repeated_passages(read_table(spark, corpus_dir, "documents"))
    normalised_text = F.trim(F.regexp_replace("text", f"{WHITESPACE_PATTERN}+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score all documents with a hidden Markov model and a unigram model trained on six of seven folds."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, 7)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.transform(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matched items."""
    contamination = find_contamination(
        *(read_table(spark, corpus_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the matched notices and their word spans as JSON."""
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("matches").cast("long").alias("n_matches"),
        F.to_json("matches").alias("matches"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on four of five folds."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(0, 5)
    train_docs = docs.filter(~held_out)
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    model = ToxicityModel.fit(
        train_docs, labels.filter("toxic = 1"), estimate_toxic_prior(train_docs, labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
