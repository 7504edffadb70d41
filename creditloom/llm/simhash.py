"""Near-duplicate detection using SimHash, with Golay-code fuzzy hashing for candidate generation."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from creditloom.llm.components import connected_components
from creditloom.llm.documents import (
    KEY,
    KEY_FIELDS,
    Columns,
    id_sort_key,
    select_kept_documents,
    select_with_key,
    get_key_columns,
    map_chunks,
)
from creditloom.llm.golay import MAX_DISTANCE, build_error_table, fuzzy_keys
from creditloom.llm.tables import (
    join_group_attributes,
    materialise,
    materialise_compacted,
)
from creditloom.llm.words import LOWER_CASE, TokenizedTexts

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
SHINGLE_SEED = 42
MAX_JOINED_BUCKET = 16


def _compute_fingerprints(chunk: pa.RecordBatch, shingle_words: int) -> Columns:
    words = TokenizedTexts(chunk["text"], LOWER_CASE)
    non_empty_rows = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[non_empty_rows], shingle_words)
    shingle_counts = words.counts[non_empty_rows] - widths + 1
    starts = concat_ranges(words.first[non_empty_rows], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        np.uint64,
        len(shingles),
    )
    offsets = lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(chunk.num_rows, np.uint64)
    for bit in range(FINGERPRINT_BITS):
        majority = 2 * np.add.reduceat(hashes >> bit & 1, offsets) > shingle_counts
        fingerprints[non_empty_rows] |= majority.astype(np.uint64) << bit
    return get_key_columns(chunk) | {"fingerprint": fingerprints.view(np.int64)}


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's key and SimHash ``fingerprint``: the bits set in over half of its XXH64 shingle hashes.

    Shingles are lower-cased word n-grams, including duplicates. Text shorter than ``shingle_words`` forms a
    single shingle, and null or blank text has fingerprint 0.
    """
    fingerprint_chunk = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_chunks(
        select_with_key(docs, "text"),
        fingerprint_chunk,
        f"{KEY_FIELDS}, fingerprint long",
    )


def _find_candidate_buckets(fingerprints: DataFrame) -> DataFrame:
    """Return ``bucket``, ``fingerprint`` and ``members`` for fuzzy keys shared by multiple fingerprints."""
    error_table = build_error_table()

    @F.arrow_udf("array<long>")
    def compute_bucket_keys(values: pa.Array) -> pa.Array:
        row_indices, bucket_keys = fuzzy_keys(values.to_numpy(), error_table)
        return to_list_array(bucket_keys, row_indices, len(values))

    buckets = fingerprints.select(
        "fingerprint", F.explode(compute_bucket_keys("fingerprint")).alias("bucket")
    )
    # Window partitions are bounded: fingerprints are already distinct, and the Golay code limits how many share a key.
    return buckets.withColumn(
        "members", F.count("*").over(Window.partitionBy("bucket"))
    ).filter("members > 1")


def _link_by_self_join(buckets: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        buckets.select("bucket", F.col("fingerprint").alias(name))
        for name in ("one", "other")
    )
    return (
        left.join(right, "bucket")
        .filter(f"one < other AND bit_count(one ^ other) <= {max_distance}")
        .drop("bucket")
    )


def _link_by_multiprobe(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link densely clustered fingerprints in linear time by probing all values within Hamming distance 1 of each.

    At most 65 fingerprints share a probe value. They are all within distance 2 of each other, so linking each
    to the smallest gives the same connected components as linking all pairs.
    """
    flip_masks = F.array(
        F.lit(0).cast("long"),
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(FINGERPRINT_BITS)),
    )
    probes = fingerprints.select(
        F.col("fingerprint").alias("one"), F.explode(flip_masks).alias("flip")
    )
    candidate = (
        F.col("one") if max_distance == 2 else F.when(F.col("flip") == 0, F.col("one"))
    )
    probe_window = Window.partitionBy(F.col("one").bitwiseXOR(F.col("flip")))
    return probes.select(
        "one", F.min(candidate).over(probe_window).alias("other")
    ).filter(f"bit_count(one ^ other) BETWEEN 1 AND {max_distance}")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_joined_bucket: int = MAX_JOINED_BUCKET,
) -> DataFrame:
    """Return edges ``one, other`` between distinct ``fingerprint`` values within ``max_distance``.

    The edges give the same connected components as linking all such pairs. Fingerprints that share a fuzzy key
    are self-joined and verified. Buckets over ``max_joined_bucket`` use multi-probe search, which is also exact.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The fuzzy keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    buckets = materialise_compacted(_find_candidate_buckets(fingerprints))
    is_small_bucket = F.col("members") <= max_joined_bucket
    hot_bucket_members = (
        buckets.filter(~is_small_bucket).select("fingerprint").distinct()
    )
    return _link_by_self_join(buckets.filter(is_small_bucket), max_distance).union(
        _link_by_multiprobe(hot_bucket_members, max_distance)
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and a ``kept`` flag marking the canonical document.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in
    the connected component, nulls last. Null and blank texts are linked like any other. Rows with the same id
    and text get the same result, and empty input returns an empty result. No text is shuffled.
    """
    doc_fingerprints = materialise(fingerprint_documents(docs, shingle_words))
    agg_exprs = F.min(id_sort_key()).alias("first"), F.count("*").alias("rows")
    fingerprint_groups = materialise_compacted(
        doc_fingerprints.groupBy("fingerprint").agg(*agg_exprs)
    )
    roots = connected_components(
        link_fingerprints(fingerprint_groups, max_distance)
    ).toDF("fingerprint", "root")

    members = materialise(
        join_group_attributes(fingerprint_groups, roots, ["fingerprint"]).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = (
        members.groupBy("root")
        .agg(F.min("first").alias("keeper"), F.sum("rows").alias("size"))
        .filter("size > 1")
    )
    canonical_keys = join_group_attributes(
        members, components, ["root"], "inner"
    ).select("fingerprint", "keeper")
    canonical_key = F.coalesce("keeper", id_sort_key())
    return join_group_attributes(
        doc_fingerprints, canonical_keys, ["fingerprint"]
    ).select(
        *KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == id_sort_key()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per component found by :func:`find_near_duplicates`, preserving all columns."""
    return select_kept_documents(docs, find_near_duplicates(docs, **options))
