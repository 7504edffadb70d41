"""Exact substring deduplication using super-k-mer partitioning.

A window's *minimiser* is its word n-gram with the lowest hash, so identical windows have identical
minimisers. Consecutive windows that share a minimiser form a *super-k-mer*, which is shuffled to that
minimiser's bucket as a single packed string. Within a bucket, windows are sorted and counted by their
exact words; hashes are used only for partitioning.

Bucket sizes are computed before any text is shuffled. A super-k-mer alone in its bucket contains no
duplicates and is pruned, and hot buckets are salted to reduce skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import lengths_to_row_indices, run_start_mask, sliding_min
from creditloom.llm.documents import (
    KEY,
    KEY_FIELDS,
    Columns,
    select_with_key,
    get_key_columns,
    map_chunks,
)
from creditloom.llm.spans import remove_spans, merge_flat_spans
from creditloom.llm.tables import materialise, materialise_compacted
from creditloom.llm.words import VERBATIM, TokenizedTexts
from creditloom.operators.summaries import null_safe_join

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
PART_ROWS = 1000
BUCKET_CHUNK_BYTES = 4 << 20

_SUPER_KMER_FIELDS = "minimiser long, start int, stop int, sightings int"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _find_super_kmers(
    chunk: pa.RecordBatch, window: int, minimiser_words: int
) -> Columns:
    """Find all super-k-mers. ``sightings`` is 2 if the minimiser recurs within the super-k-mer, otherwise 1."""
    words = TokenizedTexts(chunk["text"], VERBATIM)
    hashes = words.hashes(minimiser_words)
    row_indices, starts = words.windows(window)
    # Pack the position into the low bits so the minimum also gives the argmin; ties go to the leftmost.
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    positions = (
        sliding_min(sort_keys, window - minimiser_words + 1)[starts] & _POSITION_MASK
    ).astype(np.int64)
    minimisers = hashes[positions]

    # Periodic text can keep the same minimiser indefinitely, so split runs to bound their length.
    window_indices = np.arange(len(starts))
    offset_in_run = window_indices - np.maximum.accumulate(
        np.where(run_start_mask(row_indices, minimisers), window_indices, 0)
    )
    is_first_window = offset_in_run % window == 0
    first_windows = np.flatnonzero(is_first_window)
    last_windows = np.flatnonzero(np.roll(is_first_window, -1))
    doc_offsets = words.first[row_indices[first_windows]]
    return get_key_columns(chunk, row_indices[first_windows]) | {
        "minimiser": minimisers[first_windows].view(np.int64),
        "start": starts[first_windows] - doc_offsets,
        "stop": starts[last_windows] + window - doc_offsets,
        "sightings": 1 + (positions[first_windows] != positions[last_windows]),
    }


def _pack_super_kmers(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(chunk["text"], VERBATIM)
    super_kmers = chunk["pieces"].flatten()
    columns = dict(zip(super_kmers.type.names, super_kmers.flatten(), strict=True))
    row_indices = lengths_to_row_indices(chunk["pieces"].value_lengths().to_numpy())
    starts, stops = (
        words.first[row_indices] + columns[name].to_numpy()
        for name in ("start", "stop")
    )
    return (
        get_key_columns(chunk, row_indices)
        | columns
        | {"packed": words.phrases(starts, stops)}
    )


def _count_windows(chunk: pa.RecordBatch, window: int) -> Columns:
    """Sort and count the windows in a chunk of buckets, and return the spans of the duplicates.

    If the chunk contains only part of a bucket, each distinct window in it is also emitted once with its words
    in ``open_window``, for comparison with the rest of the bucket.
    """
    words = TokenizedTexts(chunk["packed"], VERBATIM)
    row_indices, starts = words.windows(window)
    windows = sliding_window_view(words.numbered()[0], window)[starts]
    window_bytes = windows.view(f"S{window * windows.itemsize}").ravel()
    _, unique_indices, inverse, counts = np.unique(
        window_bytes, return_index=True, return_inverse=True, return_counts=True
    )
    is_duplicate = counts[inverse] > 1
    confirmed_spans = merge_flat_spans(
        row_indices[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
    )

    bucket_ids = np.cumsum(run_start_mask(chunk["minimiser"].to_numpy())) - 1
    is_bucket_complete = (
        np.bincount(bucket_ids, chunk["sightings"].to_numpy())[bucket_ids]
        == chunk["bucket_size"].to_numpy()
    )
    unique_indices = unique_indices[~is_bucket_complete[row_indices[unique_indices]]]
    pending_spans = (
        row_indices[unique_indices],
        starts[unique_indices],
        starts[unique_indices] + window,
    )

    span_rows, span_starts, span_stops = map(
        np.concatenate, zip(confirmed_spans, pending_spans, strict=True)
    )
    chunk_to_doc_offsets = chunk["start"].to_numpy()[span_rows] - words.first[span_rows]
    return get_key_columns(chunk, span_rows) | {
        "start": span_starts + chunk_to_doc_offsets,
        "stop": span_stops + chunk_to_doc_offsets,
        "open_window": [None] * len(confirmed_spans[0])
        + words.phrases(*pending_spans[1:]),
    }


def _find_candidate_super_kmers(
    docs: DataFrame, window: int, minimiser_words: int
) -> DataFrame:
    """Return the super-k-mers that may contain a duplicate, with their ``packed`` words and ``bucket_size``."""
    texts = select_with_key(docs, "text")
    find_in_chunk = partial(
        _find_super_kmers, window=window, minimiser_words=minimiser_words
    )
    super_kmers = materialise(
        map_chunks(texts, find_in_chunk, f"{KEY_FIELDS}, {_SUPER_KMER_FIELDS}")
    )
    bucket_sizes = (
        super_kmers.groupBy("minimiser")
        .agg(F.sum("sightings").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    super_kmer_struct = F.struct(
        "minimiser", "start", "stop", "sightings", "bucket_size"
    )
    candidates = super_kmers.join(materialise_compacted(bucket_sizes), "minimiser")
    candidates_by_doc = candidates.groupBy(*KEY).agg(
        F.collect_set(super_kmer_struct).alias("pieces")
    )
    schema = f"{KEY_FIELDS}, {_SUPER_KMER_FIELDS}, bucket_size long, packed binary"
    return map_chunks(
        null_safe_join(texts, candidates_by_doc, KEY), _pack_super_kmers, schema
    )


def _find_repeated_spans(
    candidates: DataFrame, window: int, part_rows: int
) -> DataFrame:
    salt = F.pmod(F.xxhash64(*KEY, "start"), F.ceil(F.col("bucket_size") / part_rows))
    buckets = candidates.repartition("minimiser", salt).sortWithinPartitions(
        "minimiser"
    )
    schema = f"{KEY_FIELDS}, start int, stop int, open_window binary"
    chunk_spans = map_chunks(
        buckets,
        partial(_count_windows, window=window),
        schema,
        "packed",
        BUCKET_CHUNK_BYTES,
    )
    # A pending window appears once per chunk containing it. Confirmed spans pass through, hashed by key to avoid skew.
    is_confirmed = F.isnull("open_window")
    part_count = F.count("*").over(
        Window.partitionBy(
            "open_window", F.when(is_confirmed, F.xxhash64(*KEY, "start"))
        )
    )
    duplicate_spans = chunk_spans.withColumn("parts", part_count).filter(
        is_confirmed | (F.col("parts") > 1)
    )
    return duplicate_spans.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser_words: int = MINIMISER_WORDS,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each row's key, ``n_words``, removed ``spans``, ``n_removed`` and remaining ``text``.

    A word is removed if it is in a sequence of ``window`` words that also occurs elsewhere, in the same or another
    document. All occurrences are removed, based on the original input. Words are compared exactly, ignoring the
    whitespace between them. Duplicate rows count as repeats, null text is treated as empty, text shorter than
    a window is unchanged, and empty input returns an empty result.

    ``minimiser_words`` and ``part_rows`` (rows per salt value in a hot bucket) affect performance but not the result.
    """
    if min(window, minimiser_words, part_rows) < 1:
        raise ValueError("window, minimiser_words and part_rows must be positive")
    candidates = _find_candidate_super_kmers(docs, window, min(minimiser_words, window))
    return remove_spans(
        docs, _find_repeated_spans(candidates, window, part_rows), VERBATIM
    )
