"""Detect benchmark contamination in training text using one FM-index per corpus shard.

Each task indexes its own documents shard by shard and searches for the benchmark's n-grams, so no corpus text
is shuffled. The benchmark is broadcast in size-bounded blocks, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from creditloom.llm.documents import (
    KEY,
    KEY_FIELDS,
    Columns,
    select_with_key,
    get_key_columns,
    map_chunks,
    exclude_by_key,
)
from creditloom.llm.fm_index import FmIndex
from creditloom.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    merge_flat_spans,
    to_span_lists,
    count_covered_words,
)
from creditloom.llm.tables import materialise
from creditloom.llm.words import ALPHANUMERIC, TokenizedTexts
from creditloom.operators.summaries import null_safe_join

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20


class _NgramIndex(NamedTuple):
    """The distinct n-grams in a block of benchmark items.

    N-gram ``i`` is ``words[starts[i]:stops[i]]`` and occurs in ``items[item_offsets[i]:item_offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _build_ngram_index(block: pa.Table, window: int) -> _NgramIndex:
    words = TokenizedTexts(block["text"].combine_chunks(), ALPHANUMERIC)
    ngram_sizes = np.minimum(words.counts, window)
    ngram_counts = np.where(ngram_sizes > 0, words.counts - ngram_sizes + 1, 0)
    items = lengths_to_row_indices(ngram_counts)
    starts = concat_ranges(words.first[:-1], ngram_counts)
    stops = starts + ngram_sizes[items]
    ngram_ids = (
        pa.array(words.phrases(starts, stops), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    sort_order = np.argsort(ngram_ids)
    offsets = lengths_to_offsets(np.bincount(ngram_ids))
    unique_indices = sort_order[offsets[:-1]]
    word_ids, vocabulary = words.numbered()
    item_ids = block["item_id"].combine_chunks()
    return _NgramIndex(
        vocabulary,
        word_ids,
        starts[unique_indices],
        stops[unique_indices],
        offsets,
        items[sort_order],
        item_ids,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _search_shard(shard: pa.RecordBatch, shared: Broadcast) -> Columns:
    ngrams = _NgramIndex(*shared.value)
    words = TokenizedTexts(shard["text"], ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    # Append a unique sentinel to each document so matches cannot cross document boundaries.
    row_indices = np.arange(shard.num_rows)
    index = FmIndex(np.insert(word_ids, words.first[1:], len(vocabulary) + row_indices))
    document_starts = words.first[:-1] + row_indices

    shard_word_ids = pc.index_in(ngrams.vocabulary, vocabulary).fill_null(-1).to_numpy()
    first_rows, match_counts = index.search(
        shard_word_ids[ngrams.words], ngrams.starts, ngrams.stops
    )
    ngram_ids = lengths_to_row_indices(match_counts)
    positions = index.locate(concat_ranges(first_rows, match_counts))
    doc_indices = np.searchsorted(document_starts, positions, side="right") - 1
    starts = positions - document_starts[doc_indices]
    spans = merge_flat_spans(
        doc_indices, starts, starts + (ngrams.stops - ngrams.starts)[ngram_ids]
    )

    doc_indices, ngram_ids = _distinct_pairs(doc_indices, ngram_ids)
    item_counts = np.diff(ngrams.item_offsets)[ngram_ids]
    items = ngrams.items[concat_ranges(ngrams.item_offsets[ngram_ids], item_counts)]
    doc_indices, items = _distinct_pairs(np.repeat(doc_indices, item_counts), items)
    return get_key_columns(shard) | {
        "n_words": words.counts,
        "spans": to_span_lists(*spans, shard.num_rows),
        "item_ids": to_list_array(
            ngrams.item_ids.take(items), doc_indices, shard.num_rows
        ),
    }


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect benchmark items one block at a time, each at most ``block_bytes`` excluding its largest item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_block_bytes = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_block_bytes <= block_bytes:
            return (items.filter(block_id == i).toArrow() for i in range(num_blocks))
        num_blocks = math.ceil(num_blocks * largest_block_bytes / block_bytes)


def _search_block(
    docs: DataFrame, block: pa.Table, window: int, shard_bytes: int
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_ngram_index(block, window))
    )
    schema_ddl = (
        f"{KEY_FIELDS}, n_words long, spans {SPANS_TYPE}, item_ids array<string>"
    )
    return map_chunks(
        select_with_key(docs, "text"),
        partial(_search_shard, shared=broadcast_index),
        schema_ddl,
        chunk_bytes=shard_bytes,
    )


def _merge_hits(hits: DataFrame, extra_hits: list[DataFrame]) -> DataFrame:
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(f"further_{name}")
        for name in ("spans", "item_ids")
    ]
    joined = null_safe_join(
        hits,
        reduce(DataFrame.union, extra_hits).groupBy(*KEY).agg(*agg_exprs),
        KEY,
        "left",
    )
    spans, item_ids = (
        F.coalesce(F.concat(name, f"further_{name}"), name)
        for name in ("spans", "item_ids")
    )
    return joined.select(
        *KEY, "n_words", merge_spans(spans).alias("spans"), item_ids.alias("item_ids")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's key, ``n_words``, matched ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` flag.

    ``benchmark`` has columns ``item_id`` and ``text``. Matching ignores ASCII case and punctuation. A word is a
    hit if it falls within a match of ``window`` consecutive words from an item, or of an entire shorter item.
    A document is contaminated if it has hits covering at least ``min_hit_percent`` of its words. ``item_ids``
    lists the distinct matched items, sorted as strings; items with a null id count as hits but aren't listed.

    Null text on either side has no words. Rows are evaluated independently, including duplicates. An empty
    benchmark produces no hits, and an empty corpus gives an empty result.
    """
    if min(window, shard_bytes, block_bytes) < 1:
        raise ValueError("window, shard_bytes and block_bytes must be positive")
    block_results = (
        _search_block(docs, block, window, shard_bytes)
        for block in _blocks(benchmark, block_bytes)
    )
    hits = next(block_results)
    if extra_hits := [
        materialise(result.filter("size(spans) > 0")) for result in block_results
    ]:
        hits = _merge_hits(hits, extra_hits)
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    hits_with_counts = hits.withColumns(
        {"item_ids": item_ids, "n_hit": count_covered_words("spans")}
    )
    return hits_with_counts.withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return exclude_by_key(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's key and ``text``, with the spans matched by :func:`find_contamination` removed."""
    hits = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    return remove_spans(
        docs, materialise(hits.select(*KEY, "spans").distinct()), ALPHANUMERIC
    )
