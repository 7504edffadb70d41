"""Word spans within a document, represented as zero-based, half-open intervals ``[start, stop)``."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import to_list_array, lengths_to_row_indices, concat_ranges
from creditloom.llm.documents import (
    KEY,
    KEY_FIELDS,
    Columns,
    select_with_key,
    get_key_columns,
    map_chunks,
)
from creditloom.llm.words import TokenizedTexts
from creditloom.operators.summaries import null_safe_join

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_flat_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and return them sorted by row and start."""
    order = np.lexsort((starts, row_indices))
    row_indices = row_indices[order]
    starts = starts[order]
    stops = stops[order]
    # Offset each row's spans past those of earlier rows so a single running maximum works across all rows.
    row_offsets = row_indices.astype(np.int64) << 32
    is_new_span = np.ones(len(row_indices), bool)
    is_new_span[1:] = (starts + row_offsets)[1:] > np.maximum.accumulate(
        stops + row_offsets
    )[:-1]
    return (
        row_indices[is_new_span],
        starts[is_new_span],
        np.maximum.reduceat(stops, np.flatnonzero(is_new_span)),
    )


def to_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group sorted spans into one list per row."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return to_list_array(spans, row_indices, num_rows)


def _flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, stops = (field.to_numpy() for field in span_lists.flatten().flatten())
    return (
        lengths_to_row_indices(span_lists.value_lengths().fill_null(0).to_numpy()),
        starts,
        stops,
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array column."""

    def merge(span_lists: pa.Array) -> pa.Array:
        return to_span_lists(
            *merge_flat_spans(*_flatten_spans(span_lists)), len(span_lists)
        )

    return F.arrow_udf(merge, SPANS_TYPE)(spans)


def count_covered_words(spans_col: str) -> Column:
    """Count the words covered by an array of merged spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _remove_chunk_spans(chunk: pa.RecordBatch, rule: bytes) -> Columns:
    words = TokenizedTexts(chunk["text"], rule)
    row_indices, starts, stops = merge_flat_spans(*_flatten_spans(chunk["spans"]))
    byte_starts = words.starts[words.first[row_indices] + starts]
    byte_stops = words.stops[words.first[row_indices] + stops - 1]
    keep_mask = np.ones(len(words.source), bool)
    keep_mask[concat_ranges(byte_starts, byte_stops - byte_starts)] = False
    text_bytes = np.frombuffer(words.source, np.uint8)
    text_slices = map(slice, words.text_starts[:-1], words.text_starts[1:] - 1)
    return get_key_columns(chunk) | {
        "n_words": words.counts,
        "spans": to_span_lists(row_indices, starts, stops, chunk.num_rows),
        "text": [
            text_bytes[text_slice][keep_mask[text_slice]].tobytes()
            for text_slice in text_slices
        ],
    }


def remove_spans(docs: DataFrame, spans: DataFrame, rule: bytes) -> DataFrame:
    """Return each document's key, ``n_words``, merged ``spans``, ``n_removed`` and ``text`` with the spans removed.

    ``spans`` must have at most one row per key. Text outside the spans is unchanged, including the separators
    on both sides of a removed span. Null text becomes an empty string.
    """
    joined = null_safe_join(
        select_with_key(docs, "text"), spans.select(*KEY, "spans"), KEY, "left"
    )
    cleaned = map_chunks(
        joined,
        partial(_remove_chunk_spans, rule=rule),
        f"{KEY_FIELDS}, n_words long, spans {SPANS_TYPE}, text binary",
    )
    return cleaned.withColumns(
        {
            "text": F.col("text").cast("string"),
            "n_removed": count_covered_words("spans"),
        }
    )
