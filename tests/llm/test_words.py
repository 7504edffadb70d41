import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.arrays import iter_chunks, sliding_min
from creditloom.llm.spans import merge_flat_spans
from creditloom.llm.words import ALPHANUMERIC, LOWER_CASE, VERBATIM, TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\n\x0b\x00\x1c.-É\xa0😀", max_size=20), max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    for rule, pattern, normalize in (
        (VERBATIM, rb"[^ \t-\r]+", bytes),
        (LOWER_CASE, rb"[^ \t-\r]+", bytes.lower),
        (ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+", bytes.lower),
    ):
        words_by_text = [
            re.findall(pattern, normalize((text or "").encode())) for text in texts
        ]
        expected = [word for words in words_by_text for word in words]
        tokenized = TokenizedTexts(pa.array(texts, pa.string()), rule)
        assert tokenized.counts.tolist() == list(map(len, words_by_text))
        assert tokenized.to_arrow().to_pylist() == expected
        assert tokenized.endings(3).tolist() == [
            int.from_bytes(word[-3:]) for word in expected
        ]
        assert len(set(tokenized.hashes().tolist())) == len(set(expected))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_min_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values), width).tolist() == expected


def test_merges_overlapping_or_adjacent_spans_per_document():
    spans = np.array(
        [(1, 4, 6), (0, 0, 9), (0, 2, 3), (0, 9, 10), (0, 11, 12), (1, 0, 2)]
    )
    assert np.column_stack(merge_flat_spans(*spans.T)).tolist() == [
        [0, 0, 10],
        [0, 11, 12],
        [1, 0, 2],
        [1, 4, 6],
    ]


def test_iter_chunks_preserves_rows_and_splits_after_oversized_row():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "d", "e"]})
    chunks = iter_chunks([batch, batch.slice(0, 0)], "text", 10)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        ["ab", None, "c" * 50],
        ["d", "e"],
    ]
