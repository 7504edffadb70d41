import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.arrays import concat_ranges
from creditloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_passages,
)
from creditloom.llm.fm_index import FmIndex, suffix_array
from tests.comparison import get_physical_plan
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=200),
    st.lists(st.integers(-1, 3), min_size=1, max_size=5),
)
def test_fm_index_finds_all_occurrences(tokens, pattern):
    sequence = [*tokens, 4]
    assert suffix_array(np.array(sequence)).tolist() == sorted(
        range(len(sequence)), key=lambda i: sequence[i:]
    )
    index = FmIndex(np.array(sequence), sample_every=5)
    rows = concat_ranges(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    assert sorted(index.locate(rows)) == [
        i for i in range(len(tokens)) if tokens[i : i + len(pattern)] == pattern
    ]


def brute_force_contamination(text, items, window):
    def tokenize(value):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_hits_match_brute_force_for_any_shard_and_block_size(spark, options):
    rng = random.Random(3)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("aAbBcdé") + rng.choice([" ", ", ", "-\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_random_text(rng.randrange(3, 12)))
        for item_id in range(5, 17)
    ]
    items += [
        (2, None),
        (3, "?!"),
        (None, "no id"),
        (100, items[0][1]),
        items[1],
        (5, "unseen words"),
    ]
    texts = [generate_random_text(rng.randrange(150)) for _ in range(60)] + [
        None,
        "",
        "NO, id",
        "no",
        "id",
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        window=5,
        **options,
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated") == [
        brute_force_contamination(t, items, 5) for t in texts
    ]


def test_flags_five_percent_overlap_without_shuffle(spark):
    question = generate_text(0, 20)
    excerpts = [" ".join(question.split()[:n_words]) for n_words in (13, 13, 12)]
    docs = create_documents_df(
        spark,
        [
            f"{excerpt} {generate_text(1, n_filler)}"
            for excerpt, n_filler in zip(excerpts, (247, 248, 0), strict=True)
        ],
    )
    benchmark_df = table(spark, [(1, question)], ITEMS_SCHEMA)
    assert collect_by_id(drop_contaminated(docs, benchmark_df), "doc_id") == [1, 2]
    assert "Exchange" not in get_physical_plan(find_contamination(docs, benchmark_df))
    assert collect_by_id(
        find_contamination(docs, table(spark, [], ITEMS_SCHEMA)), "n_hit"
    ) == [0, 0, 0]


def test_removes_benchmark_passages_from_original_text(spark):
    docs = create_documents_df(
        spark, ["Quiz: What is, two PLUS two? Five.", "Nothing here."]
    )
    cleaned_df = remove_benchmark_passages(
        docs, table(spark, [(1, "what is two plus two")], ITEMS_SCHEMA), window=3
    )
    assert collect_by_id(cleaned_df, "text") == ["Quiz: ? Five.", "Nothing here."]
