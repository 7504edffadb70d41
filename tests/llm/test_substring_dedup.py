import random
from collections import Counter

import pytest

from creditloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text


def brute_force_dedup(texts, window):
    words_by_doc = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window, **options),
        "n_words",
        "n_removed",
        "text",
    )
    assert [(*counts, text.encode().split()) for *counts, text in actual] == list(
        brute_force_dedup(texts, window)
    )


@pytest.mark.parametrize("part_rows", [1000, 2])
def test_matches_brute_force_on_shared_periodic_and_boundary_length_passages(
    spark, part_rows
):
    passage = generate_text(0, 60)
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    texts = [
        f"{generate_text(10 + n, n)} {passage}\n{generate_text(50 + n, 40)}"
        for n in range(30)
    ]
    texts += [
        f"x {at_threshold} y",
        at_threshold.replace(" ", "\t \n"),
        f"x {below_threshold} y",
        f"z {below_threshold} w",
        at_threshold.upper(),
    ]
    texts += [
        f"{generate_text(3, 50)} middle {generate_text(3, 50)}",
        "la " * 35,
        "do " * 36,
        "tick tock " * 400,
        None,
        "",
        " ",
    ]
    assert_matches_brute_force(spark, texts, 35, part_rows=part_rows)


@pytest.mark.parametrize(
    ("window", "minimiser_words", "part_rows"), [(12, 2, 5), (12, 9, 1000), (1, 8, 3)]
)
def test_matches_brute_force_when_small_vocabulary_causes_hot_buckets(
    spark, window, minimiser_words, part_rows
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("01", k=rng.randrange(40))) for _ in range(60)] + [
        "only once"
    ]
    assert_matches_brute_force(
        spark, texts, window, minimiser_words=minimiser_words, part_rows=part_rows
    )


def test_preserves_formatting_outside_removed_spans(spark):
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, ["Head\n\na b  c\tTail é", "a b c"]), window=3
    )
    assert collect_by_id(cleaned_df, "text", "spans") == [
        ("Head\n\n\tTail é", [(1, 4)]),
        ("", [(0, 3)]),
    ]
