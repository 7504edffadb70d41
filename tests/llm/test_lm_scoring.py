import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from creditloom.llm.hmm import Hmm
from creditloom.llm.lm_scoring import (
    NUM_WORD_CLASSES,
    END_SYMBOL,
    FIRST_WORD_SYMBOL,
    LanguageModel,
)
from tests.llm.corpus import collect_by_id, create_documents_df, generate_text

SEQUENCES = [[0, 1, 2, 2], [3], [1, 0, 3, 1, 2], [2, 2]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)


def random_model():
    rng = np.random.default_rng(0)
    return Hmm(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )


def test_likelihood_and_counts_match_sum_over_all_state_paths():
    model, log_likelihoods = random_model(), []
    counts = Hmm(*(np.zeros_like(param) for param in model))
    for sequence in SEQUENCES:
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        path_probs = model.initial[paths[:, 0]] * model.emission[sequence, paths].prod(
            axis=1
        )
        path_probs *= model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum(), strict=True):
            counts.initial[path[0]] += posterior
            np.add.at(counts.transition, (path[:-1], path[1:]), posterior)
            np.add.at(counts.emission, (sequence, path), posterior)
    np.testing.assert_allclose(
        model.log10_probabilities(*FLATTENED_SEQUENCES), log_likelihoods
    )
    np.testing.assert_allclose(
        np.vstack(model.expected_counts(*FLATTENED_SEQUENCES)), np.vstack(counts)
    )


@pytest.mark.parametrize("shared_steps", [1, 2, 7, 64])
def test_blockwise_scoring_matches_sequential_scoring(shared_steps):
    lengths = np.array([1, 2, 3, 7, 8, 500, 64, 65, 107, 1, 1000])
    model = random_model()
    symbols = np.random.default_rng(2).integers(4, size=lengths.sum())
    sequential_scores = model.log10_probabilities(
        symbols, lengths, shared_steps=lengths.max()
    )
    np.testing.assert_allclose(
        model.log10_probabilities(symbols, lengths, shared_steps),
        sequential_scores,
        rtol=1e-12,
    )


def test_long_sequence_does_not_underflow():
    model = Hmm(np.full(2, 0.5), np.full((2, 2), 0.5), np.full((10, 2), 0.1))
    assert model.log10_probabilities(
        np.zeros(20_000, int), np.array([20_000])
    ) == pytest.approx([-20_000])


def test_each_em_iteration_increases_likelihood():
    rng = np.random.default_rng(1)
    background = np.full(8, 1 / 8)
    data = np.concatenate(
        [rng.integers(4, size=50) + 4 * (n % 2) for n in range(100)]
    ), np.full(100, 50)
    model = Hmm.around(background, 3, seed=0)
    log_likelihoods = []
    for _ in range(5):
        log_likelihoods.append(model.log10_probabilities(*data).sum())
        model = model.expected_counts(*data).maximised(background)
    assert all(previous < current for previous, current in pairwise(log_likelihoods))


@pytest.mark.parametrize("head_words", [9, 100_000])
def test_scores_match_brute_force_with_broadcast_or_joined_vocabulary(
    spark, location, head_words
):
    train_texts = [generate_text(seed, 40 * seed) for seed in range(20)] + [
        None,
        "x" * 100,
    ]
    texts = [
        *train_texts[:3],
        generate_text(99, 700),
        "UNSEEN Ünseen the THE",
        "x" * 100,
        None,
    ]
    options = {
        "states": 3,
        "iterations": 2,
        "symbol_words": 5,
        "head_words": head_words,
    }
    model = LanguageModel.fit(create_documents_df(spark, train_texts), **options).save(
        location
    )

    def tokenize(text):
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    top_words = sorted(filter(None, counts), key=lambda word: (-counts[word], word))[:5]
    word_to_symbol = {
        word: FIRST_WORD_SYMBOL + rank for rank, word in enumerate(top_words)
    } | {b"": END_SYMBOL}

    def get_symbol(word):
        return word_to_symbol.get(word, int.from_bytes(word[-3:]) % NUM_WORD_CLASSES)

    symbol_totals = Counter(range(NUM_WORD_CLASSES))
    for word, count in counts.items():
        symbol_totals[get_symbol(word)] += count + 1

    hmm = Hmm.from_matrix(np.array(model.matrix))
    assert np.allclose(hmm.emission.sum(axis=0), 1) and np.allclose(
        hmm.transition.sum(axis=1), 1
    )
    actual = collect_by_id(
        model.transform(create_documents_df(spark, texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    for row, words in zip(actual, map(tokenize, texts), strict=True):
        base_score = sum(
            math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
            for word in words
        )
        (score,) = hmm.log10_probabilities(
            np.array(list(map(get_symbol, words))), np.array([len(words)])
        )
        score += sum(
            math.log10((counts[word] + 1) / symbol_totals[get_symbol(word)])
            for word in words
        )
        assert row == pytest.approx(
            (len(words), sum(word in counts for word in words), base_score, score)
        )


def test_hidden_states_separate_languages_regardless_of_partitioning(spark):
    rng = random.Random(6)
    vocabularies = [[f"{prefix}{i}" for i in range(20)] for prefix in "ab"]
    train_df = create_documents_df(
        spark, [" ".join(rng.choices(vocabularies[n % 2], k=80)) for n in range(100)]
    )
    model, multi_partition_model = (
        LanguageModel.fit(train_df.repartition(n_partitions), states=4, iterations=4)
        for n_partitions in (1, 5)
    )
    np.testing.assert_allclose(model.matrix, multi_partition_model.matrix, rtol=1e-8)
    held_out_texts = [
        " ".join(rng.choices(words, k=80))
        for words in (vocabularies[0], vocabularies[0] + vocabularies[1])
    ]
    (monolingual_score, base_score), (mixed_score, _) = collect_by_id(
        model.transform(create_documents_df(spark, held_out_texts)),
        "score",
        "base_score",
    )
    assert monolingual_score > base_score and monolingual_score > mixed_score + 20
