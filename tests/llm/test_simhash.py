import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from creditloom.llm.components import connected_components
from creditloom.llm.golay import build_error_table, fuzzy_keys, compute_syndromes
from creditloom.llm.simhash import find_near_duplicates, link_fingerprints
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    create_documents_df,
    generate_text,
    table,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_golay_code_is_perfect():
    error_table = build_error_table()
    assert np.bincount(np.bitwise_count(error_table[:, 0])).tolist() == [
        1,
        23,
        253,
        1771,
    ]
    assert (compute_syndromes(error_table) == np.arange(2048)[:, None]).all()


def test_fuzzy_keys_collide_within_two_bits_but_not_for_unrelated_fingerprints():
    rng = random.Random(0)
    error_table = build_error_table()
    flip_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(3)
        for bits in combinations(range(64), weight)
    ]
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        row_indices, keys = fuzzy_keys(
            np.array([to_signed_int64(centre ^ mask) for mask in flip_masks]),
            error_table,
        )
        assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
            flip_masks
        )
    _, keys = fuzzy_keys(
        np.array([to_signed_int64(rng.getrandbits(64)) for _ in range(5000)]),
        error_table,
    )
    assert len(set(keys)) == len(keys) <= 33 * 5000


@pytest.mark.parametrize(
    ("max_distance", "max_joined_bucket"), [(2, 1), (2, 4), (2, 1000), (1, 3), (0, 3)]
)
def test_link_fingerprints_yields_same_components_as_all_pairs_comparison(
    spark, max_distance, max_joined_bucket
):
    rng = random.Random(1)
    clusters = [(rng.getrandbits(64), rng.sample(range(64), 11)) for _ in range(6)]
    values = {
        to_signed_int64(centre ^ sum(rng.getrandbits(1) << bit for bit in bits))
        for centre, bits in clusters
        for _ in range(70)
    }
    near_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    fingerprints = table(spark, [(value,) for value in values], "fingerprint long")
    edges = link_fingerprints(fingerprints, max_distance, max_joined_bucket).collect()
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(values, edges) == find_connected_components(
        values, near_pairs
    )


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-40, 40), 80)),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    edges += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(45)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(table(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicates_match_brute_force(spark):
    base_texts = [generate_text(seed, 900) for seed in range(4)]
    texts = [
        f"{text} {generate_text(100 + n_extra, n_extra)}"
        for text in base_texts
        for n_extra in range(0, 24, 2)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "one\ttwo",
        "É a b",
        "é a b",
        "a b c d",
        base_texts[0].upper(),
    ]
    fingerprints = list(map(simhash, texts))
    near_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if hamming_distance(*(fingerprints[doc_id] for doc_id in pair)) <= 2
    ]
    components = find_connected_components(range(len(texts)), near_pairs)
    assert any(fingerprints[left] != fingerprints[right] for left, right in near_pairs)
    actual = collect_by_id(
        find_near_duplicates(create_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
        "kept",
    )
    assert actual == [
        (fingerprints[doc_id], root, root == doc_id)
        for doc_id, root in components.items()
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="cover distances"):
        link_fingerprints(table(spark, [], "fingerprint long"), max_distance=3)
