import random

import numpy as np
import pytest

from creditloom.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix_documents,
    named_weights,
    round_robin_weights,
)
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import collect_by_id, table

MIX = MixConfig(round_robin_weights((3, 1, 2)), budget=1.5)
DOCUMENT_COUNTS = {"B": 20, "a": 300, "b": 150, "c": 400, "void": 2, "é": 1, None: 160}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    sources = [
        source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    texts = [
        None if source == "void" else "w " * int(rng.lognormvariate(3, 1.2))
        for source in sources
    ]
    return table(
        spark,
        [
            (doc_id, texts[doc_id], "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def allotted(docs):
    return allocate_copies(docs, MIX).toPandas().fillna({"source": "null"})


def redistribute_budget(sizes, weights, budget):
    is_capped = np.zeros(len(sizes), bool)
    while True:
        targets = np.where(
            is_capped,
            2 * sizes,
            weights * (budget - 2 * sizes[is_capped].sum()) / weights[~is_capped].sum(),
        )
        if (targets <= 2 * sizes).all():
            return targets
        is_capped |= targets > 2 * sizes


def test_allocation_meets_capped_and_redistributed_targets(allotted):
    groups = [
        allotted[allotted["source"] == (source or "null")] for source in DOCUMENT_COUNTS
    ]
    sizes = np.array([group["size"].sum() for group in groups])
    targets = redistribute_budget(
        sizes, np.resize([3, 1, 2], len(sizes)), 1.5 * sizes.sum()
    )
    assert (targets < sizes).any() and (
        (1.5 * sizes < targets) & (targets < 2 * sizes)
    ).any()
    for group, size, target in zip(groups, sizes, targets, strict=True):
        assert (group["source_size"] == size).all() and np.allclose(
            group["target"], target
        )
        assert group["rate"] @ group["size"] == pytest.approx(target, rel=1e-5)
        assert abs(group["copies"] @ group["size"] - target) <= group["size"].max() / 2
    assert (
        allotted["copies"].between(0, 2).all()
        and (abs(allotted["copies"] - allotted["rate"]) < 1).all()
    )


def test_rates_are_exponentially_tilted_and_rounding_preserves_mean(allotted):
    uncapped = allotted[(allotted["rate"] < 2) & (allotted["size"] > 0)]
    tilts = (np.log(uncapped["rate"] / 1.5) / uncapped["size"]).groupby(
        uncapped["source"]
    )
    assert np.allclose(tilts.min(), tilts.max()) and tilts.min()["a"] < 0
    for _, group in uncapped.groupby(uncapped["rate"] % 1 > 0.5):
        assert group["copies"].mean() == pytest.approx(group["rate"].mean(), abs=0.08)


def test_mix_emits_allocated_copies_regardless_of_partitioning(docs, allotted):
    mixed_df = mix_documents(docs.repartition(5), MIX)
    expected = [
        (row.doc_id, copy_index)
        for row in allotted.itertuples()
        for copy_index in range(row.copies)
    ]
    assert collect_sorted_rows(mixed_df.select("doc_id", "copy")) == sorted(expected)
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_handles_extreme_weights_and_budget_at_cap(docs):
    config = MixConfig(
        named_weights({"a": 1e-4, "b": 1, "c": 0.5}), budget=0.3, max_copies=1
    )
    allocation = (
        allocate_copies(docs, config)
        .selectExpr("source", "target", "rate * size AS words")
        .toPandas()
    )
    totals = allocation.groupby("source", dropna=False).agg(
        {"target": "max", "words": "sum"}
    )
    assert (
        np.allclose(totals["words"], totals["target"], rtol=1e-5)
        and totals["target"]["B"] == 0 < totals["target"]["a"]
    )
    capped_df = allocate_copies(
        docs, MixConfig(round_robin_weights((1, 9)), budget=2)
    ).where("size > 0")
    assert collect_sorted_rows(capped_df.select("copies").distinct()) == [(2,)]


def test_weights_many_sources_in_order_and_redistributes_budget_iteratively(spark):
    rng = random.Random(5)
    sources = [*sorted(f"{rng.choice('aZé￮😀')}{i}" for i in range(3000)), None]
    sizes = np.array([1 + int(rng.lognormvariate(2, 1.5)) for _ in sources])
    rows = [
        (doc_id, "w " * sizes[doc_id], "en", source)
        for doc_id, source in enumerate(sources)
    ]
    result_df = allocate_copies(table(spark, rng.sample(rows, len(rows))), MIX)
    expected = redistribute_budget(
        sizes, np.resize([3, 1, 2], len(sizes)), 1.5 * sizes.sum()
    )
    np.testing.assert_allclose(collect_by_id(result_df, "target"), expected, rtol=1e-12)
