"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.summaries import create_summary_df

SCHEMA = "doc_id long, text string, lang string, source string"
COMMON_WORDS = ("the", "of", "and", "to", "in", "a", "is", "on")
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "vel",
    "dru",
    "ané",
    "tis",
    "or",
    "pu",
    "ge",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences. Texts from different seeds have no long passages in common."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(
            word.capitalize()
            if position % 11 == 0
            else word + "." * (position % 11 == 10)
        )
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    return create_summary_df(spark, rows, schema).coalesce(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, ordered by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
