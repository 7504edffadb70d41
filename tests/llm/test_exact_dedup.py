import pytest
from pyspark.sql import functions as F

from creditloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    hash_128,
    without_blanks,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import collect_by_id, create_documents_df, table


@pytest.mark.parametrize("content_hash", [hash_128, F.length])
def test_resolves_hash_collisions_by_comparing_bytes(spark, content_hash):
    docs = create_documents_df(
        spark, ["aa", "bb", "aa", "cc", None, "", "bb", "long", "long", "a a"]
    )
    result_df = find_exact_duplicates(docs, content_hash=content_hash)
    assert collect_by_id(result_df, "keep_id", "group_size", "kept") == [
        (keep_id, group_size, keep_id == doc_id)
        for doc_id, (keep_id, group_size) in enumerate(
            zip([0, 1, 0, 3, 4, 4, 1, 7, 7, 9], [2, 2, 2, 1, 2, 2, 2, 2, 2, 1])
        )
    ]


def test_keeps_longest_whitespace_variant_and_breaks_ties_by_smallest_id(spark):
    docs = create_documents_df(
        spark, ["a b", "a\t\tb", "a\r\nb", "ab", "a\xa0b", " \n", None]
    )
    assert collect_by_id(
        find_exact_duplicates(docs, without_blanks, prefer_longest=True), "keep_id"
    ) == [1, 1, 1, 1, 4, 5, 5]


def test_deduplicates_rows_with_repeated_or_null_ids(spark):
    rows = [
        (1, "x", "en"),
        (1, "x", "de"),
        (1, "y", "en"),
        (None, "y", "en"),
        (None, "z", None),
        (None, "z", None),
    ]
    deduplicated_df = drop_exact_duplicates(
        table(spark, rows, "doc_id long, text string, lang string")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "z", None),
        (1, "x", "de"),
        (1, "y", "en"),
    ]
