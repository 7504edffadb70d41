"""Exact deduplication: group by a 128-bit content hash, then compare content bytes within each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import (
    KEY,
    id_sort_key,
    select_kept_documents,
    select_with_key,
)
from creditloom.llm.tables import (
    join_group_attributes,
    prepare_join_side,
    materialise,
    materialise_compacted,
)
from creditloom.llm.words import WHITESPACE_PATTERN


def without_blanks(text: Column) -> Column:
    """Remove all ASCII whitespace, so texts that differ only in whitespace compare equal."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def hash_128(content: Column) -> Column:
    """Return the 16-byte MD5 digest. Collisions can be crafted, so callers must also compare the content."""
    return F.unhex(F.md5(content))


def _aggregate_duplicates(hashed_df: DataFrame) -> DataFrame:
    """Aggregate rows by hash and content. Each task shuffles one row per group, regardless of group size."""
    return hashed_df.groupBy("hash", "content").agg(
        F.min("order").alias("keeper"), F.count("*").alias("group_size")
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lambda text: text,
    prefer_longest: bool = False,
    content_hash: Callable[[Column], Column] = hash_128,
    details: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's key, ``keep_id`` (the id of its group's retained row), ``group_size`` and ``kept``.

    Texts are duplicates if they are byte-identical after ``normalise``; null is treated as empty. The row with
    the smallest id is retained, with null ids sorted last. With ``prefer_longest``, rows are first ranked by
    original text length in code points, longest first. Rows with the same id and text all count towards
    ``group_size`` and get the same ``kept`` flag. ``details`` are additional named columns computed from the
    normalised ``content``. Empty input returns an empty DataFrame.

    Texts are shuffled once. Only rows involved in a hash collision are read again.
    """
    text = F.coalesce("text", F.lit(""))
    length_sort_key = -F.length(text) if prefer_longest else F.lit(0)
    normalised_df = select_with_key(
        docs, normalise(text).alias("content"), length_sort_key.alias("shortness")
    )
    detail_names = normalised_df.select(*details).columns
    hashed_df = normalised_df.select(
        *KEY,
        "content",
        content_hash(F.col("content")).alias("hash"),
        id_sort_key("shortness").alias("order"),
        *details,
    )

    groups_df = materialise_compacted(_aggregate_duplicates(hashed_df).drop("content"))
    colliding_hashes_df = prepare_join_side(
        groups_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    duplicate_groups_df = groups_df.filter("group_size > 1").join(
        colliding_hashes_df, "hash", "left_anti"
    )
    if colliding_hashes_df.isEmpty():
        joined_df = join_group_attributes(hashed_df, duplicate_groups_df, ["hash"])
    else:
        non_colliding_df, colliding_df = (
            hashed_df.join(colliding_hashes_df, "hash", how)
            for how in ("left_anti", "left_semi")
        )
        resolved_df = colliding_df.join(
            materialise(_aggregate_duplicates(colliding_df)), ["hash", "content"]
        )
        joined_df = join_group_attributes(
            non_colliding_df, duplicate_groups_df, ["hash"]
        ).unionByName(resolved_df)

    retained_sort_key = F.coalesce("keeper", "order")
    return joined_df.select(
        *KEY,
        retained_sort_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (retained_sort_key == F.col("order")).alias("kept"),
        *detail_names,
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_exact_duplicates`."""
    return select_kept_documents(docs, find_exact_duplicates(docs, **options))
