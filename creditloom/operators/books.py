"""Build feature books from their specs.

Nulls are ignored, an empty group gives null (0 for counts), and duplicate rows are all counted. Sums and
means are computed exactly, then rounded half away from zero to two decimals.

In :func:`build_book` all statistics use map-side partial aggregation, so even a heavily skewed key is
shuffled as one row per input task. When keys have few rows and many features, the aggregation state is much
larger than the input, so the history is first repartitioned by key, with a partition count based on its rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched, groupby, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions import money
from creditloom.functions.keys import sanitize_label
from creditloom.functions.sqltext import quoted
from creditloom.operators.book_spec import BookSpec, Feature, Slice
from creditloom.operators.columns import integer_columns, columns_except
from creditloom.operators.summaries import collect_summary

LABEL = "status_label"
# Real labels are upper case, so none can collide with this sentinel.
ALL_ROWS = "all"
# Each label adds a full set of columns; a higher cardinality means the column is not a status.
MAX_LABELS = 500
# Larger blocks shuffle fewer rows, but their generated code becomes too large for the JVM to compile.
SOURCES_PER_BLOCK = 3
# Sentinel slice or block index for rows that contribute to no feature but whose key must appear in the book.
_NO_PART = -1
# Task size in cells (rows times values computed per row). Histories compress too well to size tasks by bytes.
MAX_CELLS_PER_TASK = 16_000_000
MIN_CELLS_PER_TASK = 500_000


def with_slice_flags(history: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Add a 0/1 indicator column per slice; a condition that evaluates to null gives 0."""
    return history.selectExpr(
        "*",
        *(
            f"IF({slice_.condition}, 1, 0) AS {quoted(slice_.name)}"
            for slice_ in slices
        ),
    )


class _AggregationBuilder:
    """Collects and deduplicates the row-level input expressions and aggregates that features need."""

    def __init__(self) -> None:
        self._inputs: dict[str, str] = {}
        self._aggregates: dict[str, str] = {}

    def _over(self, agg_func: str, value: str, condition: str) -> str:
        value, condition = (
            self._inputs.setdefault(sql, f"_in{len(self._inputs)}")
            for sql in (value, condition)
        )
        return self._aggregates.setdefault(
            f"{agg_func}(IF({condition}, {value}, NULL))", f"_ag{len(self._aggregates)}"
        )

    def statistic(self, statistic: str, value: str, condition: str, whole: bool) -> str:
        """Register a statistic's aggregates and return the SQL that computes it from the output of :meth:`run`."""
        if statistic == "count" or (whole and statistic != "mean"):
            return self._over(statistic, value, condition)
        if statistic in ("max", "min"):
            return self._over(statistic, money.round_to_cents(value), condition)
        cents = self._over("sum", money.cents(value), condition)
        if not whole:
            cents = money.add_remainder(
                cents, self._over("sum", money.cent_remainder(value), condition)
            )
        if statistic == "sum":
            return money.cents_to_amount(cents)
        if statistic == "mean":
            return money.cents_to_amount(
                f"{cents} / {self._over('count', value, condition)}"
            )
        raise ValueError(f"Unknown statistic {statistic!r}")

    def run(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group ``rows`` by ``keys`` and compute all registered aggregates."""
        inputs = rows.selectExpr(
            *map(quoted, keys),
            *(f"{sql} AS {name}" for sql, name in self._inputs.items()),
        )
        return inputs.groupBy(*keys).agg(
            *(F.expr(f"{sql} AS {name}") for sql, name in self._aggregates.items())
        )


def build_book(history: DataFrame, spec: BookSpec, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per key (and ``by`` columns) in one scan and one shuffle. Supports streaming input."""
    integer_cols = set(integer_columns(history))
    builder = _AggregationBuilder()
    feature_exprs = []
    for feature in spec.features(spec.sources(history.drop(*by))):
        condition = spec.slices[feature.slice_no].condition
        sql = builder.statistic(
            feature.statistic,
            quoted(feature.source),
            condition,
            feature.source in integer_cols,
        )
        feature_exprs.append(f"{sql} AS {quoted(feature.name)}")
    keys = [spec.key, *by]
    return builder.run(history, keys).selectExpr(*map(quoted, keys), *feature_exprs)


def _task_count(df: DataFrame, cells_per_row: int) -> int:
    """Return a task count that respects the per-task cell limit: a multiple of the core count, unless input is tiny."""
    cells = max(df.count() * cells_per_row, 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        cores * math.ceil(cells / (cores * MAX_CELLS_PER_TASK)),
        math.ceil(cells / MIN_CELLS_PER_TASK),
    )


def repartition_by_key(history: DataFrame, spec: BookSpec) -> DataFrame:
    """Repartition a history by key, so its book needs no further shuffle and per-task memory stays bounded."""
    return history.repartition(
        _task_count(history, len(spec.features(spec.sources(history)))), spec.key
    )


def _repartition_for_join(df: DataFrame, key: str, n_tasks: int) -> DataFrame:
    """Set the partition count of a large join, which Spark would size by compressed bytes; skip small joins."""
    return (
        df.repartition(n_tasks, key)
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def _pivot_parts(
    df: DataFrame, key: str, part: str, values: Sequence[object], sparse: bool = False
) -> DataFrame:
    """Pivot one row per key and ``part`` value into one row per key with structs ``_part0``, ``_part1``, ...

    If ``sparse``, keys with the same parts are clustered within each partition, as long null runs compress better.
    """
    features = ", ".join(map(quoted, columns_except(df, (key, part))))
    packed = df.selectExpr(quoted(key), part, f"struct({features}) AS features")
    grouped = packed.groupBy(key).agg(
        F.expr(f"map_from_entries(collect_list(struct({part}, features))) AS parts")
    )
    if sparse:
        grouped = grouped.sortWithinPartitions(
            F.size("parts"), F.hash(F.sort_array(F.map_keys("parts")))
        )
    return grouped.select(
        key,
        *(F.col("parts")[value].alias(f"_part{i}") for i, value in enumerate(values)),
    )


def _unpack_features(
    pivoted: DataFrame, key: str, feature_exprs: Mapping[Feature, str]
) -> DataFrame:
    """Flatten the pivoted structs into feature columns; counts default to 0 where a key lacks that part."""
    exprs = (
        f"coalesce({sql}, 0)" if feature.statistic == "count" else sql
        for feature, sql in feature_exprs.items()
    )
    return pivoted.selectExpr(
        quoted(key),
        *(
            f"{expr} AS {quoted(feature.name)}"
            for feature, expr in zip(feature_exprs, exprs, strict=True)
        ),
    )


def build_book_in_slices(history: DataFrame, spec: BookSpec) -> DataFrame:
    """Return the same result as :func:`build_book`, but faster for books with over a hundred features.

    That many aggregates disable whole-stage code generation. Grouping by key and slice keeps the
    aggregation narrow, which outweighs the cost of a second, smaller shuffle.
    """
    slice_exprs = [
        f"IF({slice_.condition}, {i}, NULL)" for i, slice_ in enumerate(spec.slices)
    ]
    slice_exprs.append(f"IF({spec.in_any_slice}, NULL, {_NO_PART})")
    shuffled = repartition_by_key(history, spec)
    rows = shuffled.selectExpr(
        "*", f"explode(array({', '.join(slice_exprs)})) AS _slice"
    ).filter("_slice IS NOT NULL")
    slice_spec = replace(spec, slices=(Slice("any", "true"),))
    pivoted = _pivot_parts(
        build_book(rows, slice_spec, ["_slice"]),
        spec.key,
        "_slice",
        range(len(spec.slices)),
    )

    sources = spec.sources(history)
    fields = {
        (feature.source, feature.statistic): quoted(feature.name)
        for feature in slice_spec.features(sources)
    }
    exprs = {
        feat: f"_part{feat.slice_no}.{fields[feat.source, feat.statistic]}"
        for feat in spec.features(sources)
    }
    return _unpack_features(pivoted, spec.key, exprs)


def build_book_by_label(history: DataFrame, spec: BookSpec, status: str) -> DataFrame:
    """Return one row per key and observed status, plus a total row per key labelled ``all``."""
    labels = F.explode(F.array(F.lit(ALL_ROWS), sanitize_label(status)))
    rows = repartition_by_key(history, spec).withColumn(LABEL, labels)
    return build_book(rows.filter(F.col(LABEL).isNotNull()), spec, [LABEL])


def spread_labels(book: DataFrame, spec: BookSpec) -> DataFrame:
    """Pivot a per-label book to one row per key, with a set of columns for each label in the data."""
    label_rows = collect_summary(
        book.select(LABEL).distinct(), "status labels", MAX_LABELS
    )
    labels = [ALL_ROWS, *sorted({row[LABEL] for row in label_rows} - {ALL_ROWS})]

    def format_column_name(feature: str, label: str) -> str:
        return (
            feature
            if label == ALL_ROWS
            else f"{feature[: -len(spec.suffix)]}{label}_{spec.suffix}"
        )

    # The rows are already aggregated, so this shuffle needs no map-side combine and has no key skew.
    shuffled = book.repartition(_task_count(book, len(book.columns)), spec.key)
    return _pivot_parts(shuffled, spec.key, LABEL, labels).selectExpr(
        quoted(spec.key),
        *(
            f"_part{i}.{quoted(feature)} AS {quoted(format_column_name(feature, label))}"
            for i, label in enumerate(labels)
            for feature in columns_except(book, (spec.key, LABEL))
        ),
    )


def build_sparse_book(
    history: DataFrame,
    spec: BookSpec,
    join_key: str | None = None,
    linked_books: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the same features as :func:`build_book`, as doubles, for hundreds of mostly null sources.

    The features of ``linked_books``, which have one row per ``join_key``, are also sources. Adjacent
    sources are grouped into small blocks, and only non-empty blocks are aggregated, by key and block, so the
    aggregation stays narrow for any number of sources. Blocks are exploded only after repartitioning
    by key, and the partition count scales with the row count of ``history``.
    """
    blocks = []

    def register_blocks(df: DataFrame) -> Column:
        by_rule = groupby(spec.sources(df), spec.rule_for)
        new_blocks = [
            block
            for _, sources in by_rule
            for block in batched(sources, SOURCES_PER_BLOCK)
        ]
        blocks_by_index = dict(enumerate(new_blocks, start=len(blocks)))
        blocks.extend(new_blocks)
        return _nullify_empty_blocks(blocks_by_index)

    history_blocks = register_blocks(history)
    linked_blocks = [register_blocks(book.drop(join_key)) for book in linked_books]
    n_tasks = _task_count(history, sum(map(len, blocks)))
    flags = {
        f"_slice{i}": F.expr(slice_.condition) for i, slice_ in enumerate(spec.slices)
    }
    flagged = history.withColumns(flags)
    filtered = flagged.filter(spec.in_any_slice)
    block_dfs = [
        flagged.select(
            spec.key, *flags, F.expr(f"array({_block(_NO_PART, ())}) AS _blocks")
        ),
        filtered.select(spec.key, *flags, history_blocks),
    ]
    for book, book_blocks in zip(linked_books, linked_blocks, strict=True):
        # Most loans closed long ago; drop their all-null rows, which contribute to no feature.
        non_empty = book.dropna(
            "all", subset=list(map(quoted, columns_except(book, [join_key])))
        ).select(join_key, book_blocks)
        # Join each book separately to keep rows narrow; the joins reuse one shuffle of the history.
        history_keys = _repartition_for_join(
            filtered.select(spec.key, join_key, *flags), join_key, n_tasks
        )
        joined = history_keys.join(
            _repartition_for_join(non_empty, join_key, n_tasks).hint("merge"), join_key
        )
        block_dfs.append(joined.select(spec.key, *flags, "_blocks"))

    shuffled = reduce(DataFrame.union, block_dfs).repartition(n_tasks, spec.key)
    rows = shuffled.select(spec.key, *flags, F.inline_outer("_blocks")).filter(
        "_block IS NOT NULL"
    )
    agg_df = _aggregate_blocks(rows, spec, blocks, list(flags))
    exprs = {
        feature: f"get(_part{block_index}.run, {position})"
        for block_index, block in enumerate(blocks)
        for position, feature in enumerate(spec.features(block))
    }
    return _unpack_features(
        _pivot_parts(agg_df, spec.key, "_block", range(len(blocks)), sparse=True),
        spec.key,
        exprs,
    )


def _block(block_index: int, sources: Sequence[str]) -> str:
    """Return the SQL for a struct ``_block, _value0, _value1, ...``, padded with nulls."""
    padded = [*map(quoted, sources), *["NULL"] * (SOURCES_PER_BLOCK - len(sources))]
    values = ", ".join(
        f"double({value}) AS _value{i}" for i, value in enumerate(padded)
    )
    return f"struct({block_index} AS _block, {values})"


def _nullify_empty_blocks(blocks: Mapping[int, Sequence[str]]) -> Column:
    """Return the ``_blocks`` array column, in which a block is null if all of its sources are null."""
    structs = (
        f"IF(coalesce({', '.join(map(quoted, sources))}) IS NULL, NULL, {_block(block_index, sources)})"
        for block_index, sources in blocks.items()
    )
    return F.expr(f"array({', '.join(structs)}) AS _blocks")


def _aggregate_blocks(
    rows: DataFrame,
    spec: BookSpec,
    blocks: Sequence[Sequence[str]],
    flags: Sequence[str],
) -> DataFrame:
    """Aggregate by key and block into ``run``, an array of the block's feature values in column order."""
    builder = _AggregationBuilder()
    features = F.lit(None)
    for rule in spec.rules:
        sql = ", ".join(
            builder.statistic(statistic, f"_value{position}", flag, whole=False)
            for position, flag, statistic in product(
                range(SOURCES_PER_BLOCK), flags, rule.statistics.values()
            )
        )
        matched = [
            i for i, block in enumerate(blocks) if spec.rule_for(block[0]) == rule
        ]
        features = F.when(
            F.col("_block").isin(matched),
            F.expr(f"CAST(array({sql}) AS array<double>)"),
        ).otherwise(features)
    return builder.run(rows, [spec.key, "_block"]).select(
        spec.key, "_block", features.alias("run")
    )


def join_books(base: DataFrame, key: str, books: Sequence[DataFrame]) -> DataFrame:
    """Left-join books, each with one row per ``key``, so no row of ``base`` is dropped or duplicated.

    All joins share one partitioning. They are hinted as sort-merge because a mostly null book is
    small as Parquet but large in memory, so Spark could wrongly auto-broadcast it.
    """
    n_columns = sum(len(df.columns) for df in (base, *books))
    n_tasks = max((_task_count(book, n_columns) for book in books), default=1)
    joined = _repartition_for_join(base, key, n_tasks)
    for book in books:
        joined = joined.join(
            _repartition_for_join(book, key, n_tasks).hint("merge"), key, "left"
        )
    return joined
