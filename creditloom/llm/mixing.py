"""Resample sources to target mixture weights using entropy balancing.

Entropy balancing finds the per-document sampling rates closest to uniform in relative entropy, subject to
each source meeting its target word count and no rate exceeding a cap. The solution is

    rate = min(cap, base rate * exp(tilt * size)),

with one tilt per source that minimises the convex dual. As a result, long documents are the first to be dropped
when downsampling and the first to be repeated when upsampling. Only built-in Spark expressions are used.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from creditloom.functions.sqltext import map_values
from creditloom.llm.documents import KEY, select_with_key
from creditloom.llm.tables import (
    SEED,
    join_group_attributes,
    prepare_join_side,
    materialise,
    materialise_compacted,
    uniform,
)
from creditloom.llm.words import WORD_PATTERN
from creditloom.operators.ordering import balanced_ranges, running_totals, with_rank
from creditloom.operators.summaries import null_safe_join

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        mapped_weight = map_values(F.col("source"), weights, DoubleType())
        return sources.withColumn(
            "weight", F.coalesce(mapped_weight, F.lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code-point order, nulls last. Ranking runs in parallel."""

    def add_weights(sources: DataFrame) -> DataFrame:
        non_null_sources = sources.filter("source IS NOT NULL")
        null_sources = sources.filter("source IS NULL").withColumn(
            "rank", F.lit(non_null_sources.count())
        )
        ranked = (
            with_rank(non_null_sources, ["source"])
            .select(null_sources.columns)
            .union(null_sources)
        )
        weight = F.lit([float(value) for value in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Source ``weights``, total ``budget`` as a multiple of the corpus word count, and ``max_copies`` per document."""

    weights: WeightFunction
    budget: float = 1.0
    max_copies: int = 2
    seed: int = SEED

    def __post_init__(self):
        if self.budget <= 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs a positive budget and must allow at least one copy"
            )

    @property
    def base_rate(self) -> float:
        """The uniform sampling rate that would apply without per-source targets."""
        return float(min(self.budget, self.max_copies))

    def rate(self) -> Column:
        """Return a row's expected copy count from its ``size`` and its source's ``target, source_size, tilt``."""
        exponent = F.col("tilt") * F.col("size")
        all_capped = F.col("target") >= self.max_copies * F.col("source_size")
        is_capped = all_capped | (exponent > math.log(self.max_copies / self.base_rate))
        return (
            F.when((F.col("target") == 0) | (F.col("size") == 0), 0.0)
            .when(is_capped, float(self.max_copies))
            .otherwise(
                F.least(self.base_rate * F.exp(exponent), F.lit(float(self.max_copies)))
            )
        )


def _compute_source_targets(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source, source_size, target``, splitting the budget by weight and redistributing any excess over a cap.

    Uses water-filling with one aggregation over the sources per iteration. Each iteration raises ``level``,
    the words per unit of weight, until no additional source reaches its capacity.
    """
    source_sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    sources = materialise_compacted(config.weights(materialise_compacted(source_sizes)))
    weight = F.greatest("weight", F.lit(0.0))
    capacity = (config.max_copies * F.col("source_size")).cast("double")
    level = 0.0
    saturation_level = F.try_divide(capacity, weight)
    while True:
        is_capped = saturation_level <= level
        remaining_words = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        agg_exprs = F.try_divide(
            remaining_words, F.sum(F.when(~is_capped, weight))
        ), F.min(F.when(~is_capped, saturation_level))
        new_level, next_saturation_level = sources.agg(*agg_exprs).first()
        level = max(level, new_level or 0.0)
        if next_saturation_level is None or level <= next_saturation_level:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, weight * level).alias("target"),
            )


def _newton_step(
    histogram: DataFrame, state: DataFrame, config: MixConfig
) -> DataFrame:
    """Aggregate the dual's gradient and curvature per source, and update the tilts that are not yet ``solved``.

    The step uses the log word count, which is nearly linear in the tilt. ``low`` and ``high`` bracket the
    solution. If the cap pushes a step outside the bracket, the update falls back to bisection.
    """
    rate, tilt, low, high = (F.col(name) for name in ("rate", "tilt", "low", "high"))
    expected_words = F.col("documents") * F.col("size") * rate
    curvature = F.when(rate < config.max_copies, expected_words * F.col("size"))
    source_stats = (
        null_safe_join(histogram, state, ["source"])
        .withColumn("rate", config.rate())
        .groupBy("source", "source_size", "target", "tilt", "low", "high")
        .agg(F.sum(expected_words).alias("words"), F.sum(curvature).alias("curvature"))
    )
    gradient = F.col("words") - F.col("target")
    bracketed = source_stats.withColumns(
        {
            "solved": F.abs(gradient) <= TOLERANCE * F.col("target"),
            "low": F.when(gradient < 0, tilt).otherwise(low),
            "high": F.when(gradient > 0, tilt).otherwise(high),
        }
    )
    # Curvature vanishes when every rate is capped, so use the source size as an upper bound on the slope.
    slope = F.coalesce(
        F.nullif(F.try_divide("curvature", "words"), F.lit(0.0)), "source_size"
    )
    newton_tilt = tilt - F.try_divide(F.ln(F.try_divide("words", "target")), slope)
    needs_bisection = (
        newton_tilt.isNull() | (newton_tilt <= low) | (newton_tilt >= high)
    )
    next_tilt = (
        F.when(F.col("solved"), tilt)
        .when(needs_bisection, (low + high) / 2)
        .otherwise(newton_tilt)
    )
    return bracketed.withColumn("tilt", next_tilt).drop("words", "curvature")


def _solve_tilts(histogram: DataFrame, config: MixConfig) -> DataFrame:
    null_bound = F.lit(None).cast("double")
    state = _compute_source_targets(histogram, config).withColumns(
        {"tilt": F.lit(0.0), "low": null_bound, "high": null_bound}
    )
    for _ in range(MAX_NEWTON_STEPS):
        state = materialise_compacted(_newton_step(histogram, state, config))
        if state.filter("solved IS NOT TRUE").isEmpty():
            return state.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"The tilts did not settle in {MAX_NEWTON_STEPS} Newton steps"
    )


def _select_with_size(docs: DataFrame, *columns: Column) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return select_with_key(docs, "source", word_count.alias("size"), *columns)


def _with_priority(df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``rate`` and a Pareto sampling ``priority`` from its fractional part. Lower priorities round up first."""
    draw = uniform("mix", *KEY, seed=config.seed)
    fraction = F.col("rate") % 1
    priority = F.ln(draw / (1 - draw)) - F.ln(fraction / (1 - fraction))
    return df.withColumn("rate", config.rate()).withColumn("priority", priority)


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, ``target``, ``tilt`` and ``cut``, the largest priority value that rounds up."""
    histogram = materialise_compacted(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    tilts = _solve_tilts(histogram, config)
    shortfall = F.col("target") - F.sum(
        F.floor(config.rate()) * F.col("size") * F.col("documents")
    )
    sources = prepare_join_side(
        null_safe_join(histogram, tilts, ["source"])
        .groupBy(tilts.columns)
        .agg(shortfall.alias("missing"))
    )
    candidates = _with_priority(
        null_safe_join(doc_sizes, sources, ["source"]), config
    ).filter("priority IS NOT NULL")
    priority_sizes = candidates.groupBy("source", "missing", "priority").agg(
        F.sum("size").alias("size")
    )
    cumulative_sizes = running_totals(
        priority_sizes,
        ["priority"],
        ["size"],
        ["source"],
        balanced_ranges(candidates, ["priority"]),
    )
    cutoffs = (
        cumulative_sizes.filter("cum_size - size / 2 <= missing")
        .groupBy("source")
        .agg(F.max("priority").alias("cut"))
    )
    return join_group_attributes(sources, cutoffs, ["source"]).drop("missing")


def _with_copies(df: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    rounds_up = F.coalesce(F.col("priority") <= F.col("cut"), F.lit(False))
    with_rates = _with_priority(join_group_attributes(df, plan, ["source"]), config)
    return with_rates.withColumn("copies", F.floor("rate") + rounds_up.cast("long"))


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's key, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and integer ``copies``.

    ``size`` is the word count. Each rate is rounded up with probability close to its fractional part, and down
    otherwise, so that a source's word count is within half a document of its target. The result is deterministic
    for the same rows and seed, regardless of row order or file layout.

    A null source is its own group, and null or negative weights are treated as 0. Null or blank text has size 0
    and no copies. Duplicate rows are all counted and rounded together. Empty input returns an empty result.
    """
    doc_sizes = materialise(_select_with_size(docs))
    allocations = _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, config), config
    )
    return allocations.select(
        *KEY, "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows according to :func:`allocate_copies`, keeping all columns and adding a zero-based ``copy`` index.

    Any existing ``copy`` column is replaced. Copy counts depend only on the row itself and a plan with one row
    per source, so no text is shuffled as long as the plan can be broadcast.
    """
    sized_docs = _select_with_size(docs.drop("copy"), F.struct("*").alias("row"))
    allocations = _with_copies(
        sized_docs,
        _build_sampling_plan(materialise(_select_with_size(docs)), config),
        config,
    )
    copy_indices = F.slice(
        F.lit(list(range(config.max_copies))), 1, F.col("copies").cast("int")
    )
    return allocations.select("row.*", F.explode(copy_indices).alias("copy"))
