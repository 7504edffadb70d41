"""Quality classification using hierarchical empirical Bayes.

A logistic classifier scores each document's text. The scores are aggregated into a Beta posterior per host,
shrunk towards the corpus-wide rate of good documents, and one per path, shrunk towards its host's rate.
Shrinkage strength is also estimated from the corpus, so sites affect the score only to the extent that their
quality varies. A document's final odds are its path's odds times the likelihood ratio of its own text.
"""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import run_start_mask
from creditloom.llm.documents import (
    KEY,
    KEY_FIELDS,
    Columns,
    select_with_key,
    get_key_columns,
    map_chunks,
    exclude_by_key,
)
from creditloom.llm.tables import (
    join_group_attributes,
    bounded_sample,
    materialise,
    materialise_compacted,
    uniform,
)
from creditloom.llm.words import LOWER_CASE, TokenizedTexts
from creditloom.operators.fitted import FittedTransformer
from creditloom.session import cached

MAX_TRAINING_ROWS = 100_000
THRESHOLD = 0.5
L2_PENALTY = 1.0
MAX_NEWTON_STEPS = 50
# Prior strength bounds, in documents: the minimum when sites differ completely, the maximum when they don't differ.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9

BYTE_RATIO_PATTERNS = {
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "sentence_marks": rb"[.,]",
    "symbols": rb"[!#$%&*+<=>@\\^_`{|}~]",
    "line_breaks": rb"\n",
}
WORD_RATIO_SIGNALS = (
    "short_words",
    "letterless_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)
SIGNALS = ("brevity", "word_length", *BYTE_RATIO_PATTERNS, *WORD_RATIO_SIGNALS)
SHORT_WORD_BYTES = 3
PHRASE_WORDS = 3


def _matching_bytes(data: bytes, pattern: bytes) -> np.ndarray:
    lookup_table = bytes(
        bool(re.match(pattern, bytes([value]))) for value in range(256)
    )
    return np.frombuffer(data.translate(lookup_table), np.uint8)


def _count_repeated_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that already occurred earlier in that text."""
    row_indices, starts = words.windows(ngram_size)
    ngram_hashes = sum(
        hashes[starts + offset] * np.uint64(2 * offset + 1)
        for offset in range(ngram_size)
    )
    sorted_keys = np.sort(row_indices.astype(np.uint64) << 40 | ngram_hashes >> 24)
    return np.bincount(
        row_indices[~run_start_mask(sorted_keys)], minlength=len(words.counts)
    )


def _compute_signals(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(chunk["text"], LOWER_CASE)
    hashes = words.hashes()
    lengths = words.stops - words.starts
    word_counts = np.maximum(words.counts, 1)
    letter_mask = _matching_bytes(words.source, rb"[A-Za-z\x80-\xFF]")
    signal_counts = {
        "short_words": words.per_text(lengths <= SHORT_WORD_BYTES),
        "letterless_words": words.per_text(
            np.maximum.reduceat(letter_mask, words.starts) == 0
        ),
        "stutters": words.per_text(~run_start_mask(words.owners(), hashes)),
        "repeated_words": _count_repeated_ngrams(words, hashes, 1),
        "repeated_phrases": _count_repeated_ngrams(words, hashes, PHRASE_WORDS),
    }
    ratios = {name: counts / word_counts for name, counts in signal_counts.items()} | {
        "brevity": 1 / word_counts
    }
    for name, pattern in BYTE_RATIO_PATTERNS.items():
        counts = np.add.reduceat(
            _matching_bytes(words.source, pattern),
            words.text_starts[:-1],
            dtype=np.int64,
        )
        ratios[name] = counts / np.diff(words.text_starts)
    # The square root spreads out small ratios, the range that separates good text from bad.
    signals = {name: np.sqrt(ratio) for name, ratio in ratios.items()}
    signals["word_length"] = np.log1p(words.per_text(lengths) / word_counts)
    columns = {name: values.astype(np.float32) for name, values in signals.items()}
    return (
        get_key_columns(chunk)
        | {"host": chunk["host"], "path": chunk["path"], "n_words": words.counts}
        | columns
    )


def parse_url_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its top-level directory. Both are null if parsing fails."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def extract_quality_signals(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    """Return each row's key, hashed ``host`` and ``path``, ``n_words`` and text :data:`SIGNALS`."""
    keyed_docs = select_with_key(
        docs, "text", F.xxhash64(host).alias("host"), F.xxhash64(path).alias("path")
    )
    schema = ", ".join(
        [
            KEY_FIELDS,
            "host long, path long, n_words long",
            *(f"{name} float" for name in SIGNALS),
        ]
    )
    return map_chunks(keyed_docs, _compute_signals, schema)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the coefficients that maximise the L2-penalised likelihood, using Newton's method with step halving."""

    def loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + L2_PENALTY * coefficients @ coefficients / 2
        )

    beta = np.zeros(design_matrix.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ beta)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + L2_PENALTY * np.eye(len(beta))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probs) - L2_PENALTY * beta
        )
        while loss(beta + step) > loss(beta):
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


@dataclass(frozen=True)
class TextClassifier(FittedTransformer):
    """Logistic regression of document quality on :data:`SIGNALS`. ``good_rate`` is the training base rate."""

    weights: dict[str, float]
    intercept: float
    good_rate: float

    @classmethod
    def fit(
        cls, signals_df: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> Self:
        """Fit on up to ``max_rows`` non-blank rows from :func:`extract_quality_signals` with a ``quality`` of 0 or 1."""
        doc_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("good"))
        )
        with cached(
            signals_df.filter("n_words > 0").join(
                materialise_compacted(doc_labels), "doc_id"
            )
        ) as labelled:
            sample = (
                bounded_sample(labelled, max_rows, uniform("quality", *KEY))
                .select("good", *SIGNALS)
                .toArrow()
            )
        if not sample.num_rows:
            return cls(dict.fromkeys(SIGNALS, 0.0), 0.0, 0.5)
        targets, *signals = (
            values.to_numpy().astype(float) for values in sample.columns
        )
        signals = np.column_stack(signals)
        means = signals.mean(axis=0)
        stds = np.maximum(signals.std(axis=0), 1e-2)
        design_matrix = np.column_stack(
            [np.ones(len(targets)), (signals - means) / stds]
        )
        coefficients = _fit_logistic_regression(design_matrix, targets)
        weights = coefficients[1:] / stds
        intercept = coefficients[0] - weights @ means
        good_rate = _sigmoid(design_matrix @ coefficients).mean()
        return cls(
            dict(zip(SIGNALS, weights.tolist(), strict=True)),
            float(intercept),
            float(good_rate),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` to the output of :func:`extract_quality_signals`."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return df.withColumn("log_odds", sum(terms, F.lit(self.intercept)))


def _log_odds_to_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    probability = F.least(F.greatest(probability, F.lit(1e-12)), F.lit(1 - 1e-12))
    return F.ln(probability / (1 - probability))


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the strength of the parent prior, in documents, by the method of moments.

    ``groups`` holds the document count ``n``, the expected ``good`` count, and the same totals for the parent.
    Variance around the parent rate in excess of sampling variance gives the intraclass correlation.
    """
    n = F.col("n")
    parent_rate = F.try_divide("parent_good", "parent_n")
    sampling_var = parent_rate * (1 - parent_rate) * (1 - n / F.col("parent_n"))
    observed_var = n * (F.col("good") / n - parent_rate) ** 2
    correlation = (
        groups.agg(
            F.try_divide(
                F.sum(observed_var - sampling_var), F.sum((n - 1) * sampling_var)
            )
        ).first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / MAX_STRENGTH) - 1, MIN_STRENGTH)


def apply_site_shrinkage(predictions: DataFrame, trained_rate: float) -> DataFrame:
    """Add ``text_score``, ``host_rate``, ``path_rate`` and ``score`` to rows with ``host, path, log_odds``.

    The rates are leave-one-out posterior means, so a document's own score is not counted twice. Rows with
    null ``log_odds`` get null scores and do not contribute to site statistics.
    """
    predictions = predictions.withColumn(
        "text_score", _log_odds_to_probability(F.col("log_odds"))
    )
    agg_exprs = F.count("text_score").alias("n"), F.sum("text_score").alias("good")
    path_stats = materialise_compacted(
        predictions.groupBy("host", "path").agg(*agg_exprs)
    )
    host_stats = materialise_compacted(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
    )
    site_stats = join_group_attributes(
        path_stats, host_stats.toDF("host", "parent_n", "parent_good"), ["host"]
    )
    total, total_good = (
        value or 0 for value in host_stats.agg(F.sum("n"), F.sum("good")).first()
    )
    hosts_with_totals = host_stats.withColumns(
        {"parent_n": F.lit(total), "parent_good": F.lit(total_good)}
    )
    host_strength, path_strength = (
        _estimate_prior_strength(groups.filter("n > 0"))
        for groups in (hosts_with_totals, site_stats)
    )

    def posterior_mean(
        count_col: str, good_col: str, prior: Column, strength: float
    ) -> Column:
        return (F.col(good_col) - F.col("text_score") + strength * prior) / (
            F.col(count_col) - 1 + strength
        )

    corpus_rate = F.lit((total_good + trained_rate) / (total + 1))
    log_likelihood_ratio = F.col("log_odds") - _log_odds(F.lit(trained_rate))
    return (
        join_group_attributes(predictions, site_stats.filter("n > 0"), ["host", "path"])
        .withColumn(
            "host_rate",
            posterior_mean("parent_n", "parent_good", corpus_rate, host_strength),
        )
        .withColumn(
            "path_rate", posterior_mean("n", "good", F.col("host_rate"), path_strength)
        )
        .withColumn(
            "score",
            _log_odds_to_probability(
                _log_odds(F.col("path_rate")) + log_likelihood_ratio
            ),
        )
        .drop("n", "good", "parent_n", "parent_good")
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's key, ``text_score``, ``host_rate``, ``path_rate``, final ``score`` and ``kept`` flag.

    ``labels`` provides ``quality`` for a subset of ``doc_id`` values. The text classifier trains on at most
    ``max_training_rows`` of them, while site statistics use every row. ``host`` and ``path`` identify a row's
    site (see :func:`parse_url_site`); null is treated as its own site.

    Rows scoring at least ``threshold`` are kept. Null or blank text scores 0 and its other metrics are null. Null
    labels are ignored and conflicting labels are averaged; with no labels, all other texts score 0.5. Duplicate
    rows are all counted, and empty input returns an empty result. Text is read once and never shuffled.
    """
    signals_df = materialise(extract_quality_signals(docs, host, path))
    classifier = TextClassifier.fit(signals_df, labels, max_training_rows)
    predictions = classifier.transform(signals_df).withColumn(
        "log_odds", F.when(F.col("n_words") > 0, F.col("log_odds"))
    )
    scored = apply_site_shrinkage(predictions, classifier.good_rate).fillna(
        {"score": 0.0}
    )
    meets_threshold = F.col("score") >= threshold
    return scored.select(
        *KEY,
        "text_score",
        "host_rate",
        "path_rate",
        "score",
        meets_threshold.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, **options
) -> DataFrame:
    """Return the rows that pass :func:`classify_quality`, preserving all columns."""
    return exclude_by_key(
        docs, classify_quality(docs, labels, host, path, **options).filter("NOT kept")
    )
