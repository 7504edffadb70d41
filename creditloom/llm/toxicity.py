"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning.

Training needs confirmed toxic examples but no negative labels. The corpus is a mixture of toxic and non-toxic
texts with a known class prior, so the negative-class risk is the risk on the corpus minus the prior-weighted
risk on the confirmed examples. This estimate is constrained to be non-negative, as a negative value indicates
overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import to_list_array, lengths_to_row_indices, run_start_mask
from creditloom.llm.documents import (
    KEY_FIELDS,
    Columns,
    select_with_key,
    get_key_columns,
    map_chunks,
)
from creditloom.llm.tables import bounded_sample, uniform
from creditloom.llm.words import ALPHANUMERIC, TokenizedTexts
from creditloom.operators.fitted import FittedTransformer
from creditloom.operators.summaries import broadcast_if_small
from creditloom.session import cached

MAX_CONFIRMED = 20_000
MAX_UNLABELLED = 50_000
MAX_TERMS = 2048
MAX_TERM_BYTES = 48
# Significance threshold for selecting a word that is over-represented in confirmed texts as a term.
TERM_P_VALUE = 1e-3

FAMILY_SHINGLE_WORDS = 3

STEPS = 400
LEARNING_RATE = 0.1
# Initial logit magnitude: negative for a text with no terms, positive for one with a high-confidence term.
INITIAL_MARGIN = 4.0
# L2 regularisation towards the initial weights, in units of one confirmed text's contribution to the risk.
L2_PENALTY = 0.05


def _term_presence(
    words: TokenizedTexts, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term ID) pairs as two arrays, skipping words with ID -1."""
    pairs = np.sort((words.owners() << 32 | term_ids)[term_ids >= 0])
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _find_terms(
    chunk: pa.RecordBatch, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(chunk["text"], ALPHANUMERIC)
    return _term_presence(
        words,
        pc.index_in(words.to_arrow(), pa.array(terms, pa.large_binary()))
        .fill_null(-1)
        .to_numpy(),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _with_minhash_family(chunk: pa.RecordBatch) -> Columns:
    """Add ``family``, a MinHash value shared by most near-duplicates of a text."""
    words = TokenizedTexts(chunk["text"], ALPHANUMERIC)
    text_indices, starts = words.windows(FAMILY_SHINGLE_WORDS)
    minhashes = chunk["text_hash"].to_numpy().copy()
    np.minimum.at(
        minhashes,
        text_indices,
        words.hashes(FAMILY_SHINGLE_WORDS)[starts].view(np.int64),
    )
    return dict(zip(chunk.column_names, chunk.columns, strict=True)) | {
        "family": minhashes
    }


@contextmanager
def _sample_training_texts(
    docs: DataFrame, confirmed: DataFrame, limits: tuple[int, int]
) -> Iterator[DataFrame]:
    """Yield two independent bounded samples of distinct texts as ``text, confirmed, unlabelled, family``."""
    with cached(select_with_key(docs)) as keys:
        pools = {
            "confirmed": keys.join(confirmed, "doc_id", "left_semi"),
            "unlabelled": keys,
        }
        positives, unlabelled = (
            bounded_sample(
                pool.select("text_hash", F.lit(1).alias(name)).distinct(),
                limit,
                uniform(name, "text_hash"),
            )
            for (name, pool), limit in zip(pools.items(), limits, strict=True)
        )
        sampled_keys = broadcast_if_small(
            positives.join(unlabelled, "text_hash", "full").fillna(0), sum(limits)
        )
        texts = (
            select_with_key(docs, "text")
            .join(sampled_keys, "text_hash")
            .drop("doc_id")
            .distinct()
        )
        with cached(
            map_chunks(
                texts,
                _with_minhash_family,
                "text string, confirmed int, unlabelled int, family long",
            )
        ) as sample:
            yield sample


def _count_document_frequencies(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(chunk["text"], ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    text_indices, term_ids = _term_presence(words, word_ids)
    is_toxic = chunk["confirmed"].to_numpy()[text_indices] == 1
    count = partial(np.bincount, minlength=len(vocabulary))
    return {
        "word": vocabulary,
        "toxic": count(term_ids[is_toxic]),
        "other": count(term_ids[~is_toxic]),
    }


def _log_likelihood(doc_freq: Column, n_texts: int) -> Column:
    return sum(
        F.coalesce(n * F.ln(n / max(n_texts, 1)), F.lit(0.0))
        for n in (doc_freq, n_texts - doc_freq)
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select words over-represented in confirmed texts by a likelihood-ratio test, most significant first.

    Each near-duplicate family counts once; otherwise every word of a widely copied toxic text would look toxic.
    """
    sample = (
        sample.groupBy("family")
        .agg(F.max(F.struct("confirmed", "text")).alias("one"))
        .select("one.*")
    )
    n_toxic, n_other = sample.agg(
        F.count_if(F.col("confirmed") == 1), F.count_if(F.col("confirmed") == 0)
    ).first()
    doc_freqs = map_chunks(
        sample, _count_document_frequencies, "word binary, toxic long, other long"
    )
    candidates = doc_freqs.filter(F.length("word") <= MAX_TERM_BYTES).withColumn(
        "word", F.col("word").cast("string")
    )
    toxic, other = F.sum("toxic"), F.sum("other")
    alt_ll = _log_likelihood(toxic, n_toxic) + _log_likelihood(other, n_other)
    ll_ratio = F.when(
        toxic * n_other > other * n_toxic,
        alt_ll - _log_likelihood(toxic + other, n_toxic + n_other),
    )
    scored = (
        candidates.filter(F.is_valid_utf8("word"))
        .groupBy("word")
        .agg(ll_ratio.alias("evidence"))
    )
    significant = scored.filter(F.col("evidence") > -math.log(TERM_P_VALUE))
    return [
        row.word
        for row in significant.orderBy(F.desc("evidence"), "word").take(max_terms)
    ]


def _initial_weights(
    row_ids: np.ndarray, terms: np.ndarray, pos_mass: np.ndarray, mass: np.ndarray
) -> np.ndarray:
    """Initialise each term's weight independently from its precision, estimated from the confirmed texts."""
    prior = pos_mass.sum()
    smoothing = 2 * pos_mass[pos_mass > 0].min()
    precision = np.bincount(terms, pos_mass[row_ids]) / (
        np.bincount(terms, mass[row_ids]) + smoothing
    )
    confidence = np.clip((precision - prior) / (1 - prior), 0, 1) ** 2
    return INITIAL_MARGIN * np.append(2 * confidence, -1)


def minimise_risk(
    term_lists: pa.ListArray,
    confirmed: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam and return the term weights followed by the intercept.

    Row ``r`` has the terms ``term_lists[r]`` and represents ``confirmed[r]`` and ``unlabelled[r]`` texts. The
    sigmoid loss (the score of the wrong class) is bounded, so scores are robust to small errors in the prior.
    Weights are clipped at zero, so padding a toxic text with benign words cannot lower its score.
    """
    row_ids = lengths_to_row_indices(term_lists.value_lengths().to_numpy())
    term_ids = term_lists.flatten().to_numpy()
    pos_mass = prior * confirmed / confirmed.sum()
    neg_mass = unlabelled / unlabelled.sum() - pos_mass
    initial = _initial_weights(row_ids, term_ids, pos_mass, pos_mass + neg_mass)
    parameters = initial.copy()
    first_moment = np.zeros_like(initial)
    second_moment = np.zeros_like(initial)
    for step in range(1, STEPS + 1):
        scores = _sigmoid(
            parameters[-1] + np.bincount(row_ids, parameters[term_ids], len(term_lists))
        )
        # If the negative-class risk falls below zero, use this step only to push it back up.
        mass = neg_mass - pos_mass if neg_mass @ scores >= 0 else -neg_mass
        logit_grads = mass * scores * (1 - scores)
        gradient = np.append(
            np.bincount(term_ids, logit_grads[row_ids]), logit_grads.sum()
        )
        gradient += L2_PENALTY * prior / confirmed.sum() * (parameters - initial)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= LEARNING_RATE * (1 - step / STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _term_lists(chunk: pa.RecordBatch, terms: list[str]) -> Columns:
    text_indices, term_ids = _find_terms(chunk, terms)
    term_lists = to_list_array(term_ids.astype(np.int32), text_indices, chunk.num_rows)
    return {
        "present": term_lists,
        "confirmed": chunk["confirmed"],
        "unlabelled": chunk["unlabelled"],
    }


def _score_chunk(
    chunk: pa.RecordBatch, weights: dict[str, float], intercept: float
) -> Columns:
    text_indices, term_ids = _find_terms(chunk, list(weights))
    logits = intercept + np.bincount(
        text_indices, np.array(list(weights.values()))[term_ids], chunk.num_rows
    )
    return get_key_columns(chunk) | {"score": _sigmoid(logits)}


def estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Estimate the class prior from a random audit, as the smoothed fraction of distinct texts labelled ``toxic``."""
    per_doc = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
    )
    per_text = (
        select_with_key(docs)
        .distinct()
        .join(per_doc, "doc_id")
        .groupBy("text_hash")
        .agg(F.avg("toxic").alias("toxic"))
    )
    n_toxic, n_audited = per_text.agg(F.sum("toxic"), F.count("*")).first()
    return ((n_toxic or 0) + 0.5) / (n_audited + 2)


@dataclass(frozen=True)
class ToxicityModel(FittedTransformer):
    """A logistic model over binary bag-of-words features, ignoring ASCII case and punctuation."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float,
        max_confirmed: int = MAX_CONFIRMED,
        max_unlabelled: int = MAX_UNLABELLED,
        max_terms: int = MAX_TERMS,
    ) -> Self:
        """Fit on the ``doc_id`` values ``confirmed`` as toxic, given the ``prior`` fraction of toxic texts in ``docs``.

        Uses at most ``max_confirmed`` and ``max_unlabelled`` deduplicated texts and ``max_terms`` terms.
        If there are no confirmed texts or no discriminative terms, the model predicts the prior for every text.
        """
        if not 0 < prior < 1:
            raise ValueError(
                f"The class prior must lie between 0 and 1, not at {prior}"
            )
        with _sample_training_texts(
            docs, confirmed, (max_confirmed, max_unlabelled)
        ) as sample:
            terms = _select_discriminative_terms(sample, max_terms)
            if not terms:
                return cls({}, math.log(prior / (1 - prior)))
            schema = "present array<int>, confirmed int, unlabelled int"
            grouped = map_chunks(
                sample, partial(_term_lists, terms=terms), schema
            ).groupBy("present")
            term_lists, *counts = (
                grouped.sum("confirmed", "unlabelled")
                .orderBy("present")
                .toArrow()
                .columns
            )
        *weights, intercept = minimise_risk(
            term_lists.combine_chunks(), *(n.to_numpy() for n in counts), prior
        ).tolist()
        return cls(
            {
                term: weight
                for term, weight in zip(terms, weights, strict=True)
                if weight > 0
            },
            intercept,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Return each row's key and a ``score`` in [0, 1]; 0.5 or more classifies the whole text as toxic.

        Null or blank texts get the minimum score. Rows are scored independently, including duplicates, with no
        shuffle. Empty input produces empty output.
        """
        score_fn = partial(_score_chunk, weights=self.weights, intercept=self.intercept)
        return map_chunks(
            select_with_key(df, "text"), score_fn, f"{KEY_FIELDS}, score double"
        )
