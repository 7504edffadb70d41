"""Score texts with a hidden Markov language model trained on the corpus using Baum-Welch.

Each text is tokenized into lowercase words followed by an end token. States emit *symbols*: one for the end
token, one for each of the most frequent words, and a suffix-based word class for all other words. Word
probabilities within a class use add-one smoothing, with one pseudocount reserved for unseen words. The model
therefore has a fixed size but covers every word in the corpus: the full vocabulary stays in a DataFrame, and
only its size-limited head (the most frequent words) is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    to_list_array,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from creditloom.llm.documents import (
    KEY,
    KEY_FIELDS,
    Columns,
    select_with_key,
    get_key_columns,
    map_chunks,
)
from creditloom.llm.hmm import Hmm
from creditloom.llm.tables import SEED, materialise, materialise_compacted
from creditloom.llm.words import LOWER_CASE, TokenizedTexts
from creditloom.operators.fitted import FittedTransformer

NUM_STATES = 12
NUM_ITERATIONS = 8
SYMBOL_WORDS = 8192
HEAD_WORDS = 500_000
MAX_HEAD_WORD_BYTES = 48
# Training stores state probabilities per token, so it splits long texts into several sequences. Scoring does not.
TRAINING_SEQUENCE_TOKENS = 512

SUFFIX_BYTES = 3
NUM_WORD_CLASSES = 2039
END_SYMBOL = NUM_WORD_CLASSES
FIRST_WORD_SYMBOL = END_SYMBOL + 1

_TEXT_CHUNK_BYTES = 2 << 20
_SYMBOL_CHUNK_BYTES = 1 << 19
_SYMBOL_TYPE = np.dtype("<u2")


class _HeadVocabulary(NamedTuple):
    """The most frequent words by descending count. The first ``symbol_words`` each have a dedicated symbol."""

    words: pa.Array
    counts: np.ndarray
    symbol_words: int

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in the head vocabulary (-1 if absent) and its symbol."""
        word_ids, chunk_vocab = words.numbered()
        # Build the hash table on the chunk's vocabulary, which is much smaller than the head.
        chunk_indices = pc.index_in(self.words, chunk_vocab)
        head_index_by_id = np.full(len(chunk_vocab), -1, np.int32)
        head_index_by_id[chunk_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        ).to_numpy()
        head_indices = head_index_by_id[word_ids]
        has_word_symbol = (head_indices >= 0) & (head_indices < self.symbol_words)
        return head_indices, np.where(
            has_word_symbol,
            FIRST_WORD_SYMBOL + head_indices,
            words.endings(SUFFIX_BYTES) % NUM_WORD_CLASSES,
        )


def _count_words(chunk: pa.RecordBatch) -> Columns:
    words, counts = (
        TokenizedTexts(chunk["text"], LOWER_CASE).to_arrow().value_counts().flatten()
    )
    return {"word": words, "count": counts}


def _collect_head_vocabulary(
    vocab_df: DataFrame, head_words: int, symbol_words: int
) -> _HeadVocabulary:
    """Collect the most frequent words, using the lowest count threshold that selects at most ``head_words``."""
    short_words_df = vocab_df.filter(F.length("word") <= MAX_HEAD_WORD_BYTES)
    histogram_df = short_words_df.groupBy("count").agg(F.count("*").alias("words"))
    cumulative_df = histogram_df.withColumn(
        "words", F.sum("words").over(Window.orderBy(F.desc("count")))
    )
    min_count = (
        cumulative_df.filter(F.col("words") <= head_words)
        .agg(F.min("count"))
        .first()[0]
    )
    head = short_words_df.filter(F.col("count") >= F.lit(min_count)).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    words = head["word"].combine_chunks().cast(pa.large_binary())
    return _HeadVocabulary(
        words, head["count"].to_numpy(), min(symbol_words, len(words))
    )


def _smoothed_class_counts(vocab_df: DataFrame, head: _HeadVocabulary) -> np.ndarray:
    """Return the sum of ``count + 1`` over the words in each class, plus 1 for unseen words."""
    suffix = F.conv(F.right(F.hex("word"), F.lit(2 * SUFFIX_BYTES)), 16, 10).cast(
        "long"
    )
    class_sums = (
        vocab_df.groupBy(suffix % NUM_WORD_CLASSES)
        .agg(F.sum(F.col("count") + 1))
        .toArrow()
    )
    total_counts = np.bincount(
        class_sums[0].to_numpy(), class_sums[1].to_numpy(), NUM_WORD_CLASSES
    )
    symbol_word_slice = slice(head.symbol_words)
    symbol_word_classes = (
        TokenizedTexts(head.words[symbol_word_slice], LOWER_CASE).endings(SUFFIX_BYTES)
        % NUM_WORD_CLASSES
    )
    return (
        total_counts
        - np.bincount(
            symbol_word_classes, head.counts[symbol_word_slice] + 1, NUM_WORD_CLASSES
        )
        + 1
    )


def _training_sequences(chunk: pa.RecordBatch, head: Broadcast) -> Columns:
    words = TokenizedTexts(chunk["text"], LOWER_CASE)
    tokens = np.insert(
        _HeadVocabulary(*head.value).encode(words)[1], words.first[1:], END_SYMBOL
    ).astype(_SYMBOL_TYPE)
    seq_counts = words.counts // TRAINING_SEQUENCE_TOKENS + 1
    starts = (
        np.repeat(lengths_to_offsets(words.counts + 1)[:-1], seq_counts)
        + concat_ranges(0, seq_counts) * TRAINING_SEQUENCE_TOKENS
    )
    return {
        "symbols": [sequence.tobytes() for sequence in np.split(tokens, starts[1:])]
    }


def _expected_counts(sequences_df: DataFrame, model: Hmm) -> Hmm:
    """Run forward-backward on each partition, then sum the partial counts by matrix row in Spark."""
    num_rows, num_states = np.vstack(model).shape

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_rows, num_states))
        for chunk in iter_chunks(batches, "symbols", _SYMBOL_CHUNK_BYTES):
            symbols = np.frombuffer(
                b"".join(chunk["symbols"].to_pylist()), _SYMBOL_TYPE
            )
            lengths = (
                pc.binary_length(chunk["symbols"]).to_numpy() // _SYMBOL_TYPE.itemsize
            )
            totals += np.vstack(model.expected_counts(symbols, lengths))
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T], ["row", *state_cols]
        )

    state_cols = [f"state_{state}" for state in range(num_states)]
    partial_counts_df = sequences_df.mapInArrow(
        compute_partition_counts,
        ", ".join(["row long", *(f"{name} double" for name in state_cols)]),
    )
    nonzero_rows, *state_sums = (
        values.to_numpy()
        for values in partial_counts_df.groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    matrix = np.zeros((num_rows, num_states))
    matrix[nonzero_rows] = np.column_stack(state_sums)
    return Hmm.from_matrix(matrix)


def _score_head(
    chunk: pa.RecordBatch, head: Broadcast, model: Hmm, class_shares: np.ndarray
) -> Columns:
    """Score texts, treating words outside the head vocabulary as unseen and returning those words in ``tail``."""
    head_vocab = _HeadVocabulary(*head.value)
    words = TokenizedTexts(chunk["text"], LOWER_CASE)
    head_indices, symbols = head_vocab.encode(words)
    log_counts = np.log10(np.append(head_vocab.counts, 0) + 1)[head_indices]
    in_class_log_probs = np.where(
        symbols < NUM_WORD_CLASSES,
        log_counts - np.log10(class_shares).take(symbols, mode="clip"),
        0,
    )
    hmm_log_probs = model.log10_probabilities(
        np.insert(symbols, words.first[1:], END_SYMBOL), words.counts + 1
    )
    return get_key_columns(chunk) | {
        "n_tokens": words.counts + 1,
        "n_known": words.per_text(head_indices >= 0).astype(np.int64),
        "log_counts": words.per_text(log_counts),
        "score": hmm_log_probs + words.per_text(in_class_log_probs),
        "tail": to_list_array(
            words.to_arrow().filter(head_indices < 0),
            words.owners()[head_indices < 0],
            chunk.num_rows,
        ),
    }


@dataclass(frozen=True)
class LanguageModel(FittedTransformer):
    """A fitted language model: the training vocabulary (``word, count``) and the HMM parameters as one matrix."""

    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    head_words: int
    symbol_words: int
    class_shares: list[float]
    matrix: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = NUM_STATES,
        iterations: int = NUM_ITERATIONS,
        symbol_words: int = SYMBOL_WORDS,
        head_words: int = HEAD_WORDS,
        seed: int = SEED,
    ) -> Self:
        """Count all words, then run ``iterations`` Baum-Welch passes over the full corpus.

        Null text is treated as empty, and duplicate rows are all counted. With no input rows, all symbols are
        equally likely.
        """
        if FIRST_WORD_SYMBOL + symbol_words > np.iinfo(_SYMBOL_TYPE).max:
            raise ValueError(f"{symbol_words} words don't fit 16-bit symbols")
        texts_df = docs.select("text")
        partial_counts_df = map_chunks(
            texts_df,
            _count_words,
            "word binary, count long",
            chunk_bytes=_TEXT_CHUNK_BYTES,
        )
        vocab_df = materialise_compacted(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_texts, (num_words, vocab_size) = (
            texts_df.count(),
            vocab_df.agg(F.sum("count"), F.count("*")).first(),
        )
        head = _collect_head_vocabulary(vocab_df, head_words, symbol_words)
        class_counts = _smoothed_class_counts(vocab_df, head)
        background = np.concatenate(
            [class_counts, [num_texts + 1], head.counts[: head.symbol_words] + 1]
        )
        background = background / background.sum()

        encode_fn = partial(
            _training_sequences,
            head=docs.sparkSession.sparkContext.broadcast(tuple(head)),
        )
        sequences_df = materialise(
            map_chunks(
                texts_df, encode_fn, "symbols binary", chunk_bytes=_TEXT_CHUNK_BYTES
            )
        )
        model = Hmm.around(background, states, seed)
        for _ in range(iterations):
            model = _expected_counts(sequences_df, model).maximised(background)
        sizes = (
            num_texts,
            (num_words or 0) + num_texts,
            vocab_size + (num_texts > 0),
            head_words,
            symbol_words,
        )
        return cls(vocab_df, *sizes, class_counts.tolist(), np.vstack(model).tolist())

    def transform(self, df: DataFrame) -> DataFrame:
        """Return each row's key, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the whole text under this model, and ``base_score`` is the same under
        a unigram baseline with add-one smoothing. ``n_known`` counts the tokens seen in training. Null or blank
        text is scored as a single end token. Rows are scored independently. Empty input returns an empty DataFrame.
        """
        head = df.sparkSession.sparkContext.broadcast(
            tuple(
                _collect_head_vocabulary(
                    self.vocabulary, self.head_words, self.symbol_words
                )
            )
        )
        model = Hmm.from_matrix(np.array(self.matrix))
        class_counts = np.array(self.class_shares)
        score_fn = partial(
            _score_head, head=head, model=model, class_shares=class_counts
        )
        schema = f"{KEY_FIELDS}, n_tokens long, n_known long, log_counts double, score double, tail array<binary>"
        scored_df = map_chunks(
            select_with_key(df, "text"), score_fn, schema, chunk_bytes=_TEXT_CHUNK_BYTES
        )
        # A surrogate key distinguishes duplicate rows. Materialise it before use so it is stable across task retries.
        keyed_df = materialise(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )

        # A tail word's count is a separate factor in both models, so it can be joined in after scoring.
        tail_words_df = keyed_df.select("row", F.explode("tail").alias("word"))
        agg_exprs = F.count("*").alias("tail_known"), F.sum(
            F.log10(F.col("count") + 1)
        ).alias("tail_logs")
        tail_stats_df = (
            tail_words_df.join(self.vocabulary, "word").groupBy("row").agg(*agg_exprs)
        )
        joined_df = keyed_df.drop("tail").join(tail_stats_df, "row", "left")
        log_counts = (
            F.col("log_counts") + F.col("tail_logs") + math.log10(self.texts + 1)
        )
        return joined_df.fillna({"tail_known": 0, "tail_logs": 0.0}).select(
            *KEY,
            "n_tokens",
            (F.col("n_known") + F.col("tail_known") + int(self.texts > 0)).alias(
                "n_known"
            ),
            (
                log_counts
                - F.col("n_tokens") * math.log10(self.tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            (F.col("score") + F.col("tail_logs")).alias("score"),
        )
