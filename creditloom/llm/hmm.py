"""The recursions of a hidden Markov model, run on many sequences side by side within one task."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple, Self

import numpy as np

from creditloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

# States start out lasting some tens of tokens, so that they first pick up languages, topics and styles.
INITIAL_SELF_TRANSITION_PROB = 0.95
# Beyond this many symbols too few sequences are left to share the cost of a step, so each goes on in blocks.
SHARED_STEPS = 2048


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Order symbols by their step in their sequence; return their sequences, them, and the slice of each step.

    Longer sequences come first within a step, so those that go on are always the leading ones.
    """
    running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequences = np.argsort(-lengths, kind="stable")[concat_ranges(0, running)]
    in_order = symbols[
        lengths_to_offsets(lengths)[sequences] + lengths_to_row_indices(running)
    ].astype(np.intp)
    return (
        sequences,
        in_order,
        list(starmap(slice, pairwise(lengths_to_offsets(running).tolist()))),
    )


class Hmm(NamedTuple):
    """``initial[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``.

    They hold probabilities in a model, and expected counts in the result of :meth:`expected_counts`.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def around(cls, background: np.ndarray, states: int, seed: int) -> Self:
        """Return a model whose states are random variations of the symbols' overall probabilities."""
        emission = background[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(background), states)
        )
        transition = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / states
        )
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Self:
        """Undo ``np.vstack(model)``, which has a column per state."""
        states = matrix.shape[1]
        return cls(matrix[0], matrix[1 : states + 1], matrix[states + 1 :])

    def maximised(self, background: np.ndarray) -> Self:
        """Turn expected counts into probabilities, smoothed so that nothing is impossible in any state."""
        initial = self.initial + 1
        transition = self.transition + 1
        emission = self.emission + len(background) * background[:, None] / len(initial)
        return type(self)(
            initial / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def _forward(
        self, steps: Iterable[np.ndarray], expected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield for the symbols of each step the beliefs ``[state, sequence]``, and what scaled them to a sum of 1.

        That factor is the symbol's probability given those before it. ``expected`` forecasts the first states.
        """
        emission = np.ascontiguousarray(self.emission.T)
        onward = np.ascontiguousarray(self.transition.T)
        ones = np.ones(len(self.initial))
        for symbols in steps:
            beliefs = emission.take(symbols, axis=1, mode="clip")
            beliefs *= expected[:, : beliefs.shape[1]]
            scales = ones.dot(beliefs)
            beliefs *= 1 / scales
            expected = onward.dot(beliefs)
            yield beliefs, scales

    def _log10_continuation(self, beliefs: np.ndarray, symbols: np.ndarray) -> float:
        """Return the exact likelihood of ``symbols`` after ``beliefs``, in far fewer steps than symbols.

        Blocks of them run side by side, once for each state that could precede them, and are then chained.
        """
        states = len(self.initial)
        width = math.isqrt(len(symbols))
        # The last block is filled up with a symbol that is certain in every state, which leaves its likelihood alone.
        padded = self._replace(emission=np.vstack([self.emission, np.ones(states)]))
        blocks = np.append(
            symbols, np.full(-len(symbols) % width, len(self.emission))
        ).reshape(-1, width)
        steps = (np.repeat(step, states) for step in blocks.T)
        logs, ends = 0.0, None
        for reached, scales in padded._forward(
            steps, np.tile(self.transition.T, len(blocks))
        ):
            logs, ends = logs + np.log10(scales), reached

        total = 0.0
        for block_logs, block_ends in zip(
            logs.reshape(-1, states), ends.T.reshape(-1, states, states), strict=True
        ):
            weights = beliefs * 10 ** (block_logs - block_logs.max())
            total += block_logs.max() + math.log10(weights.sum())
            beliefs = weights.dot(block_ends) / weights.sum()
        return total

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray, shared_steps: int = SHARED_STEPS
    ) -> np.ndarray:
        """Return the exact likelihood of each non-empty sequence, summed over all state paths.

        ``shared_steps`` changes the cost but not the result.
        """
        starts = lengths_to_offsets(lengths)
        openings = np.minimum(lengths, shared_steps)
        sequences, in_order, steps = _pack_sequences(
            symbols[concat_ranges(starts[:-1], openings)], openings
        )
        chances, ends = np.empty(len(in_order)), None
        forward = self._forward(
            (in_order[step] for step in steps), self.initial[:, None]
        )
        for step, (reached, scales) in zip(steps, forward, strict=True):
            chances[step], ends = scales, reached
        totals = np.bincount(sequences, np.log10(chances))
        last = sequences[steps[-1]]
        going_on = lengths[last] > shared_steps
        for sequence, beliefs in zip(last[going_on], ends.T[going_on], strict=True):
            rest = symbols[starts[sequence] + shared_steps : starts[sequence + 1]]
            totals[sequence] += self._log10_continuation(beliefs, rest)
        return totals

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> Self:
        """Return how often each start, transition and emission is expected to occur in non-empty sequences."""
        _, in_order, steps = _pack_sequences(symbols, lengths)
        occupancy = [
            beliefs
            for beliefs, _ in self._forward(
                (in_order[step] for step in steps), self.initial[:, None]
            )
        ]
        pairs = np.zeros_like(self.transition)
        # Going back, each step's beliefs are corrected by how the next step turned out against their forecast.
        for later, beliefs in pairwise(reversed(occupancy)):
            surprise = later / self.transition.T.dot(beliefs[:, : later.shape[1]])
            pairs += beliefs[:, : later.shape[1]].dot(surprise.T)
            beliefs[:, : later.shape[1]] *= self.transition.dot(surprise)
        emitted = [
            np.bincount(
                in_order,
                np.concatenate([beliefs[state] for beliefs in occupancy]),
                len(self.emission),
            )
            for state in range(len(self.initial))
        ]
        return type(self)(
            occupancy[0].sum(axis=1), pairs * self.transition, np.column_stack(emitted)
        )
