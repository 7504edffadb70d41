"""Detect license notices anywhere in a text: retrieve candidates with MinHash LSH, then verify by exact containment.

A sliding window of a few shingles starts at every word of each document and template. When two windows match
in one band of their MinHash signatures, the template becomes a candidate at that position. The template index
is shipped in the task closure, so the scan is a single pass with no shuffle, and its cost is nearly
independent of the number of templates.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import concat_ranges, sliding_min
from creditloom.llm.documents import (
    KEY_FIELDS,
    Columns,
    select_with_key,
    get_key_columns,
    map_chunks,
)
from creditloom.llm.license_templates import TEMPLATES
from creditloom.llm.spans import merge_flat_spans
from creditloom.llm.tables import SEED
from creditloom.llm.words import ALPHANUMERIC, TokenizedTexts

BAND_ROWS = 3
# Maximum match length relative to its template, to allow for inserted names and dates.
MAX_SPAN_RATIO = 1.5
MAX_TEMPLATE_WORDS = 200_000

_FILTER_BITS = 20
_MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: int, stop: int>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Shingle and window sizes, containment threshold and LSH false-negative bound for template matching."""

    shingle_words: int = 3
    window_shingles: int = 4
    min_containment: float = 0.8
    max_miss_probability: float = 1e-3

    def __post_init__(self):
        if not (0.5 < self.min_containment <= 1 and 0 < self.max_miss_probability < 1):
            raise ValueError(
                "min_containment must lie in (0.5, 1], and max_miss_probability in (0, 1)"
            )

    def bands(self, num_shingles: int) -> int:
        """Return the number of LSH bands needed to retrieve a template of this size from its worst acceptable match.

        The shingles a match may be missing are spread over the template's disjoint windows, so at least one window
        is missing no more than the average. This gives a lower bound on its Jaccard similarity with the
        corresponding window of the match.
        """
        width = min(num_shingles, self.window_shingles)
        max_missing = math.floor((1 - self.min_containment) * num_shingles + 1e-9) // (
            num_shingles // width
        )
        if not max_missing:
            return 1
        min_jaccard = (width - max_missing) / (width + max_missing)
        return math.ceil(
            math.log(self.max_miss_probability) / math.log1p(-(min_jaccard**BAND_ROWS))
        )


DEFAULT_MATCH_CONFIG = MatchConfig()


class _Match(NamedTuple):
    license: str
    containment: float
    start: int
    stop: int


def _band_keys(
    shingle_hashes: np.ndarray, width: int, num_bands: int
) -> Iterator[np.ndarray]:
    """For each band, yield 32-bit keys combining the MinHash values of every window of ``width`` shingles."""
    hashes = (shingle_hashes >> 32).astype(np.uint32)
    for band in (
        np.random.default_rng(SEED).integers(
            1 << 32, size=(num_bands, BAND_ROWS, 2), dtype=np.uint32
        )
        | 1
    ):
        yield sum(
            sliding_min(hashes * permutation, width) * multiplier
            for permutation, multiplier in band
        )


class _BandIndex:
    """Sorted template window keys for one LSH band, with a bitmap prefilter that rejects most non-matching keys."""

    def __init__(self, keys: np.ndarray, template_ids: np.ndarray):
        self._keys, self._templates = np.unique(np.vstack([keys, template_ids]), axis=1)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``keys`` and the template id of every collision."""
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[self._keys >> 32 - _FILTER_BITS] = True
        positions = np.flatnonzero(bitmap.take(keys >> 32 - _FILTER_BITS))
        starts, stops = (
            np.searchsorted(self._keys, keys[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, stops - starts),
            self._templates[concat_ranges(starts, stops - starts)],
        )


class _TemplateIndex:
    """Template shingle sets, and LSH band indexes for each window width. Short templates use narrower windows."""

    def __init__(self, templates: Mapping[str, Sequence[str]], config: MatchConfig):
        self._matching = config
        self._names = [name for name, variants in templates.items() for _ in variants]
        texts = [text for variants in templates.values() for text in variants]
        words = TokenizedTexts(pa.array(texts, pa.string()), ALPHANUMERIC)
        shingle_counts = words.counts - config.shingle_words + 1
        if not 0 < len(words) <= MAX_TEMPLATE_WORDS or shingle_counts.min() < 1:
            raise ValueError(
                f"Templates need {config.shingle_words} words each, up to {MAX_TEMPLATE_WORDS} in all"
            )
        self._reaches = np.ceil(MAX_SPAN_RATIO * shingle_counts).astype(np.int64)
        spans = zip(words.first[:-1], words.first[:-1] + shingle_counts, strict=True)
        self._shingles = [set(self._shingles_at(words, *span)) for span in spans]

        hashes = words.hashes(config.shingle_words)
        widths = np.minimum(shingle_counts, config.window_shingles)
        self._bands = {}
        for width in set(widths.tolist()):
            template_ids, starts = words.windows(width + config.shingle_words - 1)
            width_mask = widths[template_ids] == width
            num_bands = max(map(config.bands, shingle_counts[widths == width].tolist()))
            self._bands[width] = [
                _BandIndex(keys[starts[width_mask]], template_ids[width_mask])
                for keys in _band_keys(hashes, width, num_bands)
            ]

    def _shingles_at(self, words: TokenizedTexts, start: int, stop: int) -> list[bytes]:
        starts = np.arange(start, stop)
        return words.phrases(starts, starts + self._matching.shingle_words)

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, template id, start, stop)`` for each candidate shingle range around LSH collisions."""
        hashes = words.hashes(self._matching.shingle_words)
        collisions = [
            band.look_up(keys)
            for width, bands in self._bands.items()
            for band, keys in zip(
                bands, _band_keys(hashes, width, len(bands)), strict=True
            )
        ]
        positions, template_ids = map(np.concatenate, zip(*collisions, strict=True))
        text_indices = np.searchsorted(words.first, positions, side="right") - 1
        starts = np.maximum(
            positions - self._reaches[template_ids], words.first[text_indices]
        )
        stops = np.minimum(
            positions + self._reaches[template_ids],
            words.first[text_indices + 1] - self._matching.shingle_words + 1,
        )
        pair_keys, starts, stops = merge_flat_spans(
            text_indices * len(self._names) + template_ids, starts, stops
        )
        return zip(
            *(
                values.tolist()
                for values in (*np.divmod(pair_keys, len(self._names)), starts, stops)
            ),
            strict=True,
        )

    def verify(
        self,
        words: TokenizedTexts,
        text_idx: int,
        template_id: int,
        start: int,
        stop: int,
    ) -> _Match:
        """Return the span with the highest template containment in a shingle range, using exact word comparison."""
        template_shingles = self._shingles[template_id]
        text_offset = int(words.first[text_idx])
        window = deque()
        window_counts = Counter()
        best_match = _Match(self._names[template_id], 0.0, 0, 0)
        for position, shingle in enumerate(
            self._shingles_at(words, start, stop), start - text_offset
        ):
            if shingle not in template_shingles:
                continue
            window.append((position, shingle))
            window_counts[shingle] += 1
            while (
                window[0][0] <= position - self._reaches[template_id]
                or window_counts[window[0][1]] > 1
            ):
                _, evicted = window.popleft()
                window_counts[evicted] -= 1
                if not window_counts[evicted]:
                    del window_counts[evicted]
            if (
                containment := len(window_counts) / len(template_shingles)
            ) > best_match.containment:
                best_match = _Match(
                    best_match.license,
                    containment,
                    window[0][0],
                    position + self._matching.shingle_words,
                )
        return best_match


def _resolve_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Drop matches that overlap a better match, such as a version 2 template matching a version 3 notice."""
    retained: list[_Match] = []
    for match in sorted(
        matches,
        key=lambda match: (-match.containment, match.start - match.stop, match.license),
    ):
        overlapping = (
            other
            for other in retained
            if other.start < match.stop and match.start < other.stop
        )
        if all(
            other.containment == match.containment and other.license != match.license
            for other in overlapping
        ):
            retained.append(match)
    return sorted(retained, key=lambda match: (match.start, match.license))


def _scan_chunk(
    chunk: pa.RecordBatch, index: _TemplateIndex, min_containment: float
) -> Columns:
    words = TokenizedTexts(chunk["text"], ALPHANUMERIC)
    matches_by_text = defaultdict(list)
    for text_idx, *candidate in index.candidates(words):
        match = index.verify(words, text_idx, *candidate)
        if match.containment >= min_containment:
            matches_by_text[text_idx].append(match)
    return get_key_columns(chunk) | {
        "matches": [
            _resolve_overlapping_matches(matches_by_text[text_idx])
            for text_idx in range(chunk.num_rows)
        ]
    }


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Return each row's key, its ``matches`` ordered by position, and the sorted, distinct names of their ``licenses``.

    ``templates`` maps each license to its template texts. A match contains the ``license``, the ``containment``
    (the fraction of the template's shingles found) and its word span. ASCII case, punctuation and whitespace are
    ignored. When matches overlap, only the best is retained, unless they tie and have different licenses.
    Closely spaced repeats of a template are reported once.

    Null or blank text has no matches. Rows are scanned independently, including duplicates. Empty input returns
    an empty DataFrame.
    """
    scan_fn = partial(
        _scan_chunk,
        index=_TemplateIndex(templates, config),
        min_containment=config.min_containment,
    )
    matches_df = map_chunks(
        select_with_key(docs, "text"), scan_fn, f"{KEY_FIELDS}, matches {_MATCHES_TYPE}"
    )
    return matches_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )
