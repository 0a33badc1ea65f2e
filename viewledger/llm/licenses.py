"""License detection: MinHash LSH over sliding windows finds candidate templates, and shingle containment verifies them.

Templates are grouped by length. Each group uses windows twice as wide as its maximum template length with 50% overlap,
so a notice always fits inside one window. The containment threshold gives a lower bound on the Jaccard similarity of a
matching window and template, and each group uses enough bands to keep the false negative rate within the given limit.
The templates are a parameter and are shipped to executors in the task closure, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.batches import map_texts, lengths_to_offsets, expand_spans
from viewledger.llm.license_notices import NOTICES
from viewledger.llm.superminhash import Banding
from viewledger.llm.tokens import (
    CodePoints,
    fold_character,
    hash_spans,
    nonzero_runs,
    mix64,
    shingle_hashes,
)

SHINGLE_WORDS = 3
BAND_ROWS = 2
_HASHES_PER_BATCH = 1 << 20
_FILTER_BITS = 20


class Notice(NamedTuple):
    """A template match at code points ``start:end``, with the fraction and count of template shingles matched."""

    license: str
    start: int
    end: int
    containment: float
    shingles: int


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray
    needed: int
    stride: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-6,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id``, sorted ``licenses`` and matched ``notices``.

    A (license, text) template matches when a single window contains at least ``min_containment`` of its distinct
    three-word shingles. The false negative probability is at most ``max_miss_rate``. Where matches overlap, only the
    best is kept. Null or empty text has no matches. Null and duplicate ids pass through, other columns are ignored,
    and empty input produces empty output.
    """
    notices_type = "array<struct<license:string,start:int,end:int,containment:double,shingles:int>>"
    index = TemplateIndex(templates, min_containment, max_miss_rate)
    return map_texts(
        documents, index.scan, f"licenses array<string>, notices {notices_type}"
    )


class TemplateIndex:
    """LSH index of template band keys, grouped by window size."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        max_miss_rate: float,
    ):
        if not (templates and 0 < min_containment <= 1 and 0 < max_miss_rate < 1):
            raise ValueError(
                "give at least one template, and a containment and a miss probability between 0 and 1"
            )
        template_texts = _ShingledTexts(pa.array([text for _, text in templates]))
        if np.diff(template_texts.first_word).min() < SHINGLE_WORDS:
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        prepared = []
        for template_idx, (name, _) in enumerate(templates):
            shingles = template_texts.of(template_idx)
            distinct, stride = np.unique(shingles), max(
                4, 2 ** (len(shingles) - 1).bit_length()
            )
            prepared.append(
                _Template(
                    name,
                    distinct,
                    math.ceil(round(min_containment * len(distinct), 9)),
                    stride,
                )
            )
        by_stride = groupby(
            sorted(prepared, key=lambda t: t.stride), lambda t: t.stride
        )
        self.scales = [
            _WindowIndex(stride, list(group), max_miss_rate)
            for stride, group in by_stride
        ]
        self._vocabulary = np.unique(template_texts.shingles)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._vocabulary >> (64 - _FILTER_BITS)] = True

    def scan(self, texts: pa.Array) -> dict:
        batch = _ShingledTexts(texts)
        notices: list[list[Notice]] = [[] for _ in range(len(texts))]
        # A MinHash collision requires a common shingle, so skip texts that share none with any template.
        candidates = np.flatnonzero(
            self._filter[(batch.shingles >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        hits = candidates[_isin_sorted(batch.shingles[candidates], self._vocabulary)]
        for text_idx in np.unique(
            np.searchsorted(batch.first_shingle, hits, "right") - 1
        ).tolist():
            notices[text_idx] = _resolve_overlaps(list(self._verified(batch, text_idx)))
        return {
            "licenses": [
                sorted({notice.license for notice in matches}) for matches in notices
            ],
            "notices": notices,
        }

    def _verified(self, batch: _ShingledTexts, text_idx: int) -> Iterator[Notice]:
        shingles = batch.of(text_idx)
        for window_index in self.scales:
            for start, template in window_index.retrieve(shingles):
                window = shingles[start : start + 2 * window_index.stride]
                match_positions = np.flatnonzero(
                    _isin_sorted(window, template.shingles)
                )
                num_matched = len(set(window[match_positions].tolist()))
                if num_matched >= template.needed:
                    span = batch.characters(
                        text_idx,
                        start + match_positions[0],
                        start + match_positions[-1],
                    )
                    yield Notice(
                        template.license,
                        *span,
                        num_matched / len(template.shingles),
                        num_matched,
                    )


class _WindowIndex:
    """LSH index for templates of up to ``stride`` shingles, queried with windows of ``2 * stride`` shingles."""

    def __init__(self, stride: int, templates: list[_Template], max_miss_rate: float):
        self.stride, self.templates = stride, templates
        self.least_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        self.banding = Banding(
            math.ceil(
                math.log(max_miss_rate)
                / math.log1p(-(self.least_similarity**BAND_ROWS))
            ),
            BAND_ROWS,
        )
        self._seeds = mix64(np.arange(1, self.banding.slots + 1, dtype=np.uint64))
        self._vocabulary = np.unique(np.concatenate([t.shingles for t in templates]))
        self._fewest = min(t.needed for t in templates)
        keys = np.concatenate(
            [self._band_keys(t.shingles[None, :]) for t in templates]
        ).ravel()
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], order // self.banding.bands

    def retrieve(self, shingles: np.ndarray) -> Iterator[tuple[int, _Template]]:
        """Yield (window start, template) for each window and template that share a band key.

        Windows are skipped before hashing if their shingle hits across all templates are too few to match any one.
        """
        cumulative_hits = lengths_to_offsets(_isin_sorted(shingles, self._vocabulary))
        starts = np.arange(0, max(len(shingles) - self.stride, 1), self.stride)
        starts = starts[
            cumulative_hits[np.minimum(starts + 2 * self.stride, len(shingles))]
            - cumulative_hits[starts]
            >= self._fewest
        ]
        batch_size = max(1, _HASHES_PER_BATCH // self.banding.slots)
        for batch_starts in (
            starts[offset : offset + batch_size]
            for offset in range(0, len(starts), batch_size)
        ):
            windows = shingles[
                np.minimum(
                    batch_starts[:, None] + np.arange(2 * self.stride),
                    len(shingles) - 1,
                )
            ]
            keys = self._band_keys(windows).ravel()
            low, high = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            hit_starts = np.repeat(
                np.repeat(batch_starts, self.banding.bands), high - low
            )
            for start, template_idx in sorted(
                set(
                    zip(
                        hit_starts.tolist(),
                        self._owners[expand_spans(low, high - low)].tolist(),
                    )
                )
            ):
                yield start, self.templates[template_idx]

    def _band_keys(self, shingle_sets: np.ndarray) -> np.ndarray:
        signatures = np.full(
            (len(shingle_sets), self.banding.slots), np.iinfo(np.uint64).max, np.uint64
        )
        for elements in shingle_sets.T:
            np.minimum(
                signatures, mix64(elements[:, None] ^ self._seeds), out=signatures
            )
        return self.banding.keys(signatures)


class _ShingledTexts:
    """Shingle hashes of each text's lowercase alphanumeric words, with a mapping back to code point offsets."""

    def __init__(self, texts: pa.Array):
        points = CodePoints(texts)
        folded = points.mapped(fold_character)
        self._text_starts, (self._starts, self._lengths) = points.starts, nonzero_runs(
            folded
        )
        self.first_word = np.searchsorted(self._starts, points.starts)
        hashes = hash_spans(folded.view(np.uint8), 4 * self._starts, 4 * self._lengths)
        self.shingles, counts = shingle_hashes(
            hashes, np.diff(self.first_word), SHINGLE_WORDS
        )
        self.first_shingle = lengths_to_offsets(counts)

    def of(self, text_idx: int) -> np.ndarray:
        return self.shingles[
            self.first_shingle[text_idx] : self.first_shingle[text_idx + 1]
        ]

    def characters(
        self, text_idx: int, first_shingle: int, last_shingle: int
    ) -> tuple[int, int]:
        first = self.first_word[text_idx] + first_shingle
        last = self.first_word[text_idx] + last_shingle + SHINGLE_WORDS - 1
        text_start = self._text_starts[text_idx]
        return int(self._starts[first] - text_start), int(
            self._starts[last] + self._lengths[last] - text_start
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _resolve_overlaps(notices: list[Notice]) -> list[Notice]:
    """Resolve overlaps by matched minus missing shingles, so a full notice outranks its subsets and variants."""
    covered = np.zeros(max((notice.end for notice in notices), default=0), bool)
    selected = []
    for notice in sorted(
        notices, key=lambda n: (n.shingles / n.containment - 2 * n.shingles, n)
    ):
        if not covered[notice.start : notice.end].any():
            covered[notice.start : notice.end] = True
            selected.append(notice)
    return sorted(selected, key=lambda n: n.start)
