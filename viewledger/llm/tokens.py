"""Vectorized tokenization, shingling and 64-bit hashing for arrays of texts.

Results are flat arrays with a count per text, so that no Python code runs per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewledger.llm.batches import lengths_to_offsets, expand_spans

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the words and their count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    bounds = token_lists.offsets.to_numpy()
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    counts = np.diff(bounds - np.searchsorted(np.flatnonzero(is_empty), bounds))
    return tokens.filter(~is_empty) if is_empty.any() else tokens, counts


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Strings must be non-empty."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    return hash_spans(np.frombuffer(data, np.uint8), bounds[:-1], np.diff(bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span by summing position-dependent hashes of its 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        remaining = bytes_left.astype(np.uint64)
        return mix64(
            (block_view[offsets] << (8 - np.minimum(remaining, 8)) * 8)
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_blocks)
        block_offsets = 8 * expand_spans(np.ones_like(extra_blocks), extra_blocks)
        block_hashes = hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
    return hashes


def shingle_hashes(
    word_hashes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in text order, and their count per text.

    A text with at least one word but fewer than ``size`` produces a single shingle.
    """
    starts = lengths_to_offsets(counts + size)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[expand_spans(starts[:-1], counts)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingle_counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return (
        mix64(rolling_hashes[expand_spans(starts[:-1], shingle_counts)]),
        shingle_counts,
    )


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values. Return the distinct values and their count per text."""
    values = values.copy()
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return values[first_indices], np.diff(np.searchsorted(first_indices, bounds))


def fold_character(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 for a word separator."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class CodePoints:
    """Texts as one array of code points, each text followed by a line feed. ``starts`` holds their offsets."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.to_pylist()
        self.starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in self.texts])
        )
        self.codes = np.frombuffer(
            "\n".join([*self.texts, ""]).encode("utf-32-le"), "<u4"
        )

    def mapped(self, convert: Callable[[str], int]) -> np.ndarray:
        """Apply ``convert`` to every character via a lookup table, calling it once per distinct character."""
        alphabet = [*range(128), *np.unique(self.codes[self.codes >= 128]).tolist()]
        lookup_table = np.zeros(max(alphabet) + 1, np.uint32)
        lookup_table[alphabet] = [convert(chr(code)) for code in alphabet]
        return lookup_table.take(self.codes)


def nonzero_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the runs of nonzero values."""
    edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]
