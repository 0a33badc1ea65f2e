"""Batch-encode texts to token ids using a ``tokenizers`` definition.

A tokenizer that drops whitespace and uses an end-of-word suffix encodes a word the same way in any context. Most
words in a corpus are repeats, so for such tokenizers only the distinct words are encoded and their ids are reused.
All other tokenizers fall back to encoding full texts.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viewledger.llm.batches import (
    list_array,
    narrowed,
    lengths_to_offsets,
    iter_chunk_ranges,
)
from viewledger.llm.tokens import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 256
_TEXTS_PER_CALL = 32
_WORDS_PER_STEP = 1 << 17
_PROBE_TEXT = " It's  A\ttest,\r\nof 12 Wörds... (don't)!? e\u0301 \u0301x end."


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class DictionaryEncodedWords:
    """Texts stored as indices into a shared word ``vocabulary``. Text i is ``codes[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.ChunkedArray):
        vocabularies, codes, word_counts = zip(
            *map(_dictionary_encode_words, texts.chunks)
        )
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        self.texts = texts
        self.bounds = lengths_to_offsets(np.concatenate(word_counts))
        self.vocabulary = merged.dictionary.cast(pa.string())
        self.codes = np.concatenate(codes, dtype=np.int32)
        chunks = np.split(self.codes, lengths_to_offsets(list(map(len, codes)))[1:-1])
        for chunk, vocabulary_offset in zip(
            chunks, lengths_to_offsets(list(map(len, vocabularies)))
        ):
            chunk[:] = merged.indices.to_numpy().take(vocabulary_offset + chunk)

    def in_steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield chunks of texts as (index of the first text, word count per text, word codes)."""
        for start, end in iter_chunk_ranges(self.bounds, _WORDS_PER_STEP):
            yield start, np.diff(self.bounds[start : end + 1]), self.codes[
                self.bounds[start] : self.bounds[end]
            ]


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._stems, self._stem_ids = pa.array([], pa.string()), self._encode_each([])
        self.by_word = False
        if suffix := json.loads(definition)["model"].get("end_of_word_suffix"):
            token_to_id = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in token_to_id.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._added = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            probe_ids = self._encode_by_word(
                DictionaryEncodedWords(pa.chunked_array([[_PROBE_TEXT]]))
            )[0]
            self.by_word = (
                probe_ids.tolist() == self._encode_each([_PROBE_TEXT])[0].as_py()
            )

    def encode(self, words: DictionaryEncodedWords) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if self.by_word:
            return self._encode_by_word(words)
        return [
            ids.values.to_numpy() for ids in self._encode_each(words.texts.to_pylist())
        ]

    def _encode_by_word(self, words: DictionaryEncodedWords) -> list[np.ndarray]:
        ids_by_word = self._encode_words(words.vocabulary)
        encoded = []
        for _, lengths, codes in words.in_steps():
            chunk_tokens = ids_by_word.take(codes)
            encoded += np.split(
                narrowed(chunk_tokens.values.to_numpy()),
                chunk_tokens.offsets.to_numpy()[lengths[:-1].cumsum()],
            )
        # Added tokens are matched before case folding, so texts that may contain one are re-encoded in full.
        needs_fallback = np.zeros(len(words.vocabulary), bool)
        for token in self._added:
            needs_fallback |= _to_numpy_mask(
                pc.match_substring(words.vocabulary, token.lower())
            )
        if needs_fallback.any():
            for text_index in np.unique(
                np.searchsorted(
                    words.bounds, np.flatnonzero(needs_fallback[words.codes]), "right"
                )
                - 1
            ):
                encoded[text_index] = narrowed(
                    self._encode_each(
                        [words.texts[text_index].as_py()]
                    ).values.to_numpy()
                )
        return encoded

    def _encode_words(self, vocabulary: pa.Array) -> pa.ListArray:
        """Encode alphabetic stems and trailing punctuation separately, as they repeat far more than whole words."""
        stems = pc.utf8_rtrim(vocabulary, string.punctuation)
        is_alpha = _to_numpy_mask(pc.utf8_is_alpha(stems))
        has_suffix = ~is_alpha | _to_numpy_mask(pc.not_equal(stems, vocabulary))
        stem_lengths = np.where(is_alpha, pc.utf8_length(stems).to_numpy(), 0)[
            has_suffix
        ].tolist()
        suffixes = [
            word[length:]
            for word, length in zip(
                _to_string_list(vocabulary.filter(has_suffix)), stem_lengths
            )
        ]
        suffix_array = pa.array(suffixes, pa.string()).dictionary_encode()
        suffix_ids = self._encode_each(_to_string_list(suffix_array.dictionary)).take(
            suffix_array.indices
        )
        is_ascii = _to_numpy_mask(pc.string_is_ascii(stems))
        stem_indices = np.concatenate(
            [np.flatnonzero(is_alpha & is_ascii), np.flatnonzero(is_alpha & ~is_ascii)]
        )
        parts = pa.concat_arrays(
            [self._encode_stems(stems.take(stem_indices)), suffix_ids]
        )
        word_indices = np.concatenate([stem_indices, np.flatnonzero(has_suffix)])
        lengths = np.bincount(
            word_indices, np.diff(parts.offsets.to_numpy()), len(vocabulary)
        ).astype(np.int64)
        return list_array(
            parts.take(np.argsort(word_indices, kind="stable")).values, lengths
        )

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems, tokenizing only cache misses.

        The cache keeps the first ``REMEMBERED_WORDS`` stems seen, since these include the common ones.
        """
        cached_indices = np.flatnonzero(_to_numpy_mask(pc.is_in(self._stems, stems)))
        dict_encoded = pa.concat_arrays(
            [self._stems.take(cached_indices), stems]
        ).dictionary_encode()
        new_stems = dict_encoded.dictionary[len(cached_indices) :]
        positions = np.concatenate(
            [cached_indices, len(self._stems) + np.arange(len(new_stems))]
        )
        batches = (
            _to_string_list(new_stems[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_stems), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._stem_ids, *map(self._encode_together, batches)])
        self._stems, self._stem_ids = (
            pa.concat_arrays([self._stems, new_stems])[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return ids.take(
            positions[dict_encoded.indices.to_numpy()[len(cached_indices) :]]
        )

    def _encode_together(self, stems: list[str]) -> pa.ListArray:
        """Encode stems as one text and split the ids at end-of-word tokens.

        Falls back to encoding each stem separately if the tokenizer finds a different number of words. Words made
        of a-z need no normalisation or pre-tokenization, so they are passed directly to the tokenizer's model.
        """
        text = " ".join(stems)
        if text.isascii():
            tokens = chain.from_iterable(map(self._tokenizer.model.tokenize, stems))
            ids = np.array([token.id for token in tokens], np.uint32)
        else:
            ids = self._encode_each([text]).values.to_numpy()
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            list_array(ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(stems)
            else self._encode_each(stems)
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in batch]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return list_array(np.concatenate(ids), np.array(lengths, np.int64))


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, word_counts = split_words(texts)
    dict_encoded = words.dictionary_encode()
    return (
        dict_encoded.dictionary,
        narrowed(dict_encoded.indices.to_numpy()),
        word_counts,
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _to_string_list(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()
