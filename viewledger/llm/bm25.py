"""A sharded BM25 inverted index that uses corpus-wide statistics.

Document frequencies are counted per hash bucket in one pass, so their size is independent of the corpus size. A query
consists of all the words of a document. Queries are broadcast to every shard in blocks and the per-shard results are
merged, so the ranking matches that of a single index. The cost is O(queries * documents).
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import (
    SMALL_BATCH_CONF,
    narrowed,
    lengths_to_offsets,
    segment_ids,
    release_memory,
    estimate_row_bytes,
    split_by_bytes,
    expand_spans,
)
from viewledger.llm.encoding import DictionaryEncodedWords
from viewledger.llm.query_blocks import QueryBlock
from viewledger.llm.tokens import distinct_per_text, hash_words, split_words
from viewledger.operators.lineage import materialize
from viewledger.session import tuned
from viewledger.sources.files import ScratchFolder

BUCKETS = 1 << 18
# Standard BM25 constants for term saturation and length normalisation.
K1, B = 1.2, 0.75
_COUNTS = ["frequency", "documents", "words", "bytes"]
_SPARE_KEYS = 1 << 17
_LISTS_PER_MERGE = 8
_KEYS_PER_ROW = 1 << 15
_LAST_NUMBER = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per hash bucket, mean document length in words, and total size in bytes."""

    idf: np.ndarray
    mean_words: float
    total_bytes: int

    @classmethod
    def gather(cls, texts_df: DataFrame) -> CorpusStatistics:
        """Compute statistics over ``text``, which must not be null. Each task pre-aggregates before the shuffle."""
        partial_df = texts_df.select("text").mapInArrow(
            _count_corpus_statistics,
            ", ".join(f"{name} long" for name in ["bucket", *_COUNTS]),
        )
        with tuned(texts_df.sparkSession, *SMALL_BATCH_CONF):
            sums = (
                partial_df.groupBy("bucket")
                .agg(*(F.sum(name).alias(name) for name in _COUNTS))
                .toArrow()
            )
        totals = np.zeros((len(_COUNTS), BUCKETS), np.int64)
        totals[:, sums["bucket"].to_numpy()] = [
            sums[name].to_numpy() for name in _COUNTS
        ]
        doc_freqs, (num_docs, num_words, total_bytes) = (
            totals[0],
            totals[1:].sum(axis=1).tolist(),
        )
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        return cls(idf, max(num_words, 1) / max(num_docs, 1), total_bytes)

    def shard_count(self, shard_bytes: int) -> int:
        return max(1, -(-self.total_bytes // shard_bytes))


class Postings:
    """Posting lists for the sorted word hashes in ``terms``. Term i has ``doc_freqs[i]`` document ids and scores."""

    def __init__(
        self,
        terms: np.ndarray,
        doc_freqs: np.ndarray,
        doc_ids: np.ndarray,
        scores: np.ndarray,
    ):
        self._terms = terms
        self._bounds = lengths_to_offsets(doc_freqs)
        self._documents = doc_ids
        self._scores = scores

    def neighbours(self, seed: int, eligible: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` eligible documents that share a term with the seed, by descending BM25 score."""
        terms = self._terms_at(np.flatnonzero(self._documents == seed))
        postings = expand_spans(
            self._bounds[terms], self._bounds[terms + 1] - self._bounds[terms]
        )
        scores = np.bincount(
            self._documents[postings], self._scores[postings], len(eligible)
        )
        candidates = np.flatnonzero((scores > 0) & eligible)
        return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]

    def score(
        self,
        vocabulary: np.ndarray,
        query_freqs: np.ndarray,
        codes: np.ndarray,
        bounds: np.ndarray,
        eligible: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of eligible document ids and their scores, with one row per query. See ``QueryBlock``."""
        block = QueryBlock(vocabulary, query_freqs, codes, bounds)
        doc_freqs = np.diff(self._bounds)
        for doc_ids, scores in block.score(
            self._terms, doc_freqs, self._documents, self._scores, eligible
        ):
            yield doc_ids, scores.T[block.columns]

    def _terms_at(self, postings: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, postings, "right") - 1


class ShardIndex(Postings):
    """BM25-scored posting lists for the texts in one shard."""

    def __init__(self, words: DictionaryEncodedWords, statistics: CorpusStatistics):
        doc_lengths = np.diff(words.bounds)
        terms, term_ids = np.unique(hash_words(words.vocabulary), return_inverse=True)
        doc_freqs, doc_ids, term_freqs = _build_inverted_index(
            words, term_ids, len(terms)
        )
        length_norms = (K1 * (1 - B + B * doc_lengths / statistics.mean_words)).astype(
            np.float32
        )
        self._stored = (
            terms,
            *map(narrowed, (doc_freqs, doc_ids, term_freqs)),
            length_norms,
            statistics.idf[_hashes_to_buckets(terms)],
        )
        super().__init__(*_score_postings(*self._stored))

    def to_bytes(self) -> bytes:
        return serialize_arrays(*self._stored)


class CorpusIndex:
    """A single index over ``shard`` and ``postings`` rows. ``places`` maps each shard to its document id range."""

    def __init__(self, shards_df: DataFrame, places: dict[int, slice]):
        if any(doc_range.stop > int(_LAST_NUMBER) for doc_range in places.values()):
            raise ValueError("document numbers must fit 32 bits")
        self._spark = shards_df.sparkSession
        self._places = places
        self._tasks = max(
            1, min(len(places), self._spark.sparkContext.defaultParallelism)
        )
        self._shards = shards_df.select("shard", "postings").coalesce(self._tasks)

    def gather(self, numbers: np.ndarray) -> Postings:
        """Collect the given documents into a local index, renumbered by their position in ``numbers``."""
        entries = _collect_arrays(
            _map_to_arrays(self._shards, partial(_entries, self._places, numbers))
        )
        terms, doc_ids, scores = map(np.concatenate, zip(*entries))
        term_order = np.argsort(terms)
        return Postings(
            *np.unique(terms, return_counts=True),
            doc_ids[term_order],
            scores[term_order],
        )

    def neighbours(
        self, seeds: np.ndarray, eligible: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return each seed's top ``k`` eligible documents sharing a term, across all shards, by descending BM25 score.

        Results are merged on the executors, so the driver receives four bytes per neighbour regardless of task count.
        """
        query_broadcast = self._spark.sparkContext.broadcast(
            (self._queries(seeds), np.packbits(eligible))
        )
        shard_ranges = self._places
        num_queries = len(seeds)

        def search_shards(rows: Iterable[tuple]) -> Iterator[tuple]:
            query_arrays, eligible_bits = query_broadcast.value
            eligible_mask = np.unpackbits(eligible_bits).view(bool)
            queries = QueryBlock(*query_arrays)
            score_thresholds = np.zeros(num_queries, np.float32)
            scored_batches = (
                (doc_ids + shard_ranges[shard].start, scores)
                for shard, postings in rows
                if (shard_mask := eligible_mask[shard_ranges[shard]]).any()
                for doc_ids, scores in queries.score(
                    *_read_postings(postings, shard_mask), shard_mask, score_thresholds
                )
            )
            top_keys = _top_k_keys(scored_batches, num_queries, k, score_thresholds)
            return (
                (query_ids, top_keys[queries.columns[query_ids]])
                for query_ids, _ in _chunk_query_keys(top_keys)
            )

        def merge_results(rows: Iterable[tuple]) -> Iterator[tuple]:
            top_keys = np.zeros((num_queries, k), np.uint64)
            for query_ids, keys in (deserialize_arrays(data) for (data,) in rows):
                top_keys[query_ids] = _merge_top_k(top_keys[query_ids], keys)
            return _chunk_query_keys(top_keys)

        def rank_results(rows: Iterable[tuple]) -> Iterator[tuple]:
            for _, keys in merge_results(rows):
                keys = np.sort(keys)[:, ::-1]
                has_score = keys > _LAST_NUMBER
                yield has_score.sum(axis=1), (~keys[has_score]).astype(np.uint32)

        # Unlike shuffle files, scratch tables are cleaned up before the next query block writes its own.
        with ScratchFolder.short_lived():
            candidates_df, num_tasks = (
                materialize_arrays(_map_to_arrays(self._shards, search_shards)),
                self._tasks,
            )
            while num_tasks > _LISTS_PER_MERGE:
                num_tasks = -(-num_tasks // _LISTS_PER_MERGE)
                candidates_df = materialize_arrays(
                    _map_to_arrays(candidates_df.coalesce(num_tasks), merge_results)
                )
            ranked = _collect_arrays(
                _map_to_arrays(candidates_df.coalesce(1), rank_results)
            )
        query_broadcast.destroy()
        return [
            neighbour_ids
            for lengths, doc_ids in ranked
            for neighbour_ids in np.split(doc_ids, np.cumsum(lengths)[:-1])
        ]

    def _queries(self, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode the seeds' terms for ``Postings.score``. Each task encodes locally; only vocabularies are merged."""
        shard_ranges = self._places

        def encode_queries(rows: Iterable[tuple]) -> Iterator[tuple]:
            if seed_entries := [
                entries[:2] for entries in _entries(shard_ranges, seeds, rows)
            ]:
                terms, query_ids = map(np.concatenate, zip(*seed_entries))
                local_vocabulary, codes, query_freqs = np.unique(
                    terms, return_inverse=True, return_counts=True
                )
                codes = np.sort(query_ids.astype(np.int64) << 32 | codes).astype(
                    np.int32
                )
                yield local_vocabulary, narrowed(query_freqs), codes, *np.unique(
                    query_ids, return_counts=True
                )

        parts = list(_collect_arrays(_map_to_arrays(self._shards, encode_queries)))
        lengths = np.zeros(len(seeds), np.int64)
        for *_, local_query_ids, local_lengths in parts:
            lengths[local_query_ids] = local_lengths
        vocabulary, _ = np.unique(
            np.concatenate([part[0] for part in parts]), return_counts=True
        )
        query_freqs = np.zeros(len(vocabulary), np.int32)
        codes = np.zeros(lengths.sum(), np.int32)
        offsets = lengths_to_offsets(lengths)
        for (
            local_vocabulary,
            local_query_freqs,
            local_codes,
            local_query_ids,
            local_lengths,
        ) in parts:
            local_to_global = np.searchsorted(vocabulary, local_vocabulary).astype(
                np.int32
            )
            query_freqs[local_to_global] += local_query_freqs
            codes[expand_spans(offsets[local_query_ids], local_lengths)] = (
                local_to_global[local_codes]
            )
        return vocabulary, narrowed(query_freqs), codes, offsets


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.tell().to_bytes(8, "little") + pa.compress(
        stream.getvalue(), "zstd", asbytes=True
    )


def deserialize_arrays(data: bytes) -> Iterator[np.ndarray]:
    size = int.from_bytes(data[:8], "little")
    stream = io.BytesIO(pa.decompress(memoryview(data)[8:], size, "zstd", asbytes=True))
    while stream.tell() < size:
        yield np.load(stream)


def materialize_arrays(df: DataFrame) -> DataFrame:
    """Materialize serialized arrays in small batches. Compressing them again would only use more buffers."""
    with tuned(df.sparkSession, *SMALL_BATCH_CONF):
        return materialize(df, compression="none")


def _build_inverted_index(
    words: DictionaryEncodedWords, term_ids: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return document frequencies, document ids and term frequencies for ``count`` terms.

    ``term_ids`` maps each vocabulary word to its term.
    """
    doc_freqs = np.zeros(count, np.int64)
    chunk_postings = []
    for first_doc_id, lengths, codes in words.in_steps():
        term_doc_keys, chunk_term_freqs = np.unique(
            term_ids.take(codes) << 32 | first_doc_id + segment_ids(lengths),
            return_counts=True,
        )
        chunk_terms, chunk_doc_freqs = np.unique(
            term_doc_keys >> 32, return_counts=True
        )
        doc_freqs[chunk_terms] += chunk_doc_freqs
        chunk_postings.append(
            tuple(
                map(
                    narrowed,
                    (
                        chunk_terms,
                        chunk_doc_freqs,
                        term_doc_keys.astype(np.int32),
                        chunk_term_freqs,
                    ),
                )
            )
        )
    write_offsets = lengths_to_offsets(doc_freqs)
    max_values = (len(words.bounds), np.diff(words.bounds).max(initial=0))
    doc_ids, term_freqs = (
        np.zeros(write_offsets[-1], np.min_scalar_type(value)) for value in max_values
    )
    for chunk_terms, chunk_doc_freqs, chunk_doc_ids, chunk_term_freqs in chunk_postings:
        positions = expand_spans(write_offsets[chunk_terms], chunk_doc_freqs)
        doc_ids[positions], term_freqs[positions] = chunk_doc_ids, chunk_term_freqs
        write_offsets[chunk_terms] += chunk_doc_freqs
    return doc_freqs, doc_ids, term_freqs


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _collect_arrays(df: DataFrame) -> Iterator[tuple]:
    """Eagerly collect the output of ``_map_to_arrays``, then deserialize its rows lazily."""
    with tuned(df.sparkSession, *SMALL_BATCH_CONF):
        batches = df.toArrow().to_batches()
    return (tuple(deserialize_arrays(data)) for (data,) in _iter_rows(batches))


def _map_to_arrays(
    df: DataFrame, partition_fn: Callable[[Iterable[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Apply ``partition_fn`` to each partition and serialize every tuple of arrays it yields as one row."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in partition_fn(_iter_rows(batches)):
            yield pa.record_batch({"arrays": [serialize_arrays(*arrays)]})
        release_memory()

    return df.mapInArrow(process_partition, "arrays binary")


def _entries(
    places: dict[int, slice], numbers: np.ndarray, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield term hashes, ids and scores of the given documents per shard. Ids are positions in ``numbers``."""
    for shard, postings in rows:
        doc_range = places[shard]
        if len(
            positions := np.flatnonzero(
                (numbers >= doc_range.start) & (numbers < doc_range.stop)
            )
        ):
            id_map = np.full(doc_range.stop - doc_range.start, -1, np.int32)
            id_map[numbers[positions] - doc_range.start] = positions
            terms, doc_freqs, doc_ids, scores = _read_postings(postings, id_map >= 0)
            yield terms.repeat(doc_freqs), id_map[doc_ids], scores


def _read_postings(postings: bytes, doc_mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deserialize a shard and return the ``Postings`` arguments for the documents selected by ``doc_mask``."""
    terms, doc_freqs, doc_ids, term_freqs, length_norms, idf = deserialize_arrays(
        postings
    )
    posting_mask = doc_mask[doc_ids]
    doc_freqs = np.diff(
        posting_mask.cumsum(dtype=np.int32).take(lengths_to_offsets(doc_freqs)[1:] - 1),
        prepend=0,
    )
    term_ids = np.flatnonzero(doc_freqs > 0)
    doc_ids = doc_ids.compress(posting_mask)
    term_freqs = term_freqs.compress(posting_mask)
    return _score_postings(
        terms[term_ids],
        doc_freqs[term_ids],
        doc_ids,
        term_freqs,
        length_norms,
        idf[term_ids],
    )


def _chunk_query_keys(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of query ids with their rows of ``keys``."""
    chunk_size = max(1, _KEYS_PER_ROW // keys.shape[1])
    return (
        (query_ids, keys[query_ids])
        for query_ids in np.split(
            np.arange(len(keys)), range(chunk_size, len(keys), chunk_size)
        )
    )


def _score_postings(
    terms, doc_freqs, doc_ids, term_freqs, length_norms, idf
) -> tuple[np.ndarray, ...]:
    """Compute BM25 scores and return the ``Postings`` arguments.

    Shards store term frequencies because they compress far better than scores.
    """
    denominators = length_norms.take(doc_ids)
    scores = term_freqs.astype(np.float32)
    denominators += scores
    scores *= K1 + 1
    scores /= denominators
    scores *= np.repeat(idf, doc_freqs)
    return terms, doc_freqs, doc_ids, scores


def _top_k_keys(
    scored_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    count: int,
    k: int,
    score_thresholds: np.ndarray | None = None,
) -> np.ndarray:
    """Return the ``k`` largest sort keys per query, given batches of document ids and their score rows.

    A key packs the score bits above the bit-inverted document id, so the smallest id wins a tie. After each batch,
    ``score_thresholds`` is updated in place with the score below which no document can enter each query's top k.
    """
    spare_slots = max(k // 4, _SPARE_KEYS // count, 1)
    top_keys = np.zeros((count, spare_slots + k), np.uint64)
    key_counts = np.zeros(count, int)
    threshold_keys = np.full(count, _LAST_NUMBER)
    # Use an odd step because column-wise reads are slow when the row length is a power of two.
    query_step = _SPARE_KEYS // spare_slots | 1
    for doc_ids, scores in scored_batches:
        score_bits = scores.view(np.uint32)
        tie_breakers = _LAST_NUMBER - doc_ids.astype(np.uint64)
        for docs in (
            slice(start, start + spare_slots)
            for start in range(0, len(doc_ids), spare_slots)
        ):
            for queries in (
                slice(start, start + query_step)
                for start in range(0, count, query_step)
            ):
                _append_candidate_keys(
                    top_keys[queries],
                    key_counts[queries],
                    threshold_keys[queries],
                    k,
                    score_bits[docs, queries],
                    tie_breakers[docs],
                )
        if score_thresholds is not None:
            score_thresholds.view(np.uint32)[:] = threshold_keys >> 32
    top_keys.partition(spare_slots)
    return top_keys[:, spare_slots:]


def _append_candidate_keys(
    top_keys,
    key_counts,
    threshold_keys,
    k: int,
    score_bits: np.ndarray,
    tie_breakers: np.ndarray,
) -> None:
    """Append keys that may exceed their query's threshold, first pruning rows that would overflow to their top k."""
    indices = np.flatnonzero(
        (score_bits > ((threshold_keys - tie_breakers.max()) >> 32).astype(np.uint32)).T
    )
    candidate_counts = np.diff(
        np.searchsorted(indices, np.arange(len(top_keys) + 1) * len(score_bits))
    )
    full_rows = np.flatnonzero(key_counts + candidate_counts > top_keys.shape[1])
    query_ids = segment_ids(candidate_counts)
    to_prune = top_keys[full_rows]
    to_prune.partition(-k)
    (
        top_keys[full_rows, :k],
        top_keys[full_rows, k:],
        key_counts[full_rows],
        threshold_keys[full_rows],
    ) = (to_prune[:, -k:], 0, k, to_prune[:, -k])
    indices -= query_ids * len(score_bits)
    keys = score_bits[indices, query_ids].astype(np.uint64) << 32 | tie_breakers.take(
        indices
    )
    top_keys.ravel()[
        expand_spans(
            np.arange(len(top_keys)) * top_keys.shape[1] + key_counts, candidate_counts
        )
    ] = keys
    key_counts += candidate_counts


def _merge_top_k(top_keys: np.ndarray, new_keys: np.ndarray) -> np.ndarray:
    keys = np.hstack([top_keys, new_keys])
    keys.partition(new_keys.shape[1])
    return keys[:, new_keys.shape[1] :]


def _count_corpus_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(_COUNTS), BUCKETS), np.int64)
    for chunk in (chunk for batch in batches for chunk in split_by_bytes(batch)):
        words, word_counts = split_words(chunk["text"])
        np.add.at(
            totals[0],
            distinct_per_text(_hashes_to_buckets(hash_words(words)), word_counts)[0],
            1,
        )
        totals[1:, 0] += (
            len(word_counts),
            word_counts.sum(),
            estimate_row_bytes(chunk["text"]).sum(),
        )
    used_buckets = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        [used_buckets, *totals[:, used_buckets]], ["bucket", *_COUNTS]
    )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (BUCKETS - 1)).astype(np.int32)
