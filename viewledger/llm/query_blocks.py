"""Score a block of queries against the shards of one task.

An inverted index over the queries is built once, so the cost of a shard depends on its documents rather than on query
length. Queries and documents are clustered by vocabulary (e.g. by language), and a term is scored by dense matrix
multiplication only between the clusters in which it is common. Clustering affects performance, never the scores.

Sparse terms are accumulated first. The matrix product then prunes queries whose top-k thresholds the documents could
not reach even if all of their dense terms matched, which leaves the top-k results unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from viewledger.llm.batches import narrowed, lengths_to_offsets

# A term that matches more than this fraction of all query-document pairs is cheaper to score by a matrix product.
_DENSE_THRESHOLD = 0.004
# Selecting queries copies data, so compute the full product when more than this fraction of them survive pruning.
_WHOLE_SHARE = 0.75
_SCORES_PER_STEP = 1 << 19
# Posting lists of sparse terms are copied in chunks and accumulated in batches small enough to stay in the CPU cache.
_CHUNK, _CHUNKS_PER_STEP = 8, 1 << 13
_MAX_KINDS = 8
_QUERIES_PER_KIND = 100
_SKETCH_WIDTH = 256


class QueryBlock:
    """An inverted index over a block of queries.

    Query i has the terms ``vocabulary[term_ids[bounds[i]:bounds[i + 1]]]``, and its scores are in column
    ``columns[i]``. ``query_counts`` holds the number of queries that contain each term.
    """

    def __init__(
        self,
        vocabulary: np.ndarray,
        query_counts: np.ndarray,
        term_ids: np.ndarray,
        bounds: np.ndarray,
    ):
        num_queries = len(bounds) - 1
        self._vocabulary = vocabulary
        self._askers = query_counts.astype(np.int32)
        posting_keys = term_ids.astype(
            np.min_scalar_type((len(vocabulary) + 1) * num_queries)
        )
        posting_keys *= num_queries
        posting_keys += narrowed(np.arange(num_queries)).repeat(np.diff(bounds))
        posting_keys.sort()
        query_ids = np.remainder(posting_keys, num_queries, out=posting_keys).astype(
            np.min_scalar_type(num_queries + _CHUNK)
        )
        del posting_keys
        self._frequent = np.flatnonzero(self._askers > num_queries // (8 * _MAX_KINDS))
        starts = lengths_to_offsets(self._askers)[self._frequent]
        self._places = list(
            map(
                slice, starts.tolist(), (starts + self._askers[self._frequent]).tolist()
            )
        )

        clusters = _cluster_queries(
            vocabulary[self._frequent],
            [query_ids[span] for span in self._places],
            num_queries,
        )
        self._edges = lengths_to_offsets(np.bincount(clusters))
        posting_clusters = clusters[query_ids]
        self.columns = np.argsort(np.argsort(clusters, kind="stable")).astype(
            query_ids.dtype
        )
        self._asking, shape = self.columns[query_ids], (
            len(self._frequent),
            len(self._edges) - 1,
        )
        counts = [
            np.bincount(posting_clusters[span], minlength=shape[1])
            for span in self._places
        ]
        self._shares = np.reshape(counts, shape) / np.maximum(
            np.diff(self._edges), _QUERIES_PER_KIND
        )
        # Reserve an extra term id for out-of-vocabulary terms and an extra cluster for infrequent terms.
        self._favourites = np.full(len(vocabulary) + 1, shape[1], np.uint8)
        self._favourites[self._frequent] = self._shares.argmax(axis=1)
        self._postings_seen = self._documents_seen = self._document_words = 0

    def score(
        self,
        terms: np.ndarray,
        posting_counts: np.ndarray,
        doc_indices: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
        thresholds: np.ndarray | float = 0.0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the eligible documents of these postings in batches, with one row of scores per document.

        A score below its column's entry in ``thresholds`` may be underestimated. The caller may raise the thresholds
        between batches.
        """
        if not (eligible.any() and len(terms) and len(self._vocabulary)):
            return
        self._postings_seen += len(doc_indices)
        self._documents_seen += np.count_nonzero(eligible)
        if (
            not 0.5
            < self._document_words * self._documents_seen / self._postings_seen
            < 2
        ):
            self._lay_out(self._postings_seen / self._documents_seen)
        positions = np.searchsorted(self._vocabulary[:-1], terms)
        num_bins = len(self._edges)
        num_queries = len(self.columns)
        term_ids = np.where(
            self._vocabulary.take(positions) == terms, positions, len(self._vocabulary)
        ).astype(np.int32)
        upper_bounds = np.bincount(
            doc_indices,
            scores * self._is_common.take(term_ids).repeat(posting_counts),
            len(eligible),
        )
        term_ids = term_ids.repeat(posting_counts)
        # Assign each document to the cluster that most of its frequent terms vote for. Ineligible documents sort last.
        votes = doc_indices[::4].astype(np.intp) * num_bins + self._favourites.take(
            term_ids[::4]
        )
        votes = np.bincount(votes, minlength=len(eligible) * num_bins).reshape(
            -1, num_bins
        )
        clusters = np.where(eligible, votes[:, :-1].argmax(axis=1), num_bins - 1)
        # Documents with similar upper bounds prune the same queries, and the highest ones raise the thresholds soonest.
        doc_order = np.lexsort((-upper_bounds, clusters))
        bounds = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(eligible))[doc_order]
        )
        posting_order = np.argsort(
            narrowed(np.argsort(doc_order)).take(doc_indices), kind="stable"
        )

        cluster_offsets = lengths_to_offsets(
            np.bincount(clusters, minlength=num_bins)
        ).tolist()
        thresholds = np.broadcast_to(thresholds, num_queries)
        for (term_to_list, last_sparse_id, width, dense_blocks), (start, end) in zip(
            self._layouts, pairwise(cluster_offsets)
        ):
            batch_size = max(1, _SCORES_PER_STEP // max(width, num_queries))
            for batch_start in range(start, end, batch_size):
                offsets = bounds[batch_start : min(batch_start + batch_size, end) + 1]
                postings = posting_order[offsets[0] : offsets[-1]]
                lengths = np.diff(offsets)
                list_ids = term_to_list.take(term_ids.take(postings)).astype(np.intp)
                weights = _round_for_exact_sum(scores.take(postings), lengths)
                # Sparse terms all map to a dummy first column, which is never read.
                doc_matrix = np.zeros((len(lengths), width), np.float32)
                row_offsets = np.arange(len(lengths)) * width - last_sparse_id
                doc_matrix.ravel()[
                    row_offsets.repeat(lengths) + np.maximum(list_ids, last_sparse_id)
                ] = weights
                totals = np.zeros((len(lengths), num_queries + _CHUNK), np.float32)
                self._lists.add_to(totals, list_ids, weights, offsets - offsets[0])
                for columns, dense_indices, query_matrix in dense_blocks:
                    _add_product(
                        totals[:, columns],
                        doc_matrix.take(dense_indices, axis=1),
                        query_matrix,
                        thresholds[columns],
                    )
                yield doc_order[batch_start : batch_start + len(lengths)], totals[
                    :, :num_queries
                ]

    def _lay_out(self, avg_doc_terms: float) -> None:
        """Choose the dense terms for each document cluster, based on the queries in that cluster.

        A dense term is stored in the incidence matrix of each query cluster in which it is common. Its remaining
        queries go into a posting list.
        """
        self._layouts, self._lists, self._document_words = [], None, avg_doc_terms
        self._is_common = np.zeros(len(self._favourites), bool)
        list_sizes = [self._askers, [0]]
        postings = [self._asking]
        cluster_offsets = self._edges.tolist()
        length_ratio = min(avg_doc_terms * len(self.columns) / len(self._asking), 1)
        for frequencies in self._shares.T:
            is_dense = (
                self._shares * frequencies[:, None] * length_ratio > _DENSE_THRESHOLD
            )
            dense_rows = np.flatnonzero(is_dense.any(axis=1))
            dense_blocks = []
            term_ids = self._frequent[dense_rows]
            incidence = np.zeros((len(dense_rows), cluster_offsets[-1]), bool)
            for row, term_index in zip(incidence, dense_rows.tolist()):
                row[self._asking[self._places[term_index]]] = True
            for span, dense_indices in zip(
                map(slice, cluster_offsets, cluster_offsets[1:]),
                map(np.flatnonzero, is_dense[dense_rows].T),
            ):
                dense_blocks.append(
                    (
                        span,
                        dense_indices + 1,
                        incidence[dense_indices, span].T.astype(np.float32, order="C"),
                    )
                )
                incidence[dense_indices, span] = False
            term_to_list = np.arange(len(self._favourites), dtype=np.int32)
            last_sparse_id = sum(map(len, list_sizes)) - 1
            term_to_list[term_ids], self._is_common[term_ids] = (
                last_sparse_id + 1 + np.arange(len(term_ids)),
                True,
            )
            self._layouts.append(
                (term_to_list, last_sparse_id, len(term_ids) + 1, dense_blocks)
            )
            rows, columns = np.divmod(np.flatnonzero(incidence), cluster_offsets[-1])
            list_sizes.append(np.bincount(rows, minlength=len(term_ids)))
            postings.append(columns.astype(self._asking.dtype))
        self._lists = _QueryLists(
            np.concatenate(list_sizes, dtype=np.int32),
            np.concatenate(postings),
            cluster_offsets[-1],
        )


class _QueryLists:
    """Posting lists of query columns below ``width``, padded to whole chunks with dummy columns that are never read."""

    def __init__(self, sizes: np.ndarray, columns: np.ndarray, width: int):
        chunk_counts = (sizes + _CHUNK - 1) // _CHUNK
        self._counts = narrowed(chunk_counts)
        self._firsts = narrowed(lengths_to_offsets(chunk_counts))
        chunk_lengths = np.full(self._firsts[-1], _CHUNK, np.uint8)
        chunk_lengths[self._firsts[1:][sizes > 0] - 1] = (
            sizes[sizes > 0] - 1
        ) % _CHUNK + 1
        self._chunks = np.tile(
            np.arange(width, width + _CHUNK, dtype=columns.dtype),
            (len(chunk_lengths), 1),
        )
        self._chunks[
            np.tri(_CHUNK + 1, _CHUNK, -1, bool).take(chunk_lengths, axis=0)
        ] = columns

    def add_to(
        self,
        totals: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Scatter-add ``weights[bounds[i]:bounds[i + 1]]`` into row i, each at the columns of its posting list."""
        chunk_counts = self._counts.take(list_ids).astype(np.intp)
        offsets = lengths_to_offsets(chunk_counts)
        shifts = self._firsts.take(list_ids) - offsets[:-1]
        offsets = offsets.take(bounds)
        batch_bounds = {
            *np.searchsorted(
                offsets, np.arange(0, offsets[-1], _CHUNKS_PER_STEP)
            ).tolist(),
            len(totals),
        }
        bounds = bounds.tolist()
        offsets = offsets.tolist()
        padded_sizes = chunk_counts * _CHUNK
        for start_row, end_row in pairwise(sorted(batch_bounds)):
            span, row_offsets = (
                slice(bounds[start_row], bounds[end_row]),
                offsets[start_row : end_row + 1],
            )
            chunk_ids = shifts[span].repeat(chunk_counts[span]) + np.arange(
                row_offsets[0], row_offsets[-1]
            )
            columns = self._chunks.take(chunk_ids, axis=0).ravel()
            scores = weights[span].repeat(padded_sizes[span])
            for row, (start, end) in enumerate(
                pairwise((end - row_offsets[0]) * _CHUNK for end in row_offsets),
                start_row,
            ):
                np.add.at(
                    totals[row], columns[start:end].astype(np.intp), scores[start:end]
                )


def _add_product(
    totals: np.ndarray,
    doc_matrix: np.ndarray,
    query_matrix: np.ndarray,
    thresholds: np.ndarray,
) -> None:
    """Add ``doc_matrix @ query_matrix.T`` to ``totals``. Queries that cannot reach their threshold may be skipped."""
    candidates = np.flatnonzero(
        totals.max(axis=0) + doc_matrix.sum(axis=1).max() >= thresholds
    )
    if len(candidates) > _WHOLE_SHARE * len(query_matrix):
        candidates = slice(None)
    query_matrix = query_matrix[candidates]
    totals[:, candidates] += np.matmul(
        doc_matrix,
        query_matrix.T,
        out=np.empty((len(doc_matrix), len(query_matrix)), np.float32),
    )


def _cluster_queries(
    term_hashes: np.ndarray, posting_lists: list[np.ndarray], num_queries: int
) -> np.ndarray:
    """Assign each query a cluster by k-means over sketches of its terms. ``posting_lists`` has each term's queries."""
    sketches = np.zeros((_SKETCH_WIDTH, num_queries), np.float32)
    for term_hash, query_ids in zip(term_hashes.tolist(), posting_lists):
        if len(query_ids) > num_queries // (4 * _MAX_KINDS):
            sketches[term_hash % _SKETCH_WIDTH][query_ids.astype(np.intp)] += (
                1 if term_hash >> 63 else -1
            )
    sketches /= np.maximum(np.linalg.norm(sketches, axis=0), 1)
    similarities = (
        sketches[:, :: -(-num_queries // (16 * _MAX_KINDS))].T.copy() @ sketches
    )
    clusters = np.zeros(num_queries, int)
    best_similarity = np.zeros(num_queries, np.float32)
    for cluster in range(min(_MAX_KINDS, num_queries // _QUERIES_PER_KIND)):
        seed_similarity = similarities[
            np.maximum(similarities, best_similarity).sum(axis=1).argmax()
        ]
        # Add a cluster only if some queries are clearly closer to it than to their current one.
        if (seed_similarity > best_similarity + 0.2).mean() < 0.02:
            break
        clusters[seed_similarity > best_similarity], best_similarity = (
            cluster,
            np.maximum(best_similarity, seed_similarity),
        )
    for _ in range(3):
        centroids = (clusters == np.unique(clusters)[:, None]) @ sketches.T
        clusters = (
            centroids
            / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
            @ sketches
        ).argmax(axis=0)
    return narrowed(np.unique(clusters, return_inverse=True)[1])


def _round_for_exact_sum(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Round each document's scores to the precision of their total, so that summation is order-independent."""
    lengths = lengths[lengths > 0]
    eps = np.finfo(np.float32).eps
    _, exponents = np.frexp(
        np.add.reduceat(scores, lengths_to_offsets(lengths)[:-1])
        * (1 + 2 * lengths * eps)
    )
    scales = np.ldexp(np.float32(0.5), exponents).repeat(lengths)
    return np.maximum(scores + scales - scales, scales * eps)
