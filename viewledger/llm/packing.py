"""Pack documents into fixed-length training windows, grouping related texts in the same window.

Each seed document retrieves its unused neighbours from all shards of a BM25 index, and they fill its window in order
of relevance. The document that overflows is split and its remainder seeds a later window, so only the last window
needs padding.

Seeds are queried in batches and assigned their neighbours sequentially. A seed whose candidates were consumed by
earlier seeds is deferred and queried again, so each seed gets the best matches among all documents still unused. Texts
are tokenised in the task that indexes them. The driver computes the packing order from a few numbers per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    groups,
    list_array,
    narrowed,
    lengths_to_offsets,
    segment_ids,
    release_memory,
    expand_spans,
    iter_chunk_ranges,
)
from viewledger.llm.bm25 import (
    CorpusIndex,
    CorpusStatistics,
    ShardIndex,
    serialize_arrays,
    deserialize_arrays,
    materialize_arrays,
)
from viewledger.llm.columns import let, text_or_empty, uniform
from viewledger.llm.encoding import (
    DictionaryEncodedWords,
    Encoder,
    read_tokenizer_definition,
)
from viewledger.session import tuned
from viewledger.sources.files import ScratchFolder

ID_BYTES = 4
PIECE_FIELDS = ["doc_id", "copy", "start", "length", "doc_tokens", "offset"]
_PIECES_SCHEMA = (
    ", ".join(f"{name} long" for name in [*PIECE_FIELDS, "sequence_id"])
    + ", ids binary"
)
_SHARDS_SCHEMA = (
    "shard long, doc_ids array<long>, lengths array<long>, ids binary, postings binary"
)
# Total neighbours per query batch, and initial neighbours per seed. The depth grows when seeds run out of candidates.
_BLOCK_NEIGHBOURS, _FIRST_DEPTH = 1 << 21, 512
# By default, shuffle files stay on disk until the shuffle is garbage collected.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for windows of ``window`` tokens. ``end_id`` follows each document and ``pad_id`` pads the last window.

    A task uses about 12 times ``shard_bytes`` of memory. The shard size does not limit what a seed can retrieve.
    """

    window: int = 4096
    end_id: int = 2
    pad_id: int = 0
    shard_bytes: int = 12 << 20

    def __post_init__(self):
        if min(self.window, self.shard_bytes) < 1:
            raise ValueError(f"{self} is out of range")


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per window: ``sequence_id``, ``n_tokens`` before padding, the padded ``ids`` and ``pieces``.

    ``ids`` holds little-endian uint32 token ids. A piece is ``length`` tokens of a document beginning at ``start``,
    placed at ``offset`` in the window; every input token belongs to exactly one piece. ``tokenizer`` is the path of a
    ``tokenizers`` file. ``sequence_id`` increases in packing order, and its upper 32 bits partition the windows into
    shards of equal size.

    A null text is treated as empty and produces only the end token. Rows with the same ``doc_id``, including null, are
    numbered by ``copy``. Later copies are packed only after all earlier ones, so that a text does not retrieve itself.
    Other columns are ignored, and empty input gives empty output. The result does not depend on the partitioning.
    """
    spark = documents.sparkSession
    token_ids_path = ScratchFolder(spark) / "ids"
    # Delete the postings once the order is known, to free their disk space before the pieces are shuffled.
    with ScratchFolder.short_lived():
        with tuned(spark, *_SHUFFLE_CLEANUP_CONF):
            shards = _index_shards(documents, tokenizer, packing)
        shard_slices, lengths, copy_indices = _number_documents(shards)
        spans = retrieval_order(
            CorpusIndex(shards, shard_slices), lengths, copy_indices, packing
        )
        encoded = shards.drop("postings")
        encoded.write.parquet(token_ids_path, compression="none")
    pieces = _split_into_pieces(
        spark.read.schema(encoded.schema).parquet(token_ids_path),
        shard_slices,
        spans,
        copy_indices,
        packing,
    )

    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct("offset", F.struct(*PIECE_FIELDS).alias("piece"), "ids")
        )
    )
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    pad_hex = F.lit(packing.pad_id.to_bytes(ID_BYTES, "little").hex())
    padding = F.unhex(
        F.repeat(pad_hex, (packing.window - F.col("n_tokens")).cast("int"))
    )
    ids = F.concat(
        F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ),
        padding,
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("parts.piece").alias("pieces"),
    )


def list_pieces(windows: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""

    def with_ids(piece, ids):
        return piece.withField(
            "ids",
            F.substring(
                ids, piece["offset"] * ID_BYTES + 1, piece["length"] * ID_BYTES
            ),
        )

    pieces = let(
        F.col("ids"),
        lambda ids: F.transform("pieces", lambda piece: with_ids(piece, ids)),
    )
    return windows.select("sequence_id", F.inline(pieces))


def retrieval_order(
    index: CorpusIndex,
    lengths: np.ndarray,
    copy_indices: np.ndarray,
    packing: PackingConfig,
) -> np.ndarray:
    """Return the token spans in packing order, as three rows: document indices, starts and lengths.

    If a seed has no neighbours, the next seed continues its window. Once the remaining documents fit in one shard,
    they are searched on the driver without launching tasks.
    """
    stream = _TokenStream(lengths, packing.window)
    copy_order = np.argsort(copy_indices, kind="stable")

    def estimate_bytes(doc_indices: np.ndarray) -> np.ndarray:
        return lengths[doc_indices] * ID_BYTES + ROW_BYTES

    byte_offsets = lengths_to_offsets(estimate_bytes(copy_order))
    collected_end = 0
    for start, end in pairwise(lengths_to_offsets(np.bincount(copy_indices)).tolist()):
        pending = copy_order[start:end]
        depth = _FIRST_DEPTH
        while len(pending := pending[stream.left[pending] > 0]):
            if (
                collected_end < end
                and estimate_bytes(pending).sum() <= packing.shard_bytes
            ):
                collected_end = (
                    np.searchsorted(
                        byte_offsets, byte_offsets[end] + packing.shard_bytes, "right"
                    )
                    - 1
                )
                local_docs = np.sort(
                    np.concatenate([pending, copy_order[end:collected_end]])
                )
                local_index = index.gather(local_docs)
            if collected_end >= end:
                seeds = stream.waiting(pending)[:1]
                stream.offer(pending, seeds)
                neighbours = local_index.neighbours(
                    int(local_docs.searchsorted(seeds[0])),
                    stream.unused[local_docs],
                    len(local_docs),
                )
                stream.settle(seeds, [local_docs[neighbours]], len(local_docs) + 1)
                continue
            batch_size = min(
                _BLOCK_NEIGHBOURS // depth,
                stream.left[pending].sum() // (2 * packing.window),
            )
            seeds = stream.waiting(pending)[: max(batch_size, 1)]
            seeds = seeds[
                lengths_to_offsets(estimate_bytes(seeds))[:-1] < 4 * packing.shard_bytes
            ]
            stream.offer(pending, seeds)
            num_deferred = stream.settle(
                seeds, index.neighbours(seeds, stream.unused, depth), depth
            )
            if 2 * num_deferred > len(seeds):
                depth *= 2
            elif 10 * num_deferred < len(seeds):
                depth = max(depth // 2, _FIRST_DEPTH)
    return np.hstack(stream.stretches)


class _TokenStream:
    """Packing state: the spans packed so far (``stretches``) and each document's remaining token count (``left``)."""

    def __init__(self, lengths: np.ndarray, window: int):
        self._lengths = lengths
        self._window = window
        self._filled = 0
        self._cut_at = np.zeros_like(lengths)
        self.left = lengths.copy()
        self.unused = np.zeros(len(lengths), bool)
        self.stretches = [np.zeros((3, 0), int)]

    def waiting(self, pending: np.ndarray) -> np.ndarray:
        """Sort pending documents by seed priority: remainders, most recently split first, then whole documents."""
        return pending[np.argsort(-self._cut_at[pending], kind="stable")]

    def offer(self, pending: np.ndarray, seeds: np.ndarray) -> None:
        """Mark pending documents as ``unused``, except for remainders that are about to seed their own window."""
        self.unused[pending] = True
        self.unused[seeds] = self._cut_at[seeds] == 0

    def settle(
        self, seeds: np.ndarray, neighbours: list[np.ndarray], depth: int
    ) -> int:
        """Fill each seed's window in order. Return the number of seeds deferred because ``depth`` was too small."""
        num_deferred = 0
        for seed, is_remainder, candidates in zip(
            seeds.tolist(), ~self.unused[seeds], neighbours
        ):
            if not (is_remainder or self.unused[seed]):
                continue
            capacity = -(self._filled + self.left[seed]) % self._window
            available = candidates[self.unused[candidates] & (candidates != seed)]
            offsets = lengths_to_offsets(self.left[available])
            if offsets[-1] < capacity and len(candidates) == depth:
                num_deferred += 1
                continue
            selected = np.append(seed, available[offsets[:-1] < capacity])
            span_lengths = self.left[selected]
            span_lengths[-1] -= max(offsets[len(selected) - 1] - capacity, 0)
            self.stretches.append(
                np.stack(
                    [
                        selected,
                        self._lengths[selected] - self.left[selected],
                        span_lengths,
                    ]
                )
            )
            self._filled += span_lengths.sum()
            self.left[selected] -= span_lengths
            self.unused[selected], self._cut_at[selected] = False, self._filled
        return num_deferred


def _index_shards(
    documents: DataFrame, tokenizer: str | None, packing: PackingConfig
) -> DataFrame:
    """Materialize one row per shard, with its document ids, document lengths, token ids and postings."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    statistics = CorpusStatistics.gather(texts)
    # Workers cache broadcast values across tasks, so an encoder stored in one keeps its word cache too.
    encoder_broadcast = texts.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer)}
    )

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = encoder_broadcast.value
        for shard, part, rows in groups(batches, "shard", 2 * packing.shard_bytes):
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = Encoder(worker_cache["definition"])
            yield _index_shard(
                shard << 32 | part, rows, worker_cache["encoder"], statistics
            )
            release_memory()

    num_shards = statistics.shard_count(packing.shard_bytes)
    sharded = texts.withColumn(
        "shard", (uniform(0, "doc_id", "text") * num_shards).cast("int")
    )
    partitioned = sharded.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "doc_id", "text"
    )
    return materialize_arrays(partitioned.mapInArrow(index_partition, _SHARDS_SCHEMA))


def _index_shard(
    shard: int, rows: pa.Table, encoder: Encoder, statistics: CorpusStatistics
) -> pa.RecordBatch:
    """Index and tokenise a shard into a single row, releasing memory between steps to limit peak usage."""
    words = DictionaryEncodedWords(rows["text"])
    release_memory()
    postings = ShardIndex(words, statistics).to_bytes()
    release_memory()
    encoded = encoder.encode(words)
    del words
    release_memory()
    lengths, encoded = [len(ids) + 1 for ids in encoded], narrowed(
        np.concatenate(encoded)
    )
    return pa.record_batch(
        {
            "shard": [shard],
            "doc_ids": list_array(rows["doc_id"].combine_chunks(), [len(rows)]),
            "lengths": [lengths],
            "ids": [serialize_arrays(encoded)],
            "postings": [postings],
        }
    )


def _number_documents(
    shards: DataFrame,
) -> tuple[dict[int, slice], np.ndarray, np.ndarray]:
    """Return each shard's slice of the global document indices, and each document's length and copy index."""
    metadata = shards.select("shard", "doc_ids", "lengths").toArrow().sort_by("shard")
    offsets = lengths_to_offsets(
        pc.list_value_length(metadata["lengths"]).to_numpy()
    ).tolist()
    shard_slices = {
        shard: slice(*bounds)
        for shard, bounds in zip(metadata["shard"].to_pylist(), pairwise(offsets))
    }
    doc_ids, lengths = (
        metadata[name].combine_chunks().flatten() for name in ("doc_ids", "lengths")
    )
    copy_indices = pc.subtract(
        pc.rank(doc_ids, tiebreaker="first"), pc.rank(doc_ids, tiebreaker="min")
    )
    return shard_slices, lengths.to_numpy(), narrowed(copy_indices.to_numpy())


def _split_into_pieces(
    shards: DataFrame,
    shard_slices: dict[int, slice],
    spans: np.ndarray,
    copy_indices: np.ndarray,
    packing: PackingConfig,
) -> DataFrame:
    """Split the spans at window boundaries and return one row per piece, with its ``sequence_id`` and ``ids``."""
    positions = lengths_to_offsets(spans[2])
    window = packing.window
    doc_order = np.argsort(spans[0], kind="stable")
    columns = [
        narrowed(column[doc_order])
        for column in (*spans, positions[:-1], copy_indices[spans[0]])
    ]
    plan = shards.sparkSession.sparkContext.broadcast(columns)
    num_windows = -(-int(positions[-1]) // window)

    def split_shard(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shard_slice = shard_slices[row["shard"][0].as_py()]
        lengths = row["lengths"].flatten().to_numpy()
        plan_slice = slice(
            *np.searchsorted(plan.value[0], [shard_slice.start, shard_slice.stop])
        )
        doc_index, start, span_length, position, copy_index = (
            column[plan_slice].astype(np.int64) for column in plan.value
        )
        piece_counts = (position + span_length - 1) // window - position // window + 1
        span_index = segment_ids(piece_counts)
        window_index = expand_spans(position // window, piece_counts)
        piece_starts = np.maximum(position[span_index], window_index * window)
        piece_lengths = (
            np.minimum(
                (position + span_length)[span_index], (window_index + 1) * window
            )
            - piece_starts
        )
        local_doc_index = doc_index[span_index] - shard_slice.start

        (ids,) = deserialize_arrays(row["ids"][0].as_py())
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(packing.end_id)), copy=False
        )
        ids, offsets = np.insert(
            ids, np.cumsum(lengths - 1), packing.end_id
        ), lengths_to_offsets(piece_lengths)
        output_shard = window_index * len(shard_slices) // num_windows
        pieces = pa.record_batch(
            {
                "doc_id": row["doc_ids"].flatten().take(local_doc_index),
                "copy": copy_index[span_index],
                "start": (start - position)[span_index] + piece_starts,
                "length": piece_lengths,
                "doc_tokens": lengths[local_doc_index],
                "offset": piece_starts % window,
                "sequence_id": (output_shard << 32)
                + window_index
                + -output_shard * num_windows // len(shard_slices),
            }
        )
        for chunk_start, chunk_end in iter_chunk_ranges(
            offsets, SLICE_BYTES // ID_BYTES
        ):
            piece_bytes = [
                ids[slice(*bounds)].astype("<u4").tobytes()
                for bounds in pairwise(offsets[chunk_start : chunk_end + 1].tolist())
            ]
            yield pieces[chunk_start:chunk_end].append_column(
                "ids", pa.array(piece_bytes, pa.binary())
            )

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pieces
            for batch in batches
            for i in range(len(batch))
            for pieces in split_shard(batch[i : i + 1])
        )

    return shards.mapInArrow(split_partition, _PIECES_SCHEMA).repartition("sequence_id")
