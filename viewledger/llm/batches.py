"""Helpers for processing text with NumPy inside Spark tasks, in Arrow batches of bounded byte size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm.columns import text_or_empty

# Intermediate arrays are dozens of times larger than the input text; at this size they roughly fit in CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead on top of the text size, so that batches of empty strings are bounded too.
ROW_BYTES = 128
# Default Arrow batches reach tens of megabytes, and an executor holds several copies off-heap.
SMALL_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "1m"


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Mapping],
    output_ddl: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to arrays of texts to compute the ``output_ddl`` columns, passing ``carry`` columns through.

    Texts are never split across batches, and nulls are replaced with empty strings.
    """
    schema = StructType(
        [*documents.select(*carry).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_bytes(batch):
                passthrough = {name: chunk[name] for name in carry}
                yield pa.RecordBatch.from_pydict(
                    {**passthrough, **func(chunk["text"])}, arrow_schema
                )

    return documents.select(*carry, text_or_empty().alias("text")).mapInArrow(
        process_partition, schema
    )


def split_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks that exceed ``SLICE_BYTES`` by at most one ``text`` value."""
    return split_by_label(
        batch, lengths_to_offsets(estimate_row_bytes(batch["text"]))[:-1] // SLICE_BYTES
    )


def split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same label."""
    bounds = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in pairwise(bounds) if end > start)


def groups(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int
) -> Iterator[tuple[int, int, pa.Table]]:
    """Group batches that are already sorted by an integer key, yielding ``(key_value, part_index, rows)``.

    Each group is yielded whole as part 0 unless it exceeds ``max_bytes``, in which case it may span several parts.
    """
    buffer = []
    buffered_bytes = 0
    current_key = None
    part_index = 0
    for batch in batches:
        for key_batch in split_by_label(batch, batch[key].to_numpy()):
            key_value = key_batch[key][0].as_py()
            for chunk in split_by_bytes(key_batch):
                if buffer and (key_value != current_key or buffered_bytes > max_bytes):
                    yield current_key, part_index, pa.Table.from_batches(buffer)
                    buffer = []
                    buffered_bytes = 0
                    part_index = part_index + 1 if key_value == current_key else 0
                buffer.append(chunk)
                buffered_bytes = (
                    buffered_bytes + estimate_row_bytes(chunk["text"]).sum()
                )
                current_key = key_value
    if buffer:
        yield current_key, part_index, pa.Table.from_batches(buffer)


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks, and Arrow cannot reuse memory freed by NumPy."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over segment index ranges that exceed ``chunk_size`` elements by at most one segment."""
    return pairwise(
        [
            *np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1)).tolist(),
            len(offsets) - 1,
        ]
    )


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative values to the smallest dtype that holds them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
