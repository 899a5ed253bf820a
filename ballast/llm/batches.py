"""Vectorised work on Arrow batches inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Work arrays take some twenty times the memory of the text that they describe.
BATCH_BYTES = 4 * 2**20


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts in reading order: each one's place in the `vocabulary`, and its text's `row`."""

    vocabulary: pa.Array
    index: np.ndarray
    row: np.ndarray


def make_batch_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Turn a function of an array of texts or lists, none of them null, into a function of a column."""

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_release(batches):
            for rows in portions(batch):
                yield function(batch[rows])

    # Without this mark, the optimiser would copy the call into filters on its result and so run it twice.
    return arrow_udf(over_batches, result_type).asNondeterministic()


def portions(values: pa.Array) -> Iterator[slice]:
    """Cut an array of texts or lists between rows, into runs of about `BATCH_BYTES` bytes or elements."""
    starts = get_offsets(values)[:-1]
    for first, end in pairwise(
        [*run_starts(starts // BATCH_BYTES).tolist(), len(values)]
    ):
        yield slice(first, end)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches into `portions` of their column `text`."""
    for batch in _iter_with_memory_release(batches):
        for rows in portions(batch["text"]):
            yield batch[rows]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where each text or list of an array starts in the underlying buffer, and where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_list(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another and not copied, with the offsets of the texts in them."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """View bytes as a binary array whose values lie between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View numbers as an array of lists that lie between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts at ASCII white space. Work per word can then be done once per entry of the vocabulary."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(get_offsets(pieces)))
    return TokenizedBatch(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], rows[is_word]
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The start of each of consecutive runs with these lengths, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Pass on the batches of a task, and hand freed memory back to the system before and after them.

    Python workers outlive their tasks. With Arrow's own allocator, each would keep the peak of all that it has run.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    pool.release_unused()
    yield from batches
    pool.release_unused()
