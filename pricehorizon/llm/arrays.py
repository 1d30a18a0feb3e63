"""NumPy and Arrow helpers for the parts of the operators that run inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on this much text at a time, or on one longer text, which bounds its arrays.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Cut a column of texts into consecutive runs within both bounds; a longer text stands alone."""
    ends = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs that are bounded by the size of their ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], max_bytes, max_rows):
            yield batch[rows]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    starts = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=starts[1:], dtype=np.int64)
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    edges = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=edges[1:-1])
    edges = edges.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers under which related inputs give unrelated outputs."""
    values = values + np.uint64(_GOLDEN)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``width`` consecutive values, built by doubling the width."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes, covered = values.astype(np.uint64), 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_GOLDEN, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[covered:]
            covered += 1
    return mix64(hashes)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of a text's word shingles, with A to Z lower-cased.

    A text of fewer than ``width`` words has them all as its one shingle; one without words has none.
    """
    words = text.lower().split()
    hashes = np.sort(
        rolling_hashes(word_hashes(words), min(width, len(words)) or 1).view(np.int64)
    )
    return hashes[find_runs(hashes)[0]]


def list_column(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """An Arrow list column from one array for each of one or more rows."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32),
        np.concatenate(rows),
    )


def binary_column(values: np.ndarray, edges: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of ``values`` between consecutive ``edges`` as an Arrow column, without a copy."""
    buffers = [
        None,
        pa.py_buffer(edges.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
