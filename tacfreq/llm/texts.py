"""Texts as flat byte arrays: the shared ground of the operators that read
every byte or word of a text with numpy inside a task.

Workers get Arrow batches; ``byte_chunks`` cuts them into pieces of bounded
size, so memory follows the piece, not the batch (one text longer than a piece
makes a piece of its own).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
CACHED_PLACES = 1 << 14

# Space and the control characters tab to carriage return separate words.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def release_memory() -> None:
    """Give back what a task has freed. Workers live on after a task, and the memory
    they keep would add to that of the next operator's workers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


SYMBOL_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and where each begins (one more
    entry than texts). A null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def byte_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches of about ``limit`` bytes of text each, with their
    texts as ``flat`` gives them."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        data, bounds = flat(texts)
        first = 0
        while first < len(batch):
            after = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
            after = min(max(after, first + 1), len(batch))
            yield (
                batch.slice(first, after - first),
                data[bounds[first] : bounds[after]],
                bounds[first : after + 1] - bounds[first],
            )
            first = after
    release_memory()


def word_spans(data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each text has. ``apart``
    tells the bytes that separate words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~apart[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    first = np.flatnonzero(starts)
    counts = np.searchsorted(first, bounds[1:]) - np.searchsorted(first, bounds[:-1])
    return first, np.flatnonzero(ends) + 1, counts


def span_hashes(data: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, the same wherever it stands."""
    return sequence_hashes(SYMBOL_CODES[data], first, after)


def sequence_hashes(codes: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every span of a sequence of 64-bit codes: the
    difference of two prefix polynomials, brought to the span's own start."""
    powers = np.full(len(codes) + 1, _FACTOR, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    np.multiply.accumulate(powers, out=powers)
    return mixed((sums[after] - sums[first]) * powers[first] + (after - first).astype(np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each place on (short of the
    last ``width - 1``). Bytes are read eight at a time from every place, in
    blocks that stay in the processor's cache."""
    places = max(0, len(data) - width + 1)
    out = np.empty(places, np.uint64)
    words = np.ndarray(len(data) + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    shown = np.uint64((1 << 8 * min(width, 8)) - 1)
    later = sorted({*range(8, width - 7, 8), width - 8}) if width > 8 else []
    for first in range(0, places, CACHED_PLACES):
        after = min(first + CACHED_PLACES, places)
        codes = words[first:after] & shown
        for shift in later:
            codes *= np.uint64(_FACTOR)
            codes ^= codes >> np.uint64(32)
            codes += words[first + shift : after + shift]
        out[first:after] = mixed(codes)
    return out
