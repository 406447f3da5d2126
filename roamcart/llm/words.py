"""Words and word shingles of whole texts as 64-bit hashes.

Everything works on the Arrow buffers of a batch of texts, so no Python object
is made per word. A word is a run of bytes other than space and tab to carriage
return (0x09-0x0D). A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20
_FACTOR = U64(0x9E3779B97F4A7C15)
_SPACES = [9, 10, 11, 12, 13, 32]
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_IS_SPACE = np.isin(np.arange(256), _SPACES)
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[ord("A"):ord("Z") + 1] += 32


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _TO_LOWER[data]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (plus the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return all_bytes[at[0]:at[-1]], at - at[0]


def sliced(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about `limit` bytes (one row at least)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, and the index of each text's first word (plus the total).

    With `lower`, words that differ only in the case of A-Z are equal.
    """
    data, at = text_bytes(texts)
    n = len(data)
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = at[:-1][at[:-1] < n]
    begins[cuts] = inside[cuts]
    ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    starts = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - starts
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = _TO_LOWER[data] if lower else data
    eights = np.ndarray(n + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position on
    hashes = length.astype(U64)
    rows = np.arange(len(starts))
    for done in range(0, int(length.max(initial=0)), 8):
        if done:
            rows = rows[length[rows] > done]
        left = np.minimum(length[rows] - done, 8).astype(np.uint8)
        part = eights[starts[rows] + done] & _MASKS[left]
        hashes[rows] = mix((hashes[rows] * _FACTOR) ^ part)
    return hashes, np.searchsorted(starts, at)


def fold(hashes: np.ndarray, first: np.ndarray | slice, size: int) -> np.ndarray:
    """One hash for each run of `size` words that starts at `first`."""
    total = np.zeros(0, U64)
    for j in range(size):
        part = hashes[first.start + j:first.stop + j] if isinstance(first, slice) else hashes[first + j]
        total = part.copy() if j == 0 else total * U64(0xD6E8FEB86659FD93) + part
    return mix(total ^ U64(size))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words in each text, in order, and each text's first one.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none. Repeated shingles stay repeated.
    """
    words = np.diff(bounds)
    out, keep = np.zeros(len(hashes), U64), np.zeros(len(hashes), bool)
    if len(hashes) >= size:
        full = len(hashes) - size + 1
        out[:full] = fold(hashes, slice(0, full), size)
        keep[:full] = True
        for j in range(1, size):
            tail = bounds[1:][words >= j] - j
            keep[tail] = False
    for few in range(1, size):
        short = bounds[:-1][words == few]
        if len(short):
            out[short], keep[short] = fold(hashes, short, few), True
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    return out[keep], np.concatenate([[0], np.cumsum(counts)])


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the index of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def kept_words(text: str | None, spans: np.ndarray | None) -> tuple[list[bytes], int]:
    """The words outside all spans, and how many there were."""
    words = (text or "").encode().split()  # splits bytes at exactly the six separators
    if spans is None:
        return words, len(words)
    change = np.zeros(len(words) + 1, np.int32)
    change[spans[::2]] += 1
    change[spans[1::2]] -= 1
    return list(compress(words, np.cumsum(change[:-1]) == 0)), len(words)
