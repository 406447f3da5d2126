"""Periodic runs of words: stretches that repeat their first `q` words again and again.

A run is a stretch of consecutive words whose smallest period is q (words q apart are the
same), at least `SHORTEST` words and `PERIODS` periods long, that no neighbouring word
extends with the same period.

Runs are found at dyadic scales. At scale L the words are cut into blocks of L. A run
whose period is about L (from 2L/3 to 4L/3) covers a whole block, which occurs again one
period later. So each block is compared with all following windows at those distances at
once: the sum of squared differences to every window is a convolution, computed exactly
modulo a prime by a number-theoretic transform, and zero where the block occurs. Block and
distance seed a stretch, which is extended both ways to its full length. Blocks in which
some word does not recur within the largest distance cannot occur there and are passed over.

Words are runs of bytes other than space, tab and line breaks, compared exactly as 64-bit
hashes. A null or empty text has no words and no runs. Repeated rows give repeated rows. A
text is handled as a whole, in memory that grows with its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roamcart.llm.words import U64, hash_words, kept_words, mix, sliced

SHORTEST = 6
PERIODS = 4
PRIME = U64(15 * 2**27 + 1)  # 31 generates its multiplicative group
GENERATOR = 31
AT_ONCE = 1 << 20
RUN_SCHEMA = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo the prime."""
    out = np.ones(1, U64)
    while len(out) < count:
        out = np.concatenate([out, out * U64(pow(base, len(out), int(PRIME))) % PRIME])
    return out[:count]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row (a power of two long), in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turn = _powers(pow(GENERATOR, (int(PRIME) - 1) // (2 * half), int(PRIME)), half)
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * turn % PRIME], axis=2).reshape(count, size)
        half //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows that `transform` maps to these."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        root = pow(GENERATOR, (int(PRIME) - 1) // (2 * half), int(PRIME))
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _powers(pow(root, -1, int(PRIME)), half) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2).reshape(count, size)
        half *= 2
    return rows * U64(pow(size, -1, int(PRIME))) % PRIME


def occurrences(values: np.ndarray, blocks: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block's start and a distance from `near` to `far` at which the block occurs again.

    `values` are words as numbers below the prime, with at least `size + far` more beyond the last block.
    """
    own = values[blocks[:, None] + np.arange(size)]
    windows = values[blocks[:, None] + np.arange(near, near + 2 * size)]
    padded = np.zeros((len(blocks), 2 * size), U64)
    padded[:, :size] = own[:, ::-1]
    products = inverse_transform(transform(padded) * transform(windows) % PRIME)[:, size - 1:size + far - near]
    squares = np.cumsum(windows * windows % PRIME, axis=1)
    squares = np.concatenate([np.zeros((len(blocks), 1), U64), squares], axis=1)
    window_squares = squares[:, size:size + far - near + 1] - squares[:, :far - near + 1]
    own_squares = (own * own % PRIME).sum(axis=1)[:, None]
    rows, shifts = np.nonzero((own_squares + window_squares) % PRIME == products * U64(2) % PRIME)
    return blocks[rows], shifts + near


class _Stretches:
    """Compares stretches of words of any length at once, by running sums of words times powers."""

    def __init__(self, values: np.ndarray):
        self.lanes = []
        for base in (GENERATOR**5, GENERATOR**7):
            powers = _powers(base, len(values) + 1)
            sums = np.concatenate([np.zeros(1, U64), np.cumsum(values * powers[:-1] % PRIME)]) % PRIME
            self.lanes.append((sums, powers))

    def same(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words from `start` to `end` are those `distance` further on."""
        equal = np.ones(len(start), bool)
        for sums, powers in self.lanes:
            own = (sums[end] + PRIME - sums[start]) % PRIME * powers[distance] % PRIME
            equal &= own == (sums[end + distance] + PRIME - sums[start + distance]) % PRIME
        return equal

    def extend(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from `at` on (step 1) or before it (step -1), `most` at most, recur at the distance."""
        low, high = np.zeros_like(at), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            begin, end = (at, at + middle) if step > 0 else (at - middle, at)
            same = self.same(begin, end, distance)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_runs(hashes: np.ndarray, longest: int) -> np.ndarray:
    """Rows of (start, length, period) for all runs in a sequence of words, by start, then period.

    No stretch of more than `longest` words is searched.
    """
    count = len(hashes)
    order = np.sort((hashes >> U64(32)) << U64(32) | np.arange(count, dtype=U64))
    place = (order & U64(0xFFFFFFFF)).astype(np.int64)
    recurs = np.full(count, count)  # the distance to a word's next occurrence
    same = np.flatnonzero(order[1:] >> U64(32) == order[:-1] >> U64(32))
    recurs[place[same]] = place[same + 1] - place[same]
    scales = []
    size = 2
    while PERIODS * -(-(2 * size - 1) // (PERIODS - 1)) <= longest:
        scales.append(size)
        size *= 2
    values = mix(np.concatenate([hashes, np.arange(3 * size, dtype=U64)])) % PRIME
    stretches, found = None, [np.zeros((0, 3), np.int64)]
    for size in scales:
        near, far = -(-(2 * size - 1) // (PERIODS - 1)), -(-(4 * size - 1) // (PERIODS - 1)) - 1
        recurs = recurs[:len(recurs) // 2 * 2].reshape(-1, 2).max(axis=1)  # now for each block of this size
        blocks = np.flatnonzero(recurs <= far) * size
        if not len(blocks):
            continue
        per_call = max(1, AT_ONCE // (2 * size))
        seeds = [occurrences(values, blocks[i:i + per_call], size, near, far) for i in range(0, len(blocks), per_call)]
        start, period = (np.concatenate(x) for x in zip(*seeds, strict=True))
        if not len(start):
            continue
        # Neighbouring blocks that recur at the same distance belong to one stretch.
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = np.append(True, (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size))
        end = start[np.append(new[1:], True)] + size
        start, period = start[new], period[new]
        stretches = stretches or _Stretches(values)
        start = start - stretches.extend(start, period, np.minimum(size, start), -1)
        end = end + stretches.extend(end, period, np.minimum(size, len(values) - end - period), 1) + period
        keep = end - start >= np.maximum(SHORTEST, PERIODS * period)
        found.append(np.stack([start, end - start, period], axis=1)[keep])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch with a smaller period also has its multiples.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many words each text has, and its runs, with starts counted from its first word."""
    hashes, bounds = hash_words(texts)
    words = np.diff(bounds)
    ends = mix(np.arange(len(words), dtype=U64) + U64(1 << 40))  # a word of its own after each text
    runs = find_runs(np.insert(hashes, bounds[1:], ends), int(words.max(initial=0)))
    begins = bounds + np.arange(len(bounds))
    cuts = np.searchsorted(runs[:, 0], begins)
    runs[:, 0] -= np.repeat(begins[:-1], np.diff(cuts))
    return words, np.split(runs, cuts[1:-1])


def _collapsed(text: str | None, runs: np.ndarray) -> str:
    """The text without the words that repeat a run's first period."""
    spans = np.stack([runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1]], axis=1).ravel() if len(runs) else None
    return b" ".join(kept_words(text, spans)[0]).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `runs` and the `text` with only the first period left of each run.

    Runs are ordered by start, then period, and count words from 0. The remaining
    words are joined by single spaces.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "length", "period"]
        for batch in batches:
            for part in sliced(batch, "text"):
                words, runs = runs_of_texts(part.column("text"))
                every = np.concatenate([np.zeros((0, 3), np.int64), *runs])
                rows = pa.StructArray.from_arrays([pa.array(every[:, k]) for k in range(3)], names)
                at = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                texts = [_collapsed(t, r) for t, r in zip(part.column("text").to_pylist(), runs, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(words.astype(np.int64)),
                     pa.ListArray.from_arrays(at, rows), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id bigint, n_words bigint, runs {RUN_SCHEMA}, text string")
