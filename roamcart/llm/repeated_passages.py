"""Removing passages that occur earlier in the corpus, by prefix-partitioned suffix trees.

Every position of a text starts a suffix, of which the first `WINDOW` words
matter. A suffix tree over all of them would give each repeated passage as an
inner node at that depth, but it fits no single machine. So:

1. Suffixes are counted by their first words. Prefixes are lengthened, word by
   word, until each one's suffixes fit in memory, and neighbouring light prefixes
   share a group (`PrefixGroups`). The suffixes of a prefix that stays too heavy
   are dealt out by their whole path of `WINDOW` words.
2. Each suffix goes to the group of its prefix as the hash of its path down to
   depth `WINDOW`, with its place, packed in about 9 bytes. Of suffixes that repeat
   within one block of documents only the first is sent, so a passage that occurs
   everywhere does not crowd one group; the others are known to be repeats.
3. Sorted paths are a subtree's leaves in order. Equal neighbours hang below one
   inner node at that depth or deeper; all but the earliest of them are repeats.
4. The repeats return to their documents, where overlapping ones join to the longest
   stretches that occur earlier, and the words in them are removed.

Words are runs of bytes other than space, tab and line breaks, compared exactly.
A null text has no words. Paths are compared as 56-bit hashes within their group.
Repeated rows (the same id and text) count as one document and stay alike; different
texts need different ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.llm.tables import read_table
from roamcart.llm.words import U64, hash_words, kept_words, mix, sliced

WINDOW = 20
GROUP_SUFFIXES = 1_250_000
BLOCK_BYTES = 8 << 20
LONGEST_PREFIX = 8
MOST_COUNTS = 1 << 18
_LOW_56 = U64((1 << 56) - 1)


def _paths(hashes: np.ndarray, depth: int) -> np.ndarray:
    """For each word, a hash of the `depth` words from it on (of fewer words near the end: unused)."""
    done, total, power, length = 0, None, hashes, 1
    while True:
        if depth & length:
            part = np.roll(power, -done)
            total = part if total is None else mix(total * U64(0x9E3779B97F4A7C15) ^ part)
            done += length
        if done == depth:
            return total
        power = mix(power * U64(0xD6E8FEB86659FD93) ^ np.roll(power, -length))
        length *= 2


def _suffixes(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, and the words that start a full window."""
    hashes, bounds = hash_words(texts)
    full = np.ones(len(hashes), bool)
    words = np.diff(bounds)
    for j in range(1, window):
        full[bounds[1:][words >= j] - j] = False
    return hashes, bounds, np.flatnonzero(full)


def _prefixes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The first `length` words of suffixes, one byte a word."""
    code = np.zeros(len(at), U64)
    for j in range(length):
        code = code << U64(8) | hashes[at + j] >> U64(56)
    return code


class PrefixGroups:
    """Which group each suffix belongs to, by the shortest prefix that is light enough."""

    def __init__(self):
        # Prefix length, prefixes, their first groups (-1: look at a longer prefix) and how many groups each has.
        self.levels: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
        self.count = 0

    def add(self, length: int, prefixes: np.ndarray, counts: np.ndarray, capacity: int, longest: int) -> int:
        """Deal prefixes to groups; how many are too heavy and need one more word, unless there are too many of them."""
        order = np.argsort(prefixes)
        prefixes, counts = prefixes[order], counts[order]
        heavy = counts > capacity
        groups = self.count + np.cumsum(np.where(heavy, 0, counts)) // capacity
        self.count = int(groups.max(initial=self.count)) + 1
        spread = np.ones(len(counts), np.int64)
        again = int(heavy.sum())
        if again and length < longest and 256 * again <= MOST_COUNTS:
            groups[heavy] = -1
        elif again:
            spread[heavy] = -(-counts[heavy] // capacity)
            groups[heavy] = self.count + np.cumsum(spread[heavy]) - spread[heavy]
            self.count += int(spread[heavy].sum())
            again = 0
        self.levels.append((length, prefixes, groups, spread))
        return again

    def of(self, hashes: np.ndarray, at: np.ndarray, paths: np.ndarray | None = None) -> np.ndarray:
        """The group of each suffix. Without `paths`, only which are left without one (-1) is certain."""
        groups = np.full(len(at), -1)
        for length, prefixes, own, spread in self.levels:
            rest = np.flatnonzero(groups < 0)
            if len(rest) and len(prefixes):
                code = _prefixes(hashes, at[rest], length)
                place = np.minimum(np.searchsorted(prefixes, code), len(prefixes) - 1)
                found = own[place]
                if paths is not None:
                    found = found + (mix(paths[rest]) % spread[place].astype(U64)).astype(np.int64)
                groups[rest] = np.where(prefixes[place] == code, found, -1)
        return groups


def plan_groups(texts: DataFrame, window: int, capacity: int) -> PrefixGroups:
    """Count suffixes by prefix, with one more word for the heavy ones.

    At most 65,536 counts come to the driver, and then `MOST_COUNTS` for each further word.
    """
    plan = PrefixGroups()
    longest = min(window, LONGEST_PREFIX)
    for length in range(min(2, longest), longest + 1):

        def count(batches: Iterator[pa.RecordBatch], length=length) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in sliced(batch, "text"):
                    hashes, _, at = _suffixes(part.column("text"), window)
                    if plan.levels:
                        at = at[plan.of(hashes, at) < 0]
                    prefixes, counts = np.unique(_prefixes(hashes, at, length), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(prefixes.view(np.int64)), pa.array(counts)],
                                                     ["prefix", "n"])

        rows = (texts.select("text").mapInArrow(count, "prefix bigint, n bigint")
                .groupBy("prefix").agg(F.sum("n").alias("n")).toPandas())
        if not plan.add(length, rows["prefix"].to_numpy(np.int64).view(U64), rows["n"].to_numpy(np.int64), capacity, longest):
            break
    return plan


def _pack(*columns: np.ndarray) -> bytes:
    """Arrays as differences, with bytes of equal weight side by side, compressed."""
    planes = [np.diff(c, prepend=c.dtype.type(0)).view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(data: bytes, *kinds: tuple[type, int]) -> list[np.ndarray]:
    raw, at, out = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8), 0, []
    for kind, n in kinds:
        size = np.dtype(kind).itemsize
        planes = raw[at:at + n * size].reshape(size, n)
        out.append(np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind))
        at += n * size
    return out


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    """Where the repeats of each document are gathered."""
    return (mix(docs.view(U64)) % U64(parts)).astype(np.int64)


def _packed(groups: np.ndarray, doc: np.ndarray, start: np.ndarray, paths: np.ndarray | None = None) -> list[tuple]:
    """A row for each group with its suffixes, which come by document and place: each document once, then the places."""
    order = np.argsort(groups, kind="stable")
    names, cuts = np.unique(groups[order], return_index=True)
    rows = []
    for group, own in zip(names.tolist(), np.split(order, cuts[1:]) if len(names) else [], strict=True):
        ids, counts = np.unique(doc[own], return_counts=True)
        columns = [ids, counts.astype(np.uint32), start[own].astype(np.int32)] + ([] if paths is None else [paths[own]])
        rows.append((group, len(ids), len(own), paths is None, _pack(*columns)))
    return rows


def _unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, places and (of suffixes that are not known to repeat) paths of a packed row."""
    ids, counts, start, *paths = _unpack(row.data, (np.int64, row.docs), (np.uint32, row.docs), (np.int32, row.suffixes),
                                         *([] if row.repeats else [(np.uint64, row.suffixes)]))
    return np.repeat(ids, counts), start, paths[0] if paths else np.zeros(0, U64)


_PACKED = {"part": pa.int32(), "docs": pa.int32(), "suffixes": pa.int32(), "repeats": pa.bool_(), "data": pa.binary()}
PACKED_SCHEMA = "part int, docs int, suffixes int, repeats boolean, data binary"


def _blocks(plan: PrefixGroups, window: int, parts: int):
    """A function that packs the suffixes of each block of documents by their group."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text", BLOCK_BYTES):
                part = part.take(pc.sort_indices(part, [("doc_id", "ascending")]))
                ids = part.column("doc_id").to_numpy()
                part = part.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))  # repeated rows count once
                ids = part.column("doc_id").to_numpy().astype(np.int64)
                hashes, bounds, at = _suffixes(part.column("text"), window)
                if not len(at):
                    continue
                paths = _paths(hashes, window)[at] & _LOW_56
                order = np.argsort(paths, kind="stable")
                again = np.zeros(len(at), bool)
                again[order[1:]] = paths[order[1:]] == paths[order[:-1]]
                doc = np.searchsorted(bounds, at, "right") - 1
                start, doc = at - bounds[doc], ids[doc]
                new = ~again
                rows = _packed(plan.of(hashes, at[new], paths[new]), doc[new], start[new], paths[new])
                rows += _packed(part_of(doc[again], parts), doc[again], start[again])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _PACKED.values(), strict=True)], list(_PACKED))

    return pack


def repeats_of_group(group: pd.DataFrame, parts: int) -> pd.DataFrame:
    """All leaves but the first below each deep inner node, packed for the `parts` that documents are dealt to."""
    repeats = [_unpacked(row)[:2] for row in group[group["repeats"]].itertuples()]
    leaves = [_unpacked(row) for row in group[~group["repeats"]].itertuples()]
    if leaves:
        doc, start, path = (np.concatenate(x) for x in zip(*leaves, strict=True))
        order = np.argsort(path)
        same = path[order][1:] == path[order][:-1]
        inner = order[np.append(same, False) | np.append(False, same)]
        inner = inner[np.lexsort((start[inner], doc[inner], path[inner]))]
        doc, start, path = doc[inner], start[inner], path[inner]
        new = np.append(True, path[1:] != path[:-1])[:len(path)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(path)), 0))
        later = (doc != doc[first]) | (start != start[first])  # a repeated row has the same place
        repeats.append((doc[later], start[later]))
    doc, start = (np.concatenate(x) for x in zip(*repeats, strict=True))
    order = np.lexsort((start, doc))
    return pd.DataFrame(_packed(part_of(doc[order], parts), doc[order], start[order]), columns=list(_PACKED))


def covered_spans(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """For each document, where runs of words covered by repeated windows begin and end, in turn."""
    doc, start = (np.concatenate(x) for x in zip(*(_unpacked(row)[:2] for row in rows.itertuples()), strict=True))
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window))
    spans = np.stack([start[new], start[np.append(new[1:], True)] + window], axis=1)
    names, cuts = np.unique(doc[new], return_index=True)
    return pd.DataFrame({"doc_id": names, "spans": pd.Series([s.ravel() for s in np.split(spans, cuts[1:])],
                                                             dtype=object)})


def repeated_spans(docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """`doc_id` and `spans`: begin and end, in turn, of the runs of words that occur earlier.

    A run is covered by windows that also start earlier: in a document with a
    smaller id, or earlier in the same one. Documents without any do not occur.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    plan = plan_groups(texts, window, group_suffixes)
    parts = max(1, plan.count)
    packed = texts.mapInArrow(_blocks(plan, window, parts), PACKED_SCHEMA)
    found = packed.groupBy("part").applyInPandas(lambda group: repeats_of_group(group, parts), PACKED_SCHEMA)
    return found.groupBy("part").applyInPandas(
        lambda rows: covered_spans(rows, window), "doc_id bigint, spans array<int>")


def _with_spans(docs: DataFrame, window: int, group_suffixes: int) -> tuple[DataFrame, str]:
    name = "spans"
    while name in docs.columns:
        name += "_"
    found = repeated_spans(docs, window, group_suffixes).select(
        F.col("doc_id").alias("doc_id"), F.col("spans").alias(name))
    return docs.join(found, "doc_id", "left").select(*docs.columns, name), name


def _rows(part: pa.RecordBatch, name: str) -> Iterator[tuple[str | None, np.ndarray | None]]:
    spans = part.column(name)
    for text, own in zip(part.column("text").to_pylist(), spans, strict=True):
        yield text, own.values.to_numpy() if own.is_valid else None


def remaining_texts(docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and the kept words joined by single spaces (`text`)."""
    joined, name = _with_spans(docs.select("doc_id", "text"), window, group_suffixes)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                rows = [kept_words(text, spans) for text, spans in _rows(part, name)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([n for _, n in rows], pa.int64()),
                     pa.array([n - len(w) for w, n in rows], pa.int64()),
                     pa.array([b" ".join(w) for w, _ in rows], pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return joined.mapInArrow(report, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def remove_repeats(docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """All documents and columns; texts with repeated passages keep their other words, joined by single spaces.

    A text without repeats stays as it is, white space included.
    """
    joined, name = _with_spans(docs, window, group_suffixes)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                texts = [text if spans is None else b" ".join(kept_words(text, spans)[0]).decode()
                         for text, spans in _rows(part, name)]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, "text", pa.array(texts, part.schema.field(at).type)).drop_columns([name])

    return joined.mapInArrow(edit, docs.schema)


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document loses to earlier copies, and a digest of what is left."""
    left = remaining_texts(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
