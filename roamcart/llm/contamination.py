"""Finding benchmark items inside documents.

A short item covers a tiny part of a long document, so their plain MinHash
similarity is near zero. The search is therefore partitioned by size: items are
put into classes of doubling length, and for each class every document is cut
into overlapping windows of about twice that length. A window that holds an item
is then similar to it, and one of `COMPONENTS` minima agrees with near certainty.
Items of up to `SHORT` shingles are too small a part of any window for that. They
are looked up by shingles of their own, so many that a match must hold one of them.
Every pair found this way is checked exactly: the share of the item's distinct
five-word shingles that occur anywhere in the document.

Documents never move between machines. The items are sent to them in blocks of
at most `BLOCK_BYTES` of text; a larger benchmark takes more passes.

An item with fewer than five words is looked up as one whole word sequence: anywhere
in a document from `FEWEST_INSIDE` words on, and otherwise as the only words of a
document, since one or two words occur in many texts that have nothing to do with it.

Words compare without regard to the case of A-Z. A null or empty text matches
nothing. Repeated items are reported once per item id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roamcart.llm.tables import read_table
from roamcart.llm.words import U64, hash_words, mix, shingles, sliced

SHINGLE = 5
THRESHOLD = 0.8
COMPONENTS = 32
SMALLEST_WINDOW = 16
SHORT = 16
FEWEST_INSIDE = 3
BLOCK_BYTES = 32 << 20
_SEEDS = mix(np.arange(1, COMPONENTS + 1, dtype=U64)) | U64(1)


class HashTable:
    """Items by hash."""

    def __init__(self, values: np.ndarray, items: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.values, self.items = values[order], items[order]
        self.marks = np.zeros(1 << 20, bool)
        self.marks[values >> U64(44)] = True

    def pairs_in(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Pairs (document, item) for the hashes of documents, each of which starts at its place in `at`."""
        rows = np.flatnonzero(self.marks[hashes >> U64(44)])
        return self.pairs(hashes[rows], np.searchsorted(at, rows, "right") - 1)

    def pairs(self, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Pairs (document, item) for hashes, whose documents are `doc`."""
        low, high = np.searchsorted(self.values, hashes), np.searchsorted(self.values, hashes, "right")
        many = high - low
        first = np.repeat(low - np.cumsum(many) + many, many)
        return np.stack([np.repeat(doc, many), self.items[first + np.arange(many.sum())]], axis=1)


class ItemIndex:
    """The shingles of benchmark items, tables of the short ones and, per size class, the minima of the others."""

    def __init__(self, texts: list[str], threshold: float = THRESHOLD):
        self.threshold = threshold
        found, at = shingles(*hash_words(pa.array(texts, pa.large_string()), lower=True), SHINGLE)
        words = np.diff(hash_words(pa.array(texts, pa.large_string()))[1])
        self.sets = [np.unique(found[a:b]) if n >= SHINGLE else found[:0]
                     for a, b, n in zip(at, at[1:], words, strict=False)]
        # By the length of the word sequences to compare; a text shorter than that is one sequence.
        lengths = np.where(words < FEWEST_INSIDE, SHINGLE, words)
        self.sequences = {}
        for length in np.unique(lengths[(words > 0) & (words < SHINGLE)]).tolist():
            own = np.flatnonzero((lengths == length) & (words > 0) & (words < SHINGLE))
            self.sequences[length] = HashTable(found[at[own]], own)
        classes: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, own in enumerate(self.sets):
            if len(own) > SHORT:
                size = max(0, int(np.ceil(np.log2(len(own) / SMALLEST_WINDOW))))
                classes.setdefault(size, []).append(((own * _SEEDS[:, None]).min(axis=1), item))
        self.classes = {}
        for size, rows in classes.items():
            values = np.concatenate([v for v, _ in rows])
            items = np.repeat([i for _, i in rows], COMPONENTS)
            self.classes[size] = HashTable(values, items)
        self.short = self._short_items()

    def _short_items(self) -> HashTable | None:
        """The short items by one shingle more than a match can lack, those that the fewest items share."""
        short = [i for i, own in enumerate(self.sets) if 0 < len(own) <= SHORT]
        if not short:
            return None
        every, shared = np.unique(np.concatenate([self.sets[i] for i in short]), return_counts=True)
        values, items = [], []
        for i in short:
            own = self.sets[i]
            lacking = len(own) - max(1, int(np.ceil(self.threshold * len(own))))
            rarest = np.argsort(shared[np.searchsorted(every, own)], kind="stable")[:lacking + 1]
            values.append(own[rarest])
            items += [i] * len(rarest)
        return HashTable(np.concatenate(values), np.array(items))

    def candidates(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Pairs (document, item) that share a short item's shingle or a minimum in some window, each once."""
        pairs = []
        if self.short:
            pairs.append(self.short.pairs_in(hashes, at))
        if self.classes and len(hashes):
            pairs += self._window_pairs(hashes, at)
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)

    def _window_pairs(self, hashes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        counts = np.diff(at)
        place = np.arange(len(hashes)) - np.repeat(at[:-1], counts)
        cuts = np.flatnonzero(place % SMALLEST_WINDOW == 0)
        minima = np.stack([np.minimum.reduceat(hashes * seed, cuts) for seed in _SEEDS], axis=1)
        doc = np.searchsorted(at, cuts, "right") - 1
        nth = place[cuts] // SMALLEST_WINDOW
        pairs = []
        for size in range(max(self.classes) + 1):
            if size:  # join neighbours into blocks of twice the length
                keep = np.flatnonzero(nth % 2 == 0)
                minima, doc, nth = np.minimum.reduceat(minima, keep), doc[keep], nth[keep] // 2
            if size in self.classes:
                table = self.classes[size]
                window = minima.copy()
                joined = np.flatnonzero(doc[:-1] == doc[1:])
                window[joined] = np.minimum(minima[joined], minima[joined + 1])
                rows, columns = np.nonzero(table.marks[window >> U64(44)])
                pairs.append(table.pairs(window[rows, columns], doc[rows]))
        return pairs

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(document, item, the item's shingles, those found) for items held by a document."""
        words = hash_words(texts, lower=True)
        for length, table in self.sequences.items():
            for doc, item in np.unique(table.pairs_in(*shingles(*words, length)), axis=0).tolist():
                yield doc, item, 1, 1
        hashes, at = shingles(*words, SHINGLE)
        for doc, item in self.candidates(hashes, at):
            own = self.sets[item]
            shared = int(np.isin(own, hashes[at[doc]:at[doc + 1]]).sum())
            if shared >= self.threshold * len(own):
                yield int(doc), int(item), len(own), shared


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list]:
    """The distinct items in blocks that fit the driver, split by a hash of their text."""
    own = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for k in range(blocks):
        yield own.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == k).collect()


def find_contamination(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document (`doc_id`, `text`) and benchmark item (`item_id`, `text`) it holds."""
    kind = dict(items.dtypes)["item_id"]
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    schema = f"doc_id bigint, item_id {kind}, item_shingles int, shared_shingles int, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r["text"] for r in block], threshold))
        ids = [r["item_id"] for r in block]

        def search(batches: Iterator[pa.RecordBatch], index=index, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in sliced(batch, "text"):
                    doc_ids = part.column("doc_id")
                    rows = [(doc_ids[d].as_py(), ids[i], n, k, k / n)
                            for d, i, n, k in index.value.matches(part.column("text"))]
                    if rows:
                        columns = list(zip(*rows, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(columns[0], pa.int64()), pa.array(columns[1], id_type), pa.array(columns[2], pa.int32()),
                             pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.float64())],
                            ["doc_id", "item_id", "item_shingles", "shared_shingles", "containment"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns unchanged."""
    for block in _item_blocks(items, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r["text"] for r in block], threshold))

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in sliced(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[d for d, *_ in index.value.matches(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with its exact containment."""
    return find_contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
