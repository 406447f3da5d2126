"""Token ids of a corpus in files with constant-time access by document id.

A token table is a folder of Parquet files, written and committed by Spark. Each
row is a part: the ids of consecutive documents as one little-endian block, and an
index to it. The index is a minimal perfect hash of the document ids: it gives
every id its own slot, without storing the ids, and the slot holds where the
document's ids start, how many there are, and a fingerprint that tells an absent
id from a present one. Parts are in ascending order of document id, so a reader
finds a document's part from the first and last id in the table's statistics.

Byte-level tokenizers start a new token at a single space before a word, so texts
are encoded by their distinct words. Texts in which a space is followed by more
white space are encoded whole. A null text is encoded as an empty one. Each
document ends with the end id. Document ids must differ: a repeated one is an error.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.llm.perfect_hash import perfect_hash, slots_of
from roamcart.llm.tables import read_table
from roamcart.llm.word_encoding import WordEncoder, tokenizer_folder
from roamcart.llm.words import U64, mix, sliced
from roamcart.session import checkpoint_root

END_ID = 0
PART_BYTES = 8 << 20
_WIDE_SPACE = r" [\s\x0b\x1c-\x1f\x85\p{Z}]"
_SPACED_WORD = r"^ [^\s\x0b\x1c-\x1f\x85\p{Z}][^ ]*$"
WORDS_AT_ONCE = 64
PART_SCHEMA = ("first_doc bigint, last_doc bigint, n_ids bigint, id_bytes int, doc_ids array<bigint>, "
               "displacements binary, slots binary, ids binary")
_SLOT = np.dtype([("start", "<u8"), ("count", "<u4"), ("fingerprint", "<u4")])


class ByteLevelEncoder:
    """Ids of whole texts from a byte-level tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.spaced = np.array(["\u0120" in (self.tokenizer.id_to_token(i) or "") for i in range(self.vocabulary)])
        self.words = WordEncoder(self._encode)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each word. Words with a space before them go in runs: a token with a space starts the next word."""
        spaced = pc.match_substring_regex(texts, _SPACED_WORD)
        words, others = texts.filter(spaced).to_pylist(), texts.filter(pc.invert(spaced)).to_pylist()
        runs = ["".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        ids = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(runs + others, add_special_tokens=False)]
        joined = np.concatenate([np.zeros(0, np.int32), *ids[:len(runs)]])
        begins = np.concatenate([np.flatnonzero(self.spaced[joined]),
                                 len(joined) + np.cumsum([0, *(len(x) for x in ids[len(runs):])])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(begins, np.concatenate([joined, *ids[len(runs):]]))
        return lists.take(pa.array(np.argsort(np.argsort(~np.array(spaced), kind="stable"))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start (plus the end)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _WIDE_SPACE)
        # Each word but the first of a text keeps the space before it.
        words = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\0")
        if pc.any(pc.match_substring(texts, "\0")).as_py():
            words = pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.large_string()))
            whole = pa.array(np.zeros(len(texts), bool))
        if pc.any(whole).as_py():
            own = iter(texts.filter(whole).to_pylist())
            words = pa.array([[next(own)] if w else x for w, x in zip(whole.to_pylist(), words.to_pylist(), strict=True)],
                             pa.list_(pa.large_string()))
        return self.words.texts(words)


@lru_cache(maxsize=1)
def encoder_of(path: str) -> ByteLevelEncoder:
    """The encoder of a tokenizer file; a worker process keeps it, and the words it has met, from task to task."""
    return ByteLevelEncoder(path)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(U64) ^ U64(0xA5A5A5A5A5A5A5A5)) >> U64(32)).astype(np.uint32)


class TokenPart:
    """One part of a token table, for access by document id."""

    def __init__(self, displacements: bytes, slots: bytes, ids: bytes, id_bytes: int):
        self.moves = np.frombuffer(displacements, "<i4")
        self.slots = np.frombuffer(slots, _SLOT)
        self.ids = np.frombuffer(ids, f"<u{id_bytes}")

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The slot of each document id, or -1 where the fingerprint says that it isn't here."""
        if not len(self.slots):
            return np.full(len(doc_ids), -1)
        place = slots_of(doc_ids, self.moves, len(self.slots))
        return np.where(self.slots["fingerprint"][place] == _fingerprints(doc_ids), place, -1)

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """The ids of one document, its end id included."""
        place = self.find(np.array([doc_id], np.int64))[0]
        if place < 0:
            raise KeyError(doc_id)
        start, count, _ = self.slots[place]
        return self.ids[int(start):int(start) + int(count)]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode `doc_id`, `text` and write them as a token table, in ascending order of `doc_id`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        kind = np.dtype("<u2" if encoder.vocabulary <= 1 << 16 else "<u4")
        for batch in batches:
            for part in sliced(batch, "text", PART_BYTES):
                doc_ids = part.column("doc_id").to_numpy().astype(np.int64)
                ids, at = encoder.encode(part.column("text"))
                ids = np.insert(ids.astype(kind), at[1:], end_id)
                at = at + np.arange(len(at))
                moves, place = perfect_hash(doc_ids)
                slots = np.zeros(len(doc_ids), _SLOT)
                slots["start"][place], slots["count"][place] = at[:-1], np.diff(at)
                slots["fingerprint"][place] = _fingerprints(doc_ids)
                values = [doc_ids[0], doc_ids[-1], len(ids), kind.itemsize, doc_ids, moves.tobytes(), slots.tobytes(),
                          ids.tobytes()]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                                 ["first_doc", "last_doc", "n_ids", "id_bytes", "doc_ids",
                                                  "displacements", "slots", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, PART_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids_crc32`, read through the index."""
    parts = spark.read.schema(PART_SCHEMA).parquet(path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                part = TokenPart(*(row[k].as_py() for k in ("displacements", "slots", "ids", "id_bytes")))
                doc_ids = row["doc_ids"].values.to_numpy()
                found = part.slots[part.find(doc_ids)]
                sums = [zlib.crc32(part.ids[a:a + n].astype("<u4"))
                        for a, n in zip(found["start"].tolist(), found["count"].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(np.full(len(doc_ids), row["first_doc"].as_py())),
                     pa.array(found["start"].astype(np.int64)), pa.array(found["count"].astype(np.int64)),
                     pa.array(sums, pa.int64())],
                    ["doc_id", "first_doc", "start", "n_tokens", "ids_crc32"])

    docs = (parts.select("first_doc", "id_bytes", "doc_ids", "displacements", "slots", "ids")
            .mapInArrow(scan, "doc_id bigint, first_doc bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    bases = parts.select("first_doc", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return docs.join(bases, "first_doc").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def token_table_contents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into a new token table and report each one's place and checksum from it."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, source_dir, "documents"), path,
                 tokenizer or os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
    return read_token_table(spark, path)
