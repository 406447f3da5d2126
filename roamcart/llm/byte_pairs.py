"""Byte-pair encoding of whole texts, and decoding, from a byte-level tokenizer file.

A text is cut at the file's special tokens and then into words with the spaces before
them. A word starts as a doubly linked list of its bytes' symbols. A priority queue holds
the ranks of all neighbouring pairs that can be merged; the lowest rank, and of equal ones
the leftmost, is merged first. A queue entry whose symbols have changed since is stale and
skipped. Decoding joins the vocabulary's byte strings.

A corpus repeats its words, so a worker remembers the ids of words it has met, up to
`REMEMBERED_BYTES`. A null text is encoded as an empty one. A repeated row gives a
repeated row.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from roamcart.llm.tables import read_table
from roamcart.llm.word_encoding import byte_level_file
from roamcart.llm.words import sliced

SLICE_BYTES = 2 << 20
REMEMBERED_BYTES = 144 << 20
_ENTRY_BYTES = 160  # what Python needs for a short word and its ids besides their characters
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SEPARATE = re.compile(r" (?=\S)")


def symbols_of_bytes() -> list[str]:
    """The character that stands for each byte: itself if it can be printed, else the next one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def recent_letters() -> re.Pattern:
    """Letters and digits that the tokenizers library, whose Unicode tables are older, takes for other signs."""
    unknown = "".join(c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) == "Cn")
    letters = regex.findall(r"[\p{L}\p{N}]", unknown)
    # Next to a mark that is no letter, other signs stay with it.
    words = ByteLevel(add_prefix_space=False).pre_tokenize_str("\n".join(c + "!" for c in letters))
    found = [letters[at[0] // 3] for _, at in words if at[1] - at[0] == 2]
    starts = [c for before, c in zip(["\0", *found], found, strict=False) if ord(c) != ord(before) + 1]
    ends = [c for c, after in zip(found, [*found[1:], "\0"], strict=False) if ord(after) != ord(c) + 1]
    return re.compile(f"[{''.join(f'{a}-{b}' for a, b in zip(starts, ends, strict=True))}]" if found else r"(?!)")


class Unseparated(Exception):
    """A text cannot be cut at each of its spaces."""


class _Remembered(dict):
    """Ids of words by word. Of the least recently met ones, those beyond `limit` bytes are forgotten."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit, self.size = encode, limit // 2, 0
        self.older = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        size = _ENTRY_BYTES + 4 * len(word) + len(ids)
        if self.size + size > self.limit:
            self.older = dict(self) if size <= self.limit else {}
            self.clear()
            self.size = 0
        if size <= self.limit:
            self[word] = ids
            self.size += size
        return ids


class BytePairs:
    """The merges and vocabulary of a tokenizer file."""

    def __init__(self, path: str, remembered_bytes: int = REMEMBERED_BYTES):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        vocabulary = model["vocab"]
        symbols = symbols_of_bytes()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.first = [vocabulary[s] for s in symbols]
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(vocabulary.values()) + 1)]  # by left, then right symbol
        self.merged = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left]][vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        texts = {i: bytes(byte_of[c] for c in s) for s, i in vocabulary.items() if s not in self.special}
        texts |= {i: s.encode() for s, i in self.special.items()}
        self.texts = pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.large_binary())
        names = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.cuts = regex.compile(f"({names})") if names else None
        self.recent = recent_letters()
        self.words = _Remembered(self._spaced, remembered_bytes)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids, ranks = [self.first[b] for b in word], self.ranks
        queue = []
        for i, (left, right) in enumerate(pairwise(ids)):
            if right in ranks[left]:
                queue.append(ranks[left][right] << 32 | i)
        if not queue:
            return ids
        heapify(queue)
        before, after = [*range(-1, len(ids))], [*range(1, len(ids) + 2)]
        ids.append(-1)  # the end, which merges with nothing
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or ranks[ids[i]].get(ids[j]) != rank:
                continue  # stale
            new = self.merged[rank]
            ids[i], ids[j] = new, -1
            after[i] = following = after[j]
            before[following] = i
            if (rank := ranks[new].get(ids[following])) is not None:
                heappush(queue, rank << 32 | i)
            if i and (rank := ranks[ids[before[i]]].get(new)) is not None:
                heappush(queue, rank << 32 | before[i])
        return [i for i in ids if i >= 0]

    def _spaced(self, word: str) -> bytes:
        """The ids of a word that follows a space."""
        if word.isalpha():
            return array("I", self.merge(b" " + word.encode())).tobytes()
        if not word or word[0].isspace():
            raise Unseparated
        return self._cut(" " + word)

    def _cut(self, text: str) -> bytes:
        """The ids of any text without special tokens, word by word."""
        shown = text if text.isascii() else self.recent.sub("\U000F0000", text)  # neither letter nor digit
        ids = []
        for match in _WORDS.finditer(shown):
            word = text[match.start():match.end()]
            known = word[0] == " " and word[1:].isalpha()
            ids.append(self.words[word[1:]] if known else array("I", self.merge(word.encode())).tobytes())
        return b"".join(ids)

    def _plain(self, text: str) -> bytes:
        """The ids of a text without special tokens: a space before another sign always starts a new word."""
        first, *others = text.split(" ")
        try:
            return b"".join([self._cut(first), *map(self.words.__getitem__, others)])
        except Unseparated:
            first, *others = _SEPARATE.split(text)
            return b"".join([self._cut(first), *map(self.words.__getitem__, others)])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        parts = self.cuts.split(text) if self.cuts else [text]
        return b"".join(self.special[part].to_bytes(4, "little") if k % 2 else self._plain(part)
                        for k, part in enumerate(parts))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The text of each run of ids. Bytes that are no UTF-8 become U+FFFD."""
        pieces = self.texts.take(pa.array(ids))
        _, offsets, data = pieces.buffers()
        ends = np.frombuffer(offsets, np.int64)[at] if len(ids) else at
        data = memoryview(data or b"")
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)],
                        pa.string())


@lru_cache(maxsize=1)
def byte_pairs_of(path: str) -> BytePairs:
    """The merges of a tokenizer file; a worker process keeps them, and the words it has met, from task to task."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id`, `n_tokens` and `token_ids`, little-endian 32-bit integers, for every row of `doc_id`, `text`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs_of(tokenizer)
        for batch in batches:
            for part in sliced(batch, "text", SLICE_BYTES):
                ids = [pairs.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, token_ids binary")


def decode_texts(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id`, `n_tokens`, `token_ids` as `encode_texts` gives them, and the `text` they stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs_of(tokenizer)
        for batch in batches:
            for part in sliced(batch, "token_ids", SLICE_BYTES):
                own = part.column("token_ids").to_pylist()
                at = np.cumsum([0, *(len(i) // 4 for i in own)])
                yield part.append_column("text", pairs.decode(np.frombuffer(b"".join(own), "<u4"), at))

    columns = tokens.select("doc_id", "n_tokens", "token_ids")
    return columns.mapInArrow(decode, "doc_id bigint, n_tokens bigint, token_ids binary, text string")


def document_round_trips(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens each document has, and digests of its ids and of the text they decode to."""
    tokenizer = tokenizer or byte_level_file()
    restored = decode_texts(encode_texts(read_table(spark, source_dir, "documents"), tokenizer), tokenizer)
    return restored.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                           F.sha2("text", 256).alias("decoded_sha256"))
