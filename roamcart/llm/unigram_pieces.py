"""Unigram segmentation into subword pieces and back, with a double-array trie.

A text is written with a marker for each space and one before its first word. Of
all ways to cut it into pieces, the one with the largest sum of log scores is taken
(Viterbi). Pieces are found by walking a double-array trie over UTF-8 bytes, for
many distinct words at the same time. A character without a piece of its own falls
back to one piece for each of its bytes. Decoding joins the pieces, turns markers
into spaces and drops the first one.

The pieces come from a SentencePiece model file. If the file holds merge ranks
rather than log scores, a piece of rank r gets the log score that Zipf's law gives
to the r-th most frequent item.

Decoding restores every text, except that a marker character (U+2581) in the text
becomes a space. A null text has no pieces and is restored as an empty one.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roamcart.llm.tables import read_table
from roamcart.llm.word_encoding import WordEncoder, tokenizer_folder
from roamcart.llm.words import sliced

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
SIDE_BY_SIDE = 1 << 15
_SEARCHED = 1 << 10
_UNIT = re.compile(r" +[^ ]*")


class DoubleArrayTrie:
    """Byte strings in two arrays: state s moves by byte b to base[s] + b + 1 if that cell's check is s."""

    def __init__(self, keys: list[bytes]):
        children: dict[int, dict[int, int]] = {0: {}}
        values = {}
        for value, key in enumerate(keys):
            node = 0
            for byte in key:
                node = children[node].setdefault(byte, len(children))
                children.setdefault(node, {})
            values[node] = value
        size = 2 * len(children) + 2 * _SEARCHED
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        free, lowest, wide, todo = np.ones(size, bool), 257, 0, deque([(0, 0)])
        free[0] = False
        while todo:
            node, cell = todo.popleft()
            self.value[cell] = values.get(node, -1)
            if not (moves := children[node]):
                continue
            steps = np.array(sorted(moves)) + 1
            if len(steps) == 1:  # fills the first gap
                lowest += int(free[lowest:].argmax())
                base = lowest - int(steps[0])
            else:
                while True:
                    if wide + _SEARCHED + 257 > len(free):
                        self._grow(len(free))
                        free = np.concatenate([free, np.ones(len(free), bool)])
                    fits = free[wide + np.arange(_SEARCHED)[:, None] + steps].all(axis=1)
                    if fits.any():
                        break
                    wide += _SEARCHED // 2
                base = wide + int(fits.argmax())
            self.base[cell] = base
            self.check[base + steps] = cell
            free[base + steps] = False
            todo.extend((moves[int(s) - 1], base + int(s)) for s in steps)
        self._grow(258)

    def _grow(self, more: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])
        self.value = np.concatenate([self.value, np.full(more, -1, np.int32)])

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The next state for each state and byte, or -1."""
        cells = self.base[states] + data + 1
        return np.where(self.check[cells] == states, cells, -1)


class UnigramModel:
    """Pieces with log scores; encodes and decodes whole texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.byte_ids = np.zeros(256, np.int32)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        pieces = [model.id_to_piece(i) for i in plain]
        scores = np.array([model.get_score(i) for i in plain])
        if np.allclose(scores, np.round(scores)):
            rank = np.argsort(np.argsort(-scores, kind="stable")) + 1
            scores = -np.log(rank * np.sum(1 / rank))
        self.trie = DoubleArrayTrie([p.encode() for p in pieces])
        self.ids, self.scores = np.array(plain, np.int32), scores
        self.unknown = scores.min() - UNKNOWN_PENALTY
        self.spans_words = any(MARKER in p.lstrip(MARKER) for p in pieces)
        text = [b"" for _ in ids]
        for i, p in zip(plain, pieces, strict=True):
            text[i] = p.replace(MARKER, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            text[i] = bytes([byte])
        self.texts = pa.array(text, pa.large_binary())

    def segment(self, words: pa.Array) -> pa.ListArray:
        """The best pieces of each distinct word, found for words of similar length together."""
        coded = [w.replace(" ", MARKER).encode() for w in words.to_pylist()]
        lengths = np.array([len(w) for w in coded])
        order = np.argsort(lengths, kind="stable")
        parts, counts = [], np.zeros(len(coded), np.int64)
        first = 0
        while first < len(order):
            longest = max(32, 2 * int(lengths[order[first]]))
            last = min(int(np.searchsorted(lengths[order], longest, "right")), first + SIDE_BY_SIDE)
            own = order[first:last]
            ids, counts[own] = self._best([coded[i] for i in own], lengths[own])
            parts.append(ids)
            first = last
        starts = np.concatenate([[0], np.cumsum(counts[order])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(starts, np.concatenate([*parts, np.zeros(0, np.int32)]))
        return lists.take(pa.array(np.argsort(order)))

    def _best(self, words: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        longest = int(lengths.max(initial=0))
        data = np.frombuffer(b"".join(w.ljust(longest + 4, b"\0") for w in words), np.uint8).reshape(len(words), -1).T
        data = np.ascontiguousarray(data).astype(np.int32)
        best = np.full((longest + 5, len(words)), -np.inf)
        best[0] = 0
        came, piece = np.zeros(best.shape, np.int32), np.full(best.shape, -1, np.int32)
        for i in range(longest):
            rows = np.flatnonzero((i < lengths) & (data[i] & 0xC0 != 0x80))
            lead = data[i, rows]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(len(words), bool)
            states, active, end = np.zeros(len(rows), np.int32), rows, i
            wide = np.zeros(len(words), np.int32)
            wide[rows] = width
            while len(active):
                states = self.trie.step(states, data[end, active])
                go = (states >= 0) & (end < lengths[active])
                states, active, end = states[go], active[go], end + 1
                value = self.trie.value[states]
                hit = value >= 0
                found, value = active[hit], value[hit]
                single[found[wide[found] == end - i]] = True
                self._offer(best, came, piece, i, np.full(len(found), end), found, self.scores[value], value)
            alone = ~single[rows]
            self._offer(best, came, piece, i, i + width[alone], rows[alone], self.unknown, -1)
        out = np.full(data.shape, -1, np.int32)
        where, rows = lengths.copy(), np.flatnonzero(lengths)
        while len(rows):
            end = where[rows]
            start, value = came[end, rows], piece[end, rows]
            known = value >= 0
            out[end[known] - 1, rows[known]] = self.ids[value[known]]
            for step in range(4):
                inside = ~known & (start + step < end)
                out[(start + step)[inside], rows[inside]] = self.byte_ids[data[(start + step)[inside], rows[inside]]]
            where[rows] = start
            rows = rows[start > 0]
        return out.T[out.T >= 0], (out >= 0).sum(axis=0)

    @staticmethod
    def _offer(best, came, piece, start, ends, rows, scores, value) -> None:
        total = best[start, rows] + scores
        better = total > best[ends, rows]
        ends, rows = ends[better], rows[better]
        best[ends, rows], came[ends, rows] = total[better], start
        piece[ends, rows] = value[better] if isinstance(value, np.ndarray) else value

    def units(self, texts: pa.Array) -> pa.ListArray:
        """Each text as the parts that pieces cannot cross: spaces with the characters after them."""
        marked = pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if x is not None else texts for x in ("", None, " ")))
        empty = pc.equal(texts, "")
        if self.spans_words or pc.any(pc.match_substring(marked, "  ")).as_py() or pc.any(
                pc.match_substring(texts, "\0")).as_py():
            cut = (lambda t: [t]) if self.spans_words else _UNIT.findall
            return pa.array([cut(" " + t) if t else [] for t in texts.to_pylist()], pa.list_(pa.large_string()))
        words = pc.split_pattern(pc.replace_substring(marked, " ", "\0 "), "\0")
        if not pc.any(empty).as_py():
            return pc.list_slice(words, 1)
        return pa.array([[] if e else w[1:] for e, w in zip(empty.to_pylist(), words.to_pylist(), strict=True)],
                        pa.list_(pa.large_string()))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        pieces = self.texts.take(pa.array(ids))
        _, offsets, data = pieces.buffers()
        ends = np.frombuffer(offsets, np.int64)[at] if len(ids) else at
        data = memoryview(data or b"")
        return [str(data[a + 1:b], "utf-8", "replace") for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """`doc_id`, `piece_ids`, `n_pieces`, and whether decoding them `restored` the text exactly."""
    model = docs.sparkSession.sparkContext.broadcast(UnigramModel(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(model.value.segment)
        for batch in batches:
            for part in sliced(batch, "text", 8 << 20):
                texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
                ids, at = words.texts(model.value.units(texts))
                back = pa.array(model.value.decode(ids, at), pa.large_string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(at.astype(np.int32), ids),
                     pa.array(np.diff(at)), pc.equal(back, texts)],
                    ["doc_id", "piece_ids", "n_pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, piece_ids array<int>, n_pieces bigint, restored boolean")


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """The pieces of every document."""
    return encode_pieces(read_table(spark, source_dir, "documents"),
                         model_path or os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
