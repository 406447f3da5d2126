"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A paragraph is a line; its leaves are parts of sentences. A leaf ends with its sentence
or, from `SHORTEST_LEAF` characters on, after a word with one of the letters `LAST_LETTERS`
at its end, and after `LONGEST_LEAF` characters at the latest. What a text keeps in an edit
thus keeps most of its leaves, in short texts too. A section ends at an empty line, or at a
paragraph whose digest starts with a small byte, which divides long texts in about
the same places before and after an edit. Every node's digest is taken over its
children's, so equal roots mean equal texts, and an edit changes one branch.

A fingerprint is text: the root in hex, then the branches, with sections ended by
`;` and paragraphs by `,`, and four characters for each leaf. That is enough to
compare two texts and to find the edited paragraphs without the texts themselves.

A null text counts as an empty one.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.llm.tables import read_table, stored
from roamcart.llm.words import sliced

SHORTEST_LEAF = 24
LONGEST_LEAF = 96
LAST_LETTERS = "esdtаеия"  # frequent ends of words in Latin and Cyrillic script
_LEAF = re.compile(rf"[^.!?]{{1,{SHORTEST_LEAF - 1}}}[.!?]+"
                   rf"|[^.!?]{{{SHORTEST_LEAF},{LONGEST_LEAF}}}?(?:[.!?]+|(?<=[{LAST_LETTERS}]) )"
                   rf"|[^.!?]{{1,{LONGEST_LEAF}}}|[.!?]+")
_ROOT = 32


def fingerprint(text: str) -> str:
    """The fingerprint of a text."""
    sections, branches, paragraphs = [], [], []
    for paragraph in text.split("\n"):
        leaves = [xxhash.xxh3_128_digest(leaf.encode()) for leaf in _LEAF.findall(paragraph)]
        digest = blake2b(b"".join(leaves), digest_size=16).digest()
        paragraphs.append(digest)
        branches.append(urlsafe_b64encode(b"".join([leaf[:3] for leaf in leaves])).decode())
        if not leaves or digest[0] < 32:
            sections.append(blake2b(b"".join(paragraphs), digest_size=16).digest())
            branches[-1] += ";"
            paragraphs = []
        else:
            branches[-1] += ","
    sections.append(blake2b(b"".join(paragraphs), digest_size=16).digest())
    return blake2b(b"".join(sections), digest_size=_ROOT // 2).hexdigest() + "".join(branches)


def likeness(a: str, b: str) -> float:
    """The share of leaves that two fingerprints have in common, from 0 to 1."""
    if a[:_ROOT] == b[:_ROOT]:
        return 1.0
    x, y = (f[_ROOT:].replace(",", "").replace(";", "") for f in (a, b))
    if not x or not y:
        return 0.0
    mine, other = (Counter([s[i:i + 4] for i in range(0, len(s), 4)]) for s in (x, y))
    return 8 * sum(min(n, other[leaf]) for leaf, n in mine.items() if leaf in other) / (len(x) + len(y))


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers of the paragraphs of `new` that `old` lacks; sections found in `old` are not entered."""
    if old[:_ROOT] == new[:_ROOT]:
        return []
    sections = set(old[_ROOT:].split(";"))
    known = set(re.split("[,;]", old[_ROOT:]))
    found, at = [], 0
    for section in new[_ROOT:].split(";"):
        paragraphs = section.split(",")
        if section not in sections:
            found += [at + k for k, p in enumerate(paragraphs) if p not in known]
        at += len(paragraphs)
    return found


def spliced(text: str, other: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compared(doc_id: int, text: str, own: str, next_text: str, next_own: str) -> tuple:
    edited = spliced(text, next_text)
    edited_own = own if edited == text else fingerprint(edited)
    return (doc_id, len(text), sha256(edited.encode()).hexdigest(), own, edited_own, likeness(own, edited_own),
            likeness(own, next_own))


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it; the outer ones of the run are passed on with their texts."""
    last, edge = None, (None,) * 5

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*_TYPES, pa.string(), pa.bool_()], strict=True)],
            [*_COLUMNS, "text", "opens"])

    for batch in batches:
        for part in sliced(batch, "text"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                now = doc_id, text or "", fingerprint(text or "")
                if last is None:
                    rows.append((doc_id, None, None, now[2], None, None, None, now[1], True))
                else:
                    rows.append((*_compared(*last, *now[1:]), None, None))
                last = now
            yield batch_of(rows)
    if last is not None:
        yield batch_of([(last[0], None, None, last[2], *edge[:3], last[1], False)])


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_compared(r["doc_id"], r["text"], r["fingerprint"], r["next"]["text"], r["next"]["fingerprint"])
                for r in batch.to_pylist()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _COLUMNS)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint against its successor's and against a spliced version of itself.

    The successor is the document with the next smaller `doc_id`; the smallest one
    is followed by the largest. `edited_*` describe the text whose last half is
    replaced by the start of the successor's.

    Texts are sorted once, by ranges. Each task compares the documents within its
    range; the first and last document of each range are matched up afterwards.
    """
    ordered = (docs.select("doc_id", "text").repartitionByRange(F.desc("doc_id"))
               .sortWithinPartitions(F.desc("doc_id")))
    done = stored(ordered.mapInArrow(_in_order, f"{_SCHEMA}, text string, opens boolean"), "fingerprints",
                  compression="zstd")  # the letters of a fingerprint hold six bits each
    # Two rows for each range, in order: what follows a range's last document opens the next range.
    order = Window.orderBy(F.desc("doc_id"), F.desc("opens"))
    first = F.first(F.struct("text", "fingerprint")).over(order)
    edges = (done.where(F.col("opens").isNotNull()).select("doc_id", "text", "fingerprint", "opens")
             .withColumn("next", F.coalesce(F.lead(F.struct("text", "fingerprint")).over(order), first))
             .where(~F.col("opens")).drop("opens"))
    return done.where(F.col("opens").isNull()).select(*_COLUMNS).union(edges.mapInArrow(_at_edges, _SCHEMA))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they respond to a large edit."""
    return compare_with_next(read_table(spark, source_dir, "documents"))
