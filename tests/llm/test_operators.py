"""Corpus operators against brute force and exact round trips, on small tables made up here.

The texts are invented; they include nulls, empty and odd white space, repeated
rows, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roamcart.llm import (
    contamination,
    fingerprints,
    language,
    licenses,
    near_duplicates,
    repeated_passages,
    sharding,
    token_counts,
    token_files,
    unigram_pieces,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, spans string, component string"


def _words(text, lower=False):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or "")


def _shingles(text):
    w = _words(text, lower=True)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    vocabulary = [draw.choice("bcdfg") + draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(90)]
    prose = [" ".join(draw.choices(vocabulary, k=n)) for n in (60, 80, 45, 200, 30, 120)]
    near = []
    for step in range(1, 9):  # a chain of copies, each a little further from the first
        words = (near[-1] if near else prose[1]).split()
        words[step * 8] = f"changed{step}"
        near.append(" ".join(words))
    odd = [None, "", "  \n ", "one", "One", "a b c d", "tab\tand  two   spaces", "é 日本   x", "x" * 3000]
    return [*prose, *near, *odd, prose[0], prose[0].upper(), prose[2] + "\n" + prose[3], prose[4] + " " + prose[4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(7 * i % 101, t, None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def by_id(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_near_duplicates_equal_all_pairs(docs, by_id):
    sets = {d: _shingles(t) for d, t in by_id.items()}
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    for size in (near_duplicates.FAMILY_SHINGLES, 150):  # also with families cut into blocks
        got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, family_shingles=size).collect()}
        assert {d: r["component_id"] for d, r in got.items()} == root
        assert all(r["n_shingles"] == len(sets[d]) and r["kept"] == (root[d] == d) for d, r in got.items())


def test_texts_that_share_a_band_by_chance_are_not_compared(spark, monkeypatch):
    draw = random.Random(9)
    texts = ["".join(draw.choices("abcdef ", k=900)) for _ in range(60)]
    near = [t + " one more word" for t in texts[:20]]  # each similar to one other text only
    docs = spark.createDataFrame(list(enumerate(texts + near)), "doc_id bigint, text string")
    width = near_duplicates.band_width(85)
    monkeypatch.setattr(near_duplicates, "registers_of", lambda x, make=near_duplicates.registers_of: np.where(
        np.arange(near_duplicates.REGISTERS) < width, 7, make(x)).astype(np.uint8))  # all texts share the first band
    for most in (near_duplicates.BAND_TEXTS, 9):
        sketches = pa.Table.from_batches(near_duplicates._sketches(docs.toArrow().to_batches()))
        links = near_duplicates.likely_links(spark.createDataFrame(sketches.to_pandas()), 85, band_texts=most)
        assert {tuple(sorted(r)) for r in links.collect()} == {(k, 60 + k) for k in range(20)}


def test_corpus_keeps_one_of_copies_at_four_fifths(spark):
    draw = random.Random(8)
    rows = []
    for k in range(40):  # one changed word leaves 45 of 55 shingles shared, 0.82
        words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(54)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:25], "changed", *words[26:]]))]
    copies = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, copies, "")
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(0, 80, 2))
    assert near_duplicates.near_duplicates(copies, 85).where("kept").count() == 80


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(2)
    scores = []
    for _ in range(40):
        own, shared = draw.integers(0, 2**32, (2, 400)), draw.integers(0, 2**32, 1000)
        registers = [near_duplicates.registers_of(np.array(
            [(np.concatenate([shared, o]).astype(np.uint32) * s).min() for s in near_duplicates._SEEDS])) for o in own]
        above, equal = (registers[0] > registers[1]).sum(), (registers[0] == registers[1]).sum()
        below = near_duplicates.REGISTERS - above - equal
        scores.append([bool(near_duplicates.estimate_reaches(
            j, np.array([above]), np.array([below]), np.array([equal]), 1400, np.array([1400]))[0]) for j in (0.4, 0.7)])
    assert np.mean(scores, axis=0)[0] > 0.95 and np.mean(scores, axis=0)[1] < 0.05  # the similarity is 0.56


@pytest.mark.parametrize("group", [repeated_passages.GROUP_SUFFIXES, 40])
def test_repeated_passages_equal_brute_force(docs, by_id, group):
    seen, want = set(), {}
    for d in sorted(by_id):
        w = _words(by_id[d])
        covered = [False] * len(w)
        for i in range(len(w) - 19):
            if tuple(w[i:i + 20]) in seen:
                covered[i:i + 20] = [True] * 20
            seen.add(tuple(w[i:i + 20]))
        want[d] = len(w), sum(covered), " ".join(x for x, c in zip(w, covered, strict=True) if not c)
    got = repeated_passages.remaining_texts(docs, group_suffixes=group).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    edited = repeated_passages.remove_repeats(docs, group_suffixes=group)
    assert edited.schema == docs.schema
    assert {r["doc_id"]: r["text"] for r in edited.collect()} == {
        d: text if removed else by_id[d] for d, (_, removed, text) in want.items()}


def test_repeated_rows_lose_no_text(spark, monkeypatch):
    text = " ".join(f"word{k}" for k in range(50))
    rows = [(1, text), (1, text), (2, "short"), (3, "before " + text)]
    for block in (repeated_passages.BLOCK_BYTES, 1):  # copies in one block, and each in its own
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
        left = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert sorted(map(tuple, left)) == [(1, text), (1, text), (2, "short"), (3, "before")]


def test_packed_suffixes_do_not_grow_with_the_number_of_groups():
    draw = np.random.default_rng(1)
    words = draw.integers(0, 50_000, 300_000).astype(str)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)),
                                        "text": [" ".join(words[300 * k:300 * k + 300]) for k in range(1000)]})
    sizes = []
    for groups in (1, 10_000):
        plan = repeated_passages.PrefixGroups()
        prefixes = np.arange(1 << 16, dtype=np.uint64)
        plan.add(2, prefixes, np.ones(1 << 16, np.int64), -(-(1 << 16) // groups), 2)
        packed = next(repeated_passages._blocks(plan, 20, groups)(iter([batch])))
        sizes.append(packed.nbytes)
        found = sum(packed.column("suffixes").to_pylist())
        assert found == 1000 * 281
    assert sizes[1] < 2.5 * sizes[0]


def test_heavy_prefixes_are_split():
    plan = repeated_passages.PrefixGroups()
    assert plan.add(2, np.array([5, 9], np.uint64), np.array([10_000, 10]), 100, 2) == 0
    hashes = np.full(5000, 0, np.uint64)
    hashes[1::2] = np.uint64(5 << 56)  # every other suffix starts with the heavy prefix
    groups = plan.of(hashes, np.arange(0, 4998, 2), np.arange(2499, dtype=np.uint64))
    assert len(np.unique(groups)) == 100 and np.bincount(groups).max() < 60


def test_contamination_equals_brute_force(spark, docs, by_id, texts):
    items = {1: " ".join(texts[3].split()[40:70]), 2: " ".join(texts[5].split()[10:24]), 3: "a b c d", 4: None,
             5: texts[1], 6: "not in any of the texts above at all"}
    table = spark.createDataFrame([*items.items(), (1, items[1])], "item_id int, text string")
    want = {(d, i) for d, t in by_id.items() for i, s in items.items() if len(_words(s)) >= 5
            and len(_shingles(s) & _shingles(t)) >= 0.8 * len(_shingles(s))}
    want |= {(d, 3) for d, t in by_id.items() if " a b c d " in f" {' '.join(_words(t, lower=True))} "}
    for block in (contamination.BLOCK_BYTES, 300):
        got = contamination.find_contamination(docs, table, block_bytes=block)
        assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == sorted(want)
        clean = contamination.remove_contaminated(docs, table, block_bytes=block)
        assert {r["doc_id"] for r in clean.collect()} == set(by_id) - {d for d, _ in want}
    assert contamination.find_contamination(docs, table.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    draw = random.Random(6)
    rows = [(d, " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(600))) for d in range(60)]
    items = [(10 * d + n, " ".join(text.split()[7 * d:7 * d + n])) for d, text in rows for n in (5, 6, 7, 9)]
    got = contamination.find_contamination(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                           spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(i // 10, i) for i, _ in items]


def test_items_under_five_words_are_whole_sequences(spark):
    docs = spark.createDataFrame([
        (1, "Say: who wrote  Hamlet then, who wrote hamlet"), (2, "who wrote it? hamlet"), (3, "Name one river"), (4, "please name one river now"),
        (5, "Yes"), (6, "yes and no"), (7, ""), (8, None), (9, "true or"), (10, "one two three four five")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "please name one river"), (3, "YES"), (4, "true or"), (5, ""),
                                   (6, "name one river"), (7, "one two three four five")], "item_id int, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (3, 6), (4, 2), (4, 6), (5, 3), (9, 4), (10, 7)]
    assert {r["containment"] for r in found} == {1.0}
    assert [r["doc_id"] for r in contamination.remove_contaminated(docs, items).orderBy("doc_id").collect()] == [2, 6, 7, 8]


def test_fingerprints(docs, by_id):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    ids = sorted(by_id, reverse=True)
    assert sorted(got) == sorted(ids)
    for d, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, half = by_id[d] or "", len(by_id[d] or "") // 2
        edited = text[:len(text) - half] + (by_id[following] or "")[:half]
        assert got[d]["n_chars"] == len(text)
        assert got[d]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[d]["fingerprint"] == fingerprints.fingerprint(text)
        assert (got[d]["near_edited"] == 1) == (edited == text)
    old = "\n".join(f"Paragraph {k} says this. And that." for k in range(40))
    assert fingerprints.edited_paragraphs(fingerprints.fingerprint(old), fingerprints.fingerprint(
        old.replace("Paragraph 17 says", "Paragraph 17 said"))) == [17]


def test_likeness_follows_the_share_of_text_that_is_kept():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghilmnorstu", k=draw.randint(2, 9))) for _ in range(5000)]

    def text(n: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" "] * 9 + [". ", "\n"]) for _ in range(n))

    def likeness(a: str, b: str) -> float:
        return fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))

    for n in (30, 300, 3000):
        for kept in (0.0, 0.25, 0.5, 0.9):
            a, b = text(n), text(n)
            mixed = a[:int(kept * len(a))] + b[:len(a) - int(kept * len(a))]
            if n == 30:  # about a dozen leaves of unequal length
                assert (likeness(a, mixed) > 0) == (kept > 0)
            else:
                assert abs(likeness(a, mixed) - kept) < 0.1
            assert likeness(a, mixed) == likeness(mixed, a)
        # words put in at the start move all others
        assert likeness(a, "Some new words " + a) > (0.5 if n == 30 else 0.9)
        assert likeness(a, a) == 1
    assert likeness("", "") == 1 and likeness("", a) == 0
    for odd in ("", "...", "no end", "a.b.c!?", "x" * 500, " \n\n . ", "é" * 64 + "."):
        for paragraph in odd.split("\n"):
            assert "".join(fingerprints._LEAF.findall(paragraph)) == paragraph


def test_shards(docs, by_id):
    tree = sharding.cluster(8)
    rows = sharding.shard_documents(docs, tree, sharding.with_new_region(tree, 8)).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        data = (by_id[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert r["grown_shard"] in (r["shard"], 8)
    for s in range(8):
        own = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert own == list(range(len(own)))


def test_shards_follow_weights_and_only_changed_subtrees_move(spark):
    tree = sharding.cluster(8)  # regions 0-3 and 4-7, racks of two
    region, other = tree.children
    rack = replace(region.children[1], children=(region.children[1].children[0],
                                                 replace(region.children[1].children[1], own_weight=3.0)))
    heavier = replace(tree, children=(replace(region, children=(region.children[0], rack)), other))
    rows = spark.range(16_000).select(sharding.shard_of(F.col("id"), tree), sharding.shard_of(F.col("id"), heavier)).collect()
    before, after = np.array(rows).T
    assert abs(np.bincount(before, minlength=8) - 2000).max() < 220  # five standard deviations
    assert abs(np.bincount(after, minlength=8) - np.where(np.arange(8) == 3, 4800, 1600)).max() < 300
    for old, new in zip(before, after, strict=True):
        assert old == new or new == 3 or (old < 2 and new == 2) or (old > 3 and new < 3)


def test_token_files_and_counts(spark, docs, by_id, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = token_files.encoder_of(path).tokenizer
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in by_id.items()}
    token_files.write_tokens(docs, f"{tmp_path}/tokens", path)
    at = 0
    for r in sorted(token_files.read_token_table(spark, f"{tmp_path}/tokens").collect()):
        own = ids[r["doc_id"]]
        assert tuple(r)[1:] == (at, len(own), zlib.crc32(np.array(own, "<u4")))
        at += len(own)
    parts = [token_files.TokenPart(r["displacements"], r["slots"], r["ids"], r["id_bytes"])
             for r in spark.read.parquet(f"{tmp_path}/tokens").collect()]
    assert all(any(p.find(np.array([d]))[0] >= 0 and list(p[d]) == own for p in parts) for d, own in ids.items())
    with pytest.raises(KeyError):
        parts[0][10**12]
    lengths = np.array([len(i) - 1 for i in ids.values()])
    for r in token_counts.totals_by_limit(token_counts.length_histogram(docs, path)).collect():
        assert r["truncated_tokens"] == np.minimum(lengths, r["length"]).sum()
        longer = lengths > r["length"]
        assert (r["longer_documents"], r["longer_tokens"]) == (longer.sum(), lengths[longer].sum())
        assert r["total_tokens"] == lengths.sum() and r["quantile"] == pytest.approx(1 - longer.mean())


def test_unigram_pieces_restore_every_text(docs, by_id):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = unigram_pieces.encode_pieces(docs, path).collect()
    assert {r["doc_id"] for r in rows} == set(by_id) and all(r["restored"] for r in rows)
    model = unigram_pieces.UnigramModel(path)
    score = {p.as_py(): s for p, s in zip(model.texts.take(pa.array(model.ids)), model.scores, strict=True)}
    for text in ("the small house", "straßen  und wege", "x1y2"):
        ids = model.segment(pa.array([" " + text]))[0].as_py()
        best = [0.0] + [-1e9] * (len(text) + 1)
        for end in range(1, len(text) + 2):
            for start in range(end):
                piece = (" " + text)[start:end].encode()
                best[end] = max(best[end], best[start] + score.get(piece, -1e9))
        assert sum(score[model.texts[i].as_py()] for i in ids) == pytest.approx(best[-1])


def test_language_gradients_and_held_out_accuracy(spark, data_dir):
    tagger = language.ByteTagger(["a", "b", "c"], 4)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    draw = np.random.default_rng(1)
    data, labels = draw.integers(60, 70, (9, 5)), draw.integers(0, 3, 5)
    data[7:, 2] = 256
    _, grads = tagger.gradients(data, labels)
    for name, weights in tagger.weights.items():
        at = (1, 65) if name.startswith("in") else (1, 0)
        before, losses = weights[at], []
        for step in (1e-5, -1e-5):
            weights[at] = before + step
            losses.append(tagger.gradients(data, labels)[0])
        weights[at] = before
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grads[name][at], abs=1e-4)

    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language.document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held = got[got["held_out"]]
    assert len(got) == 1000 and (held["lang"] == held["lang_pred"]).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !")], "doc_id bigint, text string")
    assert {tuple(r)[1:] for r in language.predict_language(odd, None).collect()} == {("und", 0.0)}


def test_texts_in_other_languages_are_dropped(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    draw = random.Random(1)
    others = [  # made up for the test: Dutch, Italian, Polish, Finnish, Russian and letter noise
        "De kinderen liepen gisteren door het bos en zagen daar een kleine vogel die niet meer kon vliegen.",
        "Il gatto dorme sulla sedia mentre la nonna prepara il pranzo della domenica per tutta la famiglia. "
        "Questa mattina abbiamo comprato il pesce fresco al mercato vicino al porto, poi siamo tornati a casa "
        "perché pioveva troppo. Gli zii arrivano dopo mezzogiorno e portano sempre qualcosa di buono da bere.",
        "Wczoraj wieczorem poszliśmy do kina, żeby zobaczyć nowy film, ale wszystkie bilety były już sprzedane.",
        "Lapset leikkivät pihalla koko päivän, ja illalla he olivat niin väsyneitä, että nukahtivat heti.",
        "Вчера вечером мы пошли в кино, но все билеты уже были проданы.",
        "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=200)), "12 34 !", "", None]
    more = spark.createDataFrame([(-k - 1, t, None) for k, t in enumerate(others)], docs.schema)
    left = corpus_pipeline.identify_language(spark, docs.union(more), "")
    ids = {r["doc_id"] for r in left.select("doc_id").collect()}
    assert not {d for d in ids if d < 0}
    assert len(ids) >= 0.995 * docs.count()


def test_letter_pairs_are_counted_in_all_labelled_documents(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [a + b for a in letters for b in letters]  # each pair in a document of its own
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    learned = [t for k, t in enumerate(texts) if zlib.crc32(str(k).encode()) % language.HOLD_OUT]
    assert len(learned) > language.DOCS_PER_LANGUAGE
    pairs = language.letter_pairs(docs)
    for text in learned:
        total = sum(t[0] == text[0] for t in learned) + 2.56
        assert pairs.table[ord(text[0]) * 256 + ord(text[1])] == pytest.approx(np.log(1.01 / total), abs=1e-4)
    assert pairs.languages == ["xx"] and language.letter_pairs(docs.limit(0)) is None


def test_licenses(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Some words first.\nReleased under the MIT License."), ("a/b/c/x.txt", "nothing"),
        ("a/b/y.txt", "Licensed under the Apache License, Version 2.0"), ("a/b/d/LICENSE.md", "Licensed under CC BY 4.0."),
        ("a/b/d/e/z.txt", None), ("w.txt", "under the licensed sea"), (None, "x"), ("v/LICENSE", "no notice here"),
        ("v/u.txt", "This work is licensed under the GNU General Public License, version 3.")], "path string, text string")
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.txt": ("MIT", "a"), "a/b/y.txt": ("Apache-2.0", None),
        "a/b/d/LICENSE.md": ("CC-BY-4.0", None), "a/b/d/e/z.txt": ("CC-BY-4.0", "a/b/d"), "w.txt": (None, None),
        None: (None, None), "v/LICENSE": (None, None), "v/u.txt": ("GPL-3.0-only", None)}


def test_full_license_texts_headers_and_tags(spark):
    # Files made up for the test, with the usual texts of the licences they declare.
    mit = """Copyright (c) 2019 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
    gpl = """Copyright (C) 2020 Some Author

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <http://www.gnu.org/licenses/>."""
    texts = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    rows = [("m/LICENSE", mit), ("m/x.py", "import os"), ("g/a.py", "# " + gpl.replace("\n", "\n# ") + "\nimport os"),
            ("g/b.c", "/*\n" + gpl + "\n*/\nint main() {}"), ("t/a.js", "// SPDX-License-Identifier: MIT OR Apache-2.0\nx()"),
            ("r/README", "About\nThis project is licensed under the MIT License."), ("r/title.txt", "MIT License"),
            ("n/LICENSE", "All rights reserved. Ask the author before any use of the software."), ("n/a.py", "# a note\nx = 1")]
    want = {"m/LICENSE": "MIT", "m/x.py": "MIT", "g/a.py": "GPL-3.0-or-later", "g/b.c": "GPL-3.0-or-later",
            "t/a.js": "MIT OR Apache-2.0", "r/README": "MIT", "r/title.txt": "MIT", "n/LICENSE": None, "n/a.py": None}
    for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0", "BSD-2-Clause", "CC-BY-4.0"):
        with open(f"{texts}/{name}.txt", encoding="utf-8") as f:
            rows.append((f"{name}/COPYING", "Copyright 2021 Some Author\n" + f.read()))
        rows.append((f"{name}/src/x.py", "x = 1"))
        want |= {f"{name}/COPYING": name, f"{name}/src/x.py": name}
    with open(f"{texts}/GPL-3.0-only.txt", encoding="utf-8") as f:  # differs from the Affero licence in few other words
        rows.append(("affero/COPYING", f.read().replace("GNU General", "GNU Affero General")))
    rows.append(("affero/a.py", "# " + gpl.replace("GNU General", "GNU Affero General").replace("\n", "\n# ") + "\nx = 1"))
    want |= {"affero/COPYING": "AGPL-3.0-only", "affero/a.py": "AGPL-3.0-or-later"}
    rows += [(f"plain/{k}.txt", f"the text of file {k} is of no use to the others") for k in range(40)]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == want | {f"plain/{k}.txt": None for k in range(40)}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    tree = sharding.cluster(8)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remaining_texts(none).count() == 0
    assert fingerprints.compare_with_next(none).count() == 0
    assert sharding.shard_documents(none, tree, tree).count() == 0
    assert language.train(none) is None
