"""Conversation tries, periodic runs and byte pairs against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roamcart.llm import byte_pairs, conversation_trie, periodic_runs
from roamcart.llm.perfect_hash import perfect_hash, slots_of

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b   c \n d", "tab\there ", "it's 10 o'clock!", "x<|endoftext|> y<|endoftext|>",
             "é 日本語 👍🏽 ½", "new letter Ᲊ꟎ in ꟎here", "\0 null", "ab" * 4000, "word " * 3000]


# ---- byte pairs

def _tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return path, tokenizer


def test_byte_pairs_equal_the_tokenizers_library(spark):
    path, tokenizer = _tokenizer()
    rows = [*enumerate(ODD_TEXTS), (0, None), (5, ODD_TEXTS[5])]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id int, text string, token_ids string")
    encoded = byte_pairs.encode_texts(docs, path)
    got = byte_pairs.decode_texts(encoded, path).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in rows)
    for r in got:
        ids = tokenizer.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["token_ids"]) == (len(ids), np.array(ids, "<u4").tobytes())
        assert r["text"] == tokenizer.decode(ids, skip_special_tokens=False) == (ODD_TEXTS[r["doc_id"]] or "")
    assert byte_pairs.decode_texts(byte_pairs.encode_texts(docs.limit(0), path), path).count() == 0


def test_byte_pairs_of_random_signs():
    path, tokenizer = _tokenizer()
    pairs = byte_pairs.BytePairs(path, remembered_bytes=2000)  # forgets words all the time
    draw = random.Random(4)
    signs = [" ", "  ", "\n", "\t", "a", "b", "'s", "'ll", "the", "ing", "1", "!", "\x85", "\x1c", "́", "ß", "<|endoftext|>"]
    for _ in range(1500):
        text = "".join(draw.choice(signs) if draw.random() < 0.9 else chr(draw.randrange(0xE000, 0x110000))
                       for _ in range(draw.randrange(30)))
        assert pairs.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert pairs.words.size <= 2000


# ---- periodic runs

def _runs(words):
    """All runs by comparing every word with the ones q further on."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [*ODD_TEXTS, "a " * 700, ("a " * 60 + "b ") * 9, (("a " * 9 + "b ") * 6 + "c\n") * 5, "a b " * 3]
    for _ in range(400):
        words = draw.choices("abc"[:draw.randrange(1, 4)], k=draw.randrange(60))
        period = draw.choices("abcd", k=draw.randrange(1, 14))
        at = draw.randrange(len(words) + 1)
        words[at:at] = (period * 9)[:draw.randrange(9 * len(period) + 1)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = _runs(words)
        again = {k for start, length, q in want for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == want
        assert (got[i]["n_words"], got[i]["text"]) == (
            len(words), " ".join(w for k, w in enumerate(words) if k not in again))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_transform_is_exact():
    draw = np.random.default_rng(1)
    left, right = draw.integers(0, int(periodic_runs.PRIME), (2, 3, 16)).astype(np.uint64)
    assert (periodic_runs.inverse_transform(periodic_runs.transform(left)) == left).all()
    product = periodic_runs.transform(left) * periodic_runs.transform(right) % periodic_runs.PRIME
    want = [[sum(int(a[i]) * int(b[(k - i) % 16]) for i in range(16)) % int(periodic_runs.PRIME) for k in range(16)]
            for a, b in zip(left, right, strict=True)]
    assert periodic_runs.inverse_transform(product).tolist() == want


# ---- conversation tries

def _trie(conversations):
    """(smallest member, depth) -> parent's smallest member, members, children, leaves and saved bytes."""
    members = {}
    for c in sorted(conversations):
        for k in range(len(conversations[c]) + 1):
            members.setdefault(conversations[c][:k], []).append(c)
    out, below = {}, {}
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below.get(node, (0, 0, 0))
        leaves = leaves or 1
        saved += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        out[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), children, leaves, saved)
        if node:
            old = below.get(node[:-1], (0, 0, 0))
            below[node[:-1]] = old[0] + 1, old[1] + leaves, old[2] + saved
    return out


@pytest.mark.parametrize("shard_rows", [conversation_trie.SHARD_ROWS, 7])
def test_conversation_trie_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", shard_rows)
    draw = random.Random(2)
    rows = []
    for c in range(90):  # made-up chat turns; most conversations open alike, some are copies
        for k in range(draw.randrange(1, 7)):
            said = "hello" if draw.random() < 0.7 else draw.choice(["bye", "é", "", None])
            rows.append((c, k if k or c % 3 else None, draw.choice(["user", "user", None]), said, "own"))
    rows += [(500, k, "user", "again and again", "own") for k in range(40)] + [(None, 0, "user", "nobody", "own")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, depth string")
    silent = spark.createDataFrame([(1000,), (1001,), (1000,)], "conv_id int")
    conversations = {1000: (), 1001: ()}
    for c, _, role, text, _ in rows:
        if c is not None:
            conversations[c] = (*conversations.get(c, ()), (role or "", text or ""))
    got = conversation_trie.prefix_trie(conversation_trie.prefixes(turns, silent)).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[4:] for r in got} == _trie(conversations)
    assert len(got) == len(_trie(conversations))
    assert conversation_trie.prefix_trie(conversation_trie.prefixes(turns.limit(0))).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    moves, slots = perfect_hash(keys)
    assert sorted(slots) == list(range(5000)) and (slots_of(keys, moves, 5000) == slots).all()
    with pytest.raises(ValueError, match="more than once"):
        perfect_hash(np.array([4, 5, 4]))
    assert pa.array(perfect_hash(np.zeros(0, np.int64))[1]).to_pylist() == []
