"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, gives every
position a probability for each language, and a document gets the mean over all
its positions. Texts are read whole, in stretches of `STRETCH` bytes side by side.
Gates use piecewise-linear functions, which numpy computes many times faster than
exponentials.

It is trained on the driver by backpropagation through time, from a bounded
sample: at most `DOCS_PER_LANGUAGE` labelled documents of each language, of each a
run of `SAMPLE_CHARS` characters at a position taken from the id's hash. Documents
whose id's CRC-32 is divisible by `HOLD_OUT` are never learned from.

The network only chooses among the languages it has learned. Whether a text is in the
chosen one at all is told by its pairs of neighbouring letters (`LetterPairs`), counted in
all labelled documents: all held-out ones of the language set how likely they must be.

A null text, or one without letters, is `und` with score 0. Documents without a
language label, and languages that occur in held-out documents only, teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamcart.llm.tables import read_table
from roamcart.llm.words import lower_bytes, sliced, text_bytes

HOLD_OUT = 5
DOCS_PER_LANGUAGE = 300
SAMPLE_CHARS = 2000
PICKING_SHARES = 16
STRETCH = 64
HIDDEN = 8
SIDE_BY_SIDE = 2048
STEPS = 250
BATCH = 384
ODD_SHARE = 0.01  # the share of held-out documents that show how far odd ones stray from their language's usual score
STRAY = 2.0  # a text may stray so many times as far,
LEAST_STRAY = 0.3  # and by so much in any language
SHORT_TEXT = 2.0  # by how much more a text of one pair may stray; n pairs: divided by the root of n
UNKNOWN = "und"
LANGUAGES_AT_ONCE = 64  # whose pairs a task counts in memory
_PAD = 256


class ByteTagger:
    """A gated recurrent network for each direction and a softmax over languages for each byte."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.hidden = hidden
        self.weights = {}
        for way in "fb":
            self.weights |= {
                f"in_{way}": draw.normal(0, 0.3, (3 * hidden, _PAD + 1)).astype(np.float32),
                f"own_{way}": draw.normal(0, 0.5 / np.sqrt(hidden), (3 * hidden, hidden)).astype(np.float32),
            }
        self.weights["out"] = draw.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32)
        self.weights["bias"] = np.zeros((len(languages), 1), np.float32)

    def _run(self, data: np.ndarray, way: str, states: np.ndarray, keep: list | None) -> None:
        """Fill `states` (time, hidden, stretch) from data (time, stretch). keep: gets what the way back needs."""
        size = self.hidden
        h = np.zeros((size, data.shape[1]), states.dtype)
        given, own = self.weights[f"in_{way}"], self.weights[f"own_{way}"]
        for t in range(len(data)) if way == "f" else range(len(data) - 1, -1, -1):
            x, u = given.take(data[t], axis=1), own @ h
            gates = x[:2 * size]
            gates += u[:2 * size]
            gates *= 0.25
            gates += 0.5
            np.maximum(gates, 0, out=gates)
            np.minimum(gates, 1, out=gates)
            new = gates[:size] * u[2 * size:]
            new += x[2 * size:]
            np.maximum(new, -1, out=new)
            np.minimum(new, 1, out=new)
            if keep is not None:
                keep.append((t, h, gates, u[2 * size:], new))
            h = h - new
            h *= gates[size:]
            h += new
            states[t] = h

    def probabilities(self, data: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each language at each position, and the states behind it."""
        both = np.empty((len(data), 2 * self.hidden, data.shape[1]), self.weights["out"].dtype)
        for k, way in enumerate("fb"):
            self._run(data, way, both[:, k * self.hidden:(k + 1) * self.hidden], keep and keep[k])
        scores = self.weights["out"] @ both
        scores += self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, both

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all positions and its gradients, by backpropagation through time."""
        keep: tuple[list, list] = ([], [])
        chance, both = self.probabilities(data, keep)
        real = data != _PAD
        total, rows = max(1, int(real.sum())), np.arange(len(labels))
        loss = float(-(np.log(np.maximum(chance[:, labels, rows], 1e-9)) * real).sum() / total)
        wrong = chance.copy()
        wrong[:, labels, rows] -= 1
        wrong *= real[:, None] / np.float32(total)
        grads = {"out": np.einsum("tlb,thb->lh", wrong, both), "bias": wrong.sum(axis=(0, 2))[:, None]}
        back, size = self.weights["out"].T @ wrong, self.hidden
        for k, way in enumerate("fb"):
            own = self.weights[f"own_{way}"]
            recurrent, flow = np.zeros_like(own), 0
            into = np.empty((3 * size, *data.shape), own.dtype)
            for t, before, gates, u_new, new in reversed(keep[k]):
                reset, hold = gates[:size], gates[size:]
                flow = flow + back[t, k * size:(k + 1) * size]
                d_new = flow * (1 - hold) * (np.abs(new) < 1)
                d_gates = np.concatenate([d_new * u_new, flow * (before - new)])
                d_gates *= 0.25 * ((gates > 0) & (gates < 1))
                d_own = np.concatenate([d_gates, d_new * reset])
                into[:2 * size, t], into[2 * size:, t] = d_gates, d_new
                recurrent += d_own @ before.T
                flow = flow * hold + own.T @ d_own
            grads |= {f"own_{way}": recurrent,
                      f"in_{way}": np.stack([np.bincount(data.ravel(), x.ravel(), _PAD + 1) for x in into])}
        return loss, grads

    def fit(self, data: np.ndarray, labels: np.ndarray, steps: int = STEPS, batch: int = BATCH,
            rate: float = 0.02, seed: int = 11) -> None:
        """Adam over random batches of stretches; data is (time, stretch)."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(labels), batch)
            _, grads = self.gradients(data[:, rows], labels[rows])
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (now * (mean[k] / (1 - 0.9**step))
                                    / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """For each text, the mean probability of each language over all its bytes."""
        data, owner = stretches(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for first in range(0, data.shape[1], SIDE_BY_SIDE):
            part = np.ascontiguousarray(data[:, first:first + SIDE_BY_SIDE])
            chance, _ = self.probabilities(part)
            chance *= (part != _PAD)[:, None]
            np.add.at(sums, owner[first:first + SIDE_BY_SIDE], chance.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as columns of `STRETCH` bytes, padded, and each column's text."""
    data, at = text_bytes(texts)
    many = -(-np.diff(at) // STRETCH)
    owner = np.repeat(np.arange(len(many)), many)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    place = (at[:-1][owner] + nth * STRETCH) + np.arange(STRETCH)[:, None]
    inside = place < at[1:][owner]
    return np.where(inside, data[np.minimum(place, len(data) - 1)] if len(data) else 0, _PAD), owner


def _labelled(docs: DataFrame, held_out: bool) -> DataFrame:
    """The documents with a text and a language label that are learned from, or those held out."""
    return docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                      & ((F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0) == F.lit(held_out)))


def _sample(docs: DataFrame, per_language: int, sample_chars: int) -> pd.DataFrame:
    """`doc_id`, `lang` and a run of `text` of at most `per_language` labelled documents of each language."""
    usable = _labelled(docs, held_out=False)
    # The first documents by hash. They are picked within shares of a language first, so the
    # task that settles a language gets at most `PICKING_SHARES * per_language` ids.
    chosen = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(PICKING_SHARES)).alias("share"))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language).drop("nth")
    chosen = chosen.select("doc_id")
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - sample_chars)) + 1
    rows = (usable.join(F.broadcast(chosen), "doc_id")  # at most `per_language` ids a language
            .select("doc_id", "lang", F.col("text").substr(begin.cast("int"), F.lit(sample_chars)).alias("text"))
            .toPandas().sort_values("doc_id"))
    return rows[[has_letter(t) for t in rows["text"]]]


def train(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE, sample_chars: int = SAMPLE_CHARS) -> ByteTagger | None:
    """A tagger trained on a bounded sample of labelled documents; None if there are none."""
    rows = _sample(docs, per_language, sample_chars)
    if not len(rows):
        return None
    languages = sorted(set(rows["lang"]))
    data, owner = stretches(pa.array(rows["text"], pa.large_string()))
    labels = np.searchsorted(languages, rows["lang"].to_numpy(object).astype(str))[owner]
    tagger = ByteTagger(languages)
    # Each language fills the same share of the batches.
    draw = np.random.default_rng(3)
    most = np.bincount(labels).max()
    even = np.concatenate([draw.choice(np.flatnonzero(labels == k), most) for k in np.unique(labels)])
    tagger.fit(data[:, even], labels[even])
    return tagger


class LetterPairs:
    """How likely letters follow each other in the learned languages, and each language's least score.

    A text's score is the mean log probability of its bytes given the ones before, over
    all pairs with a letter. Each pair counts as in the language where it is likeliest, so
    that texts in several learned languages are recognised too. A-Z count as a-z, and
    everything but letters as a space.
    """

    def __init__(self, counts: pd.DataFrame):
        """`counts` has the number `n` of each `pair` in each `lang`."""
        self.languages = sorted(set(counts["lang"]))
        self.table = np.full(1 << 16, -np.inf, np.float32)
        for _, own in counts.groupby("lang"):
            many = np.bincount(own["pair"], own["n"], 1 << 16).reshape(256, 256) + 0.01
            self.table = np.maximum(self.table, np.log(many / many.sum(axis=1, keepdims=True)).ravel())
        self.least = np.zeros(len(self.languages))

    @staticmethod
    def pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of neighbouring bytes as numbers, and the text of each."""
        data, at = text_bytes(texts)
        data = lower_bytes(data)
        letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 128)
        data = np.where(letter, data, ord(" ")).astype(np.int32)
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        real = (letter[:-1] | letter[1:]) & (owner[:-1] == owner[1:])
        return (data[:-1] * 256 + data[1:])[real], owner[:-1][real]

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score, and its number of pairs."""
        pairs, owner = self.pairs(texts)
        many = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return np.bincount(owner, self.table[pairs], len(texts)) / many, many

    def recognised(self, texts: pa.Array, names: list[str]) -> np.ndarray:
        """Whether each text is in the language that `names` gives for it."""
        place = {name: k for k, name in enumerate(self.languages)}
        language = np.array([place.get(n, -1) for n in names], np.int64)
        score, many = self.scores(texts)
        return (language >= 0) & (score >= self.least[language] - SHORT_TEXT / np.sqrt(many))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts with letters, by language."""
    for batch in batches:
        for part in sliced(batch, "text"):
            part = part.filter(pa.array([has_letter(t) for t in part.column("text").to_pylist()], pa.bool_()))
            for name in part.column("lang").unique().to_pylist():
                yield name, part.filter(pc.equal(part.column("lang"), name)).column("text")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[pa.RecordBatch]:
        for name, many in found.items():
            seen = many > 0
            seen[0] = True  # no text has this pair; a language without any pair gets a row too
            pairs = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(pairs), pa.string()), pa.array(pairs, pa.int32()),
                                              pa.array(many[pairs], pa.int64())], ["lang", "pair", "n"])
        found.clear()

    found: dict[str, np.ndarray] = {}
    for name, texts in _by_language(batches):
        found[name] = found.get(name, 0) + np.bincount(LetterPairs.pairs(texts)[0], minlength=1 << 16)
        if len(found) >= LANGUAGES_AT_ONCE:
            yield from rows()
    yield from rows()


def _usual_and_odd(docs: DataFrame, pairs: LetterPairs) -> dict[str, tuple[float, float]]:
    """For each language, the median score of its documents, and the score that `ODD_SHARE` of them stay below.

    Scores count by their first four decimals, so what a language's task gets is bounded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, texts in _by_language(batches):
            scores, many = shared.value.scores(texts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(scores), pa.string()), pa.array(scores),
                                              pa.array(scores + SHORT_TEXT / np.sqrt(many))], ["lang", "usual", "odd"])

    values = docs.select("lang", "text").mapInArrow(score, "lang string, usual double, odd double").select(
        "lang", F.explode(F.create_map(F.lit("usual"), "usual", F.lit("odd"), "odd")).alias("kind", "score"))
    found = values.groupBy("lang", "kind", F.round("score", 4).alias("score")).agg(F.count(F.lit(1)).alias("n")).groupBy(
        "lang", "kind").agg(F.percentile("score", F.array(F.lit(0.5), F.lit(ODD_SHARE)), F.col("n")).alias("at")).collect()
    at = {(r["lang"], r["kind"]): r["at"] for r in found}
    return {name: (at[name, "usual"][0], at[name, "odd"][1]) for name, _ in at}


def letter_pairs(docs: DataFrame) -> LetterPairs | None:
    """The letter pairs of all labelled documents; None if no document has a label to learn from.

    All held-out documents of a language set its least score; where it has none, those learned from.
    """
    learned = _labelled(docs, held_out=False)
    counts = learned.select("lang", "text").mapInArrow(_count_pairs, "lang string, pair int, n bigint").groupBy(
        "lang", "pair").agg(F.sum("n").alias("n")).toPandas()  # at most 65,536 rows a language
    if not len(counts):
        return None
    pairs = LetterPairs(counts)
    scores = _usual_and_odd(_labelled(docs, held_out=True), pairs)
    if missing := [name for name in pairs.languages if name not in scores]:
        scores |= _usual_and_odd(learned.where(F.col("lang").isin(missing)), pairs)
    for k, name in enumerate(pairs.languages):
        usual, odd = scores[name]
        pairs.least[k] = usual - max(LEAST_STRAY, STRAY * (usual - odd))
    return pairs


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _tag(tagger: ByteTagger | None, part: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    texts = part.column("text")
    known = np.array([has_letter(t) for t in texts.to_pylist()], bool)
    if tagger is None:
        return [UNKNOWN] * len(known), np.zeros(len(known))
    chance = tagger.predict(texts)
    best = chance.argmax(axis=1)
    return ([tagger.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)],
            np.where(known, np.minimum(chance.max(axis=1), 1), 0))


def predict_language(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (the document's probability of that language)."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                names, scores = _tag(shared.value, part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, tagger: ByteTagger | None, pairs: LetterPairs | None) -> DataFrame:
    """The documents that are in one of the learned languages, all columns unchanged.

    If none was learned, for want of labelled documents, all documents stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tagger, pairs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                network, known = shared.value
                names, _ = _tag(network, part)
                keeps = known.recognised(part.column("text"), names) if known else np.ones(len(names), bool)
                yield part.filter(pa.array(keeps))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the ones that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0).alias("held_out")
    return predict_language(docs, train(docs)).select("doc_id", held_out, "lang_pred", "score")
