"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

1. Each text becomes its set of distinct five-word shingles (A-Z in lower case)
   and a sketch of `REGISTERS` exponentially spaced, truncated minima. Sketches of
   parts can be merged by taking the larger registers.
2. Texts with equal sets are represented by their smallest document id.
3. Bands of registers are compared. The bands are as wide as the threshold allows: two
   texts at the threshold share none with a chance below `MISSED`.
4. Texts that share a band are compared by their sketches: the most likely similarity is
   estimated jointly from all registers and both set sizes. Each text is compared with
   the band's first one; where one is unlike that, all texts of the band are compared.
   Likely pairs form families, so texts that share a band by chance never meet.
5. Texts of a family are compared on their full sets, unless already linked through
   others or unlikely to be similar. Confirmed links give the components.

A family larger than `FAMILY_SHINGLES`, or a band with more than `BAND_TEXTS` texts, is
cut into blocks that meet pairwise, so memory stays bounded and no pair is lost.

A text with fewer than five words has its whole word sequence as its only
shingle. A null text, or one without words, has an empty set and no links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.llm.components import connected_components
from roamcart.llm.tables import read_table, stored
from roamcart.llm.words import U64, hash_words, mix, shingles, sliced

SHINGLE = 5
PERCENT = 85
REGISTERS = 180
BASE = 1.1
MISSED = 1e-6
FAMILY_SHINGLES = 2_000_000
BAND_TEXTS = 20_000

_SEEDS = (mix(np.arange(101, 101 + REGISTERS, dtype=U64)) >> U64(32)).astype(np.uint32) | np.uint32(1)


def registers_of(smallest: np.ndarray) -> np.ndarray:
    """SetSketch registers from minima of uniform 32-bit hashes."""
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 255).astype(np.uint8)


def band_width(percent: int) -> int:
    """The most registers a band can have if texts of this similarity are to share one all but surely."""
    differ = -math.log(1 - (1 - percent / 100) / 2 * (BASE - 1) / BASE) / math.log(BASE)
    equal = 1 - 2 * differ  # the chance that a register is the same in both sketches
    return max((w for w in range(1, REGISTERS) if (1 - equal**w) ** (REGISTERS // w) < MISSED), default=1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in sliced(batch, "text"):
            found, at = shingles(*hash_words(part.column("text"), lower=True), SHINGLE)
            sets = [np.unique(found[a:b]) for a, b in zip(at, at[1:], strict=False)]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            registers = np.zeros((len(sets), REGISTERS), np.uint8)
            sums = np.zeros((2, len(sets)), np.int64)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                cuts = np.cumsum(sizes[full]) - sizes[full]
                short = (every >> U64(32)).astype(np.uint32)
                registers[full] = registers_of(np.stack([np.minimum.reduceat(short * s, cuts) for s in _SEEDS], axis=1))
                sums[:, full] = [np.add.reduceat(x, cuts).view(np.int64) for x in (every, mix(every))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(sums[0]),
                 pa.array(sums[1]), pa.array([r.tobytes() for r in registers], pa.binary())],
                ["doc_id", "n_shingles", "key_a", "key_b", "registers"])


def estimate_reaches(similarity: float, above: np.ndarray, below: np.ndarray, equal: np.ndarray,
                     own_size: float | np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the most likely Jaccard similarity of two sketched sets is at least `similarity`.

    `above`, `below`, `equal` count the registers in which the first set's value
    is larger, smaller or the same. The likelihood has a single peak, so the peak
    lies at or beyond a point where the slope is not negative.
    """
    scale = (BASE - 1) / BASE
    share = own_size / (own_size + sizes)
    other = 1 - share
    more, less = share - other * similarity, other - share * similarity
    possible = (more > 0) & (less > 0)
    more, less = np.where(possible, more, 0.5), np.where(possible, less, 0.5)
    p_more, p_less = (-np.log(1 - x * scale) / math.log(BASE) for x in (more, less))
    d_more, d_less = (scale / (1 - x * scale) / math.log(BASE) for x in (more, less))
    p_equal = np.maximum(1 - p_more - p_less, 1e-12)
    slope = (equal * (other * d_more + share * d_less) / p_equal
             - above * other * d_more / p_more - below * share * d_less / p_less)
    return possible & (slope >= 0)


def likely_similar(own: np.ndarray, own_size: float | np.ndarray, others: np.ndarray, sizes: np.ndarray,
                   percent: int) -> np.ndarray:
    """Which sets may well share `percent` of their shingles with a set (or each with its own), by their registers."""
    share = percent / 100
    least = share - 5 * math.sqrt(share * (1 - share) / REGISTERS)  # five standard deviations of the estimate
    equal, above = (others == own).sum(axis=1), (others < own).sum(axis=1)
    fits = 100 * np.minimum(own_size, sizes) >= percent * np.maximum(own_size, sizes)
    return fits & estimate_reaches(least, above, REGISTERS - equal - above, equal, own_size, sizes)


def _registers(column: pa.Array | pd.Series) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else column
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, REGISTERS)


def band_links(band: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Likely pairs that join all texts of a band that likely pairs can join."""
    registers, sizes, ids = _registers(band["registers"]), band["n_shingles"].to_numpy(), band["doc_id"].to_numpy()
    links, unseen = [], np.arange(len(band))
    while len(unseen):
        waiting, unseen = [unseen[0]], unseen[1:]
        while waiting and len(unseen):
            own = waiting.pop()
            near = likely_similar(registers[own], sizes[own], registers[unseen], sizes[unseen], percent)
            links += [(ids[own], ids[other]) for other in unseen[near]]
            waiting += list(unseen[near])
            unseen = unseen[~near]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Deal each group's rows to blocks and repeat them for each pair of blocks (`low`, `high`) they belong to."""
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("own", "other"))


def likely_links(sets: DataFrame, percent: int, band_texts: int = BAND_TEXTS) -> DataFrame:
    """Links (`a`, `b`) that join texts which share a band and are likely to be similar."""
    width = band_width(percent)
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // width - 1)),
                                 lambda k: F.xxhash64(k, F.substring("registers", k * width + 1, F.lit(width)))))
    bands = sets.select("doc_id", band.alias("band"))
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("texts"))
    near = stored(bands.join(leaders.where("texts > 1"), "band").withColumnRenamed("doc_id", "b"), "bands")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            likely = likely_similar(_registers(column["registers_a"]), column["size_a"].to_numpy(),
                                    _registers(column["registers_b"]), column["size_b"].to_numpy(), percent)
            yield pa.RecordBatch.from_arrays([column["a"], column["b"], pa.array(likely)], ["a", "b", "likely"])

    pairs = near.where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("registers").alias(f"registers_{side}"),
                                       F.col("n_shingles").alias(f"size_{side}")), side)
    checked = stored(pairs.mapInArrow(check, "a bigint, b bigint, likely boolean"), "pairs")
    mixed = (near.where("texts > 2").join(checked.where("not likely"), ["a", "b"], "left_semi").select("band").distinct())
    members = (near.join(mixed, "band").select("band", "texts", F.col("b").alias("doc_id"))
               .join(sets.select("doc_id", "n_shingles", "registers"), "doc_id"))
    others = (_in_blocks(members, F.ceil(F.col("texts") / F.lit(band_texts))).groupBy("band", "low", "high")
              .applyInPandas(lambda rows: band_links(rows, percent), "a bigint, b bigint"))
    return checked.where("likely").select("a", "b").union(others)


def family_links(family: pd.DataFrame, percent: int = PERCENT) -> pd.DataFrame:
    """Confirmed links that join the similar texts of one family (or pair of blocks)."""
    family = family.sort_values("doc_id", ignore_index=True)
    found, at = shingles(*hash_words(pa.array(family["text"], pa.large_string()), lower=True), SHINGLE)
    sets = [np.unique(found[a:b]) for a, b in zip(at, at[1:], strict=False)]
    sizes = np.array([len(s) for s in sets])
    registers = _registers(family["registers"])
    root = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        rest = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        likely = likely_similar(registers[i], sizes[i], registers[rest], sizes[rest], percent)
        order = np.argsort(-(registers[rest[likely]] == registers[i]).sum(axis=1), kind="stable")
        for j in rest[likely][order]:
            if root[i] == root[j]:
                continue
            place = np.searchsorted(sets[i], sets[j])
            shared = int((sets[i][np.minimum(place, sizes[i] - 1)] == sets[j]).sum())
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((family["doc_id"][i], family["doc_id"][j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` (its group's smallest id) and `kept` for every document.

    Texts are linked if they share at least `percent` of all their shingles.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(
        _sketches, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, registers binary"), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0").groupBy("n_shingles", "key_a", "key_b")
        .agg(F.min(F.struct("doc_id", "registers")).alias("first"))
        .select("n_shingles", "key_a", "key_b", "first.*"), "sets")

    families = connected_components(likely_links(sets, percent))

    placed = sets.select("doc_id", "n_shingles", "registers").join(
        families.withColumnRenamed("node", "doc_id"), "doc_id")
    size = placed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / F.lit(family_shingles)).alias("blocks"))
    meets = _in_blocks(placed.join(size, "component"), F.col("blocks")).select(
        "doc_id", "registers", "component", "low", "high")
    links = (texts.join(meets, "doc_id").groupBy("component", "low", "high")
             .applyInPandas(lambda family: family_links(family, percent), "a bigint, b bigint"))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")

    classes = sets.join(groups, "doc_id", "left").select(
        "n_shingles", "key_a", "key_b", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(classes, ["n_shingles", "key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents with one left of each group (the smallest id), all columns unchanged."""
    dropped = near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it stays."""
    return near_duplicates(read_table(spark, source_dir, "documents"), PERCENT)
