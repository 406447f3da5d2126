"""Licences of files: notices in their texts, or the nearest licence file above them.

Three kinds of passages are compared with the known licences by the cosine of their
TF-IDF vectors: each line of a file, the comment it begins with, and the whole text
of a licence file. The templates are one-line notices, the standard file headers and
the full licence texts (in `license_texts/`). An SPDX-License-Identifier tag is taken
as it stands. A file's own licence wins. A file without one takes the licence of the
nearest licence file in its directory or an ancestor of it.

All of it is DataFrame expressions. Only lines that hold one of a notice's heavy
terms are compared: without them the cosine can't reach the threshold. Equal
passages are compared once.

Document frequencies are counted for every term over all files. A term that occurs n
times in a passage counts 1 + ln n times, so that common words don't outweigh the
others in long texts. A null text has no notice; a file with a null path inherits nothing.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamcart.llm.tables import stored

THRESHOLD = 0.8
TERM = r"[a-z0-9]+(?:[.][0-9]+)*"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([^a-z]|$)"
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9(][a-z0-9.+()-]*(?: +(?:AND|OR|WITH) +[a-z0-9.+()-]+)*)"
BLOCK_COMMENT = r'''\A(?:(?:#!|<[?])[^\n]*\n)?\s*(/[*][\s\S]*?[*]/|<!--[\s\S]*?-->|"""[\s\S]*?""")'''
COMMENT_LINE = r"^\s*(#|//|--|;|%|$)"

# Short notices by which files declare a licence, keyed by SPDX identifier.
NOTICES = {
    "AGPL-3.0-only": ["The GNU Affero General Public License is a free, copyleft license for"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "This project is licensed under the Apache License 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "The GNU General Public License is a free, copyleft license for"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "MIT License",
            "This project is licensed under the MIT License."],
    "MPL-2.0": ["This work is licensed under the Mozilla Public License, version 2.0."],
}


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _holds(terms: list[str]) -> str:
    return "(?i)(?<![a-z0-9])(" + "|".join(re.escape(t) for t in sorted(terms)) + ")(?![a-z0-9])"


def _templates(spark: SparkSession) -> DataFrame:
    """`passage` (its number), `license`, `text` and `is_notice` of every template."""
    known = [(name, text, True) for name, own in NOTICES.items() for text in own]
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        known.append((path.name.removesuffix(".txt").removesuffix(".header"), path.read_text("utf-8"), False))
    rows = [{"passage": str(k), "license": name, "text": text, "is_notice": short}
            for k, (name, text, short) in enumerate(known)]
    schema = "array<struct<passage: string, license: string, text: string, is_notice: boolean>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def term_counts(files: DataFrame) -> DataFrame:
    """`term` and the number of `files` that hold it, for every term."""
    return files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("files"))


def _weights(passages: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """`passage`, `term` and its TF-IDF `weight`."""
    terms = passages.select("passage", F.explode(_terms(F.col("text"))).alias("term")).groupBy("passage", "term").count()
    rarity = F.log((1 + F.lit(total)) / (1 + F.coalesce("files", F.lit(0)))) + 1
    return terms.join(counts, "term", "left").select(
        "passage", "term", ((1 + F.log("count")) * rarity).alias("weight"))


def _lengths(weights: DataFrame) -> DataFrame:
    return weights.groupBy("passage").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))


def _heavy_terms(notices: DataFrame, threshold: float) -> list[str]:
    """Terms of which a line must hold one to reach the threshold with any of the notices."""
    vectors: dict[str, list[tuple[float, str]]] = {}
    for r in notices.collect():  # a few terms a notice
        vectors.setdefault(r["passage"], []).append((r["weight"] ** 2, r["term"]))
    heavy = set()
    for vector in vectors.values():
        left = total = sum(square for square, _ in vector)
        for square, term in sorted(vector, reverse=True):  # what is left can't reach the threshold
            if left < threshold**2 * total:
                break
            heavy.add(term)
            left -= square
    return sorted(heavy)


def _first_comment(text: Column) -> Column:
    """The comment a text begins with, or an empty string."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT_LINE)), True)
    leading = F.array_join(F.when(code == 0, lines).otherwise(F.slice(lines, F.lit(1), (code - 1).cast("int"))), "\n")
    return F.when(text.rlike(r"\A\s*(#(?!!)|#![^\n]*\n\s*#|//|--|;|%)"), leading).otherwise(
        F.regexp_extract(text, BLOCK_COMMENT, 1))


def _best_licenses(passages: DataFrame, templates: DataFrame, weights: DataFrame, counts: DataFrame, total: int,
                   threshold: float) -> DataFrame:
    """`passage` and `own` (score, license) of the template most like it, where it reaches the threshold."""
    known = (weights.join(_lengths(weights), "passage").join(templates.select("passage", "license"), "passage")
             .select("term", F.col("passage").alias("template"), "license", (F.col("weight") / F.col("length")).alias("share")))
    found = _weights(passages, counts, total)
    dots = (found.join(F.broadcast(known), "term").groupBy("passage", "template", "license")
            .agg(F.sum(F.col("weight") * F.col("share")).alias("dot")))
    score = F.least(F.col("dot") / F.col("length"), F.lit(1.0))
    return (dots.join(_lengths(found), "passage").where(score >= threshold)
            .groupBy("passage").agg(F.max(F.struct(score.alias("score"), "license")).alias("own")))


def scan_licenses(files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`license` of each file (`path`, `text` and any other columns but `text` are kept).

    `license_score` is the cosine of the template it rests on (1 for an SPDX tag), and
    `inherited_from` the directory of the licence file if the file has no licence itself.
    Where a directory has several licence files, the best match counts.
    """
    spark = files.sparkSession
    kept = [c for c in files.columns if c != "text"]
    total, counts = files.count(), stored(term_counts(files), "license-terms")
    templates = _templates(spark)
    weights = stored(_weights(templates, counts, total), "license-templates")
    some = _holds(_heavy_terms(weights.join(templates.where("is_notice"), "passage", "left_semi"), threshold))

    text, name = F.col("text"), F.regexp_extract("path", "([^/]*)$", 1)
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    lines = F.when(text.rlike(some), F.filter(F.split(text, "\n"), lambda line: line.rlike(some)))
    passages = F.concat(F.coalesce(lines, F.array().cast("array<string>")),
                        F.array(_first_comment(text), F.when(is_license, text)))
    tag = F.regexp_extract(text, SPDX_TAG, 1)
    directory = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    read = stored(files.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("file"),
        F.coalesce(directory, F.lit("")).alias("directory"), is_license.alias("is_license"),
        F.when(tag != "", F.struct(F.lit(1.0).alias("score"), tag.alias("license"))).alias("tag"),
        F.array_distinct(F.filter(passages, lambda p: p != "")).alias("passages")), "license-passages")
    each = read.select("row", F.explode("passages").alias("text")).withColumn("passage", F.sha2("text", 256))
    best = _best_licenses(each.select("passage", "text").dropDuplicates(["passage"]), templates, weights, counts, total, threshold)
    own = each.select("row", "passage").join(best, "passage").groupBy("row").agg(F.max("own").alias("best"))
    scanned = stored(read.join(own, "row", "left").select(
        "file", "directory", "is_license", F.coalesce("tag", "best").alias("own")), "license-files")
    declared = (scanned.where(F.col("is_license") & F.col("own").isNotNull())
                .groupBy("directory").agg(F.max("own").alias("above")))
    # Ancestors are looked up once for each directory, not for each file.
    parts = F.split("directory", "/")
    ancestors = scanned.select("directory").distinct().select(
        "directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts")).select(
        "directory", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("ancestor"))
    nearest = (ancestors.join(declared.withColumnRenamed("directory", "ancestor"), "ancestor")
               .groupBy("directory").agg(F.max(F.struct("depth", "ancestor", "above")).alias("nearest")))
    found = F.coalesce("own", "nearest.above")
    return scanned.join(nearest, "directory", "left").select(
        "file.*", found["license"].alias("license"), found["score"].alias("license_score"),
        F.when(F.col("own").isNull(), F.col("nearest.ancestor")).alias("inherited_from"))
