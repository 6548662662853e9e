"""Licences of files: from notices in their text, else from the nearest licence file above them.

The whole file, the comment that it starts with, each paragraph and each
sentence are compared with licence titles, notices and full texts by the cosine
of their TF-IDF vectors. Of the parts that match, the one with most matching
text names the licence, so a full text tells versions apart that share
sentences. Files without a notice take the licence that a licence file states
in their own folder or the nearest one above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placesync.llm.batches import Scratch

# Counts only in files where no other licence matches: most licence texts have this line too.
RESERVED = "Proprietary"
GNU = {
    "GPL": ("GNU General Public License", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    "LGPL": ("GNU Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
    "AGPL": ("GNU Affero General Public License", {"3": "19 November 2007"}),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_notices() -> dict[str, list[str]]:
    """Titles, notices and full texts as they stand in files, by licence identifier."""
    notices = {
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
            "Licensed under the Apache License, Version 2.0.",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        ],
        "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
        "BSD-3-Clause": [
            "BSD 3-Clause License",
            "The 3-Clause BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met.",
        ],
        "MIT": ["MIT License", "The MIT License (MIT)", "Released under the MIT License.", "Licensed under the MIT License."],
        "MPL-1.1": ["Mozilla Public License Version 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"],
        "MPL-2.0": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        "ISC": ["ISC License", "The ISC License"],
        RESERVED: ["All rights reserved."],
    }
    for short, (name, versions) in GNU.items():
        # Without a version, none is named.
        notices[short] = [name, f"This work is licensed under the {name}."]
        for version, date in versions.items():
            notices[f"{short}-{version if '.' in version else version + '.0'}"] = [
                f"{name} version {version}",
                f"{name} Version {version}, {date}",
                f"{short} version {version}",
                f"This work is licensed under the {name}, version {version}.",
                f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
                f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
                f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} version {version} "
                "as published by the Free Software Foundation.",
            ]
    for short, name in CREATIVE_COMMONS.items():
        for version, scope in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            notices[f"CC-{short}-{version}"] = [
                f"CC {short} {version}",
                f"Licensed under CC {short} {version}.",
                f"{name} {version} {scope}",
                f"Creative Commons {name} {version} {scope} Public License",
                f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
            ]
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        notices.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return notices


LEAST_COSINE = 0.7
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.[^.]*)?$"
WORDS = "[^a-z0-9]+"
# A version is one word with its number, so that numbers elsewhere in a file don't stand for it.
VERSION = r"\bv(?:ersion)?[^a-z0-9]*([0-9]+)(?:\.0\b|\.([0-9]+))?"
SENTENCES = r"\n|(?<=[.!?;])\s+(?=\p{Lu})"
# Lines without a letter or digit, such as empty ones of a comment.
PARAGRAPHS = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
# The comment that a file starts with.
HEAD = r"^\s*+(/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:[ \t]*+(?:#|//|--|;|%|\*)[^\n]*+(?:\n|$))++)"
# Notices of more words are found in whole files, heads and paragraphs only; these are compared if they have a word of LEGAL.
SHORT = 60
LEGAL = r"(?i)licen[sc]e|copyright|permi(?:t|ssion)|warrant|reserved|commons|redistribut"


def split_words(text: str) -> list[str]:
    return [w for w in re.split(WORDS, re.sub(VERSION, r" version\1x\2 ", text.lower())) if w]


def words_of(text: str) -> Column:
    """What `split_words` does, for a column; empty words stay."""
    return F.split(F.regexp_replace(F.lower(text), VERSION, " version$1x$2 "), WORDS)


def term_weights(files: DataFrame, terms: list[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of some words among all files, and that of a word no file has.

    Words for a version weigh as much as the word `version`.
    """
    found = F.filter(F.array_distinct(F.split(F.lower("text"), WORDS)), lambda w: w.isin(terms + ["version"]))
    # At most one row per word of the notices.
    counts = {r.term: r["count"] for r in files.select(F.explode(found).alias("term")).groupBy("term").count().collect()}
    n = files.count()
    return {t: math.log((n + 1) / (counts.get(re.sub(r"^version\d.*", "version", t), 0) + 1)) + 1 for t in terms}, math.log(n + 1) + 1


def notice_vector(text: str, weights: dict[str, float]) -> dict[str, float]:
    """Unit TF-IDF vector of a notice."""
    found = {w: n * weights[w] for w, n in Counter(split_words(text)).items()}
    norm = math.sqrt(sum(x * x for x in found.values()))
    return {w: x / norm for w, x in found.items()}


def telling_words(vectors: list[dict[str, float]], least: float) -> list[str]:
    """Patterns of words of which a sentence must have one to reach the cosine `least` with any notice.

    The lightest words of a notice are left out as long as they can't reach it together.
    """
    telling = set()
    for vector in vectors:
        light = 0.0
        for word, x in sorted(vector.items(), key=lambda item: item[1]):
            light += x * x
            if light >= least * least:
                telling.add(re.sub(r"^version(\d+)x.*", r"v(?:ersion)?[^a-z0-9]*\1", word))
    return sorted(telling)


def noticed(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """The best notice of each file that has one: row, license, score. `files` has row and text."""
    listed = [(name, text) for name, texts in (notices or standard_notices()).items() for text in texts]
    weights, rare = term_weights(files, sorted({w for _, text in listed for w in split_words(text)}))
    vectors = [notice_vector(text, weights) for _, text in listed]
    short = [v for v, (_, text) in zip(vectors, listed) if len(split_words(text)) <= SHORT]
    telling = r"(?i)\b(?:" + "|".join(telling_words(short, least)) + r")\b"

    large = F.concat(F.array("text", F.regexp_extract("text", HEAD, 1)), F.split("text", PARAGRAPHS))
    parts = F.array_distinct(F.concat(F.filter(large, lambda part: part.rlike(LEGAL)), F.filter(F.split("text", SENTENCES), lambda s: s.rlike(telling))))
    # All parts of a file stay in one task from here on.
    found = files.where(F.col("text").rlike(LEGAL) | F.col("text").rlike(telling)).select("row", F.posexplode(parts).alias("part", "words")).repartition("row")
    found = found.select("row", "part", F.explode(words_of("words")).alias("word")).where("word <> ''")
    found = found.groupBy("row", "part", "word").agg(F.count("*").alias("n"))

    # For each word of the notices: its weight, and its value in each notice that has it.
    terms = {w: [] for w in weights}
    for i, vector in enumerate(vectors):
        for word, x in vector.items():
            terms[word].append((i, x))
    rows = [(w, weights[w], inside) for w, inside in terms.items()]
    table = files.sparkSession.createDataFrame(rows, "word string, weight double, inside array<struct<notice: int, x: double>>")
    found = found.join(F.broadcast(table), "word", "left")
    value = F.col("n") * F.col("weight")
    # Other words count as rare ones, each on its own. Notice -1 gathers the square of the part's norm.
    square = F.struct(F.lit(-1).alias("notice"), F.coalesce(value * value, F.col("n") * rare * rare).alias("x"))
    products = F.transform(F.coalesce("inside", F.array()), lambda e: F.struct(e["notice"].alias("notice"), (value * e["x"]).alias("x")))
    sums = found.select("row", "part", F.explode(F.concat(F.array(square), products)).alias("e"))
    sums = sums.groupBy("row", "part", "e.notice").agg(F.sum("e.x").alias("x"))
    top = F.max(F.when(F.col("notice") >= 0, F.struct("x", "notice")))
    best = sums.groupBy("row", "part").agg(F.sqrt(F.max(F.when(F.col("notice") < 0, F.col("x")))).alias("norm"), top.alias("top"))
    license = F.array(*[F.lit(name) for name, _ in listed])[F.col("top.notice")]
    best = best.where(F.col("top.x") >= least * F.col("norm")).select("row", license.alias("license"), "top.x", (F.col("top.x") / F.col("norm")).alias("score"))
    best = best.groupBy("row").agg(F.max(F.struct(F.col("license") != RESERVED, "x", "score", "license")).alias("best"))
    return best.select("row", "best.license", F.least("best.score", F.lit(1.0)).alias("score"))


def scan_licenses(files: DataFrame, scratch: Scratch, notices: dict[str, list[str]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """Licence of each file, and where it comes from.

    `files` has row (unique), path (folders split by `/`) and text. Returns row,
    path, license, score (of the notice) and inherited_from: the folder whose
    licence file states it, NULL if the file itself does. Files that neither
    have nor inherit a licence have NULL in all of these. If a folder has
    several licence files, the best match counts. NULL texts have no notice,
    files with a NULL path inherit nothing.
    """
    own = scratch.store(noticed(files.select("row", "text"), notices, least))
    named = files.select("row", "path").join(own, "row", "left")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    stated = named.where(F.col("license").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
    folders = stated.groupBy(folder.alias("folder")).agg(F.max(F.struct(F.col("license") != RESERVED, "score", "license")).alias("stated"))
    folders = scratch.store(folders.select("folder", "stated.score", "stated.license"))

    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    ways = named.where(F.col("license").isNull() & F.col("path").isNotNull()).select("row", F.explode(F.array_distinct(above)).alias("folder"))
    nearest = ways.join(folders, "folder").groupBy("row").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "license", "score")).alias("up"))
    return named.join(nearest, "row", "left").select(
        "row",
        "path",
        F.coalesce("license", "up.license").alias("license"),
        F.coalesce("score", "up.score").alias("score"),
        F.col("up.folder").alias("inherited_from"),
    )


def licensed_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Licence of each file of a table with path and text; other columns, such as an id, stay."""
    scratch = Scratch(spark, "licenses")
    # Stored once, since another reading may number the rows in another way.
    placed = scratch.store(files.withColumn("row", F.monotonically_increasing_id()))
    found = scan_licenses(placed.select("row", "path", "text"), scratch)
    others = [c for c in files.columns if c not in (*found.columns, "text")]
    return placed.select("row", *others).join(found, "row").drop("row")
