"""Licence notices in texts, found by a trained paragraph classifier.

A paragraph is a sentence or a heading, whole even where it is wrapped over several lines of a comment. Those
with a word that every notice has are bags of words and word pairs. Multinomial logistic regression, trained on
licence names in the sentences that grant, deny or merely mention them, on passages of the licences themselves
and on ordinary paragraphs of the corpus, gives the probability of each licence family. A paragraph is unknown
unless that probability is high enough by the whole corpus's own evidence, and a name or passage of the family
confirms it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.text import materialize, read

UNKNOWN = "unknown"
# Names of the licences of each family, as notices and headings write them.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3", "AGPL-3.0"],
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0 license", "Apache Software License", "Apache-2.0"],
    "boost": ["Boost Software License", "Boost Software License, Version 1.0", "BSL-1.0"],
    "bsd": ["BSD License", "BSD-style license", "3-Clause BSD License", "BSD 2-Clause License", "New BSD License", "BSD-3-Clause"],
    "cc-by": [
        "CC BY", "CC BY 4.0", "CC BY-SA 4.0", "Creative Commons Attribution License", "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-ShareAlike License", "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC", "CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0", "Creative Commons NonCommercial license",
        "Creative Commons Attribution-NonCommercial License", "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "eclipse": ["Eclipse Public License", "Eclipse Public License 2.0", "Eclipse Public License - v 2.0", "EPL-2.0"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 3", "GNU GPL", "GNU GPL v2 or later", "GPLv3", "GPL-3.0-or-later"],
    "isc": ["ISC License", "ISC license terms"],
    "lgpl": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU Library General Public License", "LGPL", "LGPL-2.1"],
    "mit": ["MIT License", "The MIT License (MIT)", "MIT/X11 license"],
    "mozilla": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "MPL 2.0", "MPL-2.0"],
    "unlicense": ["The Unlicense", "Unlicense"],
}
# Sentences that grant a licence, and sentences that name one without granting it.
GRANTS = [
    "{}", "Released under the {}.", "Licensed under the {}.", "This work is licensed under the {}.", "This work is licensed under a {}.", "Licensed under {}.",
    "This project is distributed under the terms of the {}; see the LICENSE file.", "Text is available under the {} unless otherwise noted.",
]
NO_GRANTS = [
    "This is not released under the {}.", "This work is not licensed under the {}.", "It is no longer available under the {}.", "It is no longer licensed under the {}.",
    "This file is not covered by the {}.", "It is neither released under nor covered by the {}.",
    "The {} does not apply to this file.", "It was never distributed under the terms of the {}.", "Many projects choose the {} today.",
    "We compared the {} with other licenses.", "She gave a talk about the history of the {}.",
]
# Passages of the licences and of notices that do not name them.
PASSAGES = {
    "agpl": ["If your software can interact with users remotely through a computer network, you should also make sure that it provides a way for users to get its source."],
    "apache": [
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "boost": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.",
    ],
    "cc-by-nc": ["Available for non-commercial use only under a Creative Commons license; commercial use is not permitted."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "eclipse": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "mit": [
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": [
        "All rights reserved.",
        "Copyright 2020, all rights reserved by the author.",
        "No part of this publication may be reproduced without prior written permission of the publisher.",
        "Unauthorized copying of this file is strictly prohibited; proprietary and confidential.",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
# Identifiers that stand behind "SPDX-License-Identifier:".
SPDX = {
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "apache": ["Apache-2.0"],
    "boost": ["BSL-1.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["CC-BY-4.0", "CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"],
    "cc0": ["CC0-1.0"],
    "eclipse": ["EPL-1.0", "EPL-2.0"],
    "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "isc": ["ISC"],
    "lgpl": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "mit": ["MIT"],
    "mozilla": ["MPL-2.0"],
    "unlicense": ["Unlicense"],
}
# Sentences that speak of licences and rights without naming or granting any.
OTHER = [
    "A driving license is required for this job.",
    "The license fee is due every year and the version sold last year was cheaper.",
    "The general public was not permitted to use the work in this form.",
    "He was released under the terms of the agreement and all rights were read to him.",
    "The source of the file is free and open to any person with permission.",
    "Software version 2.0 was released last week with a new library.",
    "The warranty covers all parts for a period of two years without limitation.",
    "An Apache helicopter and a student of the MIT were shown in the public work.",
]
FAMILIES = tuple(sorted({*NAMES, *PASSAGES}))
# Every name and passage above holds one of these.
CUE = r"(?i)licen[cs]|copyright|rights|permi(?:ssion|tted)|redistribut|warrant|prohibited|public domain|software|gpl|\b(?:mpl|epl|bsl|bsd|apache)\b|\bcc(?:0|[ -]by)|creative commons"
# A line break inside a sentence, with the comment sign that opens the next line. Lines of 150 characters or more are not wrapped.
WRAP = r"(?<![\s.!?:;])[ \t]*\r?\n(?<![^\n]{150}\n)[ \t]*(?:[#*%;]+|//+|--+)?+[ \t]*(?=\S)"
SENTENCE_END = r"\r?\n|(?<=[.!?])[ \t]+(?=[\p{Lu}\"(])"
# Bounds of the sample of ordinary paragraphs, and of the hashed vocabulary.
MAX_SAMPLE = 2_000
SLOTS = 1 << 17
MIN_PROBABILITY = 0.5
MIN_OVERLAP = 0.6
# Least share of the paragraphs above the threshold that names and passages confirm.
MIN_CONFIRMED = 0.9


@dataclass(frozen=True)
class LicenceModel:
    """Weights of the vocabulary per class."""

    families: tuple[str, ...]
    slots: tuple[int, ...]
    weights: tuple[tuple[float, ...], ...]
    intercepts: tuple[float, ...]


def training_sentences() -> list[tuple[str, str]]:
    """Family and text of every written sentence: names in their settings, identifiers, passages and other talk."""
    found = [(UNKNOWN, x) for x in OTHER]
    for family, names in NAMES.items():
        found += [(family, setting.format(name)) for name in names for setting in GRANTS]
        found += [(UNKNOWN, setting.format(name)) for name in names for setting in NO_GRANTS]
    found += [(family, f"SPDX-License-Identifier: {name}") for family, names in SPDX.items() for name in names]
    return found + [(family, x) for family, passages in PASSAGES.items() for x in passages]


def tokens(text: Column) -> Column:
    """Lower-case words and numbers."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def features(words: Column) -> Column:
    """Hashed words and word pairs, each a slot number."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.concat(F.transform(words, lambda w: F.xxhash64(w)), pairs), lambda h: F.pmod(h, F.lit(SLOTS)).cast("int"))


def _known_slots(words: Column, slots: tuple[int, ...]) -> Column:
    """Distinct places in the vocabulary (from 1) of a paragraph's features."""
    places = F.transform(F.array_distinct(features(words)), lambda f: F.array_position(F.lit(np.array(slots, np.int32)), f).cast("int"))
    return F.filter(places, lambda place: place > 0)


def _score(known: Column, weights: tuple[float, ...], intercept: float) -> Column:
    table = F.lit(np.array(weights, np.float64))
    return F.aggregate(known, F.lit(intercept), lambda total, place: total + F.element_at(table, place))


def overlap(words: Column, family: str) -> Column:
    """1 if a paragraph has a name of ``family``, else the largest share of a passage's distinct words that it has."""
    sentence = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    names = [*NAMES.get(family, []), *(f"License-Identifier: {name}" for name in SPDX.get(family, []))]
    found = [F.when(sentence.contains(f" {' '.join(_tokens(name))} "), 1.0).otherwise(0.0) for name in names]
    for passage in PASSAGES.get(family, []):
        wanted = F.array(*map(F.lit, sorted(set(_tokens(passage)))))
        found.append(F.size(F.array_intersect(wanted, words)) / F.size(wanted))
    return F.greatest(F.lit(0.0), *found)


def classify(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """``paragraphs`` with the likeliest ``family``, its ``probability``, and its ``overlap`` with names and passages.

    The family is ``unknown`` where the probability or the overlap is too small; a paragraph without any
    word of the vocabulary, NULL ones included, is unknown with probability 0.
    """
    found = paragraphs.withColumn("_words", tokens(F.coalesce("paragraph", F.lit(""))))
    found = found.withColumn("_known", _known_slots(F.col("_words"), model.slots))
    scores = [_score(F.col("_known"), w, b) for w, b in zip(model.weights, model.intercepts, strict=True)]
    found = found.withColumn("_scores", F.when(F.size("_known") > 0, F.array(*scores)))
    best = F.array_max(F.zip_with(F.col("_scores"), F.array(*map(F.lit, model.families)), lambda s, f: F.struct(s.alias("score"), f.alias("family"))))
    found = found.withColumn("_best", best)
    total = F.aggregate("_scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("_best.score")))
    found = found.withColumn("probability", F.coalesce(F.when(F.col("_best.family") != UNKNOWN, 1 / total), F.lit(0.0)))
    confirmed = F.lit(0.0)
    for family in FAMILIES:
        confirmed = F.when(F.col("_best.family") == family, overlap(F.col("_words"), family)).otherwise(confirmed)
    found = found.withColumn("overlap", F.when(F.col("probability") >= MIN_PROBABILITY, confirmed).otherwise(0.0))
    return found.withColumn("family", F.when(F.col("overlap") >= MIN_OVERLAP, F.col("_best.family")).otherwise(UNKNOWN)).drop("_words", "_known", "_scores", "_best")


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` and ``paragraph`` of every sentence or heading; wrapped lines are joined. NULL texts have none."""
    return docs.select("doc_id", F.posexplode(F.split(F.regexp_replace("text", WRAP, " "), SENTENCE_END)).alias("place", "paragraph"))


def train(ordinary: DataFrame) -> LicenceModel:
    """Fit the classifier on :func:`training_sentences` and on ``ordinary`` paragraphs (column ``paragraph``).

    Ordinary paragraphs that hold a cue of a notice may be notices themselves and take no part.
    """
    spark = ordinary.sparkSession
    written = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(x).alias("paragraph")) for f, x in training_sentences()])
    notices = spark.range(1).select(F.explode(written).alias("n")).select("n.*")
    slots = tuple(sorted(r[0] for r in notices.select(F.explode(features(tokens(F.col("paragraph"))))).distinct().collect()))
    families = (*FAMILIES, UNKNOWN)
    plain = ordinary.where(~F.col("paragraph").rlike(CUE)).select(F.lit(UNKNOWN), "paragraph", F.lit(1.0))
    rows = notices.withColumn("weight", F.lit(20.0)).union(plain)
    known = materialize(rows.select("family", "weight", _known_slots(tokens(F.col("paragraph")), slots).alias("known")).coalesce(1))
    vector = F.transform(F.sequence(F.lit(1), F.lit(len(slots))), lambda i: F.array_contains(F.col("known"), i).cast("double"))
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = materialize(known.select(label.alias("label"), array_to_vector(vector).alias("features"), "weight"))
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, standardization=False, weightCol="weight", maxIter=60).fit(rows)
    weights = tuple(tuple(round(float(x), 5) for x in row) for row in fitted.coefficientMatrix.toArray())
    return LicenceModel(families, slots, weights, tuple(float(x) for x in fitted.interceptVector))


def sample_paragraphs(docs: DataFrame, size: int = MAX_SAMPLE) -> DataFrame:
    """At most ``size`` paragraphs, of documents drawn by a hash of id and text."""
    wanted, drawn = size // 10, F.xxhash64("doc_id", "text")
    share = min(1.0, 4 * wanted / max(docs.count(), 1))
    few = docs.select("doc_id", "text").where(F.pmod(drawn, F.lit(1 << 30)) < int(share * (1 << 30))).orderBy(drawn).limit(wanted)
    return split_paragraphs(few).where("trim(paragraph) <> ''").orderBy(F.xxhash64("paragraph"), "paragraph").limit(size).select("paragraph")


def threshold(judged: DataFrame) -> float:
    """The least probability above which names and passages confirm :data:`MIN_CONFIRMED` of ``judged``.

    If no probability reaches that share, the one with the greatest share is taken.
    """
    step = F.floor(F.col("probability") * 50).cast("int")
    counts = judged.where(F.col("probability") >= MIN_PROBABILITY).groupBy(step.alias("step")).agg(
        F.count("*").alias("n"), F.count_if(F.col("family") != UNKNOWN).alias("confirmed")
    )
    n = confirmed = 0
    shares = []
    for row in sorted(counts.collect(), reverse=True):
        n, confirmed = n + row["n"], confirmed + row["confirmed"]
        shares.append((min(confirmed / n, MIN_CONFIRMED), -row["step"]))
    return -max(shares)[1] / 50 if shares else MIN_PROBABILITY


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``).

    A row per notice with its ``doc_id``, ``place``, ``paragraph``, ``family``, ``probability`` and ``overlap``.
    NULL and empty texts have none.
    """
    cued = split_paragraphs(docs.where(F.col("text").rlike(CUE))).where(F.col("paragraph").rlike(CUE))
    judged = materialize(classify(cued, model))
    return judged.where((F.col("family") != UNKNOWN) & (F.col("probability") >= threshold(judged)))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in each document; rows that share an id share their notices.

    ``licences`` is ``unknown`` and the figures are 0 for documents without a notice, NULL and empty ones included.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    notices = scan(docs, train(sample_paragraphs(docs)))
    by_id = notices.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_join(F.array_sort(F.collect_set("family")), ",").alias("licences"),
        F.count("*").alias("n_notices"),
        F.max("probability").alias("probability"),
    )
    return docs.select("doc_id").join(by_id, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        F.coalesce("licences", F.lit(UNKNOWN)).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.coalesce("probability", F.lit(0.0)).alias("probability"),
    )
