"""Finds licence statements in texts and names the licence family.

Paragraphs are lines up to a blank one, so a statement may be wrapped; their sentences are judged one by one, since a
statement may stand in the midst of other text.  A logistic regression over word n-grams, trained on statements of each
family and on all ordinary sentences of the texts, gives each its likeliest family.  How sure it must be follows from how it
judges these sentences, so that ordinary text keeps the class "unknown".  A named family is then confirmed by how much of one of that
family's statements the sentence contains.  Everything runs on Spark's own functions and models.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.text import table

UNKNOWN = "unknown"
#: Common statements of each family, as projects write them.
STATEMENTS = {
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT license.", "This project is licensed under the terms of the MIT license.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", "Released under the Apache License 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.", "Released under the BSD license.", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL v3.", "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Released into the public domain under CC0 1.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "Proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form without the prior written permission of the publisher.",
    ],
}
#: Sentences that speak of licences without granting one.
OTHER = [
    "He lost his driver's license on the way to work.", "The city will license twelve new taxis this year.", "The museum is open to the general public.",
    "The foundation gave money for free software courses.", "The warranty covers repairs for two years.", "Version 2.0 will be released in May.",
    "The company has to renew its fishing licence.", "Permission to build was granted by the council.", "You may obtain a copy of the menu at the bar.",
]
FAMILIES = [UNKNOWN, *STATEMENTS]
BLANK_LINES, SENTENCE_ENDS = r"\n[\x20\x09\x0B-\x0D]*\n\s*", r"(?<=[.!?])\s+(?=[A-Z])"


def _words_of(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _pairs_of(text: str) -> set[str]:
    own = _words_of(text)
    return {f"{a} {b}" for a, b in zip(own, own[1:])}


#: All sentences above with the number of their family, and the words and pairs of neighbours that they consist of.
KNOWN = [(FAMILIES.index(f), t) for f, each in {UNKNOWN: OTHER, **STATEMENTS}.items() for s in each for t in re.split(SENTENCE_ENDS, s)]
KNOWN_WORDS = sorted({w for _, t in KNOWN for w in _words_of(t)})
KNOWN_PAIRS = sorted(set().union(*(_pairs_of(t) for _, t in KNOWN)))


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")


def pairs(words: Column) -> Column:
    """Each two words in a row, joined by a blank."""
    first = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(first, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def with_terms(rows: DataFrame) -> DataFrame:
    """Turns the array ``words`` into ``terms``: the different known words and pairs in it, in order.

    No other term tells one family from another, so sentences with the same terms get the same verdict.
    """
    rest = [c for c in rows.columns if c != "words"]
    rows = rows.select(*rest, "words", F.filter("words", lambda w: w.isin(KNOWN_WORDS)).alias("single"))
    double = F.filter(pairs(F.col("words")), lambda p: p.isin(KNOWN_PAIRS))
    terms = F.when(F.size("single") > 1, F.array_sort(F.array_distinct(F.concat("single", double)))).otherwise(F.col("single"))
    return rows.select(*rest, terms.alias("terms"))


def _features(rows: DataFrame) -> DataFrame:
    """Adds the array ``terms`` as a vector."""
    counter = CountVectorizerModel.from_vocabulary(KNOWN_WORDS + KNOWN_PAIRS, inputCol="terms", outputCol="features")
    return counter.setBinary(True).transform(rows)


def sentences(texts: DataFrame) -> DataFrame:
    """One row per sentence of ``text`` that has a word, with ``paragraph_no`` from 0 and the other columns as they were."""
    rest = [c for c in texts.columns if c != "text"]
    parts = texts.select(*rest, F.posexplode(F.split("text", BLANK_LINES)).alias("paragraph_no", "paragraph"))
    parts = parts.select(*rest, "paragraph_no", F.explode(F.split("paragraph", SENTENCE_ENDS)).alias("sentence"))
    return parts.where(F.col("sentence").rlike("[A-Za-z0-9]"))


def ordinary_terms(texts: DataFrame) -> DataFrame:
    """The ``terms`` of every ``sentence`` that doesn't contain much of any statement, and how many sentences have them."""
    counted = with_terms(texts.select(words(F.col("sentence")).alias("words"))).groupBy("terms").agg(F.count("*").alias("n"))
    # Naming the count keeps Spark from comparing every sentence before they are grouped.
    return counted.where(F.when(F.col("n") > 0, F.greatest(*map(_contained, STATEMENTS))) < 0.5)


@dataclass
class LicenceModel:
    model: LogisticRegressionModel
    least: float

    @classmethod
    def fit(cls, texts: DataFrame, wrong: float = 0.001) -> LicenceModel:
        """Trains on the statements and on every ordinary ``sentence`` of ``texts``.

        Sentences with the same terms serve as one row with their number as its weight.  At most the share ``wrong`` of them
        may exceed the probability ``least`` that a named family needs, which is a half at least.  Each statement also serves
        with single words left out, and amid the most common terms of ordinary sentences.
        """
        spark = texts.sparkSession
        plain = ordinary_terms(texts).persist()
        rows, total = plain.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        common = plain.groupBy(F.size("terms").alias("size")).agg(F.max_by("terms", F.struct("n", "terms")).alias("terms"))
        around = [[t for t in r["terms"] if " " not in t] for r in common.where("size <= 20").orderBy("size").collect()] or [[]]
        cut = []
        for number, (label, text) in enumerate(KNOWN):
            own, times = _words_of(text), 1 if label else 3
            cut += times * ([(float(label), own[:k] + own[k + 1 :]) for k in range(min(len(own), 12))] + [(float(label), own)])
            for k in range(4 * times):
                before, after = around[(7 * number + k) % len(around)], around[(11 * number + 3 * k + 1) % len(around)]
                cut.append((float(label), before[: 5 * (k % 4)] + own + after[: 20 - 5 * (k % 4)]))
        known = with_terms(spark.createDataFrame(cut, "label double, words array<string>")).withColumn("weight", F.lit(1.0))
        # However many there are, ordinary sentences together weigh four times as much as the statements.
        weighed = plain.select(F.lit(0.0).alias("label"), "terms", (F.col("n") * (4.0 * len(cut) / max(total, 1))).alias("weight"))
        train = _features(known.unionByName(weighed)).select("label", "features", "weight").repartition(4 + rows // 50_000).persist()
        fitted = LogisticRegression(family="multinomial", weightCol="weight", maxIter=60, regParam=2e-4, elasticNetParam=0.5, standardization=False).fit(train)
        self = cls(fitted, 0.5)
        # Counted by steps of the log odds, which stay few however many sentences there are.
        odds = F.log(F.col("probability") / F.greatest(1 - F.col("probability"), F.lit(1e-16)))
        named = self.judged(plain).where((F.col("family") != UNKNOWN) & (F.col("probability") > 0.5))
        above = 0
        for step, n in named.groupBy(F.ceil(64 * odds).alias("step")).agg(F.sum("n")).orderBy(F.desc("step")).collect():
            above += n
            if above > wrong * total:
                self.least = 1 / (1 + math.exp(-step / 64))
                break
        for frame in (train, plain):
            frame.unpersist()
        return self

    def judged(self, rows: DataFrame) -> DataFrame:
        """Adds the likeliest ``family`` of the array ``terms`` and its ``probability``."""
        scored = self.model.setFeaturesCol("features").transform(_features(rows)).withColumn("p", vector_to_array("probability"))
        family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
        return scored.select(*rows.columns, family.alias("family"), F.array_max("p").alias("probability"))


def _contained(family: str) -> Column:
    """The largest share of the word pairs of a sentence of this family's statements that the array ``terms`` holds."""
    found = []
    for both in {tuple(sorted(_pairs_of(t))) for label, t in KNOWN if FAMILIES[label] == family}:
        found.append(F.size(F.array_intersect(F.array(*map(F.lit, both)), F.col("terms"))) / len(both))
    return F.greatest(*found) if len(found) > 1 else found[0]


def licence_sentences(docs: DataFrame, keep: list[str], least_likeness: float = 0.5) -> DataFrame:
    """Every sentence of every text, with ``paragraph_no``, ``family``, ``probability`` and ``likeness``.

    ``keep`` names the columns to carry along; one that is named like a result gives way to it.  Sentences that the model isn't
    sure of, or that contain too little of any of the family's statements, are "unknown".  Null and empty texts have no sentences.
    """
    parts = sentences(docs.select(F.struct(*keep).alias("kept"), "text"))
    model = LicenceModel.fit(parts)
    judged = model.judged(with_terms(parts.withColumn("words", words(F.col("sentence")))))
    likeness = F.lit(None).cast("double")
    for name in STATEMENTS:
        likeness = F.when((F.col("family") == name) & (F.col("probability") > model.least), _contained(name)).otherwise(likeness)
    judged = judged.withColumn("likeness", likeness)
    results = ["paragraph_no", "sentence", "family", "probability", "likeness"]
    judged = judged.withColumn("family", F.when(F.col("likeness") >= least_likeness, F.col("family")).otherwise(UNKNOWN))
    return judged.select(*(F.col("kept")[c].alias(c) for c in keep if c not in results), *results)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of its sentences, and the licence statements found among them."""
    docs = table(spark, folder, "documents")
    found = licence_sentences(docs, ["doc_id"]).unionByName(docs.select("doc_id"), allowMissingColumns=True)
    hit = F.when(F.col("family") != UNKNOWN, F.struct("paragraph_no", "family", "probability", "likeness", "sentence"))
    return found.groupBy("doc_id").agg(F.count("sentence").alias("n_sentences"), F.array_sort(F.collect_list(hit)).alias("licences"))
