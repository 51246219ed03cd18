"""Licence notices in documents, found by a trained paragraph classifier.

Every paragraph is turned into hashed words and word pairs and scored by a sparse
logistic regression over licence families and "no notice".  The probability a family
must reach is set on held-out paragraphs; a notice below it is reported as of unknown
family.  A prediction is confirmed by comparing the paragraph with the family's wordings,
by the words and word pairs that no other family uses: an unknown licence often shares
the rest with a known one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.expressions import let
from coursepulse.llm.tables import stored

NONE, UNKNOWN = "none", "unknown"
FEATURES = 1 << 15
MAX_PLAIN_DOCUMENTS = 1000  # documents whose paragraphs serve as examples without a notice
FALSE_SHARE = 0.001  # of held-out paragraphs without a notice that may pass as a family
CONFIRMED = 0.5  # share of a wording's own words and pairs that a confirmed paragraph has
CUE = r"(?i)licen[sc]|copyright|©|rights reserved|public domain|creative commons|permission"

# How each family is usually announced.
WORDINGS = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This software is released under the Apache 2.0 license.",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL version 2 or later.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released into the public domain under CC0 1.0.",
    ),
    "All rights reserved": (
        "All rights reserved.",
        "Copyright by the author. All rights reserved. No part of this publication may be reproduced without written permission.",
    ),
}


def word_pairs(text: Column) -> Column:
    """The text's distinct words and pairs of neighbouring words, in lower case."""

    def build(words: Column) -> Column:
        pairs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
        return F.array_distinct(F.concat(words, pairs))

    return let(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), build)


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text``: the lines with a letter of each text, numbered from 0; none for NULL."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"\p{L}"))


def _vectors(rows: DataFrame) -> DataFrame:
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(rows.withColumn("grams", word_pairs(F.col("text"))))


def _wordings(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(f).alias("family"), F.lit(t).alias("text")) for f, texts in WORDINGS.items() for t in texts]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def own_grams(spark: SparkSession) -> DataFrame:
    """``family, wordings``: for each wording of a family, its words and pairs that no other family has."""
    grams = _wordings(spark).select("family", "text", F.explode(word_pairs(F.col("text"))).alias("gram"))
    own = grams.groupBy("gram").agg(F.min("family").alias("first"), F.max("family").alias("last")).where("first = last")
    by_wording = grams.join(own, "gram").groupBy("family", "text").agg(F.collect_set("gram").alias("grams"))
    return by_wording.groupBy("family").agg(F.collect_list("grams").alias("wordings"))


@dataclass
class LicenseClassifier:
    """A fitted model, its classes in order, and the least probability of a named family."""

    model: LogisticRegressionModel
    classes: tuple[str, ...]
    threshold: float


def train(docs: DataFrame, max_plain_documents: int = MAX_PLAIN_DOCUMENTS) -> LicenseClassifier:
    """Fit on the wordings, each also with single words left out, and on paragraphs without licence terms.

    Those paragraphs come from at most ``max_plain_documents`` documents, picked by a
    hash of their id; every third one is held out to set the threshold.
    """
    spark, classes = docs.sparkSession, (NONE, *WORDINGS)
    tokens = F.split("text", " ")
    gaps = lambda words: F.transform(F.sequence(F.lit(-1), F.size(words) - 1), lambda k: F.array_join(F.filter(words, lambda w, i: i != k), " "))
    notices = _wordings(spark).select("family", F.explode(let(tokens, gaps)).alias("text")).where("text != ''")
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_plain_documents).distinct()
    sample = docs.select("doc_id", "text").join(picked, "doc_id", "left_semi").limit(max_plain_documents)
    plain = paragraphs(sample).where(~F.col("text").rlike(CUE)).select(F.lit(NONE).alias("family"), "text")
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1
    rows = notices.unionByName(plain).select(label.cast("double").alias("label"), "text")
    rows = stored(rows.withColumn("held_out", (F.col("label") == 0) & (F.pmod(F.xxhash64("text"), F.lit(3)) == 0)), "license-examples")
    regression = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60)
    model = regression.fit(_vectors(rows.where("NOT held_out")))
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(classes) - 1))
    false = model.transform(_vectors(rows.where("held_out"))).agg(F.percentile(best, F.lit(1 - FALSE_SHARE))).first()[0]
    return LicenseClassifier(model, classes, max(0.5, false or 0.0))


def find_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """``doc_id, paragraph, family, probability, similarity, confirmed`` for each paragraph with a notice.

    ``similarity`` is the largest share that the paragraph has of a wording's words and
    pairs that no other family uses.  ``family`` is "unknown" where no family is probable enough or the
    wordings do not confirm it.  Texts that are NULL or without letters give no rows;
    repeated rows repeat theirs.
    """
    scored = classifier.model.transform(_vectors(paragraphs(docs)))
    scored = scored.select("doc_id", "paragraph", "grams", vector_to_array("probability").alias("p")).where(F.col("p")[0] < 0.5)
    families = F.slice("p", 2, len(classifier.classes) - 1)
    likely = scored.withColumn("probability", F.array_max(families))
    likely = likely.withColumn("family", F.get(F.array(*map(F.lit, classifier.classes[1:])), F.array_position(families, F.col("probability")).cast("int") - 1))
    known = stored(own_grams(docs.sparkSession), "license-wordings")
    shares = F.transform("wordings", lambda w: F.size(F.array_intersect(w, F.col("grams"))) / F.size(w))
    compared = likely.join(known, "family").withColumn("similarity", F.array_max(shares))
    confirmed = (F.col("probability") >= classifier.threshold) & (F.col("similarity") >= CONFIRMED)
    return compared.select(
        "doc_id", "paragraph", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability", "similarity", confirmed.alias("confirmed")
    )
