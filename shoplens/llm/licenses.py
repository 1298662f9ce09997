"""Licence notices in texts, on single lines or wrapped over several.

A multinomial logistic regression on words and word pairs names the licence family of a
passage or calls it unknown. Its threshold is set on all ordinary passages that it judges and
hasn't learned from, and a predicted family must be confirmed by the word pairs of one of its notices.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.samples import below_hash
from shoplens.sources.tables import written

# Usual wordings of licence notices by family.
NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
This project is released under the Apache 2.0 license.""",
    "mit": """Released under the MIT License.
This software is distributed under the terms of the MIT License.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files""",
    "gpl": """This work is licensed under the GNU General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
Distributed under the GNU GPL v3 or later.""",
    "lgpl": """This library is licensed under the GNU Lesser General Public License, version 2.1.
This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License""",
    "bsd": """Released under the BSD 3-Clause License.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
Licensed under the Mozilla Public License, version 2.0.""",
    "cc-by": """Licensed under CC BY 4.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "cc-by-sa": """Licensed under CC BY-SA 4.0.
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "cc-by-nc": """Licensed under CC BY-NC 4.0.
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
    "public-domain": """Released into the public domain under CC0 1.0.
To the extent possible under law, the author has waived all copyright and related rights to this work.""",
}
# Identifiers that follow ``SPDX-License-Identifier:`` by family.
SPDX_IDENTIFIERS = {
    "apache": "Apache-2.0",
    "mit": "MIT MIT-0",
    "gpl": "GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later",
    "lgpl": "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later",
    "bsd": "BSD-2-Clause BSD-3-Clause 0BSD",
    "mpl": "MPL-1.1 MPL-2.0",
    "cc-by": "CC-BY-3.0 CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc-by-nc": "CC-BY-NC-3.0 CC-BY-NC-4.0",
    "public-domain": "CC0-1.0 Unlicense",
}
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)
HASH_BUCKETS = 1 << 14
# Different ordinary paragraphs that the unknown class is learned from at most.
BACKGROUND_ROWS = 3000
# Share of a notice's word pairs that a paragraph must have.
CONFIRMING_SHARE = 0.6
# Lines that a wrapped notice may be spread over, and words read from where it begins; notices have up to 25.
WRAPPED_LINES, PASSAGE_WORDS = 12, 40
# What begins the lines of a comment.
COMMENT_MARK = r"(?m)^[ \t]*(?://+|/?\*+/?|#+|;+|--+|%+|>+|<!--)?[ \t\r]*"
# Share of ordinary lines, with the passages that begin there, that may pass the classifier, before confirmation.
FALSE_ALARMS = 0.001


@dataclass(frozen=True)
class LicenseModel:
    classifier: LogisticRegressionModel
    # Word pairs of each notice by family.
    pairs: dict[str, list[list[str]]]


def _grams(text: Column) -> Column:
    """Words in lower case without punctuation, and pairs of neighbours."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?![\p{L}\p{N}])"), lambda w: w != "")
    after = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.slice(F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b)), F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(words, pairs)


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True).transform(rows)


def _notices(spark: SparkSession) -> DataFrame:
    tags = [(f, f"SPDX-License-Identifier: {name}") for f, names in SPDX_IDENTIFIERS.items() for name in names.split()]
    notices = [(f, n) for f, ns in NOTICES.items() for n in ns.split("\n")] + tags
    rows = [F.struct(F.lit(f).alias("family"), F.lit(n).alias("text")) for f, n in notices]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _notice_pairs(notices: DataFrame) -> dict[str, list[list[str]]]:
    pairs = F.filter(F.array_distinct(_grams(F.col("text"))), lambda g: g.contains(" "))
    out: dict[str, list[list[str]]] = {f: [] for f in NOTICES}
    for row in notices.select("family", pairs.alias("pairs")).collect():
        out[row.family].append(row.pairs)
    return out


def _confirmed_share(grams: Column, notices: list[list[str]]) -> Column:
    """Largest share of the word pairs of one of the notices that ``grams`` have."""
    shares = [F.size(F.array_intersect(F.array(*map(F.lit, n)), grams)) / len(n) for n in notices]
    return F.greatest(F.lit(0.0), *shares)


def telling_words(pairs: dict[str, list[list[str]]]) -> list[str]:
    """Words of which every text has one that can be confirmed as a notice.

    For each notice its longest words are taken, until too few of its pairs are left without them.
    """
    chosen: set[str] = set()
    for notice in (n for notices in pairs.values() for n in notices):
        words = sorted({w for pair in notice for w in pair.split(" ")}, key=lambda w: (w not in chosen, -len(w), w))
        left = list(notice)
        for word in words:
            if len(left) < CONFIRMING_SHARE * len(notice):
                break
            chosen.add(word)
            left = [pair for pair in left if word not in pair.split(" ")]
    return sorted(chosen)


def has_word(text: Column, words: list[str]) -> Column:
    """Whether ``text`` contains one of ``words``, which are in lower case.

    The words are only tried where each of the next letters begins or continues one of them: most places
    fail at the first or second letter, where trying every word would take many times as long.
    """
    letters = "".join("[" + "".join(re.escape(c) for c in sorted(set(cs))) + "]" for cs in zip(*words))
    return F.lower(text).rlike(f"(?={letters})(?:{'|'.join(map(re.escape, words))})")


def passages(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (line number from 0) and text of what begins at each line and goes on in the next.

    Lines are joined up to a blank one, without comment marks. Lines that nothing follows are left out.
    """
    lines = F.split(F.regexp_replace("text", COMMENT_MARK, ""), "\n")
    opening = F.transform(lines, lambda line: F.regexp_extract(line, rf"^(?:\S+\s+){{0,{PASSAGE_WORDS - 1}}}\S*", 0))
    joined = F.transform(
        "lines",
        lambda line, i: F.when(
            line != "", F.substring_index(F.array_join(F.slice("lines", i + 1, F.lit(WRAPPED_LINES)), "\n"), "\n\n", 1)
        ),
    )
    # Only the joined lines leave the array, so that no row carries its whole text.
    rows = docs.select("doc_id", opening.alias("lines")).select("doc_id", F.posexplode(joined).alias("paragraph", "text"))
    words = F.slice(F.split("text", r"\s+"), 1, PASSAGE_WORDS)
    return rows.where(F.col("text").contains("\n")).select("doc_id", "paragraph", F.array_join(words, " ").alias("text"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0) and text of each line that isn't blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "")


def _ordinary(grams: Column, pairs: dict[str, list[list[str]]]) -> Column:
    """Whether a passage resembles no notice at all."""
    return _confirmed_share(grams, [n for notices in pairs.values() for n in notices]) < CONFIRMING_SHARE / 2


def _to_learn() -> Column:
    """Whether a paragraph may serve to learn the unknown class; the others serve to set the threshold."""
    return F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(2)) == 0


def train_license_model(docs: DataFrame) -> LicenseModel:
    """Fit the classifier on the notices, whole and in part, and on ordinary paragraphs of ``docs``.

    A bounded number of different paragraphs is drawn, from documents with the lowest hashes; those
    that resemble a notice are left out of the unknown class.
    """
    spark = docs.sparkSession
    words = F.split("text", " ")
    part = F.array_join(F.slice(words, F.col("start") + 1, F.greatest(F.ceil(F.size(words) * 0.75).cast("int"), F.lit(3))), " ")
    whole = _notices(spark)
    parts = whole.withColumn("start", F.explode(F.sequence(F.lit(0), F.floor(F.size(words) / 4).cast("int"))))
    known = whole.unionByName(parts.select("family", part.alias("text"))).select("family", _grams(F.col("text")).alias("grams"))
    some = below_hash(docs.where("text is not null").select("doc_id", "text"), F.xxhash64("doc_id", "text"), 2 * BACKGROUND_ROWS)
    drawn = paragraphs(some).where(_to_learn()).select("text").distinct().orderBy(F.xxhash64("text"), "text").limit(BACKGROUND_ROWS)
    pairs = _notice_pairs(whole)
    unknown = drawn.select(F.lit(UNKNOWN).alias("family"), _grams(F.col("text")).alias("grams")).where(_ordinary(F.col("grams"), pairs))
    label = F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), F.col("family")).cast("double") - 1
    rows = written(known.unionByName(unknown), "licence-examples")
    fit = LogisticRegression(regParam=0.0005, elasticNetParam=0.5, maxIter=60, family="multinomial").fit(
        _hashed(rows).withColumn("label", label)
    )
    return LicenseModel(fit, pairs)


def _judged(texts: DataFrame, model: LicenseModel) -> DataFrame:
    """Family and probability of each of ``texts``, and the share of one of the family's notices that it has.

    ``unseen`` marks ordinary ones that the classifier hasn't learned from.
    """
    scores = vector_to_array("probability")
    named = model.classifier.transform(_hashed(texts.withColumn("grams", _grams(F.col("text")))))
    family = F.element_at(F.array(*[F.lit(f) for f in FAMILIES]), F.col("prediction").cast("int") + 1)
    share = F.lit(0.0)
    for name, notices in model.pairs.items():
        share = F.when(F.col("license") == name, _confirmed_share(F.col("grams"), notices)).otherwise(share)
    judged = named.select("doc_id", "paragraph", "wrapped", "text", "grams", family.alias("license"), (1 - scores[0]).alias("probability"))
    unseen = ~_to_learn() & _ordinary(F.col("grams"), model.pairs)
    # At an even chance or less nothing passes, whatever the threshold.
    return judged.where("probability > 0.5").withColumns({"confirmed_share": share, "unseen": unseen}).drop("grams", "text")


def _threshold(judged: DataFrame, lines: int) -> float:
    """Probability above which only ``FALSE_ALARMS`` of all ``lines`` pass that the classifier hasn't learned from.

    Lines without telling words are never judged, so they count among those that don't pass.
    """
    unseen = judged.where("unseen")
    passing, allowed = unseen.count(), FALSE_ALARMS * lines / 2
    if passing <= allowed:
        return 0.5
    return unseen.select(F.percentile_approx("probability", F.lit(1 - allowed / passing), F.lit(100_000))).first()[0]


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (doc_id and text; other columns are ignored).

    Returns doc_id, paragraph (number from 0 of the line where it begins), license (family),
    probability (that it is a notice at all) and confirmed_share (of a known notice's word
    pairs), one row per notice. A notice may be wrapped over up to 12 lines, in a comment too. Null,
    empty and blank texts have none. Rows that share a doc_id and a text give their notices once each.
    SPDX tags count as notices; of several identifiers the first counts.
    """
    model = train_license_model(docs)
    lines = paragraphs(docs.select("doc_id", "text")).count()
    # Texts without any of these words can't be confirmed, so they needn't be taken apart.
    telling = has_word(F.col("text"), telling_words(model.pairs))
    # Different texts may share a doc_id, so a hash of the text goes with it.
    docs = docs.where(telling).select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")
    texts = paragraphs(docs).withColumn("wrapped", F.lit(False)).unionByName(passages(docs).withColumn("wrapped", F.lit(True)))
    judged = written(_judged(texts.where(telling), model), "judged-passages")
    hits = judged.where((F.col("license") != UNKNOWN) & (F.col("confirmed_share") >= CONFIRMING_SHARE))
    return _without_overlaps(hits.where(F.col("probability") > _threshold(judged, lines))).select("doc_id.doc_id", "paragraph", "license", "probability", "confirmed_share")


def _without_overlaps(hits: DataFrame) -> DataFrame:
    """Notices on lines of their own, and of overlapping passages those where a notice begins.

    A passage that begins a line early has no more of the notice than the next one, and one that
    begins late has less than the one before.
    """
    near = Window.partitionBy("doc_id", "license").orderBy("paragraph")
    share = F.when(F.col("wrapped"), F.col("confirmed_share"))
    line = F.when(~F.col("wrapped"), 1)
    early = F.max(share).over(near.rangeBetween(1, 1)) >= F.col("confirmed_share")
    late = F.max(share).over(near.rangeBetween(-1, -1)) > F.col("confirmed_share")
    whole = F.max(line).over(near.rangeBetween(-1, WRAPPED_LINES - 1)).isNotNull()
    marked = hits.withColumn("extra", F.col("wrapped") & (F.coalesce(early, F.lit(False)) | F.coalesce(late, F.lit(False)) | whole))
    return marked.where(~F.col("extra"))
