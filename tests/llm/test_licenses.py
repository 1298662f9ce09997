import os
import textwrap

from pyspark.sql import functions as F

from shoplens.llm.licenses import NOTICES, find_licenses, has_word

SCHEMA = "doc_id bigint, text string, license string"


def test_notices_are_found_and_named(spark, prose):
    rows = [(i, "\n".join([prose(i, 40), notice.upper() if i % 2 else notice, prose(-i, 20)]), "x")
            for i, notice in enumerate(n for ns in NOTICES.values() for n in ns.split("\n"))]
    families = [f for f, ns in NOTICES.items() for _ in ns.split("\n")]
    odd = [None, "", "\n \n", "word " * 50_000, "The licence plate was under the car.", "MIT"]
    docs = spark.createDataFrame(rows + [(1000 + i, t, "x") for i, t in enumerate(odd)] + [(2000 + i, prose(i, 30), None) for i in range(200)], SCHEMA)
    got = {(r.doc_id, r.paragraph): r.license for r in find_licenses(docs).collect()}
    assert got == {(i, 1): f for i, f in enumerate(families)}


def test_wrapped_notices(spark, prose):
    """Notices wrapped at several widths, plain and in comments, after a blank line or right after other text."""
    rows, want = [], {}
    long = [(f, n) for f, ns in NOTICES.items() for n in ns.split("\n") if len(n) > 100]
    for i, (family, notice) in enumerate((f, n) for f, n in long for _ in range(4)):
        lines = textwrap.wrap(notice, (70, 40, 60, 50)[i % 4])
        mark = ("", " * ", "# ", "// ")[i % 4]
        before = [prose(i, 12), ""] if i % 2 else [prose(i, 12)]
        rows.append((i, "\n".join([*before, *[mark + line for line in lines], "", prose(-i, 20)]), "x"))
        want[i] = [(len(before), family)]
    docs = spark.createDataFrame(rows + [(2000 + i, prose(i, 30), None) for i in range(200)], SCHEMA)
    got = {}
    for r in find_licenses(docs).collect():
        got.setdefault(r.doc_id, []).append((r.paragraph, r.license))
    assert got == want


def test_spdx_tags(spark, prose):
    """Tags as they stand at the top of source files, and lines that only look like one."""
    tags = {"// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
            "/* SPDX-License-Identifier: Apache-2.0 */": "apache", "SPDX-License-Identifier: (BSD-3-Clause OR MIT)": "bsd",
            "SPDX-License-Identifier: LicenseRef-Own": None, "The SPDX identifier of MIT is short.": None}
    rows = [(i, f"{tag}\n{prose(i, 30)}", "x") for i, tag in enumerate(tags)]
    docs = spark.createDataFrame(rows + [(2000 + i, prose(i, 30), None) for i in range(200)], SCHEMA)
    got = {(r.doc_id, r.paragraph): r.license for r in find_licenses(docs).collect()}
    assert got == {(i, 0): family for i, family in enumerate(tags.values()) if family}


def test_all_notices_of_the_test_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    want = docs.where(F.col("text").rlike("(?i)licen[sc]ed? under|under the .{1,20}License")).select("doc_id").distinct()
    assert {r[0] for r in find_licenses(docs).select("doc_id").collect()} == {r[0] for r in want.collect()}


def test_words_are_found_anywhere_and_in_any_case(spark):
    words = ["later", "license", "spdx-license-identifier", "under"]
    found = ["under", "UNDER", "thunder", "a Later", "relicensed", "SPDX-License-Identifier: x", "é\nunder", "uunder", "lalater", "licen\u017fe under"]
    missed = ["", "unde", "unden", "late r", "spdx", "lncense", "ulder", "licen\u017fe"]
    texts = spark.createDataFrame([(t,) for t in found + missed], "text string")
    assert {r.text for r in texts.where(has_word(F.col("text"), words)).collect()} == set(found)


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
