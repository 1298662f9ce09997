"""The whole pipeline over small tables with odd rows, and over empty ones."""

import os
import tempfile

import corpus_pipeline

DOCUMENTS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "row string, score string, label string, value string, key string, size string, component_id string"
)
LABELS, BENCHMARK = "doc_id bigint, quality int, toxic int", "item_id bigint, text string"


def save(spark, docs, labels, benchmark):
    folder = tempfile.mkdtemp(prefix="shoplens-test-")
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("labels", labels, LABELS), ("benchmark", benchmark, BENCHMARK)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_every_stage_takes_odd_rows_and_clashing_columns(spark, prose):
    """Texts and the address in them are made up."""
    item, base = prose(50, 60), prose(1, 200)
    texts = [
        (1, base, "a"), (2, base + " more", "a"), (3, prose(2, 80) + " " + item + " " + prose(3, 80), "b"),
        (4, prose(4, 90) + " zoe@mail1.example.com", "b"), (5, None, "b"), (6, "", None), (7, prose(5, 30_000), None),
        (8, prose(6, 40), "a"), (8, prose(6, 40), "a"), (None, prose(7, 40), "b"), (None, None, None),
    ]
    docs = [(i, t, None, s, len(t or ""), *"abcdefg") for i, t, s in texts]
    folder = save(spark, docs, [(1, 1, 0), (4, 1, None), (None, None, None)], [(1, item), (2, None), (3, "")])
    stage_docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES:
        stage_docs = stage(spark, stage_docs, folder)
        assert stage_docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        left.append(sorted((r.doc_id or 0, r.text) for r in stage_docs.na.fill("", ["text"]).collect()))
    ids = [[i for i, _ in rows] for rows in left]
    assert ids[0] == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 8]
    assert ids[1] == [0, 0, 1, 3, 4, 5, 6, 7, 8, 8]
    assert ids[2] == ids[3] == [0, 0, 1, 4, 5, 6, 7, 8, 8]
    assert "zoe@" in dict(left[2])[4] and "zoe@" not in dict(left[3])[4]
    assert set(ids[4]) <= {0, 1, 4, 7, 8} and left[4]
    result = corpus_pipeline.run(spark, folder)
    assert sorted((r.doc_id or 0, r.text) for r in result.collect()) == left[4]


def test_empty_tables(spark, prose):
    assert corpus_pipeline.run(spark, save(spark, [], [], [])).count() == 0
    one = save(spark, [(1, prose(1, 50), "en", "a", 1, *"abcdefg")], [], [])
    assert corpus_pipeline.run(spark, one).count() == 1
