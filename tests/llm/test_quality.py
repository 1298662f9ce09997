import os

from pyspark.sql import functions as F

from shoplens.llm.quality import score_quality, without_low_quality


def test_held_out_accuracy(spark):
    """Scores of labelled texts that the model never saw."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    learned = labels.where("doc_id % 4 <> 2").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, learned).join(labels.where("doc_id % 4 = 2"), "doc_id")
    right = F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("double"))
    got = {r.quality: r.right for r in scored.groupBy("quality").agg(right.alias("right")).collect()}
    print(got)
    assert got[1] > 0.98 and got[0] > 0.9


def test_odd_texts_and_one_sided_labels(spark):
    rows = [(1, None, 5.0), (2, "", 1.0), (2, "", 1.0), (None, "a", None), (3, "word " * 40_000, 0.0), (4, "!!! 123", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(1, 1), (3, 1), (4, None), (None, 1)], "doc_id bigint, label int")
    for known in (labels, labels.limit(0)):
        got = score_quality(docs, known).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert without_low_quality(docs, known, 0.7).count() == len(rows)
    assert score_quality(docs.limit(0), labels).count() == 0
