from pyspark.sql import functions as F

from shoplens.llm.samples import below_hash, hash_sample


def test_sample_holds_the_lowest_hashes(spark):
    rows, hashed = spark.range(50_000).repartition(40), F.xxhash64("id")
    want = {r.id for r in rows.orderBy(hashed).limit(700).collect()}
    assert {r.id for r in hash_sample(rows, hashed, 700).collect()} == want
    assert 700 <= below_hash(rows, hashed, 700).count() < 1100


def test_small_and_empty_tables_stay_whole(spark):
    for n in (0, 1, 50):
        assert hash_sample(spark.range(n), F.xxhash64("id"), 50).count() == n
