"""Training corpus from raw documents: five stages, each written and read again by the next.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` applies them
to the documents of a data directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import without_benchmark_items
from shoplens.llm.jobs import GOOD_SCORE, SURROGATE_KEY
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import without_near_duplicates
from shoplens.llm.pii import replace_personal_data
from shoplens.llm.quality import without_low_quality
from shoplens.sources.tables import table_path, written


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, brought up to date after a change of texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, doesn't reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return without_low_quality(docs, labels, GOOD_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return without_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_benchmark_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by surrogates."""
    return _with_length(replace_personal_data(docs, SURROGATE_KEY))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return _with_length(mix_sources(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", hide_personal_data),
    ("mixing sources", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus made from ``documents`` in ``data_dir``; stages write under ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
