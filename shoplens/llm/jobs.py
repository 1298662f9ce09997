"""Corpus jobs by name: each reads its tables from a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.collocations import find_collocations
from shoplens.llm.decontamination import find_benchmark_items
from shoplens.llm.language_id import identify_languages, learn_languages
from shoplens.llm.licenses import find_licenses
from shoplens.llm.language_model import score_texts
from shoplens.llm.mixing import mix_plan
from shoplens.llm.near_duplicates import near_duplicate_groups
from shoplens.llm.pii import replace_personal_data
from shoplens.llm.quality import score_quality
from shoplens.llm.url_filter import example_urls, judge_urls, train_url_model
from shoplens.llm.vectors import near_vector_groups
from shoplens.llm.whitening import whiten
from shoplens.sources.tables import table_path

GOOD_SCORE = 0.7
SURROGATE_KEY = "corpus"
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(parts: int):
    """Whether a document is kept from learning: one part of ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels of three documents in four."""
    labels = _table(spark, data_dir, "labels").where(~held_out(4)).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", predicted.alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return find_licenses(_table(spark, data_dir, "documents"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, personal data in them replaced."""
    return replace_personal_data(_table(spark, data_dir, "documents"), SURROGATE_KEY)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from six documents in seven."""
    return score_texts(_table(spark, data_dir, "documents").withColumn("held_out", held_out(7)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near-duplicates of every embedding."""
    return near_vector_groups(_table(spark, data_dir, "embeddings"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its address."""
    return judge_urls(_table(spark, data_dir, "pages"), train_url_model(example_urls(spark)), URL_RULES)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of all sources."""
    plan = mix_plan(_table(spark, data_dir, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target", "taken")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return find_collocations(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones among three in four."""
    docs = _table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out(4))))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading components of every embedding, at unit variance."""
    return whiten(_table(spark, data_dir, "embeddings"))
