"""Log-likelihood of whole documents under a word model of the corpus.

Word counts over all training documents give every word its probability; a gated
recurrent network, trained on the same documents where they lie, predicts the frequent
words and the share of all others from what was read before. Words are known by 64-bit hashes, so
counts travel as pairs of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.recurrent import VOCABULARY, RecurrentModel
from shoplens.llm.shingles import text_slices, word_hashes
from shoplens.sources.tables import written

# Words whose counts every task holds; the others are looked up in a join.
FREQUENT_WORDS = 1 << 17
# Between rounds of training the networks of all partitions are averaged.
ROUNDS = 6
# Words that training reads at least: smaller corpora are read repeatedly, up to once a round.
READ_WORDS = 1 << 22
RATE = 0.02
_PIECES = 64
_END = np.uint64(1)
_SLICE_BYTES = 8 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", _SLICE_BYTES):
        words, counts = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _most_frequent(counts: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` words with the highest counts, highest first.

    A cut at a power of two comes first, so that one task doesn't get ``wanted`` words of every partition.
    """
    digits = F.length(F.bin("n"))
    least, held = 1, 0
    for row in counts.groupBy(digits.alias("digits")).agg(F.count("*").alias("words")).orderBy(F.desc("digits")).collect():
        least, held = 1 << (row.digits - 1), held + row.words
        if held >= wanted:
            break
    return counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(wanted)


@dataclass
class Vocabulary:
    """Frequent words: sorted hashes, their counts, and their number in the network's vocabulary."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray) -> Vocabulary:
        """From hashes and counts, most frequent first. The end of a text is number 0."""
        numbers = np.full(len(words), VOCABULARY, np.int64)
        inner = np.flatnonzero(words != _END)[: VOCABULARY - 1]
        numbers[inner] = np.arange(1, len(inner) + 1)
        numbers[words == _END] = 0
        order = np.argsort(words)
        return cls(words[order], counts[order], numbers[order])

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not here) and number of each word."""
        if not len(self.words):
            return np.full(len(words), -1), np.where(words == _END, 0, VOCABULARY)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        here = self.words[at] == words
        return np.where(here, self.counts[at], -1), np.where(here, self.numbers[at], np.where(words == _END, 0, VOCABULARY))


def _learn(vocabulary, model, rate: float) -> callable:
    """Train a copy of the network on a partition; its weights leave in pieces, with the words it read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, "text", _SLICE_BYTES)
        own = model.value.with_weights(model.value.flat())
        n = own.train((vocabulary.value.look_up(_tokens(s.column("text"))[0])[1] for s in slices), rate)
        if n:
            pieces = [p.astype(np.float64) * n for p in np.array_split(own.flat(), _PIECES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_PIECES), pa.int32()), pa.array([n] * _PIECES), pa.array(pieces, pa.list_(pa.float64()))],
                ["piece", "n", "weights"],
            )

    return run


def _mean(pieces: pa.Table) -> pa.Table:
    """Mean of one piece of the weights, by words read."""
    weights = pieces.column("weights").combine_chunks().flatten().to_numpy().reshape(len(pieces), -1)
    mean = weights.sum(axis=0) / pieces.column("n").to_numpy().sum()
    return pa.table({"piece": pieces.column("piece")[:1], "weights": pa.array([mean], pa.list_(pa.float64()))})


def _trained(model: RecurrentModel, vocabulary: Vocabulary, texts: DataFrame, total: int, read_words: int) -> RecurrentModel:
    """The network after reading all ``texts``, which have ``total`` words, the same number of times."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    passes = min(max(-(-read_words // max(total, 1)), 1), ROUNDS)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS))
    for k in range(ROUNDS):
        own = texts.where(part.isin([(k * passes + i) % ROUNDS for i in range(passes)])).select("text")
        learn = _learn(shared, context.broadcast(model), RATE * (1 - k / ROUNDS))
        pieces = own.mapInArrow(learn, "piece int, n bigint, weights array<double>")
        means = pieces.groupBy("piece").applyInArrow(_mean, "piece int, weights array<double>").toArrow().sort_by("piece")
        if len(means):
            model = model.with_weights(means.column("weights").combine_chunks().flatten().to_numpy())
    return model


def _score(shared) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for batch in text_slices(batches, "text", _SLICE_BYTES):
            words, bounds = _tokens(batch.column("text"))
            counts, numbers = vocabulary.look_up(words)
            logs = np.log10(np.maximum(counts, 0) + 1.0)
            outside = numbers == VOCABULARY
            rare = counts < 0
            places = np.concatenate([[0], np.cumsum(rare)])[bounds]

            def per_text(values: np.ndarray) -> pa.Array:
                return pa.array(np.add.reduceat(values, bounds[:-1]))

            columns = {
                **{name: batch.column(name) for name in ("row", "doc_id", "held_out")},
                "n_tokens": pa.array(np.diff(bounds)),
                "n_known": per_text((counts > 0).astype(np.int64)),
                "n_outside": per_text(outside.astype(np.int64)),
                "logs": per_text(logs),
                "outside_logs": per_text(np.where(outside, logs, 0.0)),
                "network": pa.array(model.score(numbers, bounds) / np.log(10)),
                "rare": pa.ListArray.from_arrays(places.astype(np.int32), words[rare].view(np.int64)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def score_texts(docs: DataFrame, read_words: int = READ_WORDS) -> DataFrame:
    """Log10-probability of each whole text, learned from the texts that aren't held out.

    ``docs`` needs doc_id, text and held_out (null: false); other columns are ignored.
    Tokens are the words and one end per text, so a null or empty text has one.
    Returns one row per row: doc_id, held_out, n_tokens, n_known (tokens that occur in
    training), train_tokens (their number there), base_score (words independent of
    each other, one added to each count) and score (the network's).

    All training texts are counted, and the network is trained on all of them; with
    none, it gives every frequent word the same probability. It reads each text once, or up to
    six times until it has read ``read_words`` words.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col("text").cast("string").alias("text"),
    )
    learned = docs.where("not held_out").select("doc_id", "text")
    counts = learned.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts, "word-counts")
    total, distinct = counts.select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts, FREQUENT_WORDS).toArrow()
    words, n = (top.column(c).to_numpy() for c in ("word", "n"))
    vocabulary = Vocabulary.of(words.view(np.uint64), n)
    sizes = np.bincount(vocabulary.numbers, vocabulary.counts, VOCABULARY + 1)
    inside = sizes[:VOCABULARY].sum()
    sizes[VOCABULARY] = total - inside

    model = _trained(RecurrentModel.new(sizes), vocabulary, learned, total, read_words)
    # Row numbers depend on how the rows are dealt, so they are given once and then only read.
    scored = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _score(spark.sparkContext.broadcast((vocabulary, model))),
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, n_outside bigint, "
        "logs double, outside_logs double, network double, rare array<bigint>",
    )
    scored = written(scored, "text-scores")
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    more_logs, more_known = F.coalesce("more_logs", F.lit(0.0)), F.coalesce("more_known", F.lit(0))
    # Words outside the network's vocabulary share its last class by their counts, one of them unseen.
    outside = (total - inside) + (distinct - int((vocabulary.numbers < VOCABULARY).sum())) + 1
    return (
        scored.drop("rare")
        .join(rest, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + more_known).alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (F.col("logs") + more_logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
            (
                F.col("network") + F.col("outside_logs") + more_logs - F.col("n_outside") * float(np.log10(outside))
            ).alias("score"),
        )
    )
