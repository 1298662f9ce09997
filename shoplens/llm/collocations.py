"""Phrases whose words occur together more often than apart, by prefix-free parsing.

Texts are parsed into pieces at punctuation, and long pieces into chunks: a chunk ends
where three words have a hash divisible by ``TRIGGER``, and the next one begins with the
same three. Equal passages therefore give equal chunks wherever they stand. Phrases are
counted in the dictionary of distinct chunks, weighted by how often each was parsed; one
within an overlap counts for the later chunk alone.

Phrases are counted by length. A phrase can only be frequent if both phrases that it holds
of one word less are, which a bit filter of fixed size tells every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shingles import mix, text_bytes, text_slices, word_hashes
from shoplens.sources.tables import written

LONGEST = 4
OVERLAP = LONGEST - 1
TRIGGER = 32
SCORE_SCALE = 2_000_000
FILTER_BITS = 1 << 26
_SPREAD = 64
_SPACE, _BREAK = 32, 10
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_classes() -> np.ndarray:
    """What each byte becomes: small letters, spaces between words, line feeds between pieces."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[9] = _SPACE
    table[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
    return table


_CLASSES = _byte_classes()


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as strings; they may overlap."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[at]))]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, their words one space apart, and the text each is from."""
    data, bounds = text_bytes(texts)
    data = _CLASSES[data]
    solid = (data != _SPACE) & (data != _BREAK)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = solid[edges]
    words = np.flatnonzero(begins)
    row = np.searchsorted(bounds, words, side="right") - 1
    part = np.searchsorted(np.flatnonzero(data == _BREAK), words)
    first = np.ones(len(words), bool)
    first[1:] = (row[1:] != row[:-1]) | (part[1:] != part[:-1])
    kept = solid
    kept[words[~first] - 1] = True
    starts = np.cumsum(kept)[words[first]] - 1
    flat = data[kept]
    return _strings(flat, starts, np.append(starts[1:], len(flat))[: len(starts)]), row[first]


def _word_places(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the pieces, where each word begins and ends in them, its hash, and where each piece's words begin."""
    data, offsets = text_bytes(pieces)
    hashes, bounds = word_hashes(pieces)
    spaces = np.flatnonzero(data == _SPACE)
    starts = np.sort(np.concatenate([offsets[:-1], spaces + 1]))
    ends = np.sort(np.concatenate([offsets[1:], spaces]))
    return data, starts, ends, hashes, bounds


def _windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that begin at each word."""
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    total = padded[: len(hashes)] * _FACTORS[0]
    for k in range(1, size):
        total += padded[k : k + len(hashes)] * _FACTORS[k]
    return mix(total)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        pieces, row = _pieces(batch.column("text"))
        data, starts, ends, hashes, bounds = _word_places(pieces)
        if not len(hashes):
            continue
        piece = np.repeat(np.arange(len(pieces)), np.diff(bounds))
        place = np.arange(len(hashes))
        triggers = _windows(hashes, OVERLAP) % np.uint64(TRIGGER) == 0
        cut = triggers & (place + OVERLAP < bounds[piece + 1])
        cut[bounds[:-1]] = True
        first = np.flatnonzero(cut)
        following = np.append(first[1:], len(hashes))
        closed = following == bounds[piece[first] + 1]
        last = np.where(closed, following, following + OVERLAP) - 1
        chunks = _strings(data, starts[first], ends[last])
        columns = [batch.column("lang").take(pa.array(row[piece[first]])), chunks.cast(pa.string()), pa.array(following - first)]
        # Chunks repeated within the slice leave it once.
        counted = pa.table(columns, ["lang", "chunk", "own"]).append_column("n", pa.array(np.ones(len(first), np.int64)))
        counted = counted.group_by(["lang", "chunk", "own"]).aggregate([("n", "sum")]).rename_columns(["lang", "chunk", "own", "n"])
        yield from counted.to_batches()


def _language_hashes(langs: pa.Array) -> np.ndarray:
    """One hash for each row's language."""
    coded = langs.dictionary_encode()
    # Values are wrapped by a word, so that each has exactly one hash, whatever white space it holds.
    names = pa.array([f"_{s.encode().hex()}" for s in coded.dictionary.to_pylist()], pa.string())
    return word_hashes(names)[0][coded.indices.to_numpy()]


def _filter_bits(langs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return mix(langs ^ windows) & np.uint64(FILTER_BITS - 1)


def _count(size: int, frequent) -> callable:
    """Phrases of ``size`` words in chunks, by weight; ``frequent`` filters those of one word less."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "chunk"):
            data, starts, ends, hashes, bounds = _word_places(batch.column("chunk"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            place = np.arange(len(hashes))
            counts = place + size <= bounds[row + 1]
            counts &= place < (bounds[:-1] + batch.column("own").to_numpy())[row]
            if frequent is not None:
                bits = _filter_bits(_language_hashes(batch.column("lang"))[row], _windows(hashes, size - 1))
                known = frequent.value[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63)) & np.uint64(1) == 1
                counts &= known & np.append(known[1:], False)
            at = np.flatnonzero(counts)
            phrases = _strings(data, starts[at], ends[at + size - 1]).cast(pa.string())
            columns = [batch.column("lang").take(pa.array(row[at])), phrases, batch.column("n").take(pa.array(row[at]))]
            counted = pa.table(columns, ["lang", "phrase", "f"]).group_by(["lang", "phrase"]).aggregate([("f", "sum")])
            yield from counted.rename_columns(["lang", "phrase", "f"]).to_batches()

    return run


def _mark(size: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "phrase"):
            hashes, bounds = word_hashes(batch.column("phrase"))
            bits = _filter_bits(_language_hashes(batch.column("lang")), _windows(hashes, size)[bounds[:-1]])
            marks = np.uint64(1) << (bits & np.uint64(63))
            yield pa.RecordBatch.from_arrays(
                [pa.array((bits >> np.uint64(6)).astype(np.int64)), pa.array(marks.view(np.int64))], ["word", "marks"]
            )

    return run


def _frequent_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """Bit filter of phrases: ``FILTER_BITS`` bits, however many phrases there are."""
    marks = phrases.mapInArrow(_mark(size), "word bigint, marks bigint").groupBy("word").agg(F.bit_or("marks").alias("marks"))
    table = marks.toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[table.column("word").to_numpy()] = table.column("marks").to_numpy().view(np.uint64)
    return bits


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """All phrases of one to four words that occur at least ``least`` times: lang, phrase, size and f."""
    context = chunks.sparkSession.sparkContext
    levels, frequent = [], None
    for size in range(1, LONGEST + 1):
        counted = chunks.mapInArrow(_count(size, frequent), "lang string, phrase string, f bigint")
        counted = counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
        level = written(counted.withColumn("size", F.lit(size)), f"phrases-{size}")
        levels.append(level)
        if size < LONGEST:
            frequent = context.broadcast(_frequent_filter(level.select("lang", "phrase"), size))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def _exact(name: str):
    return F.col(name).cast("decimal(20,0)")


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """The best phrases of two to four words in each language.

    ``docs`` needs text and lang (null: ``und``); other columns are ignored. A-Z count as a-z. Words
    lie between spaces and tabs; phrases don't reach over ``.,;:!?`` or line ends. Null and empty
    texts hold no words.

    A phrase that occurs ``a`` >= ``least`` times is cut in two where that makes it look
    weakest: its score is the smallest 2,000,000 * a / (l + r), rounded down, with l and r the occurrences of
    the parts (the first such cut). Phrases that lie within a longer one are dropped if that has at least
    ``absorbed`` percent of their occurrences. Returns the first ``top`` of each language by score,
    occurrences and phrase: lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    parsed = texts.where("text is not null").mapInArrow(_parse, "lang string, chunk string, own bigint, n bigint")
    chunks = written(parsed.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")), "phrase-chunks")
    sizes = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    counts = phrase_counts(chunks, least)

    def joined(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    within = (
        phrases.where("size > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
        .groupBy("lang", joined(F.col("first"), F.col("length")).alias("phrase"))
        .agg(F.max("f").alias("longer"))
    )
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = (
        cuts.join(lefts, ["lang", "left"])
        .join(rights, ["lang", "right"])
        .withColumn("parts", _exact("l") + _exact("r"))
        .withColumn("scaled", _exact("a") * F.lit(SCORE_SCALE).cast("decimal(7,0)"))
        .withColumn("score", F.expr("scaled div parts"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .join(within, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * absorbed))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are ranked in shares first, so that no task sees them all.
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(sizes), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
