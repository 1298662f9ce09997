"""Language of texts by Bloom filters over character n-grams, one filter per language.

The filters are bit-sliced: they share one array of slots, and each slot holds a mask
with one bit per language. Looking up an n-gram therefore gives all languages that
contain it at once. A text's n-grams are counted per language, the hits that a filter
gives by chance are taken off, and the language with the most is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shingles import mix, text_bytes, text_slices
from shoplens.sources.tables import written

# Lengths of n-grams, in bytes of UTF-8. The shortest text, one letter, has three with its spaces.
LENGTHS = (3, 4)
# A language contains an n-gram that makes up this share of its training text ...
LEAST_SHARE = 1e-5
# ... and this part of the n-gram's share in the language that uses it most.
LEAST_PART = 0.1
PROBES = 4
SLOTS_PER_GRAM = 8
UNDETERMINED = "und"
_BLOCK = 1 << 20


def _letters(texts: pa.Array) -> pa.Array:
    """Words of letters in lower case, with one space before and behind each; nothing without a letter."""
    texts = texts.cast(pa.string()).fill_null("")
    words = pc.replace_substring_regex(pc.utf8_lower(pc.utf8_normalize(texts, "NFC")), r"[^\pL\pM]+", " ")
    words = pc.binary_join_element_wise(" ", pc.utf8_trim(words, " "), " ", "")
    return pc.if_else(pc.match_substring_regex(texts, r"\pL"), words, "")


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All n-grams of the texts' letters in blocks: each as a number, and the text it lies in."""
    data, bounds = text_bytes(_letters(texts))
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    for n in LENGTHS:
        for start in range(0, len(data) - n + 1, _BLOCK):
            stop = min(start + _BLOCK, len(data) - n + 1)
            code = np.zeros(stop - start, np.uint64)
            for k in range(n):
                code = code << np.uint64(8) | data[start + k : stop + k]
            inside = row[start:stop] == row[start + n - 1 : stop + n - 1]
            yield code[inside], row[start:stop][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        langs = batch.column("lang").dictionary_encode()
        of_row = langs.indices.to_numpy().astype(np.uint64) << np.uint64(32)
        for codes, rows in _grams(batch.column("text")):
            keys, n = np.unique(of_row[rows] | codes, return_counts=True)
            own = langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            grams = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([own, pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``masks[slot]`` has a bit for each language, 64 to a column."""

    languages: list[str]
    masks: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        """From pairs of an n-gram and the number of a language that contains it."""
        most = np.bincount(owners, minlength=1).max() if len(owners) else 1
        slots = 1 << int(np.ceil(np.log2(max(most, 1) * SLOTS_PER_GRAM)))
        out = cls(languages, np.zeros((slots, -(-len(languages) // 64)), np.uint64), np.zeros(len(languages)))
        for slot in out.slots(grams.astype(np.uint64)):
            np.bitwise_or.at(out.masks, (slot, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        for i in range(len(languages)):
            out.false_hits[i] = out.has(out.masks, i).mean() ** PROBES
        return out

    def slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        hashed = mix(grams)
        step = hashed >> np.uint64(32) | np.uint64(1)
        for k in range(PROBES):
            yield (hashed + np.uint64(k) * step & np.uint64(len(self.masks) - 1)).astype(np.int64)

    @staticmethod
    def has(masks: np.ndarray, language: int) -> np.ndarray:
        return masks[:, language // 64] >> np.uint64(language % 64) & np.uint64(1) == 1

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Masks of the languages that contain each n-gram."""
        first, *others = self.slots(grams)
        found = self.masks[first]
        for slot in others:
            found &= self.masks[slot]
        return found

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Part of each text's n-grams that each language contains, and the number of n-grams."""
        hits, n = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for codes, rows in _grams(texts):
            found = self.containing(codes)
            n += np.bincount(rows, minlength=len(texts))
            for i in range(len(self.languages)):
                hits[i] += np.bincount(rows[self.has(found, i)], minlength=len(texts))
        by_chance = self.false_hits[:, None]
        return np.clip((hits / np.maximum(n, 1) - by_chance) / (1 - by_chance), 0, 1), n


def learn_languages(examples: DataFrame) -> LanguageFilters:
    """Filters from texts with a known ``lang``; rows without one, or without letters, teach nothing.

    All texts are counted. A filter holds at most 1 / ``LEAST_SHARE`` n-grams of each length and
    language, however long the texts are, so the filters are small enough for every task.
    """
    known = examples.where("lang is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    counted = known.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = written(counted, "language-ngrams")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    # The language with the most text comes first, and so wins ties.
    languages = [r.lang for r in totals.orderBy(F.desc("total"), "lang").collect()]
    shares = counted.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    kept = shares.where(F.col("share") >= LEAST_SHARE).join(most, "gram").where(F.col("share") >= LEAST_PART * F.col("most"))
    table = kept.select("gram", "lang").toArrow()
    owners = pc.index_in(table.column("lang"), pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    return LanguageFilters.of(languages, table.column("gram").to_numpy(), owners)


def _identify(shared) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        names = pa.array([*filters.languages, UNDETERMINED], pa.string())
        for batch in text_slices(batches, "text"):
            shares, n = filters.shares(batch.column("text"))
            if filters.languages:
                best = np.where(n > 0, shares.argmax(axis=0), len(filters.languages))
                score = np.where(n > 0, shares.max(axis=0), 0.0)
            else:
                best, score = np.zeros(len(n), np.int64), np.zeros(len(n))
            others = [batch.column(c) for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*others, names.take(pa.array(best)), pa.array(score)],
                [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Most likely language of each whole text: doc_id, lang_pred and score, one row per row.

    ``docs`` needs doc_id and text; other columns are ignored. ``score`` (0 to 1) is the part of
    the text's n-grams that the language contains. Texts that are null or have no letter are
    ``und``, score 0; so are all texts if no language was learned. Ties go to the language
    with the most training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_identify(shared), "doc_id bigint, lang_pred string, score double")
