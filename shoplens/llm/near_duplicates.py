"""Near-duplicate documents by MinHash bands and odd sketches.

Each document's set of five-word shingles is sampled by 256 MinHashes. Half of
them form 32 bands of four, whose equality proposes pairs; all of them are folded
into a parity bitmap of 512 bits (an odd sketch). The population count of two
bitmaps' XOR estimates the similarity of a proposed pair closely where it is
high, so few pairs reach the exact comparison of the full sets. Two sets at the
threshold of 0.75 share a band with probability 1 - 5e-6.

Work stays near-linear in hot groups: equal sets are merged first, every band's
documents are compared with one random member of the band, and only documents
that are then still in different groups are compared with each other. A crowded band
is dealt over pieces for that, and each two pieces meet in a group of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.shingles import mix, shingle_hashes, text_slices, word_hashes
from shoplens.sources.tables import written

SAMPLES = 256
BANDS, BAND_ROWS = 32, 4
SKETCH_WORDS = 8
SIMILAR_PERCENT = 75
# An estimate this far below the threshold is over four standard deviations off.
ESTIMATE_MARGIN = 0.13
# Documents of one band that are compared with as many others in one group, about.
PIECE = 1024

_RANDOM = np.random.default_rng(20240502)
_FACTORS = _RANDOM.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)


def minhashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of MinHashes per set; ``starts`` says where each (non-empty) set begins."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((SAMPLES, len(starts)), np.uint32)
    value = np.empty_like(short)
    for k in range(SAMPLES):
        np.bitwise_xor(short, _MASKS[k], out=value)
        np.multiply(value, _FACTORS[k], out=value)
        out[k] = np.minimum.reduceat(value, starts)
    return out.T


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples: each one flips the bit that it and its place hash to."""
    spot = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    spot = (spot % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    bits = np.zeros((len(samples), 64 * SKETCH_WORDS), np.uint8)
    np.bitwise_xor.at(bits, (np.arange(len(samples))[:, None], spot), 1)
    return np.packbits(bits, axis=1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        shingles, bounds = shingle_hashes(*word_hashes(batch.column("text")))
        sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes)}
        lists: dict[str, list] = {"set_key": [None] * len(sets), "bands": [None] * len(sets), "sketch": [None] * len(sets)}
        if len(full):
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            flat = np.concatenate([sets[i] for i in full])
            keys = np.stack([np.add.reduceat(mix(flat ^ np.uint64(salt)), starts) for salt in (1, 2)], axis=1)
            samples = minhashes(flat, starts)
            rows = samples[:, : BANDS * BAND_ROWS].reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + rows[:, :, k])
            for name, values in (("set_key", keys), ("bands", bands), ("sketch", odd_sketches(samples))):
                for i, row in zip(full, values.view(np.int64)):
                    lists[name][i] = row
        for name, values in lists.items():
            columns[name] = pa.array(values, pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict(columns)


def estimated_similarity(a, b):
    """Similarity of two sets estimated from their odd sketches (columns)."""
    n = 64.0 * SKETCH_WORDS
    odd = sum(F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_WORDS))
    different = -n / 2 * F.log(F.greatest(1 - 2 * odd / n, F.lit(1e-9)))
    # `different` of 2 * SAMPLES samples lie in one sketch only.
    return 1 - different / (2 * SAMPLES)


def _may_be_similar(a: str, b: str):
    low = SIMILAR_PERCENT / 100
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    near = estimated_similarity(F.col(f"{a}.sketch"), F.col(f"{b}.sketch")) >= low - ESTIMATE_MARGIN
    return (100 * F.least(*sizes) >= SIMILAR_PERCENT * F.greatest(*sizes)) & near


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(text_slices(batches, "a_text"), "b_text"):
        sides = [shingle_hashes(*word_hashes(batch.column(f"{x}_text"))) for x in "ab"]
        linked = []
        for row in range(batch.num_rows):
            a, b = (np.unique(s[at[row] : at[row + 1]]) for s, at in sides)
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(both > 0 and 100 * both >= SIMILAR_PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        shingles, bounds = shingle_hashes(*word_hashes(batch.column("text")))
        sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.list_(pa.int64()))})


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; ``texts`` has one text per doc_id."""
    a, b = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_text", "b_text").mapInArrow(_confirm, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of near-duplicates of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, n_shingles (distinct shingles), component_id (smallest doc_id that
    chains of similar documents reach) and kept (it is that document). Documents
    without text or words have no shingles and stand alone. Rows that share a
    doc_id count as one document of a group; a null doc_id is never a group's id
    unless all its members have none, and such rows are kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, n_shingles bigint, set_key array<bigint>, bands array<bigint>, sketch array<bigint>"
    signed = written(docs.mapInArrow(_signatures, schema), "signatures")

    keyed = signed.select("doc_id", "n_shingles", F.col("set_key")[0].alias("k0"), F.col("set_key")[1].alias("k1"))
    same = keyed.where("k0 is not null").groupBy("k0", "k1").agg(F.min("doc_id").alias("first_id"))
    members = written(keyed.join(same, ["k0", "k1"], "left").drop("k0", "k1"), "set-members")
    first = members.where("doc_id = first_id").select("doc_id").distinct()
    nodes = written(
        signed.join(first, "doc_id", "left_semi").select("doc_id", "n_shingles", "bands", "sketch"), "distinct-sets"
    )
    sketches = nodes.select("doc_id", "n_shingles", "sketch")
    in_bands = nodes.select("doc_id", F.explode("bands").alias("band"))
    pivots = in_bands.groupBy("band").agg(
        F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("a"), F.count("*").alias("n")
    )
    shared = written(
        in_bands.join(pivots.where("n > 1").select("band", "a"), "band").select("band", "doc_id", "a"), "shared-bands"
    )
    stars = shared.where("a <> doc_id").select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b"))
    near = written(
        stars.distinct()
        .join(sketches.select(F.col("doc_id").alias("a"), F.struct("n_shingles", "sketch").alias("x")), "a")
        .join(sketches.select(F.col("doc_id").alias("b"), F.struct("n_shingles", "sketch").alias("y")), "b")
        .where(_may_be_similar("x", "y"))
        .select("a", "b"),
        "similar-pairs",
    )
    wanted = shared.select("doc_id").distinct()
    texts = written(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared-texts")
    links = written(confirmed_links(near, texts), "links")
    groups = connected_components(links)

    # Documents of one band that are still apart: every such pair is looked at, and
    # compared in full inside the join, so that only links leave it.
    placed = shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    mixed = placed.groupBy("band").agg(
        F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.ceil(F.count("*") / PIECE).cast("int").alias("pieces")
    )
    apart = written(placed.join(mixed.where("low < high").select("band", "pieces"), "band"), "bands-apart")
    sets = texts.join(apart.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        _full_sets, "doc_id bigint, shingles array<bigint>"
    )
    full = written(sketches.join(sets, "doc_id"), "full-sets")
    own, all_pieces = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    x = apart.withColumn("row", own).withColumn("column", all_pieces).join(full, "doc_id").alias("x")
    y = apart.withColumn("column", own).withColumn("row", all_pieces).join(full, "doc_id").alias("y")
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    alike = 100 * both >= SIMILAR_PERCENT * (F.col("x.n_shingles") + F.col("y.n_shingles") - both)
    met = (F.col(f"x.{name}") == F.col(f"y.{name}") for name in ("band", "row", "column"))
    others = reduce(and_, met) & (F.col("x.component_id") < F.col("y.component_id"))
    more = x.join(y, others & _may_be_similar("x", "y") & alike).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")
    )
    groups = connected_components(links.unionByName(more))
    component = F.coalesce("component_id", "first_id", "doc_id")
    return (
        members.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they were.

    Rows without a doc_id are kept; of rows that repeat a kept doc_id all stay.
    """
    dropped = near_duplicate_groups(docs).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(dropped.distinct(), "doc_id", "left_anti").select(*docs.columns)
