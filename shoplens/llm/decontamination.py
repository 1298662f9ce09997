"""Finding benchmark items inside documents.

Windows as long as an item, in words, slide over every document. A window's SimHash
is looked up among the items' in a multi-index of four 16-bit blocks: two fingerprints
within 19 bits agree in one block up to 4 bits, and all such block values are indexed,
so none is missed. The weighted similarity of the five-word shingles then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shingles import SHINGLE_WORDS, shingle_hashes, text_slices, word_hashes
from shoplens.sources.tables import written

# Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 1000
SIMILARITY = 0.75
RADIUS, BLOCKS = 19, 4
_BLOCK_RADIUS = RADIUS // BLOCKS
_NEAR = np.array([sum(1 << b for b in c) for k in range(_BLOCK_RADIUS + 1) for c in combinations(range(16), k)], np.uint16)
_SPARSE_BITS = 22


def _signed_bits(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of weighted +1/-1 bits, one row more than shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64) * 2 - 1
    return np.concatenate([np.zeros((1, 64)), np.cumsum(bits * weights[:, None], axis=0)])


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


class BenchmarkIndex:
    """Shingles, weights and block index of some benchmark items, in under 100 MB.

    ``counted`` has each of their shingles with the number of items in the whole benchmark that
    hold it, of ``total`` items.
    """

    def __init__(self, ids: list[int], texts: list[str], counted: dict[int, int], total: int):
        words, at = word_hashes(pa.array(texts, pa.string()))
        shingles, starts = shingle_hashes(words, at)
        long_enough = [i for i in range(len(ids)) if at[i + 1] - at[i] >= SHINGLE_WORDS]
        self.ids = [ids[i] for i in long_enough]
        self.lengths = np.array([at[i + 1] - at[i] for i in long_enough], np.int64)
        runs = [shingles[starts[i] : starts[i + 1]] for i in long_enough]
        self.sets = [np.unique(r) for r in runs]
        known = np.concatenate(self.sets) if self.sets else np.empty(0, np.uint64)
        self.known = np.unique(known)
        # Shingles of many items say less; one that the item lacks counts as if one item had it.
        self.unseen = float(np.log1p(total))
        self.weights = np.log1p(total / np.array([counted[s] for s in self.known.view(np.int64).tolist()], np.float64))
        self.sparse = np.zeros(1 << _SPARSE_BITS, bool)
        self.sparse[self.known >> np.uint64(64 - _SPARSE_BITS)] = True
        self.totals = np.array([self.weigh(s).sum() for s in self.sets])
        prints = [_fingerprints(_signed_bits(r, self.weigh(r))[-1:]) for r in runs]
        self.prints = np.concatenate(prints) if prints else np.empty(0, np.uint64)
        near = self.prints.view(np.uint16).reshape(-1, BLOCKS)[:, :, None] ^ _NEAR
        self.blocks = []
        for k in range(BLOCKS):
            order = np.argsort(near[:, k].ravel(), kind="stable")
            self.blocks.append((near[:, k].ravel()[order], (order // len(_NEAR)).astype(np.int32)))

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Weight of each shingle, 0 where no item has it."""
        out = np.zeros(len(shingles))
        maybe = np.flatnonzero(self.sparse[shingles >> np.uint64(64 - _SPARSE_BITS)])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
            found = self.known[place] == shingles[maybe]
            out[maybe[found]] = self.weights[place[found]]
        return out

    def near_items(self, window_prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item whose fingerprints are within the radius."""
        windows, found = [], []
        for (values, items), part in zip(self.blocks, window_prints.view(np.uint16).reshape(-1, BLOCKS).T):
            first = np.searchsorted(values, part)
            n = np.searchsorted(values, part, side="right") - first
            window = np.repeat(np.arange(len(part)), n)
            windows.append(window)
            found.append(items[np.arange(len(window)) + np.repeat(first - np.cumsum(n) + n, n)])
        pairs = np.unique(np.concatenate(windows) * len(self.prints) + np.concatenate(found))
        window, item = np.divmod(pairs, len(self.prints))
        near = np.bitwise_count(self.prints[item] ^ window_prints[window]) <= RADIUS
        return window[near], item[near]

    def similarity(self, shingles: np.ndarray, item: int) -> float:
        own = np.unique(shingles)
        shared = np.isin(own, self.sets[item], assume_unique=True)
        return self.weigh(own[shared]).sum() / (self.totals[item] + self.unseen * (~shared).sum())

    def find(self, shingles: np.ndarray, weights: np.ndarray) -> dict[int, tuple[float, int]]:
        """Best similarity and first word per item that a document's windows match."""
        reach = np.concatenate([[0.0], np.cumsum(weights)])
        windows = []
        for length in np.unique(self.lengths):
            size = min(int(length) - SHINGLE_WORDS + 1, len(shingles))
            # Known shingles of a window must reach the similarity times the item's weight.
            held = reach[size:] - reach[: len(reach) - size]
            starts = np.flatnonzero(held >= SIMILARITY * self.totals[self.lengths == length].min() - 1e-9)
            windows.append(np.stack([starts, np.full_like(starts, size), np.full_like(starts, length)]))
        starts, sizes, lengths = np.concatenate(windows, axis=1)
        best: dict[int, tuple[float, int]] = {}
        if not len(starts):
            return best
        sums = _signed_bits(shingles, weights)
        for window, item in zip(*self.near_items(_fingerprints(sums[starts + sizes] - sums[starts]))):
            if self.lengths[item] == lengths[window]:
                start = int(starts[window])
                alike = self.similarity(shingles[start : start + sizes[window]], item)
                if alike >= SIMILARITY - 1e-9 and alike > best.get(int(item), (0.0, 0))[0]:
                    best[int(item)] = (float(alike), start)
        return best


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingles of each item, and one null for the item itself; nothing for short items."""
    for batch in text_slices(batches, "text"):
        words, at = word_hashes(batch.column("text"))
        shingles, starts = shingle_hashes(words, at)
        for row in np.flatnonzero(np.diff(at) >= SHINGLE_WORDS):
            own = np.unique(shingles[starts[row] : starts[row + 1]]).view(np.int64).tolist()
            part = pa.array([batch.column("part")[int(row)].as_py()] * (len(own) + 1), pa.int64())
            yield pa.RecordBatch.from_arrays([part, pa.array([None, *own], pa.int64())], ["part", "shingle"])


def _search(index) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        least = SIMILARITY * items.totals.min() if len(items.totals) else np.inf
        for batch in text_slices(batches, "text"):
            shingles, bounds = shingle_hashes(*word_hashes(batch.column("text")))
            weights = items.weigh(shingles)
            reach = np.concatenate([[0.0], np.cumsum(weights)])
            found = []
            for row in np.flatnonzero(reach[bounds[1:]] - reach[bounds[:-1]] >= least - 1e-6):
                part = slice(bounds[row], bounds[row + 1])
                doc_id = batch.column("doc_id")[int(row)].as_py()
                for item, (alike, start) in items.find(shingles[part], weights[part]).items():
                    found.append((doc_id, items.ids[item], start, int(items.lengths[item]), alike))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(),) * 4 + (pa.float64(),))],
                    ["doc_id", "item_id", "start_word", "words", "similarity"],
                )

    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Benchmark items that documents contain, whole or slightly changed.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Returns doc_id, item_id, start_word (from 0), words (the item's length)
    and similarity (0.75 or more) of each item's best window in a document. Null and
    empty texts match nothing, nor do items of fewer than five words, which have no
    five-word shingle. The benchmark is searched for in passes of ``items_per_pass``
    items, so only a bounded part of it is ever held in memory. Shingles are weighted by how many
    items of the whole benchmark have them, so a similarity doesn't depend on the passes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    passes = max(1, -(-items.count() // items_per_pass))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    shingles = written(items.select("part", "text").mapInArrow(_item_shingles, "part bigint, shingle bigint"), "item-shingles")
    total = shingles.where("shingle is null").count()
    counts = shingles.where("shingle is not null").groupBy("shingle").agg(F.count("*").alias("items"))
    schema = "doc_id bigint, item_id bigint, start_word bigint, words bigint, similarity double"
    found = None
    for k in range(passes):
        rows = items.where(F.col("part") == k).collect()
        own = counts.join(shingles.where(F.col("part") == k), "shingle", "left_semi").toArrow()
        counted = dict(zip(own.column("shingle").to_pylist(), own.column("items").to_pylist()))
        index = BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], counted, total)
        part = docs.mapInArrow(_search(spark.sparkContext.broadcast(index)), schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without a doc_id are kept."""
    leaked = find_benchmark_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
