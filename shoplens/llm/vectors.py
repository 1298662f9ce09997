"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction put together from three random codewords, one for each third
of the (randomly rotated) space. A vector belongs to all filters whose direction it
comes nearly as close to as to its closest one; the product structure lets those be
listed without trying all. Codewords grow with the square root of the number of vectors,
which keeps the comparisons for each vector about level.
Vectors that are near each other share filters, and are compared there in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.sources.tables import written

PARTS = 3
# Codewords of each part for a table of that many vectors; smaller tables have as many.
CODEWORDS, CODEWORDS_FOR = 32, 10_000
SPACE_DIMENSIONS = 64
# How far a filter's cosine may lie below that of the closest filter, in standard
# deviations of a random direction's cosine. A vector then has 20 filters of 32 codewords, 80 of 320.
CAP_DEPTH = 0.4
# Vectors of one filter that are compared in one piece at most.
PIECE = 1024


def codewords_for(vectors: int) -> int:
    """Codewords of each part for a table of so many vectors."""
    return round(CODEWORDS * max(1.0, vectors / CODEWORDS_FOR) ** 0.5)


@cache
def _directions(dimensions: int, codewords: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A rotation into a space of at least 64 dimensions, and the codewords of its parts."""
    random = np.random.default_rng(dimensions)
    space = max(dimensions, SPACE_DIMENSIONS)
    rotation = np.linalg.qr(random.normal(size=(space, dimensions)))[0]
    books = [random.normal(size=(codewords, len(p))) for p in np.array_split(np.arange(space), PARTS)]
    return rotation, [b / np.linalg.norm(b, axis=1, keepdims=True) / np.sqrt(PARTS) for b in books]


def filters_of(units: np.ndarray, codewords: int = CODEWORDS) -> list[np.ndarray]:
    """For each unit vector the sorted numbers of all filters it comes close to.

    Vectors of another length have filters of their own.
    """
    rotation, books = _directions(units.shape[1], codewords)
    parts = np.split(units @ rotation.T, np.cumsum([b.shape[1] for b in books])[:-1], axis=1)
    row, number = np.arange(len(units)), np.full(len(units), units.shape[1], np.int64)
    # What a filter may still lose against the closest one, after the codewords chosen so far.
    left = np.full(len(units), CAP_DEPTH / np.sqrt(len(rotation)))
    for part, book in zip(parts, books):
        near = part @ book.T
        loss = near.max(axis=1, keepdims=True) - near
        hit, k = np.nonzero(loss[row] <= left[:, None])
        left = left[hit] - loss[row[hit], k]
        row, number = row[hit], number[hit] * codewords + k
    return np.split(number, np.searchsorted(row, np.arange(1, len(units))))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(codewords: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                vectors = batch.column("embedding")
                values = vectors.flatten().to_numpy()
                lengths = vectors.value_lengths().to_numpy()
                begins = np.cumsum(lengths) - lengths
                placed: list = [None] * len(vectors)
                for n in np.unique(lengths):
                    rows = np.flatnonzero(lengths == n)
                    units = _units(values[begins[rows][:, None] + np.arange(n)])
                    for i, f in zip(rows, filters_of(units, codewords)):
                        placed[i] = f
                yield batch.append_column("filters", pa.array(placed, pa.list_(pa.int64())))

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of equal keys in sorted rows, whatever batches they are spread over."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        marks = np.stack([table.column(k).to_numpy() for k in keys])
        edges = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *edges[:-1]], edges):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-1] if len(edges) else 0).combine_chunks()
    if rest is not None and len(rest):
        yield rest


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row that each row reaches over the links."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["filter", "low", "high"]):
            if len(group) < 2:
                continue
            ids, copies = (group.column(c).to_numpy() for c in ("vec_id", "copies"))
            vectors = group.column("embedding").combine_chunks()
            units = _units(vectors.flatten().to_numpy().reshape(len(group), -1))
            linked = units @ units.T >= least
            np.fill_diagonal(linked, False)
            piece = group.column("piece").to_numpy()
            if group["low"][0].as_py() != group["high"][0].as_py():
                linked &= piece[:, None] != piece[None, :]
            near = np.flatnonzero(linked.any(axis=1))
            if not len(near):
                continue
            linked = linked[np.ix_(near, near)]
            root = near[_local_roots(linked)]
            # A pair counts at the first filter that both vectors belong to.
            mine = group["filter"][0].as_py()
            earlier = [f[f < mine] for f in (group["filters"][int(i)].values.to_numpy() for i in near)]
            names, column = np.unique(np.concatenate(earlier), return_inverse=True)
            member = np.zeros((len(near), len(names)), np.float32)
            member[np.repeat(np.arange(len(near)), [len(f) for f in earlier]), column] = 1
            counts = (linked & (member @ member.T == 0)) @ copies[near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[near]), pa.array(ids[root]), pa.array(counts.astype(np.int64))], ["a", "b", "n"]
            )

    return run


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links of each vector to others at a cosine of at least ``cosine``, and its group.

    ``vectors`` needs vec_id and embedding (an array of numbers); other columns are
    ignored. Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable) and kept (it is that one), one row per row. Vectors
    that are null, empty, zero or hold null or non-finite numbers are linked with
    nothing, nor are vectors of different length. Every link found is confirmed in
    double precision; the filters find over 99 % of pairs right at 0.95 and more above.

    Equal vectors are merged first and counted by number. A crowded filter is
    compared in pieces, of which no task holds more than two.
    """
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    schema = "embedding array<double>, vec_id bigint, copies bigint, filters array<bigint>"
    placed = written(distinct.mapInArrow(_place(codewords_for(vectors.count())), schema), "vectors-in-filters")

    listed = placed.select("vec_id", F.explode("filters").alias("filter"))
    crowds = listed.groupBy("filter").count().where("count > 1")
    pieces = crowds.select("filter", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int")
    spread = (
        listed.join(pieces, "filter")
        .withColumn("piece", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("vec_id", "filter", "piece", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
    )
    compared = (
        spread.join(placed, "vec_id")
        .repartition("filter", "low", "high")
        .sortWithinPartitions("filter", "low", "high")
        .mapInArrow(_compare(cosine), "a bigint, b bigint, n bigint")
    )
    compared = written(compared, "vector-links")
    groups = connected_components(compared.select("a", "b")).withColumnRenamed("id", "first_id")
    counts = compared.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    firsts = (
        placed.select("embedding", F.col("vec_id").alias("first_id"), "copies")
        .join(counts, "first_id", "left")
        .join(groups, "first_id", "left")
    )
    links = F.when(usable, F.coalesce("n", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    component = F.when(usable, F.coalesce("component_id", "first_id")).otherwise(F.col("vec_id"))
    return (
        rows.join(firsts, "embedding", "left")
        .select("vec_id", links.cast("bigint").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
