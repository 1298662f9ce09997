"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id per vertex.

    ``edges`` has bigint columns ``a`` and ``b`` (in any order and with repeats;
    null ends are ignored). Returns ``id`` and ``component_id`` for every vertex
    that has an edge to another vertex; others are their own component.

    Each round every vertex points to its smallest neighbour, pointers are
    followed twice, and edges are redrawn between the vertices pointed to, until
    none is left. Minimums are combined before the shuffle, so a vertex with very
    many edges is no burden, and nothing is gathered on the driver.
    """
    left = written(_clean(edges), "component-edges")
    labels = None
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to"))
        nearest = written(nearest, "component-pointers")
        further = nearest.select(F.col("id").alias("to"), F.col("to").alias("next"))
        pointers = written(
            nearest.join(further, "to", "left").select("id", F.coalesce("next", "to").alias("to")), "component-pointers"
        )
        if labels is None:
            labels = pointers.withColumnRenamed("to", "component_id")
        else:
            moved = pointers.select(F.col("id").alias("component_id"), "to")
            labels = labels.join(moved, "component_id", "left").select(
                "id", F.coalesce("to", "component_id").alias("component_id")
            )
        labels = written(labels, "component-labels")
        a, b = (pointers.select(F.col("id").alias(x), F.col("to").alias(f"{x}_to")) for x in "ab")
        redrawn = left.join(a, "a").join(b, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        left = written(_clean(redrawn), "component-edges")
    if labels is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return labels


def _clean(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
