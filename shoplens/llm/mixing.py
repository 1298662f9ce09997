"""Mixing document sources to target weights, to the word.

Documents get hash-random keys. Word counts are summed per source and range of
keys, prefix sums of those few sums find the range in which a source's budget
ends, and only that range is sorted to find the exact document. Deciding what
every other document contributes then needs no shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.broadcast import broadcast_if_small
from shoplens.sources.tables import written

SPACE = r"\x20\x09-\x0D"
# Key ranges per source: the top 12 bits of a 64-bit key.
_RANGE_SHIFT = 52


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and ``\\t\\n\\v\\f\\r`` (null: 0)."""
    no_lead = F.ltrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.length(F.regexp_replace(no_lead, f"[^{SPACE}]+[{SPACE}]*", "x")).cast("bigint")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its n-th word."""
    pieces = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    return F.array_join(F.slice(pieces, F.lit(1), n), "")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words each source gives to the mix.

    ``sizes`` has one row per source with its ``source_size``. Sources in code
    point order, null last, take ``weights`` in turn and share the sum of all
    sizes by them. No target exceeds ``max_repeats`` times the source's size; what
    is left over is shared by weight among the others. Adds ``target``.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn]).withColumn(
        "most", (max_repeats * F.col("source_size")).cast("double")
    )
    # Sources in the order in which they reach their limit as the words per unit
    # of weight rise. The level where the sum is spent is the highest of those
    # at which the sources before are at their limit and the rest share.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / open_weight)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least("most", F.col("weight") * level)).select(
        "source", "source_size", "target"
    )


def mix_plan(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """What each document gives to a mix of all sources.

    ``docs`` needs doc_id, text and source. Returns its row as struct ``row`` and
    ``size`` (words), ``source_size``, ``target`` (words the source gives) and
    ``taken`` (words the document gives): whole repeats of its size, and for the
    one document at which the source's budget ends its first words only, so a
    source's sum is its rounded target. Rows that repeat that document's doc_id
    share those words in proportion. Reruns with one ``seed`` agree.
    """
    key = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    keyed = docs.select(F.struct("*").alias("row")).select("row", F.col("row.source").alias("source"), key.alias("key"))
    size = word_count(F.col("row.text"))
    part = F.shiftright("key", _RANGE_SHIFT)
    parts = written(keyed.groupBy("source", part.alias("part")).agg(F.sum(size).alias("words")), "mix-ranges")

    sources = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    budget = F.round("target").cast("bigint")
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    sources = written(
        sources.withColumn("repeats", repeats).withColumn(
            "rest", budget - F.col("repeats") * F.col("source_size")
        ),
        "mix-sources",
    )

    until = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("p.source").eqNullSafe(F.col("s.source"))
    ends = (
        parts.withColumn("until", F.sum("words").over(until.orderBy("part")))
        .alias("p")
        .join(broadcast_if_small(sources).alias("s"), same)
        .where("rest > until - words and rest <= until")
        .select("p.source", "part", (F.col("rest") - F.col("until") + F.col("words")).alias("rest"))
    )
    ends = written(ends, "mix-ends")
    last = keyed.alias("p").join(
        broadcast_if_small(ends).alias("s"), same & (F.shiftright("p.key", _RANGE_SHIFT) == F.col("s.part"))
    )
    cuts = (
        last.groupBy("p.source", "key", "rest")
        .agg(F.sum(size).alias("words"))
        .withColumn("until", F.sum("words").over(until.orderBy("key")))
        .where("rest > until - words and rest <= until")
        .select("source", F.col("key").alias("cut"), (F.col("rest") - F.col("until") + F.col("words")).alias("part_words"), "words")
    )
    plan = written(
        sources.alias("p")
        .join(cuts.alias("s"), same, "left")
        .select("p.*", "cut", "part_words", F.col("words").alias("cut_words")),
        "mix-plan",
    )
    extra = (
        F.when(F.col("key") < F.col("cut"), F.col("size"))
        .when(F.col("key") == F.col("cut"), F.floor(F.col("size") * F.col("part_words") / F.col("cut_words")))
        .otherwise(0)
    )
    return (
        keyed.withColumn("size", size)
        .alias("p")
        .join(broadcast_if_small(plan).alias("s"), same)
        .withColumn("taken", (F.col("repeats") * F.col("size") + extra).cast("bigint"))
        .select("row", "size", "source_size", "target", "taken")
    )


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mix itself: documents repeated or left out so that sources meet their targets.

    Columns are those of ``docs``. The last copy of the document at which a
    source's budget ends is cut behind its last word that fits. Documents
    without words give nothing and are left out.
    """
    plan = mix_plan(docs, seed, **targets).where("taken > 0")
    copies = plan.select(
        "row", "size", "taken", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy")
    )
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(first_words(F.col("row.text"), left))
    return copies.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
