"""Chances of how a walk over many steps ends."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import written

# Iterates that are combined into the next guess, and the change at which the odds count as settled.
CYCLE = 6
SETTLED = 1e-10
MAX_CYCLES = 200


def _combination(products: np.ndarray) -> np.ndarray:
    """Weights, of sum 1, whose mix of the changes is smallest; ``products`` are the changes' inner products."""
    weights = np.linalg.lstsq(products / products.max(), np.ones(len(products)), rcond=1e-14)[0]
    return weights / weights.sum()


def absorption_odds(moves: DataFrame, steps: DataFrame) -> DataFrame:
    """``step`` and ``odds``, the chance that a walk now at the step ends well, whatever came before.

    ``steps`` has one row per ``step`` (bigint): ``visits``, and ``good``, how many of them were
    followed by the good end at once. ``moves`` counts (``n``) how often ``step`` was followed by
    ``next``, at most one row per pair. All other visits ended otherwise. From every step some end
    must be reachable, as it is when the counts come from walks that ended.

    Each pass puts the odds of the next steps into those of the steps before. That alone settles slowly
    for long walks, so after every few passes their results are mixed such that the remaining
    change is least. Steps and moves stay distributed; only inner products reach the driver.
    """
    shares = written(
        moves.join(steps.select("step", "visits"), "step").select("step", "next", (F.col("n") / F.col("visits")).alias("share")),
        "step-moves",
    )
    state = steps.select("step", "visits", (F.col("good") / F.col("visits")).alias("at_once"))
    state = written(state.withColumn("odds", F.array("at_once")), "step-odds")
    for _ in range(MAX_CYCLES):
        for _ in range(CYCLE):
            latest = state.select(F.col("step").alias("next"), F.element_at("odds", -1).alias("later"))
            sums = shares.join(latest, "next").groupBy("step").agg(F.sum(F.col("share") * F.col("later")).alias("later"))
            passed = F.col("at_once") + F.coalesce("later", F.lit(0.0))
            state = written(
                state.join(sums, "step", "left").select("step", "visits", "at_once", F.array_append("odds", passed).alias("odds")),
                "step-odds",
            )
        change = [F.col("odds")[i + 1] - F.col("odds")[i] for i in range(CYCLE)]
        pairs = [(i, j) for i in range(CYCLE) for j in range(i, CYCLE)]
        largest, *sums = state.agg(F.max(F.abs(change[-1])), *[F.sum(F.col("visits") * change[i] * change[j]) for i, j in pairs]).first()
        if largest is None or largest <= SETTLED:
            return state.select("step", F.element_at("odds", -1).alias("odds"))
        products = np.zeros((CYCLE, CYCLE))
        for (i, j), total in zip(pairs, sums, strict=True):
            products[i, j] = products[j, i] = total
        mixed = sum(F.col("odds")[i + 1] * float(w) for i, w in enumerate(_combination(products)))
        state = state.withColumn("odds", F.array(mixed))
    raise RuntimeError("the odds did not settle: some steps lead to no end")
