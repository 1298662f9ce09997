"""Which customers are likely to order soon, learned from the shop's own history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import as_of_date
from shoplens.sources.tables import written

# Days that a prediction looks ahead, and the spans before it in which orders are counted.
HORIZON = 91
SPANS = (30, 91, 182, 364)


def _history(customers: DataFrame, orders: DataFrame, day: Column) -> DataFrame:
    """One row per customer registered by ``day``: ``facts`` of that time, and whether an order followed."""
    age = F.datediff(day, F.col("order_date"))
    counts = [F.count_if((age >= 0) & (age < days)).alias(f"orders_{days}") for days in SPANS]
    per_customer = orders.groupBy("customer_id").agg(
        *counts,
        F.count_if(age >= 0).alias("orders"),
        F.min(F.when(age >= 0, age)).alias("since_last"),
        F.max(F.when((age < 0) & (age >= -HORIZON), 1)).alias("followed"),
    )
    known = customers.where(F.to_date("registered_at") <= day).select(
        "customer_id", F.datediff(day, F.to_date("registered_at")).alias("tenure")
    )
    rows = known.join(per_customer, "customer_id", "left")
    logs = [F.log1p(F.coalesce(c, F.lit(0)).cast("double")) for c in ("orders", *[f"orders_{d}" for d in SPANS])]
    facts = [
        *logs,
        F.coalesce(F.col("orders") > 0, F.lit(False)).cast("double"),
        F.log1p(F.coalesce("since_last", F.lit(0)).cast("double")),
        F.log1p(F.col("tenure").cast("double")),
        # Orders per time registered, which tells a steady buyer from an old account.
        F.log1p(HORIZON * F.coalesce("orders", F.lit(0)) / (F.col("tenure") + HORIZON)),
        (F.col("tenure") < HORIZON).cast("double"),
    ]
    return rows.select("customer_id", array_to_vector(F.array(*facts)).alias("facts"), F.coalesce("followed", F.lit(0)).cast("double").alias("label"))


def purchase_probability(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Chance of at least one order in the 91 days after ``as_of``, for each customer registered by then.

    A logistic regression on how often, how lately and for how long a customer has been
    ordering learns from what customers did in the 91 days up to ``as_of``. Later orders have no part
    in it. If all or none of them ordered, everyone gets about that share.
    """
    day = as_of_date(as_of)
    past = orders.select("customer_id", F.to_date("ordered_at").alias("order_date")).where(F.col("order_date") <= day)
    examples = written(_history(customers, past, F.date_sub(day, HORIZON)).drop("customer_id"), "purchase-examples")
    today = _history(customers, past, day)
    n, ordered = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ordered in (0, n):
        return today.select("customer_id", F.lit((ordered + 1) / (n + 2)).alias("purchase_probability"))
    model = LogisticRegression(featuresCol="facts", regParam=0.001, maxIter=100).fit(examples)
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    products = F.zip_with(vector_to_array("facts"), weights, lambda x, w: x * w)
    total = F.aggregate(products, F.lit(float(model.intercept)), lambda a, b: a + b)
    # Kept off 0 and 1 where the exponential would round to them.
    chance = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))
    return today.select("customer_id", chance.alias("purchase_probability"))
