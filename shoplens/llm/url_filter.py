"""URL filtering: hand-written host and path rules first, a trained model for the rest.

The model is a logistic regression on hashed character trigrams of host and path,
fitted on a small table of labelled URLs. It judges what an address looks like,
so it also reaches hosts that nobody has listed yet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_BUCKETS = 1 << 14

# Addresses made up as training examples: unwanted sites by their usual naming.
UNWANTED_URLS = """
http://casino-royal.example.com/en/12  https://www.online-casino.example.net/play  http://casino-bonus.example.org/win
http://win-big.example.com/en/jackpot  https://casino-win.example.net/de/77  http://free-spins.example.com/slots
http://best-bets.example.com/odds/4  https://sport-bets.example.net/en/9  http://free-bets.example.org/today
http://cheap-meds.example.com/en/5  https://discount-pills.example.net/order  http://cheap-pills.example.org/de/31
http://diet-pills.example.com/buy  https://pills-online.example.net/en/8  http://cheap-watches.example.com/fr/3
http://adult-chat.example.com/en/2  https://adult-cams.example.net/live  http://www.adult-x.example.org/en/90
http://xxx-videos.example.com/1  https://porn-tube.example.net/en/44  http://sex-dates.example.com/de/6
http://spam-blog.example.com/en/71  https://link-farm.example.net/fr/12  http://spam-farm.example.org/en/3
http://seo-links.example.com/en/19  https://content-farm.example.net/en/7  http://ads-server.example.com/click
http://ads-track.example.net/en/15  https://click-track.example.org/c/81  http://pop-ads.example.com/en/66
http://banner-ads.example.net/fr/2  https://track-clicks.example.com/en/30  http://free-money.example.com/now
http://payday-loans.example.net/apply  https://free-gift-cards.example.com/en/4  http://crypto-double.example.org/en/1
""".split()

# Addresses made up as training examples: ordinary sites, some with hyphens, ads or plain odd words.
WANTED_URLS = """
http://www.newsroom.example.com/en/12  https://blog.gardening.example.net/de/77  http://library.example.org/fr/31
https://m.weather.example.com/en/9  http://university.example.net/en/660  https://www.cityhall.example.org/es/8
http://recipes.example.com/en/71  https://blog.travelnotes.example.net/fr/12  http://physics.example.org/en/3.html
https://m.bookshelf.example.com/de/19  http://www.history.example.net/en/7  https://museum.example.com/es/15
http://railway.example.org/en/81  https://blog.teacher.example.com/en/66  http://www.thermal.example.net/fr/2
https://therapist.example.com/en/30  http://m.nation.example.net/de/4  https://station.example.org/en/1.html
http://together.example.com/en/90  https://www.northern.example.net/en/44  http://brother.example.com/de/6
https://blog.mother.example.org/en/5  http://health.example.com/en/18  https://m.other.example.net/es/21
http://www.motion.example.com/en/25  https://edition.example.net/fr/40  http://blog.fashion.example.org/en/53
https://open-source.example.com/en/13  http://city-news.example.net/de/29  https://www.data-science.example.org/en/37
http://old-town.example.com/en/62  https://kitchen.example.net/en/48?page=2  http://m.forest.example.com/en/55
https://www.thinking.example.org/en/58  http://river.example.net/en/82  https://blog.winter.example.com/fr/94
http://address.example.com/en/39  https://roads.example.net/en/17  http://www.tracks.example.org/en/86
https://farmers.example.com/en/73  http://m.alphabet.example.net/de/35  https://windows.example.com/en/10
""".split()

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, _PARTS, 2)


def _trigrams(name: str, text: Column) -> Column:
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(name), F.substring(padded, i, F.lit(3))))


def _with_features(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(_trigrams("h", F.col("host")), _trigrams("p", F.col("path"))))


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: url, label (1: unwanted)."""
    rows = [F.struct(F.lit(u).alias("url"), F.lit(k).alias("label")) for k, us in ((1, UNWANTED_URLS), (0, WANTED_URLS)) for u in us]
    return spark.range(1).select(F.inline(F.array(*rows)))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the model on ``labelled`` (url, label 1 for unwanted); rows without a label are ignored."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("label is not null").select(host.alias("host"), path.alias("path"), F.col("label").cast("double").alias("label"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True)
    fit = LogisticRegression(regParam=0.01, maxIter=50).fit(hashing.transform(_with_features(rows)))
    return PipelineModel([hashing, fit])


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> tuple[Column, Column]:
    """The longest of the rules (``host/path`` to verdict) that fits, and its verdict; null without one.

    A rule fits its host and all subdomains, where the URL's path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda x: (len(x[0]), x[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Mapping[str, str], threshold: float = 0.5) -> DataFrame:
    """``allow`` or ``block`` for every page.

    ``pages`` needs page_id and url; other columns are ignored. Returns page_id,
    host, path, rule (null where none fits), verdict and score (the model's
    probability that the address is unwanted, given for every page). A null or
    malformed URL has an empty host and path and is judged by the model.
    """
    host, path = host_and_path(F.col("url"))
    parts = _with_features(pages.select("page_id", host.alias("host"), path.alias("path")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    by_model = F.when(score >= threshold, "block").otherwise("allow")
    return model.transform(parts).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"), score.alias("score")
    )
