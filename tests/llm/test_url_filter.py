import os

from shoplens.llm.url_filter import example_urls, judge_urls, train_url_model

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def test_rules_and_parts(spark):
    """Addresses are made up, malformed ones included."""
    cases = [
        ("HTTP://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("x://example.org/en/12#a/b", "example.org", "/en/12", "example.org/en/1", "block"),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("a://b://c.com/fr/", "b:", "//c.com/fr/", None, None),
        ("x://shop.com/fr/p?://y", "shop.com", "/fr/p", "com/fr/", "allow"),
        ("x://org?q", "org", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
        ("x://É.com/de/" + "z" * 5000, "É.com", "/de/" + "z" * 5000, "com/de/", "block"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id bigint, url string, host string")
    got = judge_urls(pages, train_url_model(example_urls(spark)), RULES).orderBy("page_id").collect()
    for row, (_, host, path, rule, verdict) in zip(got, cases, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_model_tells_unwanted_hosts_apart(spark):
    """Hosts of the test table that are named after casinos, pills, adverts and the like should go."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"))
    bad = r"casino|bets|pills|adult|spam|ads-"
    got = judge_urls(pages, train_url_model(example_urls(spark)), {}).selectExpr(f"host rlike '{bad}' as bad", "verdict = 'block' as blocked")
    counts = {(r.bad, r.blocked): r["count"] for r in got.groupBy("bad", "blocked").count().collect()}
    print(counts)
    assert counts[True, True] >= 0.95 * (counts[True, True] + counts.get((True, False), 0))
    assert counts.get((False, True), 0) <= 0.01 * counts[False, False]
