"""URL verdicts against trying every rule in plain Python."""

import random
import re

from keyflow.llm.url_rules import PAGE_RULES, judge_urls, rules_table

PAGES = "page_id long, url string, verdict string"


def brute(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), v, h + p) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    _, verdict, rule = max(fit, default=(0, "allow", None))
    return host, path, rule, verdict


def check(spark, urls, rules):
    found = judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], PAGES), rules_table(spark, rules))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {i: brute(u, rules) for i, u in enumerate(urls)}


def test_page_rules(spark):
    check(spark, ["http://a.example.net/en/1", "http://example.net/de/", "HTTPS://X.ORG/fr/?a", "http://xorg/fr/",
                  "http://org/fr", "https://b.example.com/de/x#y", "http://net", "http://net/?q", "ftp://a.net?/", None, "",
                  "no host", "://", "http://É.net/é", "a://b.net/://c", "http://x.net/a\nb", "http://.net/", "http://net./",
                  "http://a.net/" + "x" * 50_000], PAGE_RULES)


def test_nested_rules_over_many_ranges(spark):
    rng = random.Random(2)
    host = lambda: ".".join(rng.choices(["a", "b", "ab", "a-b", "com"], k=rng.randint(1, 5)))
    path = lambda: "/" + "/".join(rng.choices(["x", "xy", ""], k=rng.randint(0, 3)))
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(60)]
    spark.conf.set("spark.keyflow.orderBucketRows", "20")
    try:
        check(spark, [f"http://{host()}{path()}" for _ in range(400)], rules)
    finally:
        spark.conf.unset("spark.keyflow.orderBucketRows")


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], PAGES)
    assert judge_urls(nothing, rules_table(spark, PAGE_RULES)).collect() == []
    page = spark.createDataFrame([(1, "http://a.net/", None), (1, "http://a.net/", None)], PAGES)
    no_rules = rules_table(spark, PAGE_RULES).limit(0)
    assert [tuple(r) for r in judge_urls(page, no_rules).collect()] == [(1, "a.net", "/", None, "allow")] * 2
