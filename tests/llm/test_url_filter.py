"""Splitting URLs, matching rules, and what the model makes of hosts it has never seen."""

import pytest
from pyspark.sql import functions as F

from snapwarden.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "b.org/x": "block", "a.b.org/": "allow"}


def judged(spark, urls, model=None):
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page long, url string, host string")
    return [tuple(r)[2:] for r in url_filter.judge(pages, RULES, model).orderBy("page").collect()]


@pytest.mark.parametrize(("url", "host", "path"), [
    ("https://WWW.Example.NET/En/a?b#c", "www.example.net", "/En/a"),
    ("http://x.org", "x.org", ""), ("http://x.org?q=/a/", "x.org", ""), ("x://É.org#/a", "É.org", ""),
    ("http:///a/b", "", "/a/b"), ("a?u=http://b.c/d", "b.c", "/d"), ("://", "", ""),
    ("http://h/a\nb?c", "h", "/a\nb"), ("mailto:a@b.net/", "", ""), ("", "", ""), (None, "", "")])
def test_parts_of_a_url(spark, url, host, path):
    assert judged(spark, [url])[0][:2] == (host, path)


@pytest.mark.parametrize(("url", "rule", "verdict"), [
    ("http://example.net/en/1", "example.net/en/", "allow"),
    ("http://m.example.net/en/1", "example.net/en/", "allow"),
    ("http://myexample.net/en/1", "net/", "block"), ("http://example.net/EN/1", "net/", "block"),
    ("http://example.net", None, "allow"), ("http://net/", "net/", "block"),
    ("http://a.b.org/x", "a.b.org/", "allow"), ("http://b.org/xy", "b.org/x", "block"),
    ("http://planet/", None, "allow"), (None, None, "allow")])
def test_longest_fitting_rule_decides(spark, url, rule, verdict):
    assert judged(spark, [url])[0][2:] == (rule, verdict)


def test_unseen_hosts_are_judged_by_their_pieces(spark):
    # Made-up hosts: those with a gambling word are labelled as unwanted.
    good = ["garden", "museum", "river", "school", "bakery", "lights", "forest", "music", "planet", "harbour"]
    rows = [(f"https://{a}{b}.com/en/{k}", 0) for k, a in enumerate(good) for b in ("", "-club", "24", "shop")]
    rows += [(f"https://{a}{b}.com/en/{k}", 1) for k, a in enumerate(good) for b in ("casino", "-bets", "poker", "-casino")]
    known = spark.createDataFrame([*rows, *rows[:3], (None, 1), ("http://a.b", None)], "url string, blocked int")
    model = url_filter.train(known)
    new_bad = ["http://best-casino.org/fr/7", "http://www.casinoroyal.de", "http://mega-poker.com/a", "http://go-bets.io/b"]
    new_good = ["http://cathedral.org/fr/7", "http://www.gardening.de", "http://musicschool.com/a", "http://riverside.io/b"]
    assert [v for *_, v in judged(spark, new_bad + new_good, model)] == ["block"] * 4 + ["allow"] * 4
    long = "http://museum.org/" + "ab/" * 100_000
    assert judged(spark, [long, None, ""], model)[0][1] == long[17:]


def test_without_labels_only_rules_block(spark):
    none = spark.createDataFrame([], "url string, blocked int")
    assert url_filter.train(none) is None
    one = none.unionAll(spark.createDataFrame([("http://a.b/", 0)], none.schema))
    assert judged(spark, ["http://c.d/"], url_filter.train(one))[0][3] == "allow"


def test_no_python_in_the_plan(spark):
    known = spark.createDataFrame([("http://a.b/", 0), ("http://casino.b/", 1)], "url string, blocked int")
    pages = spark.range(3).select(F.format_string("http://h%d.org/", "id").alias("url"))
    made = url_filter.judge(pages, RULES, url_filter.train(known))
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_no_pages(spark):
    assert judged(spark, []) == []
