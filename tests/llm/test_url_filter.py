"""URL rules against a plain reading of every rule for every URL."""

from __future__ import annotations

import re

from vendaflow.llm.url_filter import judge_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("a.example.net/en/x", "block"), ("com", "block"),
         ("shop.com/", "allow"), ("shop.com/", "block"), (None, "block")]
URLS = [None, "", "no scheme", "http://net/", "http://NET", "HTTP://www.Example.NET/en/1?x=/de/", "https://a.example.net/en/x/y#z",
        "http://b.a.example.net/en/", "http://shop.com", "http://shop.com/", "http://badnet/", "x://y.net?/en/",
        "a\nb://c.com\n/d", "http://" + "a." * 3000 + "net/" + "p" * 9000, "http://example.net/en", "://com", "http://.com/"]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in RULES:
        if rule:
            name, slash, rest = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
                fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_url_gets_the_longest_rule(spark, sf01):
    urls = URLS + [r.url for r in spark.read.parquet(f"{sf01}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages, rules.limit(0)).filter("verdict = 'allow' and rule is null").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_rules_of_many_shapes(spark):
    hosts = [".".join("abcdefghijklmnopqrst"[:n]) + ".net" for n in range(1, 21)]
    rules = [(host + "/" + "x" * k, "block") for host in hosts for k in range(100)]
    pages = spark.createDataFrame([(k, f"http://{hosts[k % 20]}/{'x' * k}y") for k in range(100)], "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {r.page_id: r.rule for r in found} == {k: hosts[k % 20] + "/" + "x" * k for k in range(100)}


def test_main_path_is_native(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    plan = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    assert not re.search("Python|Pandas|Arrow", plan._jdf.queryExecution().optimizedPlan().toString())
