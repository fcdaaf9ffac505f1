"""Vector search equals sorting all scores; addresses are judged by hand-worked rules and reputations."""

import math

import numpy as np
from pyspark.sql import functions as F

from daybook.llm import top_k, url_filter


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 70)
    monkeypatch.setattr(top_k, "QUERIES", 9)
    numbers = np.random.default_rng(3)
    vectors = {i: numbers.normal(0, 0.2, 6).round(1).tolist() for i in range(300)}  # coarse, so scores tie
    odd = [(300, None), (320, [0.1, None]), (340, [math.nan] * 6), (360, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd, (20, vectors[20])], "vec_id bigint, embedding array<double>")
    found = {}
    for row in sorted(top_k.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    whole = {i: np.floor(64 * np.array(x)) for i, x in vectors.items()}
    expected = {q: sorted(((i, int(x @ whole[q])) for i, x in whole.items() if i != q), key=lambda row: (-row[1], row[0]))[:7]
                for q in range(0, 300, 20)}
    assert found == expected


def test_top_k_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id int, embedding array<float>")
    assert [tuple(row) for row in top_k.top_k(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 8192), (0, 2, 2, -4096)]
    assert top_k.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_parts(spark):
    urls = {
        "http://a.EXAMPLE.com/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es": ("b.net", "/es", None, "allow"),
        "http://net/es/?q": ("net", "/es/", "net/es/", "block"),
        "http://b.com": ("b.com", "", None, "allow"),
        "b.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id int, url string, host string")
    found = url_filter.judge_urls(pages, RULES, bad=F.lit(None).cast("boolean")).orderBy("page_id").collect()
    assert [tuple(row)[1:5] for row in found] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), RULES, bad=F.lit(False)).count() == 0


def test_reputation_needs_evidence(spark):
    rows = [("spam.a.org", True)] * 60 + [("new.b.org", True)] + [("good.b.org", False)] * 60 + [("good.c.org", False)] * 60 + [("new.c.org", None)]
    found = {row.host: row for row in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["spam.a.org"].bad_share_low > 0.9
    assert found["new.b.org"].bad_share_low < 0.5
    assert found["good.c.org"].bad_share < found["new.c.org"].bad_share < 0.5


def test_registered_domains(spark):
    hosts = {"www.bit.ly": ("ly", "bit.ly"), "x.ibm.de": ("de", "ibm.de"), "a.b.co.uk": ("co.uk", "b.co.uk"), "localhost": ("localhost", "localhost"), "": ("", ""),
             "co.uk": ("co.uk", "co.uk"), "www.example.com": ("com", "example.com")}
    found = spark.createDataFrame([(host,) for host in hosts], "host string").select("host", *url_filter.domain_levels(F.col("host"))).collect()
    assert {row[0]: (row[1], row[2]) for row in found} == hosts


def test_a_bad_host_is_blocked_unless_a_rule_allows_it(spark):
    """Made-up pages: nearly all of one host are bad, and a few of every other one."""
    rows = [(i, f"http://{host}/{i}", i % 40 == 0 or (host.startswith("bad") and i % 40 > 1))
            for host in ("bad.a.org", "www.a.org", "b.org", "bad.com") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id int, url string, bad boolean")
    found = url_filter.judge_urls(pages, RULES, bad=F.col("bad")).select("host", "rule", "verdict").distinct().collect()
    assert {tuple(row) for row in found} == {
        ("bad.a.org", None, "block"), ("www.a.org", None, "allow"), ("b.org", None, "allow"), ("bad.com", "com/", "allow")}
