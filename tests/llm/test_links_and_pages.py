"""Vector links and URL rules against brute-force versions on small tables built here."""

from __future__ import annotations

import random

import numpy as np

from basketry.llm.urls import filter_urls
from basketry.llm.vectors import near_duplicate_vectors


def test_vector_links_match_all_pairs(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(60, 24))
    vectors = np.concatenate([base, base[:20] + pick.normal(size=(20, 24)) * 0.15, np.tile(base[0], (30, 1)) + pick.normal(size=(30, 24)) * 0.1, base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.95) & ~np.eye(len(units), dtype=bool)
    group = np.arange(len(units))
    for _ in range(len(units)):
        group = np.minimum(group, np.where(linked, group, len(group)).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(group[i])) for i in range(len(units))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_longest_url_rule_wins(spark):
    pick = random.Random(2)
    rules = [("com", "/", "allow"), ("b.com", "/x", "block"), ("a.b.com", "/x", "allow"), ("b.com", "/x/y", "block"), ("net", "", "block"), ("a.b.com", "/x", "block")]
    hosts = ["com", "b.com", "A.b.com", "c.a.b.com", "ab.com", "x.net", "net.", "", ".com", "b.com:80"]
    urls = [f"{pick.choice(['http', 'https'])}://{pick.choice(hosts)}{pick.choice(['', '/', '/x', '/x/y/z', '?q=/x', '#/x'])}" for _ in range(300)]
    urls += [None, "", "no url", "://", "http://b.com/x\n://"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = host.lower()
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert found[i] == (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_links_of_two_lengths_over_many_cells(spark):
    pick = np.random.default_rng(11)
    rows, expected = [], {}
    for first, size in ((0, 16), (5000, 9)):
        base = pick.normal(size=(500, size))
        near = base[:300] + pick.normal(size=(300, size)) * 0.2 * pick.random((300, 1))
        vectors = np.concatenate([base, near, base[:10]])
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = units @ units.T >= 0.95
        rows += [(first + i, v.tolist()) for i, v in enumerate(vectors)]
        expected |= {first + i: int(n) - 1 for i, n in enumerate(linked.sum(axis=1))}
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_rows=8).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == expected and sum(expected.values()) > 600


def test_url_rules_keep_columns_of_any_name(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x", "k", "old")], "page_id int, _range string, _key string, host string")
    rules = spark.createDataFrame([("example", "/", "block")], "host string, path string, verdict string")
    row = filter_urls(pages, rules, url="_range").first()
    assert (row["_range"], row["_key"], row["host"], row["verdict"]) == ("http://a.example/x", "k", "a.example", "block")
