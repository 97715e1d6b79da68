"""Columns that corpus jobs derive for tables in a folder, recomputed in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from basketry.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def test_mix_reaches_its_targets(spark, small, texts):
    rows = jobs.source_mix(spark, small).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(d["text"] or "")) for i, d in texts.items()}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    stopped: set = set()
    while True:  # share all words by weight; sources that would pass three times their size stop there
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        level = rest / (sum(weight[s] for s in order if s not in stopped) or 1)
        over = {s for s in order if s not in stopped and weight[s] * level > 3 * sizes[s]}
        if not over:
            break
        stopped |= over
    for s in order:
        want = 3 * sizes[s] if s in stopped else weight[s] * level
        largest = max(r["size"] for r in rows if r["source"] == s)
        assert target[s] == pytest.approx(want) and abs(taken[s] - want) <= max(0.01 * want, largest / 2)


def test_held_out_rows_and_predictions(spark, small, texts):
    toxic = {r["doc_id"]: r for r in jobs.document_toxicity(spark, small).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and r["predicted"] == (r["score"] >= 0.7) for i, r in toxic.items())
    languages = {r["doc_id"]: r for r in jobs.document_languages(spark, small).collect()}
    held = [i for i in texts if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i, r in languages.items() if r["held_out"]} == set(held) and set(toxic) == set(languages) == set(texts)
    known = [i for i in held if texts[i]["lang"] and re.search(r"[^\W\d_]", texts[i]["text"] or "")]
    assert sum(languages[i]["lang_pred"] == texts[i]["lang"] for i in known) >= 0.9 * len(known)


def test_secret_digests(spark, small, texts):
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = {"assign": (assign, 8), "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16), "hex": (re.compile(r"([0-9a-f]+)"), 32)}
    for r in jobs.secret_spans(spark, small).collect():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, (rule, least)) in enumerate(kinds.items())
                 for m in rule.finditer(texts[r["doc_id"]]["text"] or "") if len(m[1]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in kinds] == [sum(kind == k for _, _, kind, _ in spans) for k in kinds]


def test_page_rules(spark, small):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    pages = {r["page_id"]: r["url"] or "" for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    for r in jobs.page_verdicts(spark, small).collect():
        rest = pages[r["page_id"]].partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fits = [rule for rule in rules if ("." + host.lower()).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        best = max(fits, key=len, default=None)
        assert (r["rule"], r["verdict"]) == (best, rules.get(best, r["verdict"]))
