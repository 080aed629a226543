"""The post chain against a plain-Python version over the same topic (sf0.01)."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest

from marketpulse.plans import queries


def _zigzag_strings(buf, pos, n):
    out = []
    for _ in range(n):
        shift = raw = 0
        while True:
            if pos >= len(buf):
                return None
            b = buf[pos]
            pos += 1
            raw |= (b & 0x7F) << shift
            shift += 7
            if b < 0x80:
                break
        size = (raw >> 1) ^ -(raw & 1)
        if size < 0 or pos + size > len(buf):
            return None
        try:
            out.append(bytes(buf[pos:pos + size]).decode("utf-8"))
        except UnicodeDecodeError:
            return None
        pos += size
    return out if pos == len(buf) else None


def _tags(text, symbols):
    if not text:
        return set()
    if text.endswith("\r\n"):
        text = text[:-2]
    elif text.endswith("\n"):
        text = text[:-1]
    return {p.split("$")[-1] for p in text.split(" ")} & symbols


@pytest.fixture(scope="module")
def expected(data_root):
    d = os.path.join(data_root, "sf0.01")
    topic = pd.read_parquet(os.path.join(d, "post_topic.parquet"))
    symbols = set(pd.read_parquet(os.path.join(d, "listings.parquet"))["symbol"].dropna())
    best = {}
    for row in topic.itertuples():
        v = bytes(row.value) if row.value is not None else b""
        if len(v) < 5 or v[0] != 0 or int.from_bytes(v[1:5], "big") != 1:
            continue
        f = _zigzag_strings(v, 5, 9)
        if f is None:
            continue
        key = (row.timestamp, row.partition, row.offset)
        if f[0] not in best or key > best[f[0]][0]:
            best[f[0]] = (key, f)
    posts = {}
    for pid, (_, f) in best.items():
        tags = _tags(f[1], symbols) | _tags(f[2], symbols)
        try:
            created = dt.datetime.fromtimestamp(int(float(f[6])), dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            created = None
        try:
            score = int(float(f[3]))
        except ValueError:
            score = None
        posts[pid] = {"tags": sorted(tags), "author": f[5], "created": created, "score": score}
    return posts


def test_latest_and_tags(spark, data_root, expected):
    d = os.path.join(data_root, "sf0.01")
    got = {r["id"]: r["cashtags"] for r in queries.extract_cashtags(spark, d).collect()}
    assert got == {k: v["tags"] for k, v in expected.items()}


def test_daily_ticker_mentions(spark, data_root, expected):
    d = os.path.join(data_root, "sf0.01")
    want = defaultdict(lambda: [0, set(), None])
    for p in expected.values():
        if p["created"] is None:
            continue
        for t in p["tags"]:
            cell = want[(t, p["created"].date())]
            cell[0] += 1
            if p["author"] not in (None, "None"):
                cell[1].add(p["author"])
            if p["score"] is not None:
                cell[2] = (cell[2] or 0) + p["score"]
    want = {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}
    got = {
        (r["ticker"], r["day"]): (r["n_posts"], r["n_authors"], r["score_sum"])
        for r in queries.daily_ticker_mentions(spark, d).collect()
    }
    assert got == want


def test_approximate_queries_within_bounds(spark, data_root, expected):
    d = os.path.join(data_root, "sf0.01")
    authors = defaultdict(set)
    mentions = defaultdict(int)
    for p in expected.values():
        for t in p["tags"]:
            mentions[t] += 1
            if p["author"] not in (None, "None"):
                authors[t].add(p["author"])
    est = {r["ticker"]: r["n_authors_est"] for r in queries.approx_distinct_posters(spark, d).collect()}
    assert set(est) == set(mentions)
    for t, est_n in est.items():
        exact = len(authors[t])
        assert est_n == exact if exact <= 100 else abs(est_n - exact) <= 0.1 * exact
    total = sum(mentions.values())
    hh = {r["ticker"]: r["share_est"] for r in queries.approx_mention_heavy_hitters(spark, d).collect()}
    for t, n in mentions.items():
        share = n / total
        if share >= 0.01:
            assert t in hh and abs(hh[t] - share) <= 0.1 * share
        if share < 0.009:
            assert t not in hh


def test_ticker_mentions_list(spark, data_root, expected):
    d = os.path.join(data_root, "sf0.01")
    rows = sorted((r["rank"], r["ticker"]) for r in queries.ticker_mentions(spark, d).collect())
    want = sorted(t for p in expected.values() for t in p["tags"])
    assert [r[0] for r in rows] == list(range(1, len(want) + 1))
    assert [r[1] for r in rows] == want
