"""Importance resampling against a plain version, and cutoffs against sorting."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketpulse.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_version(docs, target, percent, seed):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    size, target_size = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * target_size))) for b in range(10_000)]
    rows, able = {}, []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n >= 20:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain, odd, empty, with one very long word and with many words."""
    rng = random.Random(4)
    vocabulary = ["Alpha", "beta", "GAMMA", "é", "straße", "İx", "漢字", "x1", "9", "a-b", "it's", "\x7f", "d" * 63, "e" * 64, "f" * 65]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(300)]
    return out + [None, "", " \n-", "z" * 100_000, "word\n" * 50_000, out[0], out[0]]


def test_draw_equals_a_plain_version(spark, texts):
    docs, target = list(enumerate(texts)), ["alpha beta beta", None, "é 9 x1 x1"]
    frame = spark.createDataFrame([(i, t, 0, "r") for i, t in docs], "doc_id long, text string, score int, rank string")
    weights = resampling.importance_weights(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resampling.resample(weights, 25).collect()}
    assert got == plain_version(docs, target, 25, 7)


@pytest.mark.parametrize("limit", [0, 5, 10_000])
def test_cutoff_equals_sorting(spark, monkeypatch, limit):
    monkeypatch.setattr(resampling, "SORTED_ROWS", limit)
    rng = random.Random(limit)
    values = [rng.choice([7, 8, rng.randint(-2000, 2000), rng.randint(0, 1 << 62)]) for _ in range(3000)]
    frame = spark.createDataFrame([(v,) for v in values], "v long").cache()
    for k in (1, 2, 700, 1500, 2999, 3000):
        assert resampling.kth_largest(frame, F.col("v"), k) == sorted(values, reverse=True)[k - 1]


def test_ties_go_to_smaller_ids(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 3)
    monkeypatch.setattr(resampling, "gumbel_noise", lambda doc_id, seed: doc_id * 0)
    rows = [(i, 20 + i % 2, 39, 5 + (i == 30)) for i in range(40)] + [(None, 50, 99, 9), (1, 21, 39, 5), (50, 19, 37, 9)]
    weights = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long")
    drawn = resampling.resample(weights, 10).where("rank is not null").orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in drawn] == [(1, 30), (2, 0), (3, 1), (4, 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(resampling.importance_weights(none, none), 25).count() == 0
    assert [r["rank"] for r in resampling.resample(resampling.importance_weights(one, none), 100).collect()] == [1]
