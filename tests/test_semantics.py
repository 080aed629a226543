"""Hand-worked cases for the exact rules of each operator, on small frames built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import bars, cashtags, indicators, posts, profiles, views
from marketpulse.sources import frames, topic

D = dt.date


def _posts(spark, rows):
    return spark.createDataFrame(rows, "id string, title string, selftext string")


@pytest.mark.parametrize(
    "text,want",
    [
        ("$GME to the moon", ["GME"]),
        ("buy GME and AMC", ["AMC", "GME"]),
        ("GME, AMC.", []),
        ("gme", []),
        ("GMEX", []),
        ("US$GME now", ["GME"]),
        ("x\nGME y", []),
        ("GME\n", ["GME"]),
        ("GME\r\n", ["GME"]),
        ("GME\n\n", []),
        ("A GME GME", ["A", "GME"]),
        ("(GME)", []),
        ("BRK-B up", ["BRK-B"]),
        ("GME$AMC", ["AMC"]),
        ("", []),
        (None, []),
    ],
)
def test_cashtag_rules(spark, text, want):
    dictionary = spark.createDataFrame([("GME",), ("AMC",), ("A",), ("BRK-B",), ("NA",)], "symbol string")
    df = _posts(spark, [("p1", text, "")])
    row = cashtags.extract_cashtags(df, dictionary).collect()[0]
    assert row["title_tags"] == want
    assert row["cashtags"] == want


def test_cashtags_merge_title_and_body(spark):
    dictionary = spark.createDataFrame([("GME",), ("AMC",)], "symbol string")
    df = _posts(spark, [("p1", "GME up", "AMC and GME"), ("p2", "nothing", None)])
    rows = {r["id"]: r for r in cashtags.extract_cashtags(df, dictionary).collect()}
    assert rows["p1"]["cashtags"] == ["AMC", "GME"]
    assert rows["p1"]["body_tags"] == ["AMC", "GME"]
    assert rows["p2"]["cashtags"] == []


def test_frame_encode_matches_worked_bytes(spark):
    wire = spark.createDataFrame(
        [("a1", "$GME up", "", "5", "0", "u", "1704067200.0", "x", "/r/w/", dt.datetime(2024, 1, 1))],
        "id string, title string, selftext string, score string, num_comments string, author string, "
        "created_utc string, url string, permalink string, fetched_at timestamp",
    )
    row = topic.encode_post_frames(wire).collect()[0]
    want = "00000000010461310e24474d4520757000023502300275183137303430363732303" "02e3002780a2f722f772f"
    assert bytes(row["value"]).hex() == want
    assert bytes(row["key"]) == b"u"


def test_frame_round_trip_and_bad_frames(spark):
    # Made-up post fields, including non-ASCII text and a long body.
    fields = ["p9", "Ünïcode 🚀 title", "x" * 300, "-3", "None", "None", "1704067200.0", "u", "/r/a/"]
    wire = spark.createDataFrame(
        [tuple(fields) + (dt.datetime(2024, 1, 1),)],
        ", ".join(f"{f} string" for f in frames.WIRE_FIELDS) + ", fetched_at timestamp",
    )
    good = bytes(topic.encode_post_frames(wire).collect()[0]["value"])
    # Deliberately corrupted frames, made up for the test.
    cases = [good, b"", b"\x01" + good[1:], b"\x00\x00\x00", b"\x00\x00\x00\x00\x02" + good[5:], good + b"\x00", good[:-1]]
    msgs = spark.createDataFrame(
        [(b"k", c, "market_posts", 0, i, dt.datetime(2024, 1, 1)) for i, c in enumerate(cases)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    out = {r["offset"]: r for r in frames.decode_frames(msgs).collect()}
    assert out[0]["valid"] and [out[0][f] for f in frames.WIRE_FIELDS] == fields
    assert [out[i]["reason"] for i in range(1, 7)] == [
        "empty", "bad_magic", "short_header", "unknown_schema", "bad_body", "bad_body",
    ]
    assert out[1]["magic"] is None and out[3]["schema_id"] is None and out[4]["schema_id"] == 2
    assert all(out[i]["id"] is None for i in range(1, 7))


def test_cast_rules(spark):
    # Made-up wire strings, including non-numbers and out-of-range counts.
    rows = [("1", "12.9", "-3.7", "1704067200.9", "/r/w/"), ("2", "None", "9999999999", "None", "x")]
    df = spark.createDataFrame(rows, "id string, score string, num_comments string, created_utc string, permalink string")
    out = {
        r["id"]: r
        for r in df.select(
            "id",
            posts.text_to_int(F.col("score")).alias("score"),
            posts.text_to_int(F.col("num_comments")).alias("n"),
            posts.epoch_text_to_timestamp(F.col("created_utc")).alias("ts"),
            posts.subreddit_of(F.col("permalink")).alias("sub"),
        ).collect()
    }
    assert (out["1"]["score"], out["1"]["n"], out["1"]["sub"]) == (12, -3, "w")
    assert out["1"]["ts"] == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert (out["2"]["score"], out["2"]["n"], out["2"]["ts"], out["2"]["sub"]) == (None, None, None, None)


def _bars(spark, rows):
    rows = [tuple(float(v) if isinstance(v, int) else v for v in r) for r in rows]
    return spark.createDataFrame(
        rows, "ticker string, date date, open double, high double, low double, close double, volume double"
    )


def test_fill_worked_example(spark):
    # Thursday 10, Saturday 11, Tuesday 12.
    b = _bars(spark, [("T", D(2024, 1, 4), 1, 1, 1, 10, 100), ("T", D(2024, 1, 6), 1, 1, 1, 11, 50), ("T", D(2024, 1, 9), 1, 1, 1, 12, 70)])
    rows = bars.fill_business_days(b).orderBy("date").collect()
    assert [(r["date"], r["close"], r["volume"], r["filled"]) for r in rows] == [
        (D(2024, 1, 4), 10, 100, False), (D(2024, 1, 5), 10, 100, True),
        (D(2024, 1, 8), 11, 50, True), (D(2024, 1, 9), 12, 70, False),
    ]


def test_validate_statuses(spark):
    d = D(2024, 1, 2)
    b = _bars(spark, [
        ("T", d, 1, 2, 0.5, 10, 5), ("T", d, 1, 2, 0.5, 10, 5), ("T", d, 1, 2, 0.5, 9, 5),
        ("T", d, 1, 2, 0.5, 9, 5), ("T", d, None, None, None, None, None), ("T", D(2024, 1, 6), 1, 1, 1, 1, 1),
    ])
    got = sorted((r["close"] or -1, r["status"]) for r in bars.validate_bars(b).collect())
    assert got == [(-1, "null_close"), (1, "ok"), (9, "conflict"), (9, "duplicate"), (10, "duplicate"), (10, "ok")]


def test_ema_rsi_examples():
    assert np.allclose(indicators.ema(np.arange(1.0, 7.0), 3), [np.nan, np.nan, 2, 3, 4, 5], equal_nan=True)
    assert np.allclose(indicators.rsi(np.array([10.0, 12, 11, 14]), 2), [np.nan, np.nan, 50, 87.5], equal_nan=True)
    flat = np.full(60, 5.0)
    m = indicators.macd_hist(flat)
    assert np.isnan(m[:33]).all() and np.allclose(m[33:], 0)


def test_atr_example(spark):
    rows = [("T", D(2024, 1, 1) + dt.timedelta(days=i), 5.0, 6.0, 4.0, 5.0, 1.0) for i in range(0, 60)]
    filled = bars.fill_business_days(_bars(spark, rows))
    out = indicators.indicator_table(filled).orderBy("date").collect()
    atrs = [r["atr"] for r in out]
    assert all(a is None for a in atrs[:14]) and all(abs(a - 2) < 1e-12 for a in atrs[14:])
    assert all(r["bb_lower"] == r["bb_mid"] == r["bb_upper"] == 5 for r in out[19:])


def test_short_ticker_dropped(spark):
    rows = [("T", D(2024, 1, 1) + dt.timedelta(days=i), 5.0, 6.0, 4.0, 5.0 + i, 1.0) for i in range(0, 20)]
    filled = bars.fill_business_days(_bars(spark, rows))
    assert indicators.indicator_table(filled).count() == 0


def test_profile_merge_rules(spark):
    # Made-up profile responses.
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [
        ("S", t[0], '{"quoteType": "EQUITY", "trailingPE": 20.0, "beta": 1.23456}'),
        ("S", t[1], '{"quoteType": "EQUITY", "trailingPE": null}'),
        ("S", t[2], '{"quoteType": "EQUITY", "beta": 2}'),
        ("E", t[0], '{"quoteType": "ETF", "trailingPE": 20.0, "phone": "1"}'),
        ("E", t[1], '{"quoteType": "ETF", "trailingPE": null}'),
        ("E", t[2], '{"quoteType": "ETF", "trailingPE": "Infinity"}'),
        ("X", t[0], '{"quoteType": "INDEX"}'),
        ("B", t[0], '{"quoteType": "EQUITY", "tr'),
    ]
    payloads = spark.createDataFrame(rows, "symbol string, fetched_at timestamp, payload string")
    values = profiles.profile_values(payloads)
    stock = {(r["symbol"], r["field"]): r for r in profiles.upsert_stock_profiles(values).collect()}
    etf = {(r["symbol"], r["field"]): r for r in profiles.upsert_etf_profiles(values).collect()}
    assert stock[("S", "trailingpe")]["num_value"] is None
    assert stock[("S", "beta")]["num_value"] == 2
    assert etf[("E", "trailingpe")]["num_value"] == 20
    assert ("E", "phone") not in etf
    routed = {r["symbol"]: (r["kind"], r["reason"]) for r in profiles.route_profiles(payloads).collect()}
    assert routed["X"] == ("rejected", "quote_type") and routed["B"] == ("rejected", "bad_json")
    norm = {(r["symbol"], r["fetched_at"], r["field"]): r for r in profiles.normalize_profile_values(payloads).collect()}
    assert norm[("S", t[0], "beta")]["num_value"] == 1.235


def test_caption_shape(spark):
    df = spark.createDataFrame([(("Positive", 97.5),), (("Negative", 97.51),), (("Neutral", 100.0),)], "s struct<label:string,score:double>")
    got = [r[0] for r in df.select(views.caption(F.col("s"))).collect()]
    assert got == ["Positive, 97.5 %", "Negative, 97.51 %", "Neutral, 100.0 %"]


def test_results_ignore_session_time_zone(spark, data_root):
    import os

    from marketpulse.plans import queries

    d = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted(tuple(r) for r in queries.daily_ticker_mentions(spark, d).collect())
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in queries.daily_ticker_mentions(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == utc
