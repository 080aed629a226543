"""Malformed messages, numbers and dates give nulls or a reason, never a failed job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketpulse.functions.dates import epoch_to_utc_date
from marketpulse.operators import profiles
from marketpulse.operators.posts import epoch_text_to_timestamp, text_to_int
from marketpulse.sources.frames import decode_frames


def test_header_of_any_bytes_is_reported(spark):
    # Made-up frames: a schema id with its highest bit set, and other broken headers.
    values = [bytes([0, 255, 255, 255, 255, 1]), bytes([0, 128, 0, 0, 0]), bytes([9]), b"", None]
    rows = [(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    got = decode_frames(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")).collect()
    assert len(got) == 5 and not any(r.valid for r in got)


@pytest.mark.parametrize("text, number", [
    ("5", 5), (" -2.7 ", -2), ("1e3", 1000), ("5d", None), ("0x1p3", None), ("NaN", None), ("Infinity", None),
    ("-1e300", None), ("99999999999", None), ("", None), (None, None)])
def test_number_texts(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(
        text_to_int(F.col("t")).alias("n"), epoch_text_to_timestamp(F.col("t")).alias("at")).first()
    assert row.n == number
    if text in ("5d", "-1e300"):
        assert row.at is None


def test_epoch_seconds_out_of_range_have_no_date(spark):
    row = spark.sql("select 86400L a, 999999999999999999L b").select(
        epoch_to_utc_date(F.col("a")), epoch_to_utc_date(F.col("b"))).first()
    assert tuple(row) == (dt.date(1970, 1, 2), None)


def test_keys_that_differ_in_case_give_one_field(spark):
    # A made-up response.
    payload = '{"quoteType": "EQUITY", "trailingPE": 1.5, "trailingpe": 2.5, "52WeekChange": 3, "weekChange52": null, "fax": "1"}'
    rows = spark.createDataFrame([("S", dt.datetime(2024, 1, 1), payload)], "symbol string, fetched_at timestamp, payload string")
    keys = [(r.field, r.has_value) for r in profiles.clean_profile_keys(rows).collect()]
    assert sorted(keys) == [("quotetype", True), ("trailingpe", True), ("weekchange52", False)]
    values = {r.field: r.num_value for r in profiles.normalize_profile_values(rows).collect()}
    assert values == {"quotetype": None, "trailingpe": 2.5, "weekchange52": None}
