"""Plan checks: pushed-down filters, Python steps that run once, results without broadcasts."""

import os
import re

import pytest

from marketpulse.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["extract_cashtags", "mentioned_ticker_summary", "daily_ticker_mentions", "post_indicator_context",
     "indicator_table", "ticker_chart_series", "stock_card"],
)
def test_no_row_at_a_time_python(spark, data_root, name):
    df = getattr(queries, name)(spark, os.path.join(data_root, "sf0.001"))
    assert "BatchEvalPython" not in _plan(df)


def test_tags_do_not_depend_on_broadcasts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = sorted(queries.extract_cashtags(spark, folder).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = queries.extract_cashtags(spark, folder)
        assert "Broadcast" not in _plan(df)
        assert sorted(df.collect()) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_topic_decoded_once_in_flagship(spark, data_root):
    df = queries.mentioned_ticker_summary(spark, os.path.join(data_root, "sf0.001"))
    assert _plan(df).count("MapInArrow") == 1


def test_price_history_pushes_date_filter(spark, data_root):
    df = queries.price_history(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "daily_bars" in line and "FileScan" in line]
    pushed = [re.search(r"PushedFilters: \[([^\]]*)", s)[1] for s in scans]
    assert pushed and all("GreaterThan(date" in p and "LessThanOrEqual(date" in p for p in pushed)


@pytest.mark.parametrize(
    "name,decodes,kernels",
    [("post_indicator_context", 1, 1), ("missing_market_data", 1, 0),
     ],
)
def test_python_stages_run_once(spark, data_root, name, decodes, kernels):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("MapInArrow") == decodes
    assert plan.count("FlatMapGroupsInPandas") == kernels


@pytest.mark.parametrize("name", ["card_rows", "profile_summary", "lookup_profile", "ticker_info_card"])
def test_profile_views_parse_no_response_twice(spark, data_root, name):
    # The responses were parsed when the merged profiles were written; the view reads only those.
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "profile_payloads" not in plan and "parse_json" not in plan
