"""Properties: codec round trip, fill idempotence, order independence, indicator ranges."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketpulse.operators import bars, indicators
from marketpulse.plans import queries
from marketpulse.sources import frames, topic

# Made-up field text: any Unicode except surrogates, including empty strings.
_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[_text] * 9), min_size=1, max_size=5))
def test_encode_then_decode_is_identity(spark, records):
    schema = ", ".join(f"{f} string" for f in frames.WIRE_FIELDS) + ", fetched_at timestamp"
    wire = spark.createDataFrame([r + (dt.datetime(2024, 1, 1),) for r in records], schema)
    encoded = topic.encode_post_frames(wire).select(
        F.col("key"), F.col("value"), F.lit("market_posts").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("fetched_at").alias("timestamp"),
    )
    decoded = frames.decode_frames(encoded).collect()
    assert all(r["valid"] for r in decoded)
    assert sorted(tuple(r[f] for f in frames.WIRE_FIELDS) for r in decoded) == sorted(records)


def test_fill_is_idempotent_and_order_free(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    clean = bars.clean_bars(queries._bars(spark, d))
    once = bars.fill_business_days(clean).drop("filled")
    twice = bars.fill_business_days(once).drop("filled")
    shuffled = bars.fill_business_days(clean.repartition(7, F.rand(3))).drop("filled")
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert rows == sorted(tuple(r) for r in shuffled.collect())


def test_indicator_ranges(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    t = indicators.indicator_table(bars.fill_business_days(bars.clean_bars(queries._bars(spark, d))))
    bad = t.where(
        (F.col("rsi") < 0) | (F.col("rsi") > 100) | (F.col("atr") < 0)
        | (F.col("bb_lower") > F.col("bb_mid") + 1e-9) | (F.col("bb_mid") > F.col("bb_upper") + 1e-9)
        | F.isnan("rsi") | F.isnan("macd_hist") | F.isnan("ema_21")
    )
    assert bad.count() == 0
    assert t.where(F.col("rsi").isNotNull()).count() > 0
