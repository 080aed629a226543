"""Profile responses: routing, key cleaning, value typing, schema inference and merges.

Payloads are parsed once into Spark's VARIANT type. Its per-value type
(``schema_of_variant``) tells integers from fractions, strings, nulls and nested
values without a Python parser, and everything stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import epoch_to_utc_date
from marketpulse.functions.numeric import round_half_even

# Key changes the stored tables need, per profile kind.
STOCK_RENAMES = {"52WeekChange": "WeekChange52"}
STOCK_DROPS = ["companyOfficers", "address2", "fax"]
ETF_DROPS = ["phone", "trailingPegRatio"]

PROFILE_KINDS = ("stock", "etf")


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_v", F.expr("try_parse_json(payload)"))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))


def _route(df: DataFrame) -> DataFrame:
    is_obj = _is_object(F.col("_v"))
    qt = F.when(is_obj, F.expr("try_variant_get(_v, '$.quoteType', 'string')"))
    kind = F.when(qt == "EQUITY", "stock").when(qt == "ETF", "etf").otherwise("rejected")
    reason = F.when(~is_obj, "bad_json").when(kind == "rejected", "quote_type")
    return df.withColumn("quote_type", qt).withColumn("kind", kind).withColumn("reason", reason)


def route_profiles(payloads: DataFrame) -> DataFrame:
    """Kind of every response: 'stock' for EQUITY, 'etf' for ETF, else 'rejected' with a reason."""
    return _route(_parsed(payloads)).select("symbol", "fetched_at", "quote_type", "kind", "reason")


def _accepted_responses(payloads: DataFrame) -> DataFrame:
    """One stock or ETF response per (symbol, fetched_at): the one with the larger payload text."""
    routed = _route(_parsed(payloads)).where(F.col("kind").isin(*PROFILE_KINDS))
    return routed.groupBy("symbol", "fetched_at").agg(
        F.max("payload").alias("payload"), F.max_by(F.struct("kind", "_v"), "payload").alias("x")
    ).select("symbol", "fetched_at", "payload", "x.kind", "x._v")


def _entries(payloads: DataFrame) -> DataFrame:
    """Routed stock and ETF responses exploded to (field, value) entries, keys cleaned.

    Of keys that give the same field, such as two that differ only in case, the last in
    alphabetical order counts.
    """
    stock = F.col("kind") == "stock"

    def cleaned(key: Column) -> Column:
        for old, new in STOCK_RENAMES.items():
            key = F.when(stock & (key == old), F.lit(new)).otherwise(key)
        return F.lower(key)

    dropped = F.when(stock, F.array(*map(F.lit, STOCK_DROPS))).otherwise(F.array(*map(F.lit, ETF_DROPS)))
    entries = F.filter(F.map_entries(F.expr("try_variant_get(_v, '$', 'map<string,variant>')")),
                       lambda e: ~F.array_contains(dropped, e.key))
    fields = F.transform(F.col("entries"), lambda e: cleaned(e.key))
    # Responses with such keys are rare, so only they are searched for them.
    last = F.filter("entries", lambda e: ~F.exists("entries", lambda other: (
        cleaned(other.key) == cleaned(e.key)) & (other.key > e.key)))
    clean = _accepted_responses(payloads).withColumn("entries", entries).withColumn(
        "entries", F.when(F.size(F.array_distinct(fields)) < F.size("entries"), last).otherwise(F.col("entries")))
    return clean.select("symbol", "fetched_at", "kind", "payload", F.inline("entries")).select(
        "symbol", "fetched_at", "kind", "payload", cleaned(F.col("key")).alias("field"), "value")


def clean_profile_keys(payloads: DataFrame) -> DataFrame:
    """One row per kept top-level key of each stock or ETF response, lower-cased."""
    return _entries(payloads).select(
        "symbol", "fetched_at", "kind", "field",
        (~F.expr("is_variant_null(value)")).alias("has_value"),
    )


def profile_values(payloads: DataFrame) -> DataFrame:
    """Typed values of every kept key, with ``payload`` and ``value_kind`` for merges.

    ``value_kind`` is bigint, double, string, date or null (JSON null or the string
    'Infinity'). Lists, objects and booleans give no row.
    """
    e = _entries(payloads).where(F.col("field") != "symbol")
    t = F.expr("schema_of_variant(value)")
    is_int = (t == "BIGINT") | t.rlike("^DECIMAL\\((19|2\\d|3\\d),0\\)$")
    is_frac = (t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")) & ~is_int
    is_text = t == "STRING"
    text = F.expr("try_variant_get(value, '$', 'string')")
    num = F.expr("try_variant_get(value, '$', 'double')")
    is_exdiv = F.col("field") == "exdividenddate"
    is_inf = is_text & (text == "Infinity")
    kind = (
        F.when(t == "VOID", None)
        .when(is_inf, None)
        .when(is_int & is_exdiv, "date")
        .when(is_int, "bigint")
        .when(is_frac, "double")
        .when(is_text, "string")
        .otherwise("drop")
    )
    typed = e.withColumn("value_kind", kind).where(
        F.col("value_kind").isNull() | (F.col("value_kind") != "drop")
    )
    vk = F.col("value_kind")
    return typed.select(
        "symbol", "fetched_at", "kind", "field",
        F.when(vk == "bigint", num).when(vk == "double", round_half_even(num, 3)).alias("num_value"),
        F.when(vk == "string", text).alias("text_value"),
        F.when(
            vk == "date",
            epoch_to_utc_date(F.expr("try_variant_get(value, '$', 'bigint')")),
        ).alias("date_value"),
        "payload",
        "value_kind",
    )


def normalize_profile_values(payloads: DataFrame) -> DataFrame:
    return profile_values(payloads).drop("payload", "value_kind")


def infer_profile_schema(values: DataFrame) -> DataFrame:
    """Widest type per (kind, field) over all responses: bigint < double < string.

    A field with dates is a date column, whatever else it held.
    Stocks always get ``grossprofits`` (as double when never seen).
    """
    vk = F.col("value_kind")
    agg = values.groupBy("kind", "field").agg(
        F.max((vk == "string").cast("int")).alias("s"),
        F.max((vk == "date").cast("int")).alias("d"),
        F.max((vk == "double").cast("int")).alias("f"),
        F.max((vk == "bigint").cast("int")).alias("i"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    dtype = (
        F.when(F.col("d") == 1, "date")
        .when(F.col("s") == 1, "string")
        .when(F.col("f") == 1, "double")
        .when(F.col("i") == 1, "bigint")
        .otherwise("string")
    )
    inferred = agg.select("kind", "field", dtype.alias("data_type"), "n_rows")
    spark = values.sparkSession
    extra = spark.createDataFrame(
        [("stock", "grossprofits", "double", 0)], "kind string, field string, data_type string, n_rows bigint"
    )
    return inferred.unionByName(extra.join(inferred, ["kind", "field"], "left_anti"))


def merged_profiles(values: DataFrame) -> DataFrame:
    """Newest value per (symbol, kind, field), with the response it came from.

    In a stock response a present key sets its value, null included; in an ETF
    response a null keeps the earlier value. ``fetched_at`` and ``payload`` order
    the responses, so the result can be merged again with responses of any age.
    """
    given = F.coalesce(*[F.col(c).cast("string") for c in ("num_value", "text_value", "date_value")]).isNotNull()
    cols = ["fetched_at", "payload", "num_value", "text_value", "date_value", "value_kind"]
    newest = values.where((F.col("kind") == "stock") | given).groupBy("symbol", "kind", "field").agg(
        F.max(F.struct(*cols)).alias("x"))
    return newest.select("symbol", "kind", "field", *[F.col(f"x.{c}").alias(c) for c in cols])


def latest_profile_values(values: DataFrame, kind: str) -> DataFrame:
    """The merged profiles of one kind."""
    return merged_profiles(values.where(F.col("kind") == kind)).drop("kind")


def upsert_stock_profiles(values: DataFrame) -> DataFrame:
    """Stock responses applied in fetch order: a present key sets its value, null included."""
    return latest_profile_values(values, "stock").drop("fetched_at", "payload")


def upsert_etf_profiles(values: DataFrame) -> DataFrame:
    """ETF responses applied in fetch order with null values removed first: a null keeps."""
    return latest_profile_values(values, "etf").drop("fetched_at", "payload")


def profile_history(values: DataFrame) -> DataFrame:
    """Every value a profile field had and from when to when it held.

    Follows the rules of the merges: in a stock response a null is a value, in an ETF
    response it changes nothing. The rows still open (``valid_to`` null) are the
    merged profiles.
    """
    cols = ["num_value", "text_value", "date_value"]
    given = values.where((F.col("kind") == "stock") | F.coalesce(*[F.col(c).cast("string") for c in cols]).isNotNull())
    of_field = Window.partitionBy("symbol", "kind", "field").orderBy("fetched_at", *cols)
    # Of two keys of one response that give the same field, the merges keep the larger value.
    later = F.lead("fetched_at").over(of_field)
    settled = given.withColumn("_later", later).where(F.col("_later").isNull() | (F.col("_later") > F.col("fetched_at")))
    value = F.struct(*cols)
    changed = settled.withColumn("_changed", ~value.eqNullSafe(F.lag(value).over(of_field))).where("_changed")
    return changed.select(
        "symbol", "kind", "field", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(of_field).alias("valid_to"), *cols)


def profile_kinds(stock: DataFrame, etf: DataFrame) -> DataFrame:
    """(symbol, kind) of every profiled symbol; a symbol in both tables is a stock."""
    s = stock.select("symbol").distinct().withColumn("kind", F.lit("stock"))
    e = etf.select("symbol").distinct().join(s, "symbol", "left_anti").withColumn("kind", F.lit("etf"))
    return s.unionByName(e)


def profile_status(tickers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Latest response of every mentioned ticker: its kind, quote type and reason of rejection.

    A ticker without a response has kind and reason 'missing'.
    """
    latest = (
        payloads.groupBy("symbol")
        .agg(F.max(F.struct("fetched_at", "payload")).alias("x"))
        .select(F.col("symbol").alias("ticker"), F.col("x.fetched_at").alias("fetched_at"), F.col("x.payload").alias("payload"))
    )
    routed = _route(_parsed(latest)).select("ticker", F.col("fetched_at").alias("latest_fetch"), "kind", "quote_type", "reason")
    missing = F.when(F.col("kind").isNull(), "missing")
    return tickers.select("ticker").join(routed, "ticker", "left").select(
        "ticker", "latest_fetch", F.coalesce("kind", missing).alias("kind"), "quote_type",
        F.coalesce("reason", missing).alias("reason"),
    )


def mentioned_profiles(tickers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Latest response kind of every mentioned ticker, or 'missing' when it has none."""
    return profile_status(tickers, payloads).select("ticker", "latest_fetch", "kind")


def lookup_profile(tickers: DataFrame, stock: DataFrame, etf: DataFrame) -> DataFrame:
    """Each ticker's profile kind (stock first, then ETF) and its short name."""
    kinds = profile_kinds(stock, etf)
    names = (
        stock.where(F.col("field") == "shortname").select("symbol", F.lit("stock").alias("kind"), "text_value")
        .unionByName(etf.where(F.col("field") == "shortname").select("symbol", F.lit("etf").alias("kind"), "text_value"))
    )
    k = kinds.join(names, ["symbol", "kind"], "left").select(
        F.col("symbol").alias("ticker"), "kind", F.col("text_value").alias("shortname")
    )
    return tickers.select("ticker").join(k, "ticker", "left")


def wide_profiles(long: DataFrame, schema: DataFrame, kind: str) -> DataFrame:
    """One row per symbol and one typed column per field, for the stored profile table.

    The field list comes from the inferred schema, a bounded set of column names.
    """
    fields = [
        (r["field"], r["data_type"])
        for r in schema.where(F.col("kind") == kind).orderBy("field").collect()
    ]
    spark_type = {"bigint": "bigint", "double": "double", "string": "string", "date": "date"}

    names = [f for f, _ in fields]
    pivoted = long.groupBy("symbol").pivot("field", names).agg(
        F.first(F.struct("num_value", "text_value", "date_value"))
    )
    cols = [F.col("symbol")]
    for f, dtype in fields:
        c = F.col(f"`{f}`")
        expr = {
            "string": F.coalesce(c["text_value"], c["num_value"].cast("string"), c["date_value"].cast("string")),
            "date": c["date_value"],
        }.get(dtype, c["num_value"].cast(spark_type[dtype]))
        cols.append(expr.alias(f))
    return pivoted.select(*cols)


# Equivalent SQL (DuckDB, with its own JSON reader) used by the tests.
# ``vp`` is the payload when it is valid JSON, else null, so no JSON function
# ever sees malformed text.
VALID_PAYLOAD_SQL = "CASE WHEN json_valid(payload) THEN payload END AS vp"
PROFILE_KIND_SQL = """CASE WHEN coalesce(json_type(vp) = 'OBJECT', false)
                    AND json_extract_string(vp, '$.quoteType') = 'EQUITY' THEN 'stock'
               WHEN coalesce(json_type(vp) = 'OBJECT', false)
                    AND json_extract_string(vp, '$.quoteType') = 'ETF' THEN 'etf'
               ELSE 'rejected' END"""

ROUTE_PROFILES_SQL = f"""
SELECT symbol, fetched_at,
       CASE WHEN json_type(vp) = 'OBJECT' THEN json_extract_string(vp, '$.quoteType') END AS quote_type,
       {PROFILE_KIND_SQL} AS kind,
       CASE WHEN NOT coalesce(json_type(vp) = 'OBJECT', false) THEN 'bad_json'
            WHEN {PROFILE_KIND_SQL} = 'rejected' THEN 'quote_type' END AS reason
FROM (SELECT *, {VALID_PAYLOAD_SQL} FROM profile_payloads)
"""

_ENTRIES_SQL = f"""
WITH routed AS (
  SELECT symbol, fetched_at, payload, {PROFILE_KIND_SQL} AS kind FROM (SELECT *, {VALID_PAYLOAD_SQL} FROM profile_payloads)
),
kept AS (
  SELECT symbol, fetched_at, max(payload) AS payload, arg_max(kind, payload) AS kind
  FROM routed WHERE kind IN ('stock', 'etf') GROUP BY symbol, fetched_at
),
entries AS (
  SELECT k.symbol, k.fetched_at, k.kind, k.payload, j.key AS raw_key, j.type AS jtype, j.value AS jvalue
  FROM kept k, json_each(k.payload) j
)
SELECT symbol, fetched_at, kind, payload, jtype, jvalue,
       lower(CASE WHEN kind = 'stock' AND raw_key = '52WeekChange' THEN 'WeekChange52' ELSE raw_key END) AS field
FROM entries
WHERE NOT ((kind = 'stock' AND raw_key IN ('companyOfficers', 'address2', 'fax'))
           OR (kind = 'etf' AND raw_key IN ('phone', 'trailingPegRatio')))
"""

CLEAN_PROFILE_KEYS_SQL = f"""
SELECT symbol, fetched_at, kind, field, jtype <> 'NULL' AS has_value FROM ({_ENTRIES_SQL})
"""

_VALUES_SQL = f"""
SELECT symbol, fetched_at, kind, field, payload,
       CASE WHEN jtype IN ('BIGINT', 'UBIGINT') AND field <> 'exdividenddate' THEN CAST(json_extract_string(jvalue, '$') AS DOUBLE)
            WHEN jtype = 'DOUBLE' THEN round_even(CAST(json_extract_string(jvalue, '$') AS DOUBLE) * 1000, 0) / 1000
       END AS num_value,
       CASE WHEN jtype = 'VARCHAR' AND json_extract_string(jvalue, '$') <> 'Infinity'
            THEN json_extract_string(jvalue, '$') END AS text_value,
       CASE WHEN jtype IN ('BIGINT', 'UBIGINT') AND field = 'exdividenddate'
            THEN CAST(make_timestamp(CAST(json_extract_string(jvalue, '$') AS BIGINT) * 1000000) AS DATE) END AS date_value,
       CASE WHEN jtype IN ('BIGINT', 'UBIGINT') AND field = 'exdividenddate' THEN 'date'
            WHEN jtype IN ('BIGINT', 'UBIGINT') THEN 'bigint'
            WHEN jtype = 'DOUBLE' THEN 'double'
            WHEN jtype = 'VARCHAR' AND json_extract_string(jvalue, '$') <> 'Infinity' THEN 'string' END AS value_kind
FROM ({_ENTRIES_SQL})
WHERE field <> 'symbol' AND jtype NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
"""

NORMALIZE_PROFILE_VALUES_SQL = f"""
SELECT symbol, fetched_at, kind, field, num_value, text_value, date_value FROM ({_VALUES_SQL})
"""

INFER_PROFILE_SCHEMA_SQL = f"""
WITH v AS ({_VALUES_SQL}),
t AS (
  SELECT kind, field,
         CASE WHEN bool_or(value_kind = 'date') THEN 'date'
              WHEN bool_or(value_kind = 'string') THEN 'string'
              WHEN bool_or(value_kind = 'double') THEN 'double'
              WHEN bool_or(value_kind = 'bigint') THEN 'bigint'
              ELSE 'string' END AS data_type,
         count(*) AS n_rows
  FROM v GROUP BY kind, field
)
SELECT * FROM t
UNION ALL
SELECT 'stock', 'grossprofits', 'double', 0
WHERE NOT EXISTS (SELECT 1 FROM t WHERE kind = 'stock' AND field = 'grossprofits')
"""

UPSERT_STOCK_PROFILES_SQL = f"""
WITH v AS ({_VALUES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, field ORDER BY fetched_at DESC, payload DESC) AS rn
      FROM v WHERE kind = 'stock')
SELECT symbol, field, num_value, text_value, date_value FROM r WHERE rn = 1
"""

UPSERT_ETF_PROFILES_SQL = f"""
WITH v AS ({_VALUES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, field ORDER BY fetched_at DESC, payload DESC) AS rn
      FROM v WHERE kind = 'etf'
        AND (num_value IS NOT NULL OR text_value IS NOT NULL OR date_value IS NOT NULL))
SELECT symbol, field, num_value, text_value, date_value FROM r WHERE rn = 1
"""
