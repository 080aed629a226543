"""Equivalent SQL (DuckDB) of the post-chain queries, used by the tests.

DuckDB has no Avro reader either, so the frames are parsed here with a recursive
CTE over the hex text of each message: nine steps per message, each reading one
zigzag varint length (up to five bytes) and that many bytes of UTF-8. Everything
downstream (latest versions, tags, mentions, daily counts, as-of lookups) is
plain SQL over that result, written independently of the Spark operators.
"""

from __future__ import annotations

from marketpulse.operators.bars import CLEAN_BARS_SQL, FILL_BUSINESS_DAYS_SQL, fill_sql
from marketpulse.operators.indicators import BOLLINGER_BANDS_SQL, INDICATOR_TABLE_SQL, indicator_table_sql
from marketpulse.operators.posts import POSTS_TO_WIRE_SQL
from marketpulse.operators.profiles import (
    PROFILE_KIND_SQL,
    UPSERT_ETF_PROFILES_SQL,
    UPSERT_STOCK_PROFILES_SQL,
    VALID_PAYLOAD_SQL,
)
from marketpulse.operators.views import CARD_ROWS_SQL


def _byte(pos: str) -> str:
    return f"TRY_CAST('0x' || substring(h, 2 * ({pos}) + 1, 2) AS BIGINT)"


def _varint_columns() -> str:
    b = [_byte(f"pos + {k}") for k in range(5)]
    cols = [f"{b[k]} AS b{k}" for k in range(5)]
    return ", ".join(cols)


_LEN = """CASE WHEN b0 < 128 THEN 1 WHEN b1 < 128 THEN 2 WHEN b2 < 128 THEN 3
               WHEN b3 < 128 THEN 4 WHEN b4 < 128 THEN 5 END"""
_RAW = """CASE WHEN b0 < 128 THEN b0
               WHEN b1 < 128 THEN (b0 & 127) + (b1 << 7)
               WHEN b2 < 128 THEN (b0 & 127) + ((b1 & 127) << 7) + (b2 << 14)
               WHEN b3 < 128 THEN (b0 & 127) + ((b1 & 127) << 7) + ((b2 & 127) << 14) + (b3 << 21)
               WHEN b4 < 128 THEN (b0 & 127) + ((b1 & 127) << 7) + ((b2 & 127) << 14) + ((b3 & 127) << 21) + (b4 << 28)
          END"""

FIELDS = ["id", "title", "selftext", "score", "num_comments", "author", "created_utc", "url", "permalink"]

DECODE_POST_FRAMES_SQL = f"""
WITH RECURSIVE m AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, "partition", "offset", "timestamp",
         hex(value) AS h, coalesce(octet_length(value), 0) AS n
  FROM post_topic
),
hdr AS MATERIALIZED (
  SELECT rid,
         CASE WHEN n >= 1 THEN TRY_CAST('0x' || substring(h, 1, 2) AS INTEGER) END AS magic,
         CASE WHEN n >= 5 THEN TRY_CAST('0x' || substring(h, 3, 8) AS BIGINT) END AS schema_id
  FROM m
),
p(rid, i, pos, fields) AS (
  SELECT rid, 0, 5, CAST([] AS VARCHAR[]) FROM hdr WHERE magic = 0 AND schema_id = 1
  UNION ALL
  SELECT rid, i + 1, pos + l + len, list_append(fields, txt)
  FROM (
    SELECT rid, i, pos, fields, l, len,
           CASE WHEN len >= 0 AND pos + l + len <= n
                THEN TRY(decode(unhex(substring(h, 2 * (pos + l) + 1, 2 * len)))) END AS txt
    FROM (
      SELECT rid, i, pos, fields, h, n, {_LEN} AS l, ({_RAW}) >> 1 AS len, ({_RAW}) & 1 AS neg
      FROM (SELECT p.rid, p.i, p.pos, p.fields, m.h, m.n, {_varint_columns()}
            FROM p JOIN m ON m.rid = p.rid WHERE p.i < 9) s
    ) v
    WHERE neg = 0
  ) w
  WHERE txt IS NOT NULL
),
ok AS (SELECT p.rid, p.fields FROM p JOIN m ON m.rid = p.rid WHERE p.i = 9 AND p.pos = m.n)
SELECT m."partition", m."offset", m."timestamp", hdr.magic, CAST(hdr.schema_id AS INTEGER) AS schema_id,
       ok.rid IS NOT NULL AS valid,
       {", ".join(f"ok.fields[{k + 1}] AS {f}" for k, f in enumerate(FIELDS))}
FROM m JOIN hdr ON hdr.rid = m.rid LEFT JOIN ok ON ok.rid = m.rid
"""

QUARANTINE_BAD_FRAMES_SQL = f"""
WITH d AS (
  SELECT *, CASE WHEN magic IS NULL THEN 'empty'
                 WHEN magic <> 0 THEN 'bad_magic'
                 WHEN schema_id IS NULL THEN 'short_header'
                 WHEN schema_id <> 1 THEN 'unknown_schema'
                 ELSE 'bad_body' END AS reason
  FROM ({DECODE_POST_FRAMES_SQL}) WHERE NOT valid
)
SELECT DISTINCT "partition", "offset", "timestamp", reason FROM d
"""


def _int(col: str) -> str:
    d = f"TRY_CAST({col} AS DOUBLE)"
    return f"""CASE WHEN trunc({d}) BETWEEN -2147483648 AND 2147483647 AND NOT isnan({d})
             THEN CAST(trunc({d}) AS INTEGER) END"""


def _ts(col: str) -> str:
    d = f"TRY_CAST({col} AS DOUBLE)"
    return f"""CASE WHEN abs(trunc({d})) <= 253402300799 AND NOT isnan({d})
             THEN make_timestamp(CAST(trunc({d}) AS BIGINT) * 1000000) END"""


_SUB = "string_split(permalink, '/')[3]"

CAST_POSTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({DECODE_POST_FRAMES_SQL}) WHERE valid)
SELECT "partition", "offset", "timestamp", id, title, selftext, {_int("score")} AS score,
       {_int("num_comments")} AS num_comments, author, {_ts("created_utc")} AS created_utc, url, permalink,
       {_SUB} AS subreddit
FROM v
"""

LATEST_POST_VERSIONS_SQL = f"""
WITH v AS (SELECT * FROM ({DECODE_POST_FRAMES_SQL}) WHERE valid AND id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM v)
SELECT id, title, selftext, {_int("score")} AS score, {_int("num_comments")} AS num_comments, author,
       {_ts("created_utc")} AS created_utc, url, permalink, {_SUB} AS subreddit,
       "timestamp" AS version_ts, "partition" AS version_partition, "offset" AS version_offset
FROM r WHERE rn = 1
"""

EXTRACT_SUBREDDIT_SQL = f"SELECT id, permalink, subreddit FROM ({LATEST_POST_VERSIONS_SQL})"


def _pieces(col: str, src: int) -> str:
    trimmed = f"regexp_replace(coalesce({col}, ''), '(\\r\\n|\\n)$', '')"
    return f"""SELECT id, {src} AS src, unnest(list_transform(string_split({trimmed}, ' '), lambda x: split_part(x, '$', -1))) AS piece
FROM latest"""


EXTRACT_CASHTAGS_SQL = f"""
WITH latest AS MATERIALIZED ({LATEST_POST_VERSIONS_SQL}),
dict AS (SELECT DISTINCT CAST(symbol AS VARCHAR) AS symbol FROM listings WHERE symbol IS NOT NULL),
pieces AS ({_pieces("title", 0)} UNION ALL {_pieces("selftext", 1)}),
matched AS (SELECT DISTINCT id, src, piece FROM pieces JOIN dict ON piece = symbol),
tags AS (
  SELECT id, list_sort(list(piece) FILTER (WHERE src = 0)) AS tt, list_sort(list(piece) FILTER (WHERE src = 1)) AS bt
  FROM matched GROUP BY id
)
SELECT l.id, coalesce(tt, CAST([] AS VARCHAR[])) AS title_tags, coalesce(bt, CAST([] AS VARCHAR[])) AS body_tags,
       list_sort(list_distinct(list_concat(coalesce(tt, CAST([] AS VARCHAR[])), coalesce(bt, CAST([] AS VARCHAR[]))))) AS cashtags
FROM latest l LEFT JOIN tags USING (id)
"""

MERGE_TAG_SETS_SQL = f"SELECT id, cashtags, CAST(len(cashtags) AS INTEGER) AS n_tags FROM ({EXTRACT_CASHTAGS_SQL})"

_TAGGED = f"""tagged AS MATERIALIZED (
  SELECT l.*, c.cashtags FROM ({LATEST_POST_VERSIONS_SQL}) l JOIN ({EXTRACT_CASHTAGS_SQL}) c USING (id))"""

_MENTIONS = f"""{_TAGGED},
mentions AS MATERIALIZED (
  SELECT unnest(cashtags) AS ticker, id, title, selftext, score, num_comments, author, created_utc FROM tagged)"""

POSTS_WITH_TICKERS_SQL = f"""
WITH {_TAGGED}
SELECT id, title, created_utc, score, author, cashtags FROM tagged WHERE len(cashtags) >= 1
"""

POSTS_FOR_TICKER_SQL = f"WITH {_MENTIONS} SELECT * FROM mentions"

MENTIONED_TICKERS_SQL = f"WITH {_MENTIONS} SELECT DISTINCT ticker FROM mentions"

TICKER_MENTIONS_SQL = f"""
WITH {_MENTIONS}
SELECT row_number() OVER (ORDER BY ticker) AS rank, ticker FROM mentions
"""

DAILY_TICKER_MENTIONS_SQL = f"""
WITH {_MENTIONS}
SELECT ticker, CAST(created_utc AS DATE) AS day, count(*) AS n_posts,
       count(DISTINCT CASE WHEN author <> 'None' THEN author END) AS n_authors,
       sum(CAST(score AS BIGINT)) AS score_sum
FROM mentions WHERE created_utc IS NOT NULL GROUP BY 1, 2
"""

MENTION_NEXT_DAY_RETURN_SQL = f"""
WITH {_MENTIONS},
daily AS (SELECT ticker, CAST(created_utc AS DATE) AS day, count(*) AS n_posts
          FROM mentions WHERE created_utc IS NOT NULL GROUP BY 1, 2),
f AS MATERIALIZED (SELECT ticker, date, close FROM ({FILL_BUSINESS_DAYS_SQL})),
c0 AS (SELECT d.ticker, d.day, f.close FROM daily d ASOF LEFT JOIN f ON d.ticker = f.ticker AND d.day >= f.date),
c1 AS (
  SELECT d.ticker, d.day, min_by(f.close, f.date) AS close
  FROM daily d JOIN f ON d.ticker = f.ticker AND f.date > d.day GROUP BY 1, 2
)
SELECT d.ticker, d.day, d.n_posts, c0.close AS close_day, c1.close AS next_close,
       CASE WHEN c0.close <> 0 THEN c1.close / c0.close - 1 END AS ret
FROM daily d LEFT JOIN c0 USING (ticker, day) LEFT JOIN c1 USING (ticker, day)
"""

POST_INDICATOR_CONTEXT_SQL = f"""
WITH {_MENTIONS},
ind AS MATERIALIZED (SELECT ticker, date, close, rsi, macd_hist, bb_lower, bb_upper FROM ({INDICATOR_TABLE_SQL}))
SELECT m.ticker, m.id, m.created_utc, i.date AS ind_date, i.close, i.rsi, i.macd_hist, i.bb_lower, i.bb_upper
FROM mentions m ASOF LEFT JOIN ind i ON m.ticker = i.ticker AND CAST(m.created_utc AS DATE) >= i.date
"""

TRENDING_TICKERS_SQL = f"""
WITH {_MENTIONS},
c AS (
  SELECT ticker,
         count(*) FILTER (WHERE created_utc > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
                          AND created_utc <= TIMESTAMP '2025-01-01 00:00:00') AS n_posts,
         count(*) FILTER (WHERE created_utc > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 60 DAY
                          AND created_utc <= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY) AS n_prev
  FROM mentions GROUP BY ticker
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, ticker) AS INTEGER) AS rank, ticker, n_posts, n_prev
FROM c WHERE n_posts > 0 ORDER BY n_posts DESC, ticker LIMIT 10
"""

MENTIONED_TICKER_SUMMARY_SQL = f"""
WITH {_MENTIONS},
n AS (SELECT ticker, count(*) AS n_posts FROM mentions GROUP BY ticker),
f AS (SELECT f.ticker, f.date, f.close, b.bb_lower, b.bb_mid, b.bb_upper
      FROM ({FILL_BUSINESS_DAYS_SQL}) f JOIN ({BOLLINGER_BANDS_SQL}) b USING (ticker, date)),
last AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM f)
SELECT n.ticker, n.n_posts, l.date AS last_date, l.close AS last_close, l.bb_lower, l.bb_mid, l.bb_upper
FROM n LEFT JOIN (SELECT * FROM last WHERE rn = 1) l USING (ticker)
"""

MENTIONED_PROFILES_SQL = f"""
WITH {_MENTIONS},
t AS (SELECT DISTINCT ticker FROM mentions),
r AS (
  SELECT symbol, fetched_at, {PROFILE_KIND_SQL} AS kind,
         row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload DESC) AS rn
  FROM (SELECT *, {VALID_PAYLOAD_SQL} FROM profile_payloads)
)
SELECT t.ticker, r.fetched_at AS latest_fetch, coalesce(r.kind, 'missing') AS kind
FROM t LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON r.symbol = t.ticker
"""

MISSING_MARKET_DATA_SQL = f"""
WITH mp AS ({MENTIONED_PROFILES_SQL}),
nf AS (SELECT ticker, count(*) AS n FROM ({FILL_BUSINESS_DAYS_SQL}) GROUP BY ticker),
b AS (SELECT mp.ticker, coalesce(nf.n, 0) AS n_filled, mp.kind AS profile_kind FROM mp LEFT JOIN nf USING (ticker)),
p AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN n_filled = 0 THEN 'no_bars' END,
      CASE WHEN n_filled BETWEEN 1 AND 33 THEN 'short_history' END,
      CASE WHEN profile_kind = 'missing' THEN 'no_profile' END,
      CASE WHEN profile_kind = 'rejected' THEN 'rejected_profile' END], lambda x: x IS NOT NULL)) AS problems
  FROM b
)
SELECT ticker, n_filled, profile_kind, problems FROM p WHERE len(problems) > 0
"""

LOOKUP_PROFILE_SQL = f"""
WITH {_MENTIONS},
t AS (SELECT DISTINCT ticker FROM mentions),
s AS (SELECT symbol, max(CASE WHEN field = 'shortname' THEN text_value END) AS shortname
      FROM ({UPSERT_STOCK_PROFILES_SQL}) GROUP BY symbol),
e AS (SELECT symbol, max(CASE WHEN field = 'shortname' THEN text_value END) AS shortname
      FROM ({UPSERT_ETF_PROFILES_SQL}) GROUP BY symbol)
SELECT t.ticker,
       CASE WHEN s.symbol IS NOT NULL THEN 'stock' WHEN e.symbol IS NOT NULL THEN 'etf' END AS kind,
       CASE WHEN s.symbol IS NOT NULL THEN s.shortname ELSE e.shortname END AS shortname
FROM t LEFT JOIN s ON s.symbol = t.ticker LEFT JOIN e ON e.symbol = t.ticker
"""

TICKER_INFO_CARD_SQL = f"""
WITH l AS ({LOOKUP_PROFILE_SQL}), c AS ({CARD_ROWS_SQL})
SELECT l.ticker, l.kind, c.position, c.field, c.value
FROM l JOIN c ON c.symbol = l.ticker AND c.kind = l.kind
"""

PRICE_HISTORY_SQL = f"""
WITH t AS ({MENTIONED_TICKERS_SQL}),
v AS (SELECT * FROM ({CLEAN_BARS_SQL}))
SELECT v.ticker, v.date, v.open, v.high, v.low, v.close, v.volume
FROM v JOIN t USING (ticker)
WHERE v.date > DATE '2023-12-31' AND v.date <= DATE '2024-12-31'
"""

TOPIC_SCAN_FROM_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM post_topic),
s AS (SELECT "partition", quantile_disc("offset", 0.5) AS start_offset FROM d GROUP BY "partition")
SELECT d.key, d.value, d.topic, d."partition", d."offset", d."timestamp"
FROM d JOIN s USING ("partition") WHERE d."offset" >= s.start_offset
"""

UPSERT_POSTS_SQL = LATEST_POST_VERSIONS_SQL

EQUIVALENT_SQL = {
    "decode_post_frames": DECODE_POST_FRAMES_SQL,
    "quarantine_bad_frames": QUARANTINE_BAD_FRAMES_SQL,
    "cast_posts": CAST_POSTS_SQL,
    "latest_post_versions": LATEST_POST_VERSIONS_SQL,
    "extract_subreddit": EXTRACT_SUBREDDIT_SQL,
    "extract_cashtags": EXTRACT_CASHTAGS_SQL,
    "merge_tag_sets": MERGE_TAG_SETS_SQL,
    "posts_with_tickers": POSTS_WITH_TICKERS_SQL,
    "posts_for_ticker": POSTS_FOR_TICKER_SQL,
    "mentioned_tickers": MENTIONED_TICKERS_SQL,
    "ticker_mentions": TICKER_MENTIONS_SQL,
    "daily_ticker_mentions": DAILY_TICKER_MENTIONS_SQL,
    "mention_next_day_return": MENTION_NEXT_DAY_RETURN_SQL,
    "post_indicator_context": POST_INDICATOR_CONTEXT_SQL,
    "trending_tickers": TRENDING_TICKERS_SQL,
    "mentioned_ticker_summary": MENTIONED_TICKER_SUMMARY_SQL,
    "mentioned_profiles": MENTIONED_PROFILES_SQL,
    "missing_market_data": MISSING_MARKET_DATA_SQL,
    "lookup_profile": LOOKUP_PROFILE_SQL,
    "ticker_info_card": TICKER_INFO_CARD_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "topic_scan_from_offsets": TOPIC_SCAN_FROM_OFFSETS_SQL,
}


def _varint_hex(n: str) -> str:
    """Hex text of the little-endian base-128 varint of a non-negative number (below 2^35)."""
    parts = []
    for k in range(5):
        rest = f"(({n}) >> {7 * k})"
        more = f"(({n}) >> {7 * (k + 1)}) > 0"
        byte = f"printf('%02x', ({rest} & 127) | CASE WHEN {more} THEN 128 ELSE 0 END)"
        parts.append(byte if k == 0 else f"CASE WHEN {rest} > 0 THEN {byte} ELSE '' END")
    return " || ".join(parts)


def _encode_sql() -> str:
    body = " || ".join(f"{_varint_hex(f'2 * octet_length(encode({f}))')} || hex(encode({f}))" for f in FIELDS)
    return f"""
SELECT id, fetched_at, encode(author) AS key, unhex('0000000001' || {body}) AS value
FROM ({POSTS_TO_WIRE_SQL})
"""


ENCODE_POST_FRAMES_SQL = _encode_sql()

# The market job's indicator rows: one year to 2024-12-31 of the mentioned tickers,
# cut first, then filled and computed.
MARKET_REFRESH_SQL = indicator_table_sql(fill_sql(PRICE_HISTORY_SQL))

MENTION_RETURN_CORRELATION_SQL = f"""
WITH p AS (SELECT * FROM ({MENTION_NEXT_DAY_RETURN_SQL}) WHERE ret IS NOT NULL),
g AS (SELECT ticker, count(*) AS n_days, sum(n_posts) AS n_posts, avg(ret) AS mean_ret,
             corr(CAST(n_posts AS DOUBLE), ret) AS c
      FROM p GROUP BY ticker)
SELECT ticker, n_days, n_posts, mean_ret, CASE WHEN n_days >= 3 AND NOT isnan(c) THEN c END AS corr FROM g
"""

EQUIVALENT_SQL["mention_return_correlation"] = MENTION_RETURN_CORRELATION_SQL
EQUIVALENT_SQL["encode_post_frames"] = ENCODE_POST_FRAMES_SQL
EQUIVALENT_SQL["market_refresh"] = MARKET_REFRESH_SQL

_ROUNDED = ", ".join(
    f"round_even(round({c}, 9) * 1000, 0) / 1000 AS {c}"
    for c in ("open", "high", "low", "close", "volume", "rsi", "macd_hist", "ema_21", "ema_50", "ema_200", "atr",
              "bb_lower", "bb_mid", "bb_upper"))
TICKER_PAGE_SQL = f"""
WITH t AS (SELECT * FROM ({MARKET_REFRESH_SQL}) WHERE ticker = 'ZRB')
SELECT ticker, date, {_ROUNDED},
       CASE WHEN open - close <= 0 THEN 'green' ELSE 'red' END AS volume_direction,
       CASE WHEN macd_hist >= 0 THEN 'green' ELSE 'red' END AS macd_direction
FROM t
WHERE date > CAST((SELECT max(date) FROM t) - INTERVAL 6 MONTH AS DATE) AND isodow(date) <= 5
  AND date NOT IN (SELECT date FROM market_holidays WHERE date IS NOT NULL)
"""

EQUIVALENT_SQL["ticker_page"] = TICKER_PAGE_SQL

CO_MENTIONED_TICKERS_SQL = f"""
WITH {_MENTIONS},
n AS (SELECT ticker, count(*) AS n FROM mentions GROUP BY ticker),
p AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_both
      FROM mentions a JOIN mentions b ON a.id = b.id AND a.ticker < b.ticker GROUP BY 1, 2)
SELECT ticker_a, ticker_b, n_both, x.n AS n_a, y.n AS n_b, n_both / (x.n + y.n - n_both) AS similarity
FROM p JOIN n x ON x.ticker = ticker_a JOIN n y ON y.ticker = ticker_b
"""

_NUMBERED = f"""f AS MATERIALIZED (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i FROM ({FILL_BUSINESS_DAYS_SQL}))"""

AUTHOR_TRACK_RECORD_SQL = f"""
WITH {_MENTIONS}, {_NUMBERED},
calls AS (SELECT DISTINCT author, ticker, CAST(created_utc AS DATE) AS day FROM mentions
          WHERE created_utc IS NOT NULL AND author <> 'None'),
entered AS (SELECT c.author, c.ticker, f.i, f.close FROM calls c ASOF LEFT JOIN f ON c.ticker = f.ticker AND c.day >= f.date),
r AS (SELECT e.author, e.ticker, CASE WHEN e.close <> 0 THEN x.close / e.close - 1 END AS gain
      FROM entered e LEFT JOIN f x ON x.ticker = e.ticker AND x.i = e.i + 5)
SELECT author, count(*) AS n_calls, count(DISTINCT ticker) AS n_tickers, count(gain) AS n_scored,
       avg(gain) AS mean_return, avg(CASE WHEN gain IS NOT NULL THEN CAST(gain > 0 AS INTEGER) END) AS hit_rate
FROM r GROUP BY author
"""

SHARED_AUDIENCES_SQL = f"""
WITH {_MENTIONS},
a AS (SELECT DISTINCT ticker, author FROM mentions
      WHERE author <> 'None' AND CAST(created_utc AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'),
n AS (SELECT ticker, count(*) AS n FROM a GROUP BY ticker HAVING count(*) >= 20),
p AS (SELECT x.ticker AS ticker_a, y.ticker AS ticker_b, count(*) AS n_both
      FROM a x JOIN a y ON x.author = y.author AND x.ticker < y.ticker GROUP BY 1, 2)
SELECT ticker_a, ticker_b, s.n AS n_a, t.n AS n_b, n_both, n_both / (s.n + t.n - n_both) AS similarity
FROM p JOIN n s ON s.ticker = ticker_a JOIN n t ON t.ticker = ticker_b
WHERE n_both / (s.n + t.n - n_both) >= 0.1
"""

CROWD_PORTFOLIO_SQL = f"""
WITH {_MENTIONS}, {_NUMBERED},
mondays AS (SELECT a.ticker, a.date AS week, b.close / a.close - 1 AS gain
            FROM f a JOIN f b ON a.ticker = b.ticker AND b.date = a.date + 7 WHERE isodow(a.date) = 1 AND a.close <> 0),
c AS (SELECT w.week, w.ticker, w.gain, count(DISTINCT m.id) AS n
      FROM mondays w JOIN mentions m ON m.ticker = w.ticker
       AND m.created_utc >= CAST(w.week - 7 AS TIMESTAMP) AND m.created_utc < CAST(w.week AS TIMESTAMP)
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY n DESC, ticker) AS place FROM c),
g AS (SELECT week, list(ticker ORDER BY place) FILTER (WHERE place <= 3) AS tickers,
             avg(gain) FILTER (WHERE place <= 3) AS crowd_return, avg(gain) AS all_return
      FROM r GROUP BY week)
SELECT *, product(1 + crowd_return) OVER (ORDER BY week) AS crowd_growth, product(1 + all_return) OVER (ORDER BY week) AS all_growth
FROM g
"""

EQUIVALENT_SQL["co_mentioned_tickers"] = CO_MENTIONED_TICKERS_SQL
EQUIVALENT_SQL["author_track_record"] = AUTHOR_TRACK_RECORD_SQL
EQUIVALENT_SQL["crowd_portfolio"] = CROWD_PORTFOLIO_SQL
# Audiences of the test tables are small enough for the sketches to be exact.
EQUIVALENT_SQL["shared_audiences"] = SHARED_AUDIENCES_SQL
