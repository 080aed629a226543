"""Dashboard views: rounded series, bar colours, chart ranges, cards and feeds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import is_weekday
from marketpulse.functions.numeric import round_computed, round_half_even, short_decimal_text, thousands_text
from marketpulse.operators.bars import FILL_BUSINESS_DAYS_SQL
from marketpulse.operators.profiles import profile_kinds
from marketpulse.sources.tables import BAR_COLUMNS, INDICATOR_COLUMNS

# Stock card fields in display order, with the labels that readers see.
STOCK_LABELS = {
    "previousclose": "Previous Close",
    "fulltimeemployees": "Fulltime Employees",
    "overallrisk": "Overall Risk",
    "dividendrate": "Dividend Rate",
    "dividendyield": "Dividend Yield",
    "exdividenddate": "ExDividend Date",
    "fiveyearavgdividendyield": "5 Year Avg Dividend Yield",
    "beta": "Beta",
    "trailingpe": "Trailing PE",
    "forwardpe": "Forward PE",
    "averagedailyvolume10day": "Avg Daily Volume 10 Day",
    "marketcap": "Market Cap",
    "fiftytwoweeklow": "52 Week Low",
    "fiftytwoweekhigh": "52 Week High",
    "profitmargins": "Profit Margins",
    "sharesoutstanding": "Shares Outstanding",
    "sharesshort": "Shares Short",
    "bookvalue": "Book Value",
    "pricetobook": "Price to Book",
    "trailingeps": "Trailing EPS",
    "forwardeps": "Forward EPS",
    "targethighprice": "Target High Price",
    "targetlowprice": "Target Low Price",
    "targetmeanprice": "Target Mean Price",
    "recommendationkey": "Recommendation Key",
    "numberofanalystopinions": "Number of Analyst Opinions",
    "totalcashpershare": "Total Cash per Share",
    "currentratio": "Current Ratio",
    "debttoequity": "Debt to Equity",
    "revenuepershare": "Revenue per Share",
    "returnonequity": "Return on Equity",
    "earningsgrowth": "Earnings Growth",
    "grossmargins": "Gross Margins",
    "operatingmargins": "Operating Margins",
}
STOCK_CARD_FIELDS = list(STOCK_LABELS)
# Stock card fields shown as whole numbers with thousands separators.
STOCK_THOUSANDS = ["fulltimeemployees", "averagedailyvolume10day", "marketcap", "sharesoutstanding", "sharesshort"]
# Stock card fields shown as plain whole numbers.
STOCK_WHOLE = ["overallrisk", "numberofanalystopinions"]
STOCK_TEXT = ["recommendationkey"]
STOCK_DATES = ["exdividenddate"]

# The same for ETF cards.
ETF_LABELS = {
    "ytdreturn": "YTD Return",
    "threeyearaveragereturn": "3 Year Average Return",
    "fiveyearaveragereturn": "5 Year Average Return",
    "beta3year": "Beta 3 Year",
    "averagedailyvolume10day": "Average Daily Volume 10 Day",
    "averagevolume": "Average Volume",
    "fiftydayaverage": "50 Day Average",
    "twohundreddayaverage": "200 Day Average",
    "fiftytwoweekhigh": "52 Week High",
    "fiftytwoweeklow": "52 Week Low",
    "totalassets": "Total Assets",
    "trailingannualdividendrate": "Trailing Annual Dividend Rate",
    "trailingannualdividendyield": "Trailing Annual Dividend Yield",
    "trailingpe": "Trailing PE",
}
ETF_CARD_FIELDS = list(ETF_LABELS)
ETF_THOUSANDS = ["averagedailyvolume10day", "averagevolume", "totalassets"]

STOCK_SUMMARY = ["shortname", "longbusinesssummary", "industry", "sector", "website"]
ETF_SUMMARY = ["shortname", "longbusinesssummary", "legaltype", "fundfamily", "category"]
SUMMARY_COLUMNS = [
    "shortname", "longbusinesssummary", "industry", "sector", "website", "legaltype", "fundfamily", "category",
]

CHART_RANGES = ("1m", "6m", "ytd", "1y", "all")


def indicator_series(indicators: DataFrame, places: int = 3) -> DataFrame:
    """Indicator rows with every double rounded half to even at ``places``, in date order per ticker."""
    doubles = BAR_COLUMNS + INDICATOR_COLUMNS
    return indicators.select(
        "ticker", "date", *[round_computed(c, places).alias(c) for c in doubles]
    ).sortWithinPartitions("ticker", "date")


def macd_direction_col(hist: Column) -> Column:
    return F.when(hist >= 0, "green").otherwise("red")


def volume_direction_col(open_: Column, close: Column) -> Column:
    return F.when(open_ - close <= 0, "green").otherwise("red")


def macd_direction(indicators: DataFrame) -> DataFrame:
    return indicators.select("ticker", "date", "macd_hist", macd_direction_col(F.col("macd_hist")).alias("direction"))


def volume_direction(filled: DataFrame) -> DataFrame:
    return filled.select(
        "ticker", "date", "volume", volume_direction_col(F.col("open"), F.col("close")).alias("direction")
    )


def chart_range(series: DataFrame, range_: str) -> DataFrame:
    """Rows within the selected range, anchored at each ticker's own last date."""
    if range_ not in CHART_RANGES:
        raise ValueError(f"range must be one of {CHART_RANGES}")
    if range_ == "all":
        return series
    anchor = F.max("date").over(Window.partitionBy("ticker"))
    start = {
        "1m": F.add_months(anchor, -1),
        "6m": F.add_months(anchor, -6),
        "1y": F.add_months(anchor, -12),
    }.get(range_)
    cond = F.col("date") > start if start is not None else F.col("date") >= F.trunc(anchor, "year")
    return series.withColumn("_keep", cond).where("_keep").drop("_keep")


def _thinned(n: int):
    """Keeps ``n`` rows of one ticker that show its line best, by the largest triangle in each of ``n - 2`` groups."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        last = len(rows) - 1
        if last < n:
            return rows
        x = pd.to_datetime(rows["date"]).to_numpy().astype("datetime64[D]").astype(float)
        y = rows["close"].to_numpy(float)
        extremes = {int(y.argmax()), int(y.argmin())}
        starts = [1 + i * (last - 1) // (n - 2) for i in range(n - 1)]
        kept = [0]
        for i, start in enumerate(starts[:-1]):
            stop = starts[i + 1]
            group = sorted(e for e in extremes if start <= e < stop)
            if not group:
                following = slice(stop, starts[i + 2]) if i + 2 < len(starts) else slice(last, last + 1)
                dx, dy = x[following].mean() - x[kept[-1]], y[following].mean() - y[kept[-1]]
                area = abs(dx * (y[start:stop] - y[kept[-1]]) - dy * (x[start:stop] - x[kept[-1]])) / 2
                group = [start + int(area.round(6).argmax())]
            kept += group
        return rows.iloc[[*kept, last]]

    return run


def thin_series(series: DataFrame, n: int) -> DataFrame:
    """At most ``n`` closes of each ticker (one more if a group holds both extremes) that keep the line's shape.

    The first, last, highest and lowest close always stay. Which row stands for a group
    depends on the row kept before it, so a ticker is thinned as a whole; its rows are
    bounded by the calendar.
    """
    if n < 3:
        raise ValueError("a line needs at least 3 points")
    return series.select("ticker", "date", "close").groupBy("ticker").applyInPandas(
        _thinned(n), "ticker string, date date, close double")


def exclude_closed_days(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Drop weekends and listed holidays; the calendar, a row per day at most, is broadcast."""
    closed = F.broadcast(holidays.select("date").where(F.col("date").isNotNull()).distinct())
    return series.where(is_weekday("date")).join(closed, "date", "left_anti").select(*series.columns)


def ticker_chart_series(indicators: DataFrame, holidays: DataFrame, range_: str = "6m") -> DataFrame:
    """Chart rows: range cut, closed days hidden, 3-decimal values and bar colours."""
    cut = exclude_closed_days(chart_range(indicators, range_), holidays)
    colours = cut.withColumn("volume_direction", volume_direction_col(F.col("open"), F.col("close"))).withColumn(
        "macd_direction", macd_direction_col(F.col("macd_hist"))
    )
    doubles = BAR_COLUMNS + INDICATOR_COLUMNS
    return colours.select(
        "ticker", "date", *[round_computed(c, 3).alias(c) for c in doubles], "volume_direction", "macd_direction"
    )


def _pivot_fields(long: DataFrame, fields: list[str]) -> DataFrame:
    """One row per symbol, one struct column per field (null when the field is absent).

    The pivot runs over all of a symbol's rows (other fields simply fill no
    column), so every profiled symbol gets a row from one aggregate.
    """
    value = F.when(F.col("field").isin(*fields), F.struct("num_value", "text_value", "date_value"))
    return long.withColumn("_v", value).groupBy("symbol").pivot("field", fields).agg(F.first("_v"))


def _card_value(field: str, thousands: list[str], whole: list[str], text: list[str], dates: list[str]) -> Column:
    c = F.col(f"`{field}`")
    if field in thousands:
        out = thousands_text(c["num_value"])
    elif field in whole:
        out = c["num_value"].try_cast("long")
    elif field in text:
        out = c["text_value"]
    elif field in dates:
        out = F.date_format(c["date_value"], "dd/MM/yyyy")
    else:
        out = round_half_even(c["num_value"], 2)
    return out.alias(field)


def stock_card(stock: DataFrame) -> DataFrame:
    wide = _pivot_fields(stock, STOCK_CARD_FIELDS)
    return wide.select(
        "symbol",
        *[_card_value(f, STOCK_THOUSANDS, STOCK_WHOLE, STOCK_TEXT, STOCK_DATES) for f in STOCK_CARD_FIELDS],
    )


def etf_card(etf: DataFrame) -> DataFrame:
    wide = _pivot_fields(etf, ETF_CARD_FIELDS)
    # An ETF field that no response ever had stays null.
    return wide.select("symbol", *[
        F.when(F.col(f"`{f}`").isNotNull(), _card_value(f, ETF_THOUSANDS, [], [], [])).alias(f) for f in ETF_CARD_FIELDS])


def _as_text(card: DataFrame, field: str) -> Column:
    dtype = card.schema[field].dataType.simpleString()
    c = F.col(f"`{field}`")
    if dtype == "double":
        # format_string would print a null as text, so nulls are kept out of it.
        text = F.when(c.isNotNull(), F.format_string("%.2f", c))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def card_rows(stock_cards: DataFrame, etf_cards: DataFrame) -> DataFrame:
    """Cards as ordered (position, field, value) text rows; a symbol in both is a stock."""

    def rows(card: DataFrame, fields: list[str], kind: str) -> DataFrame:
        entries = F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("field"), _as_text(card, f).alias("value"))
                for i, f in enumerate(fields)
            ]
        )
        return card.select("symbol", F.lit(kind).alias("kind"), F.inline(entries))

    stocks = rows(stock_cards, STOCK_CARD_FIELDS, "stock")
    etfs = rows(etf_cards.join(stock_cards.select("symbol"), "symbol", "left_anti"), ETF_CARD_FIELDS, "etf")
    return stocks.unionByName(etfs).select("symbol", "kind", F.col("position").cast("int"), "field", "value")


def with_labels(rows: DataFrame) -> DataFrame:
    """Card rows with a readable ``label`` beside each ``field``."""
    label = F.create_map(*[
        F.lit(x) for kind, labels in (("stock", STOCK_LABELS), ("etf", ETF_LABELS))
        for field, text in labels.items() for x in (f"{kind} {field}", text)])
    named = label[F.concat_ws(" ", "kind", "field")].alias("label")
    return rows.select("symbol", "kind", "position", "field", named, "value")


def profile_summary(stock: DataFrame, etf: DataFrame) -> DataFrame:
    """Name and summary text of each profiled symbol, with the kind-specific descriptors."""
    kinds = profile_kinds(stock, etf)
    s = _pivot_fields(stock, STOCK_SUMMARY).select(
        "symbol", F.lit("stock").alias("kind"), *[F.col(f"`{f}`.text_value").alias(f) for f in STOCK_SUMMARY]
    )
    e = _pivot_fields(etf, ETF_SUMMARY).select(
        "symbol", F.lit("etf").alias("kind"), *[F.col(f"`{f}`.text_value").alias(f) for f in ETF_SUMMARY]
    )
    both = s.unionByName(e, allowMissingColumns=True)
    return kinds.join(both, ["symbol", "kind"], "left").select("symbol", "kind", *SUMMARY_COLUMNS)


def caption(sentiment: Column) -> Column:
    """'Label, 97.51 %'; just the label when there is no score."""
    score = short_decimal_text(sentiment["score"])
    return F.when(sentiment.isNull(), None).when(
        sentiment["score"].isNull(), sentiment["label"]
    ).otherwise(F.concat(sentiment["label"], F.lit(", "), score, F.lit(" %")))


def post_digest(scored: DataFrame) -> DataFrame:
    """Feed entries per (ticker, post) with title and body sentiment captions.

    ``scored`` is tagged posts with their sentiment structs; each post is scored
    once and then repeated per ticker it mentions.
    """
    joined = scored.select(F.explode("cashtags").alias("ticker"), *[c for c in scored.columns if c != "cashtags"])
    body = F.when(F.length(F.col("selftext")) == 0, F.lit("")).otherwise(caption(F.col("selftext_sentiment")))
    return joined.select(
        "ticker", "id", "title", "selftext", "created_utc", "score", "num_comments", "author",
        caption(F.col("title_sentiment")).alias("title_caption"),
        body.alias("body_caption"),
    )


def ticker_info_card(lookup: DataFrame, cards: DataFrame) -> DataFrame:
    """Card rows of every mentioned ticker for the kind its lookup found."""
    found = lookup.where(F.col("kind").isNotNull()).select("ticker", "kind")
    rows = cards.withColumnRenamed("symbol", "ticker")
    return found.join(rows, ["ticker", "kind"], "inner").select("ticker", "kind", "position", "field", "value")


# Equivalent SQL (DuckDB) for the chart views over the filled series.
VOLUME_DIRECTION_SQL = f"""
SELECT ticker, date, volume, CASE WHEN open - close <= 0 THEN 'green' ELSE 'red' END AS direction
FROM ({FILL_BUSINESS_DAYS_SQL})
"""

CHART_RANGE_6M_SQL = f"""
WITH f AS ({FILL_BUSINESS_DAYS_SQL}),
a AS (SELECT ticker, max(date) AS anchor FROM f GROUP BY ticker)
SELECT f.ticker, f.date, f.close FROM f JOIN a USING (ticker)
WHERE f.date > CAST(a.anchor - INTERVAL 6 MONTH AS DATE)
"""

EXCLUDE_CLOSED_DAYS_SQL = f"""
SELECT ticker, date, open, high, low, close, volume FROM ({FILL_BUSINESS_DAYS_SQL})
WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM market_holidays WHERE date IS NOT NULL)
"""


def _card_sql(long_sql: str, fields: list[str], thousands: list[str], whole: list[str], text: list[str], dates: list[str],
              absent: str = "NULL") -> str:
    """Equivalent SQL of a card: one conditional aggregate per field over the long profile rows.

    ``absent`` is shown for a thousands field that no response ever had.
    """
    cols = []
    for f in fields:
        present = f"max(CASE WHEN field = '{f}' THEN 1 END) = 1"
        num = f"max(CASE WHEN field = '{f}' THEN num_value END)"
        if f in thousands:
            expr = f"CASE WHEN {present} THEN coalesce(format('{{:,}}', CAST(trunc({num}) AS BIGINT)), '') ELSE {absent} END"
        elif f in whole:
            expr = f"CAST(trunc({num}) AS BIGINT)"
        elif f in text:
            expr = f"max(CASE WHEN field = '{f}' THEN text_value END)"
        elif f in dates:
            expr = f"strftime(max(CASE WHEN field = '{f}' THEN date_value END), '%d/%m/%Y')"
        else:
            expr = f"round_even({num} * 100, 0) / 100"
        cols.append(f"{expr} AS {f}")
    return f"SELECT symbol, {', '.join(cols)} FROM ({long_sql}) GROUP BY symbol"


def _card_rows_sql(card_sql: str, fields: list[str], kind: str, doubles: list[str], exclude: str | None) -> str:
    parts = []
    for i, f in enumerate(fields, start=1):
        value = f"printf('%.2f', {f})" if f in doubles else f"CAST({f} AS VARCHAR)"
        parts.append(f"SELECT symbol, '{kind}' AS kind, {i} AS position, '{f}' AS field, coalesce({value}, '') AS value FROM c")
    where = f" WHERE symbol NOT IN (SELECT symbol FROM ({exclude}))" if exclude else ""
    return f"WITH c AS (SELECT * FROM ({card_sql}){where}) " + " UNION ALL ".join(parts)


def _equivalent_card_sql():
    from marketpulse.operators.profiles import UPSERT_ETF_PROFILES_SQL, UPSERT_STOCK_PROFILES_SQL

    stock = _card_sql(UPSERT_STOCK_PROFILES_SQL, STOCK_CARD_FIELDS, STOCK_THOUSANDS, STOCK_WHOLE, STOCK_TEXT, STOCK_DATES, "''")
    etf = _card_sql(UPSERT_ETF_PROFILES_SQL, ETF_CARD_FIELDS, ETF_THOUSANDS, [], [], [])
    stock_doubles = [f for f in STOCK_CARD_FIELDS if f not in STOCK_THOUSANDS + STOCK_WHOLE + STOCK_TEXT + STOCK_DATES]
    etf_doubles = [f for f in ETF_CARD_FIELDS if f not in ETF_THOUSANDS]
    rows = (
        _card_rows_sql(stock, STOCK_CARD_FIELDS, "stock", stock_doubles, None)
        + " UNION ALL SELECT * FROM ("
        + _card_rows_sql(etf, ETF_CARD_FIELDS, "etf", etf_doubles, stock)
        + ")"
    )
    texts = ", ".join(
        f"max(CASE WHEN field = '{f}' THEN text_value END) AS {f}" for f in SUMMARY_COLUMNS
    )
    stock_cols = ", ".join(f if f in STOCK_SUMMARY else f"NULL AS {f}" for f in SUMMARY_COLUMNS)
    etf_cols = ", ".join(f if f in ETF_SUMMARY else f"NULL AS {f}" for f in SUMMARY_COLUMNS)
    summary = f"""
WITH s AS (SELECT symbol, {texts} FROM ({UPSERT_STOCK_PROFILES_SQL}) GROUP BY symbol),
e AS (SELECT symbol, {texts} FROM ({UPSERT_ETF_PROFILES_SQL}) GROUP BY symbol)
SELECT symbol, 'stock' AS kind, {stock_cols} FROM s
UNION ALL
SELECT symbol, 'etf' AS kind, {etf_cols} FROM e WHERE symbol NOT IN (SELECT symbol FROM s)
"""
    return stock, etf, rows, summary


STOCK_CARD_SQL, ETF_CARD_SQL, CARD_ROWS_SQL, PROFILE_SUMMARY_SQL = _equivalent_card_sql()
