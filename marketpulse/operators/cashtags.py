"""Ticker mentions: the symbol dictionary, tag extraction and per-ticker post views.

Matching is a hash join of text pieces against the dictionary instead of one huge
regular expression, so its cost follows the number of pieces, not the number of
symbols. The dictionary is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.ranking import ranked


def _empty_tags() -> Column:
    return F.array().cast("array<string>")


def symbol_dictionary(listings: DataFrame) -> DataFrame:
    """Distinct non-null listed symbols, kept exactly as written."""
    return listings.select(F.col("symbol").cast("string").alias("symbol")).where(
        F.col("symbol").isNotNull()
    ).distinct()


def candidate_symbols(text: Column) -> Column:
    """What a text may mention as symbols; an empty text mentions none.

    One final line terminator is dropped, the text is split on single spaces and
    each piece keeps what follows its last '$'.
    """
    trimmed = F.regexp_replace(text, "(\\r\\n|\\n)\\z", "")
    pieces = F.transform(F.split(trimmed, " "), lambda p: F.substring_index(p, "$", -1))
    return F.when(text == "", _empty_tags()).otherwise(pieces)


def _tag_posts_one_pass(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Posts with ``title_tags`` and ``body_tags`` in one pass over ``posts``.

    Each post explodes into its candidate pieces plus one carrier element holding
    the post itself, so the text is not copied per piece and no join back is
    needed. Pieces are looked up in the dictionary and the rows are
    regrouped by ``id``; when ``posts`` is already hash-partitioned by ``id`` (as the
    latest-version aggregate is) the regrouping adds no shuffle.
    """
    symbols = dictionary.select(F.col("symbol").alias("piece"), F.lit(True).alias("listed"))
    others = [c for c in posts.columns if c != "id"]
    carrier = F.array(
        F.struct(
            F.lit(2).alias("src"),
            # No symbol starts like this; it spreads the posts when the join shuffles.
            F.concat(F.lit("\u0000"), F.coalesce(F.col("id"), F.lit(""))).alias("piece"),
            F.struct(*[F.col(c) for c in others]).alias("post"),
        )
    )
    post_type = posts.select(F.struct(*[F.col(c) for c in others]).alias("p")).schema["p"].dataType

    def pieces(src: int, text: str):
        return F.transform(
            candidate_symbols(F.coalesce(F.col(text), F.lit(""))),
            lambda p: F.struct(F.lit(src).alias("src"), p.alias("piece"), F.lit(None).cast(post_type).alias("post")),
        )

    rows = posts.select("id", F.explode(F.concat(carrier, pieces(0, "title"), pieces(1, "selftext"))).alias("x"))
    rows = rows.select("id", "x.src", "x.piece", "x.post")
    looked_up = rows.join(symbols, "piece", "left").where((F.col("src") == 2) | F.col("listed").isNotNull())
    grouped = looked_up.groupBy("id").agg(
        F.first("post", ignorenulls=True).alias("post"),
        F.array_sort(F.collect_set(F.when(F.col("src") == 0, F.col("piece")))).alias("title_tags"),
        F.array_sort(F.collect_set(F.when(F.col("src") == 1, F.col("piece")))).alias("body_tags"),
    )
    return grouped.select("id", *[F.col(f"post.{c}").alias(c) for c in others], "title_tags", "body_tags")


def extract_cashtags(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Listed symbols mentioned in each post's title and body.

    Returns ``id, title_tags, body_tags, cashtags``: sorted distinct matches of each
    text and their sorted union. Posts without mentions keep ``[]``.
    """
    out = _tag_posts_one_pass(posts.select("id", "title", "selftext"), dictionary)
    return out.select(
        "id", "title_tags", "body_tags", merge_tags(F.col("title_tags"), F.col("body_tags")).alias("cashtags")
    )


def merge_tags(a: Column, b: Column) -> Column:
    """Sorted distinct union of two tag lists; never null."""
    return F.array_sort(F.array_union(F.coalesce(a, _empty_tags()), F.coalesce(b, _empty_tags())))


def merge_tag_sets(tags: DataFrame) -> DataFrame:
    merged = merge_tags(F.col("title_tags"), F.col("body_tags"))
    return tags.select("id", merged.alias("cashtags"), F.size(merged).cast("int").alias("n_tags"))


def tag_posts(latest: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Latest post versions with their ``cashtags`` column."""
    out = _tag_posts_one_pass(latest, dictionary)
    return out.select(*latest.columns, merge_tags(F.col("title_tags"), F.col("body_tags")).alias("cashtags"))


def posts_with_tickers(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size("cashtags") >= 1).select(
        "id", "title", "created_utc", "score", "author", "cashtags"
    )


def posts_for_ticker(tagged: DataFrame, ticker: str | None = None) -> DataFrame:
    """One row per (ticker, post) mentioning it; all tickers at once when ``ticker`` is None."""
    src = tagged if ticker is None else tagged.where(F.array_contains("cashtags", ticker))
    out = src.select(
        F.explode("cashtags").alias("ticker"),
        "id", "title", "selftext", "score", "num_comments", "author", "created_utc",
    )
    return out if ticker is None else out.where(F.col("ticker") == ticker)


def mentioned_tickers(tagged: DataFrame) -> DataFrame:
    """Distinct tickers across all posts' cashtags."""
    return tagged.select(F.explode("cashtags").alias("ticker")).distinct()


def ticker_mentions(tagged: DataFrame) -> DataFrame:
    """The dashboard's ticker list: one row per (post, ticker), sorted, numbered from 1."""
    # The post id only spreads one hot ticker over several sort ranges; rows with
    # the same ticker are interchangeable in the list.
    rows = tagged.select(F.explode("cashtags").alias("ticker"), "id")
    return ranked(rows, [F.asc("ticker"), F.asc("id")], None).select("rank", "ticker")


# Equivalent SQL (DuckDB) for the dictionary.
SYMBOL_DICTIONARY_SQL = "SELECT DISTINCT CAST(symbol AS VARCHAR) AS symbol FROM listings WHERE symbol IS NOT NULL"
