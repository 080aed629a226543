"""Rule-based quality filter that stops at the first rule a text breaks.

Rules are tried in the order of rejections per second, measured on a sample, so the
costly ones only see texts that the cheap ones let through. The order changes the
running time and the reported rule, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import WORD, let, read

SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
SAMPLE_ROWS = 500

Metrics = Mapping[str, Column]


def n_repeat_words(words: Column) -> Column:
    """Words inside a window of five words that occurs twice or more in the text."""

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def same(e: Column, other: Column) -> Column:
                return F.coalesce(e.h == F.get(s, other).h, F.lit(False))

            flagged = F.filter(s, lambda e, j: same(e, j - 1) | same(e, j + 1))
            return F.array_sort(F.transform(flagged, lambda e: e.i))

        def union_length(starts: Column) -> Column:
            steps = F.transform(starts, lambda i, j: F.least(
                F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - i, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(by_hash, repeated), union_length)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )
    some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(some)


def n_dup_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


#: What the rules look at, from a text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.length(F.regexp_replace(text, SYMBOLS, "")),
    "n_dup_lines": lambda text, words: n_dup_lines(text),
    "n_repeat_words": lambda text, words: n_repeat_words(words),
    "n_lines": lambda text, words: F.size(F.split(text, "\n")),
    "n_stutters": lambda text, words: F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))),
}

BASE_RULES: dict[str, Callable[[Metrics], Column]] = {
    "too_short": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
}
#: A rule is true for a text to reject.
RULES: dict[str, Callable[[Metrics], Column]] = BASE_RULES | {
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "stutter": lambda m: 5 * m["n_stutters"] > m["n_words"],
}


class _FromText(dict):
    """Metrics as expressions, built when a rule asks for them."""

    def __init__(self, text: Column, words: Column):
        super().__init__()
        self._of = text, words

    def __missing__(self, name: str) -> Column:
        return METRICS[name](*self._of)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def rule_order(docs: DataFrame, rules: Mapping[str, Callable] = RULES, text_col: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of at most ``sample_rows`` texts."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # take() reads only as many partitions as it needs.
    rows = docs.select(text.alias("text")).sample(0.25, 7).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, "text string")
    gain = {}
    for name in rules:
        broken = let(words_of(F.col("text")), lambda w: first_broken(_FromText(F.col("text"), w), [name], rules))
        began = time.perf_counter()
        rejected = sample.agg(F.count(broken)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=gain.get, reverse=True)


def first_broken(metrics: Metrics, order: list[str], rules: Mapping[str, Callable] = RULES) -> Column:
    """The first rule in ``order`` that rejects the text, else null; later ones are not evaluated."""
    return F.coalesce(*[F.when(rules[name](metrics), F.lit(name)) for name in order])


def filter_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text breaks no rule; a null text counts as empty and is dropped as too short."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    order = rule_order(docs, text_col=text_col)
    return docs.where(let(words_of(text), lambda w: first_broken(_FromText(text, w), order)).isNull())


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the measured counts, whether a base rule fails, and the verdict of all rules."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    order = rule_order(docs, text_col=text_col)
    measured = let(words_of(text), lambda w: F.struct(*[f(text, w).cast("long").alias(n) for n, f in METRICS.items()]))
    rows = docs.select(F.col(id_col).alias("doc_id"), measured.alias("m"))
    metrics = {name: F.col("m")[name] for name in METRICS}
    base = BASE_RULES["too_short"](metrics) | BASE_RULES["repeated_passages"](metrics)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(
        "doc_id", *[metrics[n].alias(n) for n in shown], base.alias("base_failed"),
        first_broken(metrics, order).isNull().alias("kept"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(read(spark, sf_dir, "documents"))
