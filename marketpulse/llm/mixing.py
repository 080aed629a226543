"""Choose how much of each source goes into a training mix.

Sources form a tree (domain, language, source). A token budget is handed down the
tree by target weights. A node that cannot use its share, even after the allowed
number of epochs, leaves the rest to its siblings; since a node never gets more than
its subtree can supply, nothing has to go back up to its ancestors.

Each leaf then takes whole epochs and, for the remainder, a prefix of its documents
in a seeded order. The order is by hash range, so running totals are kept per range
and only the one range in which a leaf's budget ends is ranked by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import read, stored

LEVELS = ("domain", "lang", "source")
RANGES = 4096
LONG_FORM_CHARS = 1000
#: Target weights by level; a label that is not listed weighs 1.
WEIGHTS = {"domain": {"long_form": 9.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def text_domain(text: Column) -> Column:
    """Documents of 1,000 characters or more are long-form, others short-form."""
    return F.when(F.length(text) >= LONG_FORM_CHARS, "long_form").otherwise("short_form")


def token_estimate(text: Column) -> Column:
    """About four bytes to a token, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def split_budget(nodes: DataFrame, parent: Sequence[str], budget: Column) -> DataFrame:
    """Add ``budget`` to sibling nodes that have ``supply`` and ``weight``.

    Siblings are filled by weight; those with the least supply for their weight are
    full first, and what they leave is shared among the others.
    """
    by_need = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "node")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (budget - F.coalesce(F.sum("supply").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The first sibling that is not full sets the level for all that follow.
    not_full = F.when(F.col("_level") * F.col("weight") <= F.col("supply"), F.col("_level"))
    levels = nodes.withColumn("_level", level).withColumn("_level", F.first(not_full, ignorenulls=True).over(by_need))
    share = F.coalesce(F.col("_level") * F.col("weight"), F.col("supply"))
    return levels.withColumn("budget", F.greatest(F.lit(0.0), F.least(share, F.col("supply")))).drop("_level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total: Column, max_epochs: int) -> DataFrame:
    """Tokens for each leaf from ``total``; ``leaves`` has the levels and ``tokens``."""
    plan = leaves.groupBy().agg(F.sum("tokens").alias("tokens")).select(total.cast("double").alias("budget"))
    for depth, level in enumerate(levels, 1):
        own = weights.get(level, {})
        weight = F.coalesce(*[F.when(F.col(level) == k, F.lit(float(v))) for k, v in own.items()], F.lit(1.0))
        nodes = leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * float(max_epochs)).alias("supply"))
        nodes = nodes.withColumns({"weight": weight, "node": F.col(level)})
        parent = list(levels[:depth - 1])
        plan = nodes.join(plan, parent) if parent else nodes.crossJoin(F.broadcast(plan))
        plan = split_budget(plan, parent or [F.lit(0)], F.col("budget")).select(*levels[:depth], "budget")
    return plan


def mix(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, share: float = 0.8,
        max_epochs: int = 2, seed: int = 1, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``epochs``, the number of times the mix uses each.

    The budget is ``share`` of the corpus's tokens. A null or missing label is a node
    of its own. Rows with 0 epochs are left out; repeated rows count one by one. The
    columns of ``docs`` keep their names, order and values, but for one named ``epochs``.
    """
    own = [c for c in docs.columns if c != "epochs"]
    keys = [domain, F.col("lang").cast("string"), F.col("source").cast("string")]
    names = [f"_{level}" for level in LEVELS]
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", text_col)])
    rows = docs.select(
        F.struct(*own).alias("_row"), *[F.coalesce(k, F.lit("")).alias(n) for n, k in zip(names, keys)],
        token_estimate(F.col(text_col)).alias("_tokens"), order.alias("_order"), F.pmod(order, F.lit(RANGES)).alias("_range"))
    ranges = rows.groupBy(*names, "_range").agg(F.sum("_tokens").alias("tokens"))
    leaves = ranges.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    by_level = {f"_{level}": w for level, w in weights.items()}
    budgets = leaf_budgets(leaves, names, by_level, F.sum("tokens") * share, max_epochs)
    # Whole epochs for every row of a leaf; the remainder buys a prefix of one more.
    leaf = leaves.join(budgets, names).select(
        *names, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("_whole"),
        (F.col("budget") % F.col("tokens")).alias("_rest"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("_range"))
    # Written first, so that Spark knows its real size when it plans the join to the documents.
    cuts = stored(
        ranges.withColumn("_end", so_far).join(leaf, names)
        .groupBy(*names).agg(
            F.first("_whole").alias("_whole"),
            # The range in which the remainder ends, and what is left for it.
            F.min(F.when(F.col("_end") > F.col("_rest"), F.struct(
                F.col("_range").alias("at"), (F.col("_rest") - F.col("_end") + F.col("tokens")).alias("left")))
            ).alias("_cut")), "mixing")
    placed = rows.join(cuts, names)
    whole = placed.where(F.col("_range") != F.col("_cut.at")).withColumn(
        "epochs", F.col("_whole") + (F.col("_range") < F.col("_cut.at")).cast("int"))
    ranked = Window.partitionBy(*names).orderBy("_order", "_row.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where(F.col("_range") == F.col("_cut.at")).withColumn(
        "epochs", F.col("_whole") + (F.sum("_tokens").over(ranked) <= F.col("_cut.left")).cast("int"))
    return whole.unionByName(edge).where("epochs > 0").select("_row.*", "epochs")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the training mix with the number of epochs each is used."""
    docs = read(spark, sf_dir, "documents")
    return mix(docs, text_domain(F.col("text"))).select(
        "doc_id", "lang", "source", text_domain(F.col("text")).alias("domain"),
        token_estimate(F.col("text")).alias("tokens"), "epochs")
