"""Choose documents so that domains, languages and sources get the shares asked for.

A token budget flows down a tree of domains, languages and sources by weight.
A branch with too few tokens is used up and its siblings share what it leaves;
only when they are used up too does the shortage reach the branches above.
Each source then gives whole epochs of its documents, and the rest of its
budget from the front of one more epoch, in an order drawn from a seed.  The
front ends at the document border nearest to the budget, so a source is off by
at most half of one document, above or below.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import WHITESPACE, WHITESPACE_RUN, documents, work_table

LEVELS = ("domain", "lang", "source")

#: Shares wanted of each kind of document and language; others weigh 1, and
#: sources within a language weigh alike.
WEIGHTS = {
    "domain": {"long": 3.0, "medium": 5.0, "short": 2.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
BUDGET_SHARE = 0.6
MAX_EPOCHS = 2
SEED = 17


def word_count(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WHITESPACE_RUN))).cast("long")


def domain_by_length(tokens: Column) -> Column:
    return F.when(tokens >= 2000, "long").when(tokens >= 200, "medium").otherwise("short")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
    return weight


def shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` by ``weight``, none above its ``capacity``.

    In order of capacity per weight, a node is used up if its capacity is
    below its share of what the ones before it left; the others split the
    rest by weight.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    before = siblings.orderBy("_fill", *LEVELS[:len(parent) + 1]).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weight_left = (F.sum("weight").over(siblings)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (nodes.where("weight > 0").withColumn("_fill", F.col("capacity") / F.col("weight"))
            .withColumn("_level", left / weight_left)
            .withColumn("_rest", F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level")))
                        .over(siblings))
            .withColumn("budget", F.when(F.col("_fill") <= F.col("_level"), F.col("capacity"))
                        .otherwise(F.col("weight") * F.col("_rest")))
            .drop("_fill", "_level", "_rest"))


def source_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]],
                   budget_share: float, max_epochs: int) -> DataFrame:
    """Tokens wanted from each leaf: ``leaves`` (domain, lang, source, tokens) plus ``budget``.

    Leaves on a branch of weight 0 get nothing, and others take their share.
    """
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    for level in LEVELS:
        leaves = leaves.where(_weight(level, weights) > 0)
    leaves = leaves.where("tokens > 0").withColumn(
        "capacity", F.col("tokens").cast("double") * max_epochs)
    budgets = None
    for depth, level in enumerate(LEVELS):
        path, parent = list(LEVELS[:depth + 1]), list(LEVELS[:depth])
        nodes = (leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"),
                                           F.sum("tokens").alias("tokens"))
                 .withColumn("weight", _weight(level, weights)))
        nodes = (nodes.join(budgets, parent) if parent
                 else nodes.withColumn("budget", F.lit(float(total * budget_share))))
        shared = shared_out(nodes, parent)
        budgets = shared.select(*path, "budget")
    return shared.select(*LEVELS, "tokens", "budget")


def drawn(seed: int, epoch: Column, doc_id: Column) -> Column:
    """Where a document stands in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """The chosen rows of ``docs`` with ``tokens``, ``domain`` and ``repeats``.

    The budget is ``budget_share`` of all tokens (words); a document is used
    at most ``max_epochs`` times, ``repeats`` times in all.  Null languages
    and sources count as "unknown".  Texts without words are never chosen.
    Rows repeated under one ``doc_id`` stand together in every order.  Other
    columns pass through; columns named like the three new ones are replaced.

    The front of an epoch is found without sorting a source in one task:
    places in the order are cut into about sqrt(n) ranges, whose tokens are
    summed first.
    """
    def placed(df: DataFrame) -> DataFrame:
        return (df.withColumn("tokens", word_count(F.col("text")))
                .withColumn("domain", domain_by_length(F.col("tokens"))))

    unknown = {name: F.coalesce(F.col(name), F.lit("unknown")) for name in LEVELS[1:]}
    sizes = work_table(placed(docs.select("doc_id", "text", "lang", "source")).drop("text")
                       .withColumns(unknown).where("tokens > 0"), "token_counts")
    leaves = work_table(source_budgets(
        sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), weights, budget_share,
        max_epochs), "source_budgets").select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epochs"),
        (F.col("budget") - F.col("tokens") * F.floor(F.col("budget") / F.col("tokens") + 1e-9))
        .alias("rest"))
    ranges = max(1, int(sizes.count() ** 0.5))
    ordered = (sizes.join(leaves, list(LEVELS))
               .withColumn("place", drawn(seed, F.col("epochs"), F.col("doc_id")))
               .withColumn("range", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * ranges)))
    path = list(LEVELS)
    earlier = Window.partitionBy(*path).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    summed = (ordered.groupBy(*path, "range").agg(F.sum("tokens").alias("in_range"))
              .withColumn("before", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)))
              .drop("in_range"))
    at_place = Window.partitionBy(*path, "range", "place")
    inside = Window.partitionBy(*path, "range").orderBy("place")
    front = (ordered.join(summed.where("before >= 0"), [*path, "range"])
             .where("before < rest")
             .withColumn("through", F.col("before") + F.sum("tokens").over(inside))
             .withColumn("ahead", F.col("through") - F.sum("tokens").over(at_place))
             .where("through - rest <= rest - ahead").groupBy(*path).agg(F.max("place").alias("last_place")))
    plan = leaves.join(front, path, "left").select(
        *[F.col(name).alias(f"_{name}") for name in path], "epochs", "last_place").withColumnsRenamed(
        {"epochs": "_epochs", "last_place": "_last_place"})
    joined = placed(docs).join(
        plan, (F.col("domain") == F.col("_domain")) & (unknown["lang"] == F.col("_lang"))
        & (unknown["source"] == F.col("_source")))
    in_front = drawn(seed, F.col("_epochs"), F.col("doc_id")) <= F.col("_last_place")
    return (joined.where("tokens > 0")
            .withColumn("repeats", F.col("_epochs") + F.coalesce(in_front.cast("long"), F.lit(0)))
            .where("repeats > 0").drop("_domain", "_lang", "_source", "_epochs", "_last_place"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a corpus mixed to the standard weights, and how often each is used."""
    return mix_sources(documents(spark, tables_dir)).select(
        "doc_id", "domain", "lang", "source", "tokens", "repeats")
