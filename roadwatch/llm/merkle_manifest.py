"""A Merkle manifest of the documents table: one hash that changes with any row.

Each row is a leaf.  Per source, runs of sixteen neighbouring nodes are hashed
into a node above until one is left; the sources' roots are joined the same
way.  The levels are stored as rows that name their parent, so a recursive
query can climb from any leaf to the root and show whether the row is intact.
The leaves of a run share all that is above them and climb side by side, in
one row, which keeps the siblings on their way sixteen times smaller.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import work_table

#: Nodes hashed into one node above, and hex digits of a hash.
FAN_OUT = 16
DIGITS = 64
#: The tree that joins the roots of all sources.
TOP = -1

def others(children: str, place: str) -> tuple[str, str]:
    """SQL for the hashes that stand before and after a place in a node's ``children``."""
    return (f"left({children}, {DIGITS} * {place})",
            f"substr({children}, {DIGITS} * {place} + {DIGITS + 1})")


BEFORE, AFTER = others("n.children", "c.place")

#: The leaves' way up.  Each step adds the siblings found there.  Put in their
#: place among the siblings, the hashes folded so far give what the parent's
#: hash would be.
CLIMB_SQL = f"""
WITH RECURSIVE climb (members, subroot, root, parent, place, siblings, folded) AS (
  SELECT members, hash, hash, parent, place, '', folded FROM {{runs}}
  UNION ALL
  SELECT members, if(n.node.tree = {TOP}, subroot, n.hash), n.hash, n.parent, n.place,
         concat(siblings, {BEFORE}, {AFTER}),
         transform(folded, f -> sha2(concat({BEFORE}, f, {AFTER}), 256))
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT subroot, root, siblings, array_join(members.leaf, '') AS run,
       posexplode(arrays_zip(members.doc_id, members.leaf, folded)) AS (i, member)
FROM climb WHERE parent IS NULL
"""


def leaf_hash(text: str = "text") -> Column:
    """The hash of a row: every value with its length in bytes before it, ``-`` for a null."""
    values = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars", text)]
    parts = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """Give each leaf its ``tree`` (sources in order), its place ``at`` there and the tree's ``size``.

    Rows are sorted by ranges, so a source of any size is spread over tasks.
    Only one row per task and source is needed to turn places within a task
    into places within a source.
    """
    order = ["source", "doc_id", "leaf", "found"]
    row_id = F.monotonically_increasing_id()  # the task's number, then the row's within it
    stored = work_table(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("row", row_id), "ordered_leaves").withColumn(
        "part", F.shiftright("row", 33))
    of_source = Window.partitionBy("source")
    runs = stored.groupBy("part", "source").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = (runs.withColumn("size", F.sum("n").over(of_source))
            .withColumn("before", F.sum("n").over(of_source.orderBy("part")) - F.col("n"))
            .withColumn("new", (F.col("before") == 0).cast("long")))
    # Sources are numbered within each task first, and then moved by those of earlier tasks.
    parts = runs.groupBy("part").agg(F.sum("new").alias("n_new")).select(
        "part", (F.sum("n_new").over(Window.orderBy("part")) - F.col("n_new")).alias("trees_before"))
    runs = runs.join(parts, "part").withColumn(
        "tree", F.col("trees_before") - 1 + F.sum("new").over(Window.partitionBy("part").orderBy("first")))
    runs = runs.select(F.col("part").alias("in_part"), F.col("source").alias("of"),
                       "tree", "size", (F.col("before") - F.col("first")).alias("move"))
    return stored.join(runs, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of"))
                       ).select("doc_id", "leaf", "found", "tree", (F.col("row") + F.col("move")).alias("at"),
                                "size")


def runs_of_leaves(leaves: DataFrame) -> DataFrame:
    """The lowest level of nodes, with the leaves in them and the hash ``folded`` from each."""
    before, after = others("children", "i")
    member = F.struct("at", "doc_id", "leaf", "found")
    return (leaves.groupBy("tree", F.expr(f"at div {FAN_OUT}").alias("run"))
            .agg(F.max("size").alias("size"), F.array_sort(F.collect_list(member)).alias("members"))
            .withColumn("children", F.array_join("members.leaf", ""))
            # A leaf alone in its source is not hashed again.
            .select("tree", F.col("run").alias("at"), "size", "members", "children",
                    F.expr("if(size > 1, sha2(children, 256), children)").alias("hash"),
                    F.expr(f"transform(members.found, (f, i) -> if(size > 1, "
                           f"sha2(concat({before}, f, {after}), 256), f))").alias("folded")))


def levels_above(nodes: DataFrame, level: int, largest: int) -> list[DataFrame]:
    """The stored levels over ``nodes`` (tree, at, size, hash); ``largest`` is the greatest size."""
    levels = []
    while FAN_OUT ** level < largest:
        run = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda x: x["hash"])
        nodes = work_table(
            nodes.where(F.col("size") > FAN_OUT ** level)
            .groupBy("tree", F.expr(f"at div {FAN_OUT}").alias("up"))
            .agg(F.max("size").alias("size"), F.array_join(run, "").alias("children"))
            .select("tree", F.col("up").alias("at"), "size", "children",
                    F.sha2("children", 256).alias("hash")), "manifest_level")
        levels.append(nodes)
        level += 1
    return levels


def linked(nodes: DataFrame, level: int, n_trees: int) -> DataFrame:
    """Add each node's own name, its ``parent`` (null for the root) and its ``place`` there."""
    name = lambda tree, at_level, at: F.struct(
        tree.cast("long").alias("tree"), F.lit(at_level).alias("level"), at.cast("long").alias("at"))
    more = F.col("size") > FAN_OUT ** level
    joined = (F.col("tree") != TOP) & F.lit(n_trees > 1)
    above = lambda column: F.expr(f"{column} div {FAN_OUT}")
    return nodes.withColumns({
        "node": name(F.col("tree"), level, F.col("at")),
        "parent": F.when(more, name(F.col("tree"), level + 1, above("at")))
                   .when(joined, name(F.lit(TOP), 1, above("tree"))),
        "place": (F.when(more, F.col("at")).otherwise(F.col("tree")) % FAN_OUT).cast("int")})


def manifest(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Check every row of ``docs`` against a manifest of all of them.

    ``found_text`` names the column that holds a row's text as a later reader
    finds it.  The row is ``verified`` if climbing from its place with the hash
    of what was found ends at the ``root``; ``folded_root`` is where it ends.
    Also returned are ``leaf``, ``subroot`` (of the row's source) and
    ``proof_sha256``, the hash of all siblings on the way up.

    Any column may be null; rows without source form the first tree.  Rows are
    ordered by doc_id, nulls first, and rows repeated under one doc_id by
    their hash.  Other columns are neither read nor returned.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    leaves = work_table(docs.select("doc_id", "source", leaf_hash().alias("leaf"),
                                    leaf_hash(found_text).alias("found")), "leaves")
    runs = work_table(runs_of_leaves(placed_leaves(leaves)), "runs_of_leaves")
    largest, last_tree = runs.agg(F.max("size"), F.max("tree")).first()
    n_trees = (last_tree or 0) + 1
    levels = dict(enumerate([runs, *levels_above(runs, 1, largest or 0)], 1))
    roots = functools.reduce(DataFrame.union, [
        nodes.where(F.col("size") <= FAN_OUT ** level).select(
            F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"),
            F.lit(n_trees).cast("long").alias("size"), "hash")
        for level, nodes in levels.items()])
    top = enumerate(levels_above(roots, 0, n_trees), 1)
    # The climb starts at the runs of leaves, so only what is above them is looked up.
    above = [*list(levels.items())[1:], *top, (1, runs.limit(0))]
    nodes = functools.reduce(DataFrame.union, [
        linked(nodes, level, n_trees).select("node", "parent", "place", "children", "hash")
        for level, nodes in above])
    limit = "spark.sql.cteRecursionRowLimit"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # read while the query runs, which is here
    try:
        climbed = spark.sql(CLIMB_SQL, runs=linked(runs, 1, n_trees), nodes=nodes)
        return work_table(climbed.select(
            "member.doc_id", "member.leaf", "subroot", "root",
            F.expr("sha2(concat({}, {}, siblings), 256)".format(*others("run", "i"))).alias("proof_sha256"),
            F.col("member.folded").alias("folded_root"),
            (F.col("member.folded") == F.col("root")).alias("verified")), "manifest")
    finally:
        spark.conf.set(limit, usual)
