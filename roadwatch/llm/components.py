"""Group linked items: candidate groups, and products within them."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import work_table
from roadwatch.operators.linking import connected_components

#: Links that one step of ``contracted`` holds in memory.
LINKS_AT_ONCE = 2_000_000


def key_links(keys: DataFrame) -> DataFrame:
    """Links (a, b) that hold together the nodes of each key; ``keys`` holds (key, node).

    Only the least node of each key is linked to the others, which keeps them
    together without pairing them.
    """
    shared = (keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .where("least < most").select("key", "least"))
    return keys.join(shared, "key").select(F.col("node").alias("a"), F.col("least").alias("b"))


def candidate_groups(keys: DataFrame) -> DataFrame:
    """(node, component) of nodes that share a key, directly or through others."""
    return connected_components(key_links(keys))


def contracted(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same nodes.

    Each task links the nodes it has seen to the least node they are connected
    to there, which takes no exchange between tasks.
    """
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(np.stack([batch.column("a").to_numpy(), batch.column("b").to_numpy()]))
                n_held += batch.num_rows
            if n_held and (batch is None or n_held > LINKS_AT_ONCE):
                nodes, ends = np.unique(np.concatenate(held, 1), return_inverse=True)
                first, second = ends.reshape(2, -1)
                least = np.arange(len(nodes))
                while (least[first] != least[second]).any():
                    np.minimum.at(least, np.maximum(least[first], least[second]),
                                  np.minimum(least[first], least[second]))
                    while (least[least] != least).any():
                        least = least[least]
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least])], names=["a", "b"])
                held, n_held = [], 0

    return links.mapInArrow(contract, "a long, b long").where("a <> b")


def sorted_runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Tables of the consecutive rows that agree in ``columns``, across batch borders."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(c).to_numpy() for c in columns], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(values[start])
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def least_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the least row that each row is connected to."""
    reached = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, reached, len(linked)).min(1)
        least = least[least]
        if (least == reached).all():
            return reached
        reached = least


LINKS_SCHEMA = "a long, b long, n_links long"


def links_in_groups(members: DataFrame, items: DataFrame, key: str, group_weight: int,
                    links_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the members of each group, and return spanning links and link counts.

    ``members`` holds group, node, weight (what a member adds to the work),
    band and ``key``, the column that finds a member's row in ``items``.
    Members whose bands differ by more than one are never linked.  ``items``
    holds copies (how many things the node stands for) and what ``links_of``
    needs to tell which rows of a table are linked.

    A group heavier than ``group_weight`` is cut into slices of one band, and
    each pair of slices of the same or neighbouring bands is a task of its own,
    so no task holds more than two slices.  Slices are dealt before the items,
    which are far wider, are joined and moved to their tasks.  Pairs never
    leave a task: the result has, per node and task, the least node it is
    connected to there and the number of things linked to it there.
    """
    groups = members.groupBy("group").agg(
        F.sum("weight").alias("total"), F.count("*").alias("n")).where("n > 1").drop("n")
    banded = work_table(members.join(groups, "group").withColumn(
        "band", F.when(F.col("total") > group_weight, F.col("band")).otherwise(0)).select(
        *dict.fromkeys([key, "node"]), "group", "band", "weight"), "members")
    slices = banded.groupBy("group", "band").agg(
        F.ceil(F.sum("weight") / group_weight).cast("int").alias("n_slices"))
    # Each band's slices, listed for its own members and for those of the bands beside it.
    beside = (slices.withColumn("of", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])))
              .groupBy("group", F.col("of").alias("band")).agg(
                  F.collect_list(F.struct(F.col("band").alias("at"), "n_slices")).alias("bands"),
                  F.max(F.when(F.col("band") == F.col("of"), F.col("n_slices"))).alias("n_slices"))
              .where("n_slices is not null"))
    number = lambda band, i: band.cast("long") * (1 << 32) + i
    places = work_table(banded.join(beside, ["group", "band"]).withColumn(
        "slice", number(F.col("band"), F.pmod(F.xxhash64("node"), F.col("n_slices")))).select(
        *dict.fromkeys([key, "node"]), "group", "slice", "bands"), "places")
    others = F.flatten(F.transform("bands", lambda x: F.transform(
        F.sequence(F.lit(0), x["n_slices"] - 1), lambda i: number(x["at"], i))))
    sliced = (items.join(places, key).withColumn("other", F.explode(others))
              .withColumn("first", F.least("slice", "other"))
              .withColumn("second", F.greatest("slice", "other")).drop("other", "bands"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, ["group", "first", "second"]):
            if table.num_rows < 2:
                continue
            nodes, copies, part = (table.column(c).to_numpy() for c in ("node", "copies", "slice"))
            linked = links_of(table)
            np.fill_diagonal(linked, False)
            # Pairs within one slice are counted where the slice meets itself.
            counted = linked
            if table.column("first")[0] != table.column("second")[0]:
                counted = linked & (part[:, None] != part[None, :])
            order = np.argsort(nodes)
            least = np.empty(len(nodes), np.int64)
            least[order] = nodes[order][least_linked(linked[np.ix_(order, order)])]
            n_links = counted @ copies
            some = linked.any(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(least[some]), pa.array(n_links[some].astype(np.int64))],
                names=["a", "b", "n_links"])

    return (sliced.repartition("group", "first", "second")
            .sortWithinPartitions("group", "first", "second").mapInArrow(compare, LINKS_SCHEMA))
