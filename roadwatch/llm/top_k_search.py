"""Exact search for the vectors with the highest inner products, in M-trees.

A page of an M-tree lists entries with their distance to the page's own
reference vector and, above the leaves, the radius within which everything
below an entry lies.  Once a query's distance to the reference is known, the
triangle inequality bounds its distance to every entry without computing it.
With the greatest norm below an entry, distances bound inner products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm import paged_trees
from roadwatch.llm.paged_trees import PAGE_ENTRIES, Best, Page
from roadwatch.sources.tables import read_table

#: Room for rounding in bounds; scores are whole numbers.
SLACK = 0.5

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(1))


def close_groups(points: np.ndarray) -> list[np.ndarray]:
    """Split rows into groups that fill a page, halving between two far points each time."""
    groups, left = [], [np.arange(len(points))]
    while left:
        own = left.pop()
        if len(own) <= PAGE_ENTRIES:
            groups.append(own)
            continue
        a = distances(points[own], points[own[0]]).argmax()
        to_a = distances(points[own], points[own[a]])
        side = to_a - distances(points[own], points[own[to_a.argmax()]])
        order = np.argsort(side, kind="stable")
        left += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
    return groups


def metric_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> list[Page]:
    """Pages whose ``bounds`` are distance to the page's reference, radius and greatest norm."""
    pages: list[Page] = []
    refs, radii, norms = ids, np.zeros(len(ids)), np.sqrt((points ** 2).sum(1))
    leaf = True
    while True:
        above = []
        for own in close_groups(points):
            reference = own[distances(points[own], points[own].mean(0)).argmin()]
            away = distances(points[own], points[reference])
            above.append((len(pages), points[reference], (away + radii[own]).max(), norms[own].max()))
            pages.append(Page(leaf, refs[own], labels[own], points[own],
                              np.stack([away, radii[own], norms[own]], 1)))
        if len(above) == 1:
            return pages
        refs, points, radii, norms = (np.array(column) for column in zip(*above))
        labels, leaf = np.zeros(len(refs), np.int64), False


def highest(tree: list[Page], queries: Page, most: int) -> pa.RecordBatch:
    """The ``most`` highest scores of each query among the rows of a tree."""
    best = Best(len(queries.refs), most)
    norms = np.sqrt((queries.points ** 2).sum(1))
    #: Distance of each query to each page's reference, once known.
    away = np.full((len(norms), len(tree)), np.nan)

    def visit(number: int, some: np.ndarray, frontier: np.ndarray) -> None:
        page = tree[number]
        to_reference, radii, greatest = page.bounds.T
        squares = norms[some, None] ** 2

        def at_most(distance: np.ndarray) -> np.ndarray:
            """The highest score below an entry that is at least so far away, less its radius."""
            nearest = np.fmax(distance - radii, 0)  # an unknown distance bounds nothing
            return np.minimum((squares + greatest ** 2 - nearest ** 2) / 2,
                              norms[some, None] * greatest) + SLACK

        possible = at_most(np.abs(away[some, number, None] - to_reference)) >= best.worst(some)[:, None]
        entries, rows = np.flatnonzero(possible.any(0)), np.flatnonzero(possible.any(1))
        if not len(entries):
            return
        some, squares = some[rows], squares[rows]
        scores = queries.points[some] @ page.points[entries].T
        if page.leaf:
            scores[queries.refs[some, None] == page.refs[entries]] = -np.inf
            best.add(some, page.refs[entries], scores)
            return
        below = page.refs[entries]
        radii, greatest = radii[entries], greatest[entries]
        centres = (page.points[entries] ** 2).sum(1)
        distance = np.sqrt(np.maximum(squares + centres - 2 * scores, 0))
        away[some[:, None], below] = distance
        frontier[some[:, None], below] = at_most(distance)

    paged_trees.best_first(len(tree), best, visit)
    query, ids, scores = best.found()
    return pa.RecordBatch.from_arrays([pa.array(queries.refs[query]), pa.array(ids), pa.array(scores)],
                                      names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each row whose vec_id is divisible by ``every``, the ``k`` best other rows.

    ``vectors`` has vec_id and embedding; other columns are not read.  A score
    is the inner product of the vectors with each component x as
    floor(256 * x), exact below 2**48; equal scores rank by vec_id.  Fewer
    rows than ``k`` give fewer results.  Vectors that are null, empty or hold
    a null or non-finite component, and rows without vec_id, take no part.
    Only vectors of equal length are compared.  Of rows repeated under one
    vec_id the one with the least vector counts.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & paged_trees.sound_vector()).select(
        "vec_id", "embedding", F.lit(0).alias("label"))
    pages = paged_trees.stored_trees(rows, metric_tree, "metric_trees")
    found = paged_trees.search_shards(pages, paged_trees.every_nth(pages, every), [],
                                      lambda tree, queries: highest(tree, queries, k), FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(read_table(spark, tables_dir, "embeddings"))
