"""Mine hard negatives for contrastive training, in R-trees.

For an anchor and a positive (a like vector of its own label), a hard negative
is a vector of another label that scores high, but clearly below the positive.
A page of the tree keeps the smallest box around each entry.  Per coordinate a
box bounds the product with the anchor's component, and their sum is an
interval for every score inside.  Pages whose interval misses the wanted
window, or ends below the results found so far, are never opened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm import paged_trees
from roadwatch.llm.common import work_table
from roadwatch.llm.paged_trees import PAGE_ENTRIES, Best, Page

#: Pages cut from rows of neighbouring labels before their vectors are looked at.
SLAB_PAGES = 8

FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def tiles(points: np.ndarray, own: np.ndarray, coordinates: list[int]) -> list[np.ndarray]:
    """Sort-tile-recursive packing: cut rows into even slices by one coordinate after another."""
    n_pages = -(-len(own) // PAGE_ENTRIES)
    if n_pages == 1:
        return [own]
    if not coordinates:
        return np.array_split(own, n_pages)
    n_slices = int(np.ceil(n_pages ** (1 / len(coordinates)) - 1e-9))
    order = own[np.argsort(points[own, coordinates[0]], kind="stable")]
    return [tile for part in np.array_split(order, n_slices)
            for tile in tiles(points, part, coordinates[1:])]


def box_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> list[Page]:
    """Pages whose entries have a box of ``points`` (low, then high) and a range of ``labels``."""
    pages: list[Page] = []
    low = high = points
    refs, labels, leaf = ids, np.stack([labels, labels], 1), True
    while True:
        middle = low + high
        spread = np.argsort(-middle.var(0), kind="stable").tolist()
        by_label = np.argsort(labels[:, 0], kind="stable")
        slabs = np.array_split(by_label, -(-len(refs) // (SLAB_PAGES * PAGE_ENTRIES)))
        above = []
        for own in (tile for slab in slabs for tile in tiles(middle, slab, spread)):
            above.append((len(pages), low[own].min(0), high[own].max(0),
                          [labels[own, 0].min(), labels[own, 1].max()]))
            boxes = low[own] if leaf else np.concatenate([low[own], high[own]], 1)
            pages.append(Page(leaf, refs[own], labels[own], boxes, np.empty((len(own), 0))))
        if len(above) == 1:
            return pages
        refs, low, high, labels = (np.array(column) for column in zip(*above))
        leaf = False


def in_window(tree: list[Page], queries: Page, most: int, same_label: bool) -> pa.RecordBatch:
    """Per query the highest scores within its window, of rows with its label or of all others.

    ``bounds`` of a query are the window's ends, the positive's id and its score.
    """
    best = Best(len(queries.refs), most)
    least, greatest = queries.bounds[:, 0], queries.bounds[:, 1]
    labels = queries.labels[:, 0]
    upward, downward = np.maximum(queries.points, 0), np.minimum(queries.points, 0)

    def visit(number: int, some: np.ndarray, frontier: np.ndarray) -> None:
        page = tree[number]
        own = labels[some, None]
        first, last = page.labels.T
        fits = ((first <= own) & (own <= last) if same_label else (first != own) | (last != own))
        if page.leaf:
            scores = queries.points[some] @ page.points.T
            fits &= ((scores >= least[some, None]) & (scores <= greatest[some, None])
                     & (queries.refs[some, None] != page.refs))
            best.add(some, page.refs, np.where(fits, scores, -np.inf))
            return
        low, high = np.hsplit(page.points, 2)
        top = upward[some] @ high.T + downward[some] @ low.T
        bottom = upward[some] @ low.T + downward[some] @ high.T
        fits &= (top >= least[some, None]) & (bottom <= greatest[some, None])
        frontier[some[:, None], page.refs] = np.where(
            fits, np.minimum(top, greatest[some, None]), -np.inf)

    paged_trees.best_first(len(tree), best, visit)
    query, ids, scores = best.found()
    positive = queries.bounds[query, 2:].astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(queries.refs[query]), pa.array(positive[:, 0]), pa.array(positive[:, 1]),
         pa.array(ids), pa.array(scores)],
        names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def mine_hard_negatives(vectors: DataFrame, every: int = 100, n_positives: int = 5,
                        n_negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, scores.

    ``vectors`` has vec_id, embedding and label; other columns are not read.
    Anchors are the rows whose vec_id is divisible by ``every``.  A score is
    the inner product with the anchor, each component x as floor(256 * x),
    exact below 2**53; equal scores rank by vec_id.  An anchor's positives are
    its ``n_positives`` best rows of the same label.  Negatives have another
    label and score from ``least_percent`` to ``most_percent`` percent of the
    positive's score, the best first; a positive without any gives no row.

    Rows with a null id, label or vector, an empty vector, or one with a null
    or non-finite component take no part.  Only vectors of equal length are
    compared.  Of rows repeated under one vec_id the one with the least label
    and vector counts.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                         & paged_trees.sound_vector())
    pages = paged_trees.stored_trees(rows, box_tree, "box_trees")
    anchors = work_table(paged_trees.every_nth(pages, every), "anchors")
    ends = ["least", "greatest", "positive_id", "positive_score"]

    def best(queries: DataFrame, most: int, same_label: bool) -> DataFrame:
        found = paged_trees.search_shards(
            pages, queries, ends, lambda tree, some: in_window(tree, some, most, same_label), FOUND_SCHEMA)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anywhere = anchors.select("*", *[F.lit(end).alias(name) for name, end in
                                     zip(ends, (float("-inf"), float("inf"), 0, 0))])
    positives = best(anywhere, n_positives, same_label=True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = anchors.join(positives, anchors["vec_id"] == positives["anchor_id"]).drop("anchor_id")
    windows = windows.withColumns({
        "least": -F.expr(f"floor(-positive_score * {least_percent} / 100.0D)"),
        "greatest": F.expr(f"floor(positive_score * {most_percent} / 100.0D)")})
    return best(windows, n_negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
