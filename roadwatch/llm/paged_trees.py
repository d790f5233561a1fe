"""Search trees over vectors, stored in pages and searched by many queries at once.

Rows are dealt to shards by id, so that every shard holds a like sample of all
rows and no cluster of vectors burdens one task.  Each shard is a tree of its
own whose pages are rows of a stored table.  Every query visits every shard,
where it opens pages best first until none left can hold a better row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import work_table

#: Numbers that the vectors of one shard hold at most, on average; a bound on a task's memory.
SHARD_CELLS = 8_000_000
#: Entries of a page.
PAGE_ENTRIES = 128
#: Queries times pages that a search keeps bounds for at a time.
FRONTIER_CELLS = 4_000_000

PAGES_SCHEMA = ("shard int, dims int, page int, leaf boolean, refs binary, labels binary, "
                "points binary, bounds binary")
QUERIES_SCHEMA = "vec_id long, label long, dims int, point binary"
#: Stands in ``page`` of packed queries, which are sorted behind a shard's pages.
QUERIES = 2 ** 31 - 1


class Page(NamedTuple):
    """Some entries: vectors with their ids in a leaf, pages with their numbers above.

    ``points`` and ``bounds`` have a row per entry; what they hold is up to the tree.
    """
    leaf: bool
    refs: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    bounds: np.ndarray


#: Turns the ids, labels and points of a shard into pages; the last one is the root.
Build = Callable[[np.ndarray, np.ndarray, np.ndarray], list[Page]]


def sound_vector(embedding: str = "embedding") -> Column:
    """True for vectors with at least one component and none that is null or not finite."""
    return F.coalesce((F.size(embedding) > 0) & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_rows(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and points of vectors of one length, by id; components are floor(256 * x).

    Of rows repeated under one id, the one with the least label and vector counts.
    """
    ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
    flat = vectors["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    points = np.floor(256 * flat.astype(np.float64)).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*points.T[::-1], labels, ids))
        order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
    return ids[order], labels[order], points[order]


def stored_trees(vectors: DataFrame, build: Build, name: str) -> DataFrame:
    """Build a tree per shard of ``vectors`` (vec_id, label, embedding), and store the pages.

    Vectors of different lengths never meet: each length has its own tree.
    """
    cells = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    usual = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(usual, -(-cells // SHARD_CELLS))
    dealt = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding",
                           F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard"))

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = pa.compute.list_value_length(table["embedding"]).to_numpy()
        for dims in np.unique(sizes):
            found = build(*whole_rows(table.take(np.flatnonzero(sizes == dims))))
            yield pa.RecordBatch.from_pylist([
                {"shard": table["shard"][0].as_py(), "dims": int(dims), "page": i, "leaf": page.leaf,
                 **{k: getattr(page, k).tobytes() for k in ("refs", "labels", "points", "bounds")}}
                for i, page in enumerate(found)], schema=PAGES_ARROW)

    return work_table(dealt.repartitionById(n_shards, "shard").mapInArrow(pages, PAGES_SCHEMA), name)


PAGES_ARROW = pa.schema([("shard", pa.int32()), ("dims", pa.int32()), ("page", pa.int32()),
                         ("leaf", pa.bool_()), ("refs", pa.binary()), ("labels", pa.binary()),
                         ("points", pa.binary()), ("bounds", pa.binary())])


def opened(row: dict) -> Page:
    refs = np.frombuffer(row["refs"], np.int64)
    rows = lambda data: np.frombuffer(data, np.float64).reshape(len(refs), -1)
    return Page(row["leaf"], refs, np.frombuffer(row["labels"], np.int64).reshape(len(refs), -1),
                rows(row["points"]), rows(row["bounds"]))


def every_nth(pages: DataFrame, n: int) -> DataFrame:
    """The stored vectors whose id is divisible by ``n``, as queries: one row each."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page = opened(row)
                own = np.flatnonzero(page.refs % n == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page.refs[own]), pa.array(page.labels[own, 0]),
                     pa.array(np.full(len(own), row["dims"], np.int32)),
                     pa.array([point.tobytes() for point in page.points[own]], pa.binary())],
                    names=["vec_id", "label", "dims", "point"])

    return pages.where("leaf").mapInArrow(pick, QUERIES_SCHEMA)


def search_shards(pages: DataFrame, queries: DataFrame, bounds: list[str],
                  search: Callable[[list[Page], Page], pa.RecordBatch], schema: str) -> DataFrame:
    """Send all ``queries`` to every shard and return what ``search`` finds there.

    Queries travel in packed blocks.  A task holds the pages of one shard and
    one block at a time.  The columns named in ``bounds`` go along as numbers.
    """
    n_shards = (pages.agg(F.max("shard")).first()[0] or 0) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for dims in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                more = [own.column(c).to_numpy().astype(np.float64) for c in bounds]
                yield pa.RecordBatch.from_pylist([{
                    "shard": 0, "dims": int(dims), "page": QUERIES, "leaf": True,
                    "refs": own.column("vec_id").to_numpy().tobytes(),
                    "labels": own.column("label").to_numpy().tobytes(),
                    "points": b"".join(own.column("point").to_pylist()),
                    "bounds": np.stack(more, 1).tobytes() if more else b""}], schema=PAGES_ARROW)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, tree = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["dims"] != dims:
                    dims, tree = row["dims"], []
                if row["page"] < QUERIES:
                    tree.append(opened(row))
                elif tree:
                    block = opened(row)
                    step = max(1, FRONTIER_CELLS // len(tree))
                    for start in range(0, len(block.refs), step):
                        part = slice(start, start + step)
                        yield search(tree, Page(True, *(values[part] for values in block[1:])))

    sent = queries.mapInArrow(pack, PAGES_SCHEMA).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    return (pages.union(sent.select(pages.columns)).repartitionById(n_shards, "shard")
            .sortWithinPartitions("dims", "page").mapInArrow(meet, schema))


class Best:
    """The highest scores seen per query with their ids; smaller ids win ties."""

    def __init__(self, n_queries: int, most: int) -> None:
        self.scores = np.full((n_queries, most), -np.inf)
        self.ids = np.full((n_queries, most), np.iinfo(np.int64).max)

    def worst(self, queries: np.ndarray) -> np.ndarray:
        """A score below this is of no use to a query any more."""
        return self.scores[queries, -1]

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer each query the same ids, with a score each; -inf stands for none."""
        useful = ((scores >= self.worst(queries)[:, None]) & (scores > -np.inf)).any(1)
        queries, scores = queries[useful], scores[useful]
        scores = np.concatenate([self.scores[queries], scores], 1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], 1)
        first = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, first, 1)
        self.ids[queries] = np.take_along_axis(ids, first, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of all results."""
        queries, places = np.nonzero(self.scores > -np.inf)
        return queries, self.ids[queries, places], self.scores[queries, places].astype(np.int64)


def best_first(n_pages: int, best: Best,
               visit: Callable[[int, np.ndarray, np.ndarray], None]) -> None:
    """Let each query open pages from the root on, the most promising one first.

    ``visit(page, queries, frontier)`` looks into a page for some queries and
    enters the pages it leads to in their ``frontier`` with the highest score
    that each may hold.  A query ends when no page can better its results.
    """
    frontier = np.full((len(best.scores), n_pages), -np.inf)
    frontier[:, -1] = np.inf
    queries = np.arange(len(frontier))
    while True:
        page = frontier[queries].argmax(1)
        promise = frontier[queries, page]
        going = (promise > -np.inf) & (promise >= best.worst(queries))
        queries, page = queries[going], page[going]
        if not len(queries):
            return
        frontier[queries, page] = -np.inf
        for one in np.unique(page):
            visit(int(one), queries[page == one], frontier)
