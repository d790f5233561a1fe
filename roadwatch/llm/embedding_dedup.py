"""Find near-duplicate embeddings by hashing them to points of the E8 lattice.

Pairs of random 8-dimensional projections of a unit vector are rounded to the
densest lattice of that dimension; vectors at a small angle mostly round to
the same points, or to neighbouring ones, in one of several tables.  Vectors
that share a cell are compared exactly, so every link is a true one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import work_table
from roadwatch.llm.components import candidate_groups, links_in_groups
from roadwatch.operators.linking import connected_components
from roadwatch.sources.tables import read_table

N_TABLES = 8
#: Lattice points that make up one cell of a table.
BLOCKS = 2
#: Unit vectors are stretched so much before rounding: larger means smaller cells.
SCALE = 4.0
MIN_COSINE = 0.98
SLICE_VECTORS = 2000
SEED = 8


def nearest_in_d8(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum of coordinates."""
    near = np.rint(x)
    off = x - near
    rows = np.arange(len(x))
    worst = np.abs(off).argmax(1)
    odd = near.sum(1) % 2 != 0
    near[rows[odd], worst[odd]] += np.where(off[rows, worst] >= 0, 1, -1)[odd]
    return near


def nearest_in_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lattice point of each row, and the nearest in the other half of the lattice.

    E8 is D8 and D8 moved by a half in every coordinate.  Points are doubled,
    so that they are whole numbers.
    """
    whole, half = nearest_in_d8(x), nearest_in_d8(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None]
    return ((np.where(first, whole, half) * 2).astype(np.int64),
            (np.where(first, half, whole) * 2).astype(np.int64))


def hashed(points: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each row of whole numbers."""
    odd = np.random.default_rng(salt).integers(1, 2 ** 63, points.shape[1] + 1, np.uint64) | np.uint64(1)
    x = (points.astype(np.uint64) * odd[:-1]).sum(1, dtype=np.uint64) + odd[-1]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def cell_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per unit vector, the keys of its own cell in each table and of neighbouring cells.

    Only vectors of one label share keys.
    """
    n, size = vectors.shape
    random = np.random.default_rng(SEED)
    keys = []
    for table in range(N_TABLES):
        width = 8 * BLOCKS
        axes = np.linalg.qr(random.normal(size=(max(size, width), width)))[0][:size]
        spread = vectors @ axes * SCALE * np.sqrt(size / 64)
        home, beside = zip(*(nearest_in_e8(spread[:, 8 * b:8 * b + 8]) for b in range(BLOCKS)))
        probes = [home] + [(*home[:b], beside[b], *home[b + 1:]) for b in range(BLOCKS)]
        keys += [hashed(np.column_stack([labels, *cell]), table) for cell in probes]
    return np.stack(keys, 1).view(np.int64)


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has vec_id, embedding and label; other columns are not read.
    Two vectors are linked if their labels are equal and their cosine, in
    double precision, is at least ``min_cosine``.  ``n_links`` counts the
    other rows linked to a row, ``component_id`` is the least vec_id reachable
    by links, and the row that has it is ``kept``.  Vectors that are null,
    empty, zero or hold a null or non-finite number, and vectors without a
    label, are linked with nothing.  Equal vectors are compared once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    sound = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", "label").withColumn(
        "node", F.when(sound, F.xxhash64("label", F.transform("embedding", lambda x: x + 0.0))))
    distinct = work_table(
        rows.where("node is not null").groupBy("node").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least"),
            F.first("embedding").alias("embedding"), F.first("label").alias("label")), "vectors")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, labels = batch.column("node").to_numpy(), batch.column("label").to_numpy()
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                units = unit_rows(batch.column("embedding").take(pa.array(own)))
                keys = cell_keys(units, labels[own].astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(nodes[own], keys.shape[1]))],
                    names=["key", "node"])

    keys = work_table(distinct.select("node", "label", "embedding").mapInArrow(
        keyed, "key long, node long"), "cells")
    members = candidate_groups(keys).select(
        F.col("component").alias("group"), "node", F.lit(1).alias("weight"),
        F.lit(0).alias("band"))

    def links_of(table: pa.Table) -> np.ndarray:
        column = table.column("embedding").combine_chunks()
        labels, sizes = table.column("label").to_numpy(), column.value_lengths().to_numpy()
        linked = np.zeros((len(sizes), len(sizes)), bool)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            units = unit_rows(column.take(pa.array(own)))
            linked[np.ix_(own, own)] = units @ units.T >= min_cosine
        return linked & (labels[:, None] == labels[None, :])

    links = work_table(links_in_groups(
        members, distinct.drop("least"), "node", SLICE_VECTORS, links_of), "vector_links")
    counts = links.groupBy(F.col("a").alias("_a")).agg(F.sum("n_links").alias("_others"))
    components = connected_components(links.select("a", "b"))
    classes = (distinct.select("node", "copies", "least").join(components, "node", "left")
               .withColumn("component", F.coalesce("component", "node"))
               .join(counts, F.col("node") == F.col("_a"), "left"))
    least = classes.groupBy(F.col("component").alias("_of")).agg(F.min("least").alias("_first"))
    classes = classes.join(least, F.col("component") == F.col("_of")).select(
        F.col("node").alias("_node"), "_first",
        (F.col("copies") - 1 + F.coalesce("_others", F.lit(0))).alias("_links"))
    return rows.join(classes, F.col("node") == F.col("_node"), "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_first", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix, in double precision and of length 1."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = flat.reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)  # squares may else leave the range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
