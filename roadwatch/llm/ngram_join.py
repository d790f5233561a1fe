"""Find documents whose word n-gram sets are nearly equal, and group them.

Think of a matrix with a row per document and a column per n-gram.  Its
product with its own transpose holds every overlap, but nearly all entries
are far below the bound that two sets' sizes put on it.  So the columns are
dealt into blocks: two sets that differ in at most d n-grams agree entirely
in all but d blocks.  Agreement in blocks that many sets share, as texts with
a common passage do, is not enough for that, so each set is only looked up by
its rarest blocks.  Within the groups found the product is taken block by
block, and stops once no pair left can reach its bound.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import broadcast_if_few, documents, text_slices, work_table
from roadwatch.llm.components import contracted, key_links
from roadwatch.llm.components import links_in_groups, sorted_runs
from roadwatch.operators.linking import connected_components

#: Sizes of one level differ by at most this factor, and share a number of blocks.
LEVEL_RATIO = 1.3
#: Blocks of a set for every n-gram that similar sets can differ in.
BLOCKS_PER_DIFFERENCE = 2
#: N-grams whose block keys one task gathers, on average.
BUCKET_GRAMS = 5_000_000
#: Bytes of a key that travel; the bucket tells the rest, or nearly so.
KEY_BYTES = 6
#: Parts in which a task compares a bucket's keys, one after another to save memory.
KEY_PARTS = 8

#: N-grams a task compares at a time, and the least that a document counts for.
SLICE_GRAMS, LEAST_GRAMS = 400_000, 400
PRODUCT_CELLS = 8_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums of them don't cancel out."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def gram_set(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct ``size``-word n-grams.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer words is one n-gram; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return values
    n = max(1, len(words) - size + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        grams = mixed(grams + np.uint64(k + 1) + values[k:k + n])
    return np.unique(grams)


def block_keys(grams: np.ndarray, similarity: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """Level, spare keys, and one key for each column block with n-grams of a set.

    Sets of one level (similar sizes) use the same number of blocks.  Similar
    sets agree in all blocks but as many as the n-grams they can differ in.
    So of any order of all keys, in which both go without their last ``spare``
    ones, they still share one.  A set also gets the keys of every higher
    level that holds sets small enough to be similar to it.
    """
    size = len(grams)
    if not size:
        return
    level = int(math.log(size) / math.log(LEVEL_RATIO) + 1e-9)
    highest = max(level, int(math.log(size / similarity) / math.log(LEVEL_RATIO) + 1e-6))
    for at in range(level, highest + 1):
        top = LEVEL_RATIO ** (at + 1)
        differ = int((1 - similarity) * 2 * top / (1 + similarity) + 1e-6)
        n_blocks = BLOCKS_PER_DIFFERENCE * differ + 1
        block = ((grams >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(n_blocks)))
        salt = np.uint64(at * 1_000_003) + block[starts]
        sums = mixed(np.add.reduceat(mixed(grams), starts) + mixed(salt))
        # Empty blocks come last in the order; two sets may agree in them alone.
        spare = n_blocks - differ - 1 - (n_blocks - len(starts))
        if spare < 0:
            sums = np.append(sums, mixed(np.array([at + 7], np.uint64)))
        yield at, max(spare, 0), sums


ROWS_SCHEMA = "doc_id long, text_hash long, n_grams long, node long"
DEALT_SCHEMA = "bucket int, keys binary, sets binary"
SHARED_SCHEMA = "key long, n_sets int, node long, level int, spare int"


def set_hash(grams: np.ndarray) -> int:
    """One hash for a whole set; equal sets are one node of the link graph."""
    return int(mixed(mixed(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def gram_rows(docs: DataFrame, words: int) -> DataFrame:
    """Per document: a hash of its text, the size of its n-gram set and a hash of the set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [gram_set(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"),
                 pa.array(list(map(len, sets)), pa.int64()),
                 pa.array(list(map(set_hash, sets)), pa.int64())],
                names=["doc_id", "text_hash", "n_grams", "node"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        rows, ROWS_SCHEMA)


def shared_keys(table: pa.Table, part: int) -> Iterator[pa.RecordBatch]:
    """One of ``KEY_PARTS`` parts of a bucket's keys: those that several sets have, with these."""
    keys, sets, of_set, n_before = [], [], [], 0
    for dealt, owners in zip(table.column("keys"), table.column("sets")):
        owners = np.frombuffer(owners.as_buffer(), np.int64).reshape(-1, 4)
        short = np.frombuffer(dealt.as_buffer(), np.uint8).reshape(-1, KEY_BYTES)
        chosen = np.flatnonzero(short[:, 0] % KEY_PARTS == part)
        whole = np.zeros((len(chosen), 8), np.uint8)
        whole[:, :KEY_BYTES] = short[chosen]
        keys.append(whole)
        of_set.append(np.repeat(np.arange(n_before, n_before + len(owners), dtype=np.int32), owners[:, 3])[chosen])
        sets.append(owners)
        n_before += len(owners)
    keys, sets, of_set = np.concatenate(keys), np.concatenate(sets), np.concatenate(of_set)
    # Two buckets may hold different keys with the same short form.
    keys[:, KEY_BYTES:] = np.array([table.column("bucket")[0].as_py()]).view(np.uint8)[:8 - KEY_BYTES]
    keys = keys.view(np.int64).ravel()
    order = np.argsort(keys, kind="stable")
    keys, of_set = keys[order], of_set[order]
    same = np.diff(keys) == 0
    shared = (np.append(same, False) | np.append(False, same))[:len(keys)]
    keys, of_set = keys[shared], of_set[shared]
    # Copies of a text in other slices gave the same set again.
    order = np.lexsort((sets[of_set, 0], keys))
    keys, of_set = keys[order], of_set[order]
    nodes = sets[of_set, 0]
    new = np.append(True, (np.diff(keys) != 0) | (np.diff(nodes) != 0))[:len(keys)]
    keys, of_set = keys[new], of_set[new]
    _, place, n_sets = np.unique(keys, return_inverse=True, return_counts=True)
    several = n_sets[place] > 1
    keys, of_set, n_sets = keys[several], of_set[several], n_sets[place][several]
    for start in range(0, len(keys), 100_000):
        some = slice(start, start + 100_000)
        node, level, spare, _ = sets[of_set[some]].T
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[some]), pa.array(n_sets[some].astype(np.int32)), pa.array(node),
             pa.array(level.astype(np.int32)), pa.array(spare.astype(np.int32))],
            names=["key", "n_sets", "node", "level", "spare"])


def shared_blocks(docs: DataFrame, words: int, similarity: float, n_buckets: int) -> DataFrame:
    """The block keys that several sets have: key, n_sets, and node, level and spare of each.

    A text has one key for every few of its n-grams, far too many for a row
    each.  They travel in arrays, cut by ranges of keys.  Most keys are one
    set's alone and end where they arrive.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=8 << 20):
            sets = {}
            for text in batch.column("text"):
                grams = gram_set(text.as_py(), words)
                if len(grams) and (node := set_hash(grams)) not in sets:
                    sets[node] = list(block_keys(grams, similarity))
            if not sets:
                continue
            own = [(node, level, spare, len(keys)) for node, found in sets.items()
                   for level, spare, keys in found]
            keys = np.concatenate([keys for found in sets.values() for _, _, keys in found])
            of_set = np.repeat(np.arange(len(own)), [n for *_, n in own])
            bucket = (((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((of_set, bucket))
            keys, of_set, bucket = keys[order], of_set[order], bucket[order]
            short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            own = np.array(own, np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=n_buckets)).tolist()
            parts = list(zip(cuts, cuts[1:]))
            sets_of = []
            for start, end in parts:
                some, n_keys = np.unique(of_set[start:end], return_counts=True)
                sets_of.append(np.column_stack([own[some, :3], n_keys]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]], pa.int32()),
                 pa.array([short[start:end].tobytes() for start, end in parts], pa.binary()),
                 pa.array(sets_of, pa.binary())], names=["bucket", "keys", "sets"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, ["bucket"]):
            for part in range(KEY_PARTS):
                yield from shared_keys(table, part)

    return (docs.select("text").mapInArrow(deal, DEALT_SCHEMA)
            .repartitionById(n_buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(gather, SHARED_SCHEMA))


def rarest_blocks(shared: DataFrame) -> DataFrame:
    """(key, node) without each set's ``spare`` most common keys."""
    common_first = Window.partitionBy("node", "level").orderBy(F.desc("n_sets"), F.desc("key"))
    return shared.withColumn("place", F.row_number().over(common_first)).where(
        F.col("place") > F.col("spare")).select("key", "node")


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have 100 * overlap >= percent * union, by a blocked product."""
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    # 100 * o >= p * (a + b - o) is o >= p * (a + b) / (100 + p).
    needed = (percent * (sizes[:, None] + sizes[None, :])).astype(np.float64)
    left = np.bincount(rows, minlength=len(sets))
    width = max(64, PRODUCT_CELLS // len(sets))
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        block = np.zeros((len(sets), min(width, int(columns[-1]) + 1 - start)), np.float32)
        block[rows[a:b], columns[a:b] - start] = 1
        overlap += block @ block.T
        left -= np.bincount(rows[a:b], minlength=len(sets))
        possible = (100 + percent) * (overlap + np.minimum(left[:, None], left[None, :])) >= needed
        if possible.sum() <= len(sets) and not left.max() == 0:
            possible[np.diag_indices(len(sets))] = False
            if not possible.any():
                break
    return (100 + percent) * overlap.astype(np.float64) >= needed


def classed_rows(docs: DataFrame, words: int, similarity_percent: int) -> DataFrame:
    """The ``gram_rows`` with ``_class``, equal for all linked rows; null for blank texts."""
    rows = work_table(gram_rows(docs, words), "gram_rows")
    n_grams = rows.agg(F.sum("n_grams")).first()[0] or 0
    n_buckets = max(1, -(-n_grams // BUCKET_GRAMS))
    shared = shared_blocks(docs, words, similarity_percent / 100, n_buckets)
    rare = work_table(rarest_blocks(shared), "rare_blocks")
    groups = connected_components(contracted(key_links(rare)))
    chosen = (rows.where("n_grams > 0").groupBy("node")
              .agg(F.min("doc_id").alias("doc_id"), F.first("n_grams").alias("n_grams"))
              .join(groups, "node"))
    # Similar sets differ in size by less than one band, by a hair more than the bound.
    band = F.floor(F.log(F.col("n_grams")) / math.log(100.001 / similarity_percent)).cast("int")
    members = work_table(
        chosen.select("doc_id", "node", F.col("component").alias("group"), band.alias("band"),
                      F.greatest("n_grams", F.lit(LEAST_GRAMS)).alias("weight")), "candidates")

    def links_of(table: pa.Table) -> np.ndarray:
        sets = [gram_set(t.as_py(), words) for t in table.column("text")]
        # Different texts under one doc_id are joined to each other's nodes, too.
        own = np.array(list(map(set_hash, sets)), np.int64) == table.column("node").to_numpy()
        return similar_sets(sets, similarity_percent) & own[:, None] & own[None, :]

    # Only texts of candidates are moved to be compared.
    items = docs.select("doc_id", "text", F.lit(1).alias("copies")).join(
        broadcast_if_few(members.select("doc_id")), "doc_id", "left_semi")
    links = links_in_groups(members, items, "doc_id", SLICE_GRAMS, links_of).select("a", "b")
    linked = connected_components(links)
    # Blank texts all have the same, empty set but are linked with nothing.
    return rows.join(linked, "node", "left").withColumn(
        "_class", F.when(F.col("n_grams") > 0, F.coalesce("component", "node")))


def ngram_groups(docs: DataFrame, words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """One row per document: ``n_grams`` and ``component_id``.

    Two documents are linked if their sets of ``words``-word n-grams have a
    Jaccard similarity of at least ``similarity_percent`` percent; the
    component is the least ``doc_id`` reachable by links.  Null and blank
    texts have no n-grams and stand alone.  Equal sets are compared once, and
    rows repeated under one ``doc_id`` come back repeated, in one component if
    they are linked.  Columns other than doc_id and text are not read.
    """
    found = classed_rows(docs, words, similarity_percent)
    least = found.where("_class is not null").groupBy(F.col("_class").alias("_of")).agg(
        F.min("doc_id").alias("_least"))
    return found.join(least, F.col("_class") == F.col("_of"), "left").select(
        "doc_id", "n_grams", F.coalesce("_least", "doc_id").alias("component_id"))


def last_of_each_group(docs: DataFrame, words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """The row of ``docs`` with the largest ``doc_id`` of each group of linked texts.

    Groups are linked as in ``ngram_groups``.  Of rows repeated under that
    ``doc_id`` in one group, one stays; a ``doc_id`` whose texts lie in several
    groups is judged in each.  Blank texts stay, once per ``doc_id``.  Rows
    without ``doc_id`` all stay and displace no other.
    """
    rows = classed_rows(docs, words, similarity_percent).where("doc_id is not null")
    group = ["_class", "_blank"]
    last = work_table(
        rows.withColumn("_blank", F.when(F.col("_class").isNull(), F.col("doc_id")))
        .groupBy(*group, "doc_id", "text_hash").agg(F.count("*").alias("copies"))
        .groupBy(*group).agg(F.max("doc_id").alias("_last_doc"),
                             F.max_by("text_hash", "doc_id").alias("_last_text"),
                             F.max("copies").alias("copies")), "last_of_groups")
    chosen = last.select(F.col("_last_doc").alias("doc_id"), F.col("_last_text").alias("text_hash"))
    dropped = work_table(rows.select("doc_id", "text_hash").distinct().join(
        chosen, ["doc_id", "text_hash"], "left_anti"), "dropped")
    kept = (docs.where("doc_id is not null").withColumn("_text_hash", F.xxhash64("text"))
            .join(broadcast_if_few(dropped.toDF("doc_id", "_text_hash")), ["doc_id", "_text_hash"], "left_anti"))
    if not last.where("copies > 1").isEmpty():  # texts are moved to drop copies only if there are any
        kept = kept.dropDuplicates(["doc_id", "_text_hash"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return ngram_groups(documents(spark, tables_dir), words=3, similarity_percent=90).select(
        "doc_id", F.col("n_grams").alias("n_shingles"), "component_id")
