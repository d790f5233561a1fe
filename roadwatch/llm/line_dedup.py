"""Drop lines that many documents share.

Every text is cut into lines, each normalised line is hashed, and the hashes
found in too many documents lose their lines everywhere but in one document.
Only hashes and positions are shuffled to decide; each text moves once, to
meet the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import WHITESPACE, ascii_lower, documents

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_hash, pos, key_a, key_b): the lines long enough to be judged.

    The key is the line without outer white space and with A-Z in lower case,
    as two independent 64-bit hashes: one would collide somewhere in a corpus
    of 10^12 lines.
    """
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("text_hash"),
                     F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("pos", "line"))
             .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
             .where(F.length("line") >= min_chars))
    return lines.select("doc_id", "text_hash", "pos", F.xxhash64("line").alias("key_a"),
                        F.xxhash64(F.lit(1), "line").alias("key_b"))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS,
                min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A normalised line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the document with the largest
    ``doc_id`` that holds it, there in all its places.  The other lines keep
    their order.  A null or empty text is one empty line and comes back
    empty.  Rows repeated under one ``doc_id`` count as one document and lose
    the same lines; a row without ``doc_id`` neither counts nor loses any.
    Other columns pass through; ``n_lines`` and ``n_dropped`` replace columns
    of these names.
    """
    lines = keyed_lines(docs.select("doc_id", "text"), min_chars)
    shared = (lines.groupBy("key_a", "key_b")
              .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_docs).drop("n"))
    dropped = (lines.join(shared, ["key_a", "key_b"])
               .where(F.col("doc_id") < F.col("keeper"))
               .groupBy(F.col("doc_id").alias("_line_doc"), F.col("text_hash").alias("_line_text"))
               .agg(F.collect_set("pos").alias("_line_drops")))
    joined = docs.join(
        dropped.hint("shuffle_hash"),
        (docs["doc_id"] == F.col("_line_doc")) & (F.xxhash64(docs["text"]) == F.col("_line_text")),
        "left")
    parts = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_line_drops"))
    return (joined
            .withColumn("n_lines", F.size(parts).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("_line_drops"), F.lit(0)).cast("long"))
            .withColumn("_line_parts", F.when(F.col("n_dropped") > 0, parts))
            .withColumn("text", F.when(
                F.col("n_dropped") > 0,
                F.array_join(F.transform(kept, lambda i: F.get("_line_parts", i)), "\n"))
                .otherwise(F.coalesce(F.col("text"), F.lit(""))))
            .drop("_line_doc", "_line_text", "_line_drops", "_line_parts"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    kept = dedup_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
