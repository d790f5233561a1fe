"""Turn a table of raw documents into packed training sequences.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``; the last returns token ids with their places.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import language_id, line_dedup, ngram_join, sequence_packing, source_mixing
from roadwatch.llm.common import documents, work_table

#: Below this score no language fits a text; one in three languages still passes.
MIN_LANGUAGE_SCORE = 0.25
#: Share of all words that the mixture keeps.
MIXTURE_SHARE = 0.8


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts that no language fits; fill in missing ``lang``.

    If no document has a ``lang`` to learn from, only texts without letters go,
    and ``lang`` stays null.
    """
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model)
    known = found.where((F.col("lang_pred") != language_id.UNDETERMINED)
                        & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three documents or more share, and documents left without text."""
    kept = line_dedup.dedup_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the largest ``doc_id`` of each group of near-duplicates.

    Shared lines were left in the largest ``doc_id`` that holds them, so of
    copies this is the one that still has them.  Rows repeated under one
    ``doc_id`` stay once per group, and rows without ``doc_id`` all stay.
    """
    return ngram_join.last_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their weights, using no document twice."""
    return source_mixing.mix_sources(docs, budget_share=MIXTURE_SHARE, max_epochs=1).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the place of each piece in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.TOKENIZER_FILE)
    return sequence_packing.packed_sequences(docs, path)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = work_table(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
