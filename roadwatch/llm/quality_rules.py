"""Filter documents by thresholds that adapt to each language and source.

Every document gets a few ratios that junk stands out in.  Per language and
source, mergeable quantile sketches of the ratios give the fences beyond
which a document is an outlier; groups too small to judge take the sketch
merged over their language, or over everything.  A source that mixes ordinary
documents with many outliers can't set its own standard: the fence over
everything bounds it.  A source without ordinary documents, such as one of
program texts, is merely different and keeps its own fence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import WHITESPACE, WHITESPACE_RUN, documents, work_table

WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Marks that running text seldom has, as the inside of a character class.
MARKS = r"!?|#*$%&<>{}\[\]=_~\^\\/"


def _count_of(text: Column, kept: str) -> Column:
    """Characters of ``text`` in the class ``kept``; a run of others goes in one step."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with word, mark, case, line and repetition counts of ``text``.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more.  Within the row, window hashes are sorted with their
    positions in the low bits, so equal windows become neighbours; this takes
    n log n time for any text.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITESPACE)) != "")
    out = (docs
           .withColumn("n_symbols", _count_of(text, "#*$%&|<>"))
           .withColumn("n_marks", _count_of(text, MARKS))
           .withColumn("n_upper", _count_of(text, r"\p{Lu}"))
           .withColumn("_lines", lines)
           .withColumn("n_dup_lines",
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
           .withColumn("_words", F.split(F.btrim(text, F.lit(WHITESPACE)), WHITESPACE_RUN))
           .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
           .withColumn("n_words", F.when(F.col("word_chars") == 0, 0)
                       .otherwise(F.size("_words")).cast("long"))
           .withColumn("_word", F.transform("_words", lambda w: F.xxhash64(w)))
           .drop("_lines", "_words"))
    # Windows that would reach past the last word are cut off.
    windows = F.transform("_word", lambda w, i: F.xxhash64(w, F.get("_word", i + 1),
                                                           F.get("_word", i + 2)))
    out = out.withColumn("_window", F.slice(
        windows, 1, F.greatest(F.col("n_words") - (WINDOW_WORDS - 1), F.lit(0)).cast("int")))
    out = out.withColumn("_high", F.expr(
        "-shiftleft(1L, cast(ceil(log2(size(_window) + 1)) as int))"))
    out = out.withColumn("_sorted", F.sort_array(F.transform("_window", lambda w, i: (
        w.bitwiseAND(F.col("_high"))).bitwiseOR(i.cast("long")))))

    def high_at(i: Column) -> Column:
        return F.get("_sorted", i).bitwiseAND(F.col("_high"))

    def place_at(i: Column) -> Column:
        return F.get("_sorted", i).bitwiseAND(F.bitwise_not("_high")).cast("int")

    # Neighbours with equal high bits, then those whose whole hashes are equal.
    near = F.when(F.size("_sorted") > 1, F.filter(
        F.sequence(F.lit(0), F.size("_sorted") - 2), lambda i: high_at(i) == high_at(i + 1)))
    out = out.withColumn("_near", F.coalesce(near, F.array().cast("array<int>")))
    equal = F.filter("_near", lambda i: F.get("_window", place_at(i))
                     == F.get("_window", place_at(i + 1)))
    out = out.withColumn("_places", F.array_sort(F.array_distinct(F.flatten(
        F.transform(equal, lambda i: F.array(place_at(i), place_at(i + 1)))))))
    covered = F.transform("_places", lambda p, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW_WORDS))))
    return (out.withColumn("n_repeat_words", F.aggregate(
                covered, F.lit(0).cast("long"), lambda a, x: a + x))
            .drop("_word", "_window", "_high", "_sorted", "_near", "_places"))


#: Ratios an outlier is told by: (numerator, denominator, least spread).  The
#: least spread keeps a group whose documents are all alike from rejecting
#: every small difference.
RATIOS = {
    "mark_ratio": ("n_marks", "word_chars", 0.005),
    "upper_ratio": ("n_upper", "word_chars", 0.02),
    "repeat_ratio": ("n_repeat_words", "n_words", 0.05),
}
FENCE_SPREADS = 8.0
#: A group is merely different if at most this share of it is within the fence over everything.
STRAY_SHARE = 0.05
MIN_GROUP_DOCUMENTS = 100


def adaptive_fences(measures: DataFrame, spreads: float = FENCE_SPREADS,
                    min_group: int = MIN_GROUP_DOCUMENTS) -> DataFrame:
    """Per (lang, source): the highest ratio of each kind that is not an outlier.

    A fence lies ``spreads`` interquartile ranges above the median.  Quantiles
    come from one sketch per group, built where the rows lie and merged; a
    group of fewer than ``min_group`` documents uses its language's sketch,
    and a language of fewer uses the sketch of all documents.  These are
    merged from the sketches of the groups.  No fence is higher than the one
    over all documents, which holds as long as less than a quarter of them
    are junk, unless the group lies beyond that one almost whole.  Junk that
    fills a whole source of its own looks the same and stays.
    """
    groups = work_table(measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(ratio).alias(ratio) for ratio in RATIOS]), "quality_sketches")

    def merged(prefix: str) -> list[Column]:
        return [F.sum("n").alias(f"{prefix}n"),
                *[F.kll_merge_agg_double(ratio).alias(prefix + ratio) for ratio in RATIOS]]

    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(*merged("_lang_"))
    chosen = (groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
              .crossJoin(F.broadcast(groups.agg(*merged("_all_")))))

    def fence(sketch: Column, least: float) -> Column:
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q))
                          for q in (0.25, 0.5, 0.75))
        return mid + spreads * F.greatest(high - low, F.lit(least))

    fences = []
    for ratio, (_, _, least) in RATIOS.items():
        own = (F.when(F.col("n") >= min_group, F.col(ratio))
               .when(F.col("_lang_n") >= min_group, F.col(f"_lang_{ratio}"))
               .otherwise(F.col(f"_all_{ratio}")))
        common = fence(F.col(f"_all_{ratio}"), least)
        different = F.kll_sketch_get_quantile_double(own, F.lit(STRAY_SHARE)) > common
        fences.append(F.when(different, fence(own, least))
                      .otherwise(F.least(fence(own, least), common)).alias(f"max_{ratio}"))
    return chosen.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *fences)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts more than
    half of whose words lie in repeated windows.  The others are kept unless
    a ratio lies beyond the fence of their language and source, which is set
    by the documents that are not ``base_failed``.  Null
    languages and sources form groups of their own; repeated rows are judged
    each on its own; columns other than doc_id, text, lang and source are not
    read.
    """
    measures = text_measures(docs.select("doc_id", "lang", "source", "text")).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measures = work_table(measures.withColumns({
        ratio: F.coalesce(F.try_divide(F.col(over), F.col(under)), F.lit(0.0))
        for ratio, (over, under, _) in RATIOS.items()}).withColumn("base_failed", failed),
        "quality_measures")
    judged = measures.join(
        adaptive_fences(measures.where("not base_failed")),
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left")
    inside = F.lit(True)
    for ratio in RATIOS:
        inside = inside & (F.col(ratio) <= F.col(f"max_{ratio}"))
    return judged.withColumn("kept", ~F.col("base_failed") & inside).drop("_lang", "_source")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the counts its quality is judged by, and whether it stays."""
    return judge_quality(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
