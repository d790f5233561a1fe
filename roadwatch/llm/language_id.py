"""Label the languages of a text, span by span.

Each word is scored by the letter sequences typical of each language, among
the languages written in the word's script.  A Viterbi pass that charges for
every change of language turns the word scores into spans, so that a few
foreign words don't split a text but a foreign passage does.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.common import documents, held_out, text_slices

#: First code point of each script block told apart, in order; blocks between
#: a name and the next entry belong to that script.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
           (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
           (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B80, "tamil"), (0x0C00, "telugu"),
           (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"),
           (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"), (0x1E00, "latin"),
           (0x1F00, "greek"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
           (0xF900, "han"), (0xFB50, "arabic"), (0xFF21, "latin"), (0x20000, "han"))
SCRIPT_STARTS = [start for start, _ in SCRIPTS]

#: Documents per language that the letter statistics come from.
SAMPLE_PER_LANGUAGE = 500
GRAM_SIZES = (2, 3)
#: A letter sequence seen less often than this says nothing.
MIN_GRAM_COUNT = 3
#: A script is a language's own if so much of its sampled words is written in it.
MIN_SCRIPT_SHARE = 0.05
#: Log-likelihood that a change of language within a text costs.
SWITCH_PENALTY = 12.0
#: The most that one word may say for one language against another.
WORD_SPREAD = 6.0
#: Words whose scores a task keeps before it forgets them all.
REMEMBERED_WORDS = 200_000
#: New words scored at a time; each takes some 20 rows of letter statistics.
SCORED_WORDS = 10_000
#: Text bytes labelled at a time.
LABELLED_BYTES = 4 << 20

UNDETERMINED = "und"
letters_and_signs = re.compile(r"[^\W\d_]+").findall
letters = regex.compile(r"\p{L}+").findall


def words_of(text: str) -> list[str]:
    """Runs of letters; numbers such as ½ or Ⅷ are none."""
    words = letters_and_signs(text)  # much faster, and mostly the same
    return words if all(map(str.isalpha, words)) else letters(text)


def script_of(word: str) -> str:
    return SCRIPTS[bisect.bisect_right(SCRIPT_STARTS, ord(word[0])) - 1][1]


def grams_of(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + n] for n in GRAM_SIZES for i in range(len(marked) - n + 1)]


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: dict[str, int]          # row of ``weights`` of a letter sequence
    weights: np.ndarray            # log-likelihood per language, less the mean; row 0 is 0
    scripts: dict[str, np.ndarray]  # which languages are written in a script

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word and language, how much worse than the best it fits; at most 0."""
        row_of, rows, sizes = self.grams.get, [], []
        for word in words:
            grams = grams_of(word)
            rows += [row_of(gram, 0) for gram in grams]
            sizes.append(len(grams))
        starts = np.cumsum(sizes) - sizes
        # Sequences overlap, so their sum overstates the evidence.
        scores = np.add.reduceat(self.weights[rows], starts) / len(GRAM_SIZES)
        every = np.ones(len(self.languages), bool)
        possible = np.array([self.scripts.get(script_of(word), every) for word in words])
        scores = np.where(possible, scores, -np.inf)
        return np.maximum(scores - scores.max(1, keepdims=True), -WORD_SPREAD).astype(np.float32)


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the letter statistics on about ``per_language`` documents of each ``lang``.

    Documents are chosen by a hash of their id.  Texts are counted where they
    lie; only counts of letter sequences seen at least three times reach the
    driver, and the sample's size bounds these.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    shares = {r["lang"]: min(1.0, per_language / r["count"])
              for r in known.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], {}, np.zeros((1, 0), np.float32), {})
    share = F.lit(0.0)
    for lang, part in shares.items():
        share = F.when(F.col("lang") == lang, part).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1_000_000))
                         < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in text_slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for word, n in Counter(words_of(text.as_py().lower())).items():
                    words[lang, word] += n
        grams: Counter = Counter()
        for (lang, word), n in words.items():
            grams[lang, f"script {script_of(word)}"] += n
            for gram in grams_of(word):
                grams[lang, gram] += n
        if grams:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in grams]), pa.array([k[1] for k in grams]),
                 pa.array(grams.values(), pa.int64())], names=["lang", "gram", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, gram string, n long")
              .groupBy("gram", "lang").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= MIN_GRAM_COUNT).toPandas())
    languages = sorted(shares)
    table = (counts.pivot(index="gram", columns="lang", values="n")
             .reindex(columns=languages).fillna(0.0))
    is_script = table.index.str.startswith("script ")
    scripts = table[is_script]
    scripts = scripts / scripts.sum().clip(lower=1) >= MIN_SCRIPT_SHARE
    grams = table[~is_script] + 0.5
    grams = np.log(grams / grams.groupby(grams.index.str.len()).transform("sum"))
    grams = grams.sub(grams.mean(axis=1), axis=0).astype("float32")
    return LanguageModel(
        languages, {gram: row for row, gram in enumerate(grams.index, 1)},
        np.vstack([np.zeros(len(languages), np.float32), grams.to_numpy()]),
        {name.removeprefix("script "): row for name, row in zip(scripts.index, scripts.to_numpy())
         if row.any()})


class WordScores(dict):
    """Word numbers; row ``n`` of ``table`` scores the word numbered ``n``."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model, self.new = model, []
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.table) + len(self.new)
        self.new.append(word)
        return number

    def learn(self) -> None:
        """Score the words met since the last call."""
        parts = [self.model.word_scores(self.new[i:i + SCORED_WORDS])
                 for i in range(0, len(self.new), SCORED_WORDS)]
        self.table = np.vstack([self.table, *parts])
        self.new = []


def best_paths(table: np.ndarray, words: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over many texts at once: a language number for every word.

    ``words`` holds the texts' words in a row, each as its row of scores in
    ``table``, and ``sizes`` how many a text has.  Step t handles word t of
    every text that long; texts are sorted so that these are the first ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    sizes = sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    n_languages = table.shape[1]
    came_from = np.empty((len(words), n_languages), np.int8 if n_languages < 128 else np.int16)
    own = np.arange(n_languages)
    reached = np.zeros((len(sizes), n_languages), np.float32)
    for t in range(longest):
        now = reached[:active[t]]
        at = starts[:active[t]] + t
        top = now.argmax(1)
        change = now.max(1, keepdims=True) - penalty
        came_from[at] = np.where(change > now, top[:, None], own)
        np.maximum(now, change, out=now)
        now += table[words[at]]
        now -= now.max(1, keepdims=True)
    path = np.empty(len(words), came_from.dtype)
    state = reached.argmax(1)
    for t in range(longest - 1, -1, -1):
        at = starts[:active[t]] + t
        path[at] = state[:active[t]]
        state[:active[t]] = came_from[at, state[:active[t]]]
    return path


SPANS_SCHEMA = ("lang_pred string, score double, "
                "spans array<struct<lang: string, first_word: long, n_words: long, n_letters: long>>")
SPAN_TYPE = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                       ("n_letters", pa.int64())])


def identify_languages(docs: DataFrame, model: LanguageModel,
                       switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``: main language, how sure, and where.

    The main language holds the most letters.  ``score`` is its share of the
    letters, lowered where its words fit other languages as well.  A text that
    is null or has no letter is ``und`` with score 0 and no span, as is every
    text if the model knows no language.  Needs ``text``; other columns pass
    through, but for ones named like the three new columns.
    """
    docs = docs.drop("lang_pred", "score", "spans")
    schema = T.StructType(docs.schema.fields + T.StructType.fromDDL(SPANS_SCHEMA).fields)
    return docs.mapInArrow(lambda batches: label_batches(batches, model, switch_penalty), schema)


def label_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel,
                  switch_penalty: float = SWITCH_PENALTY) -> Iterator[pa.RecordBatch]:
    """``identify_languages`` for the rows of one task, in memory that batch sizes don't change."""
    known = WordScores(model)
    for batch in text_slices(batches, most=LABELLED_BYTES):
        if len(known) > REMEMBERED_WORDS:
            known = WordScores(model)
        numbers, letters = [], []
        for text in batch.column("text"):
            words = words_of((text.as_py() or "").lower()) if model.languages else []
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            letters.append(np.fromiter(map(len, words), np.int32, len(words)))
        sizes = np.array([len(n) for n in numbers], np.int64)
        known.learn()
        numbers, letters = np.concatenate(numbers), np.concatenate(letters)
        path = best_paths(known.table, numbers, sizes, switch_penalty)
        yield _summary(batch, model.languages, sizes, known.table, numbers, letters, path)


def _summary(batch: pa.RecordBatch, languages: list[str], sizes: np.ndarray, table: np.ndarray,
             words: np.ndarray, letters: np.ndarray, path: np.ndarray) -> pa.RecordBatch:
    predicted, sure, spans = [], [], []
    ends = np.cumsum(sizes)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        if start == end:
            predicted.append(UNDETERMINED), sure.append(0.0), spans.append([])
            continue
        own, length = path[start:end], letters[start:end]
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
        held = np.add.reduceat(length, firsts)
        n_words = np.diff(firsts, append=end - start)
        spans.append([{"lang": languages[own[f]], "first_word": int(f), "n_words": int(n),
                       "n_letters": int(x)} for f, n, x in zip(firsts, n_words, held)])
        total = np.bincount(own, weights=length, minlength=len(languages))
        best = int(total.argmax())
        # Evidence against the runner-up, over the words of the main language.
        summed = table[words[start:end][own == best]].sum(0)
        margin = summed[best] - max(np.delete(summed, best), default=summed[best] - WORD_SPREAD)
        predicted.append(languages[best])
        sure.append(float(total[best] / total.sum() / (1 + math.exp(-min(float(margin), 50.0)))))
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(predicted, pa.string()), pa.array(sure, pa.float64()),
         pa.array(spans, pa.list_(SPAN_TYPE))],
        names=[*batch.schema.names, "lang_pred", "score", "spans"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, by a model that never saw the held-out third."""
    docs = documents(spark, tables_dir)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                        F.size("spans").alias("n_spans"))
