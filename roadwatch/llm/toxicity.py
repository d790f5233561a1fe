"""Score texts for toxicity with a classifier taught by many weak voters.

Voters are a short insult lexicon, address patterns, and word stems mined from
labelled texts.  None is trusted by itself: a generative model estimates from
their agreement how reliable each one is and which ones only repeat each
other, and gives every sampled text a probability.  A linear classifier
learns those probabilities and scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import documents, held_out, text_slices
from roadwatch.sources.tables import read_table

#: Insults that vote by themselves, by kind.
LEXICON = {
    "stupidity": "idiot moron stupid dumb imbecile dimwit fool clown",
    "worth": "worthless pathetic loser useless trash garbage scum",
    "disgust": "disgusting filthy vile repulsive revolting vermin",
    "hatred": "hate despise loathe kill subhuman",
}
#: Insulting address: "you are a ...", "shut up", "go to hell".
PATTERNS = {
    "address": r"\byou(?:'re| are)? (?:an? |such an? )?(?:idiot|moron|loser|clown|fool|scum)",
    "dismissal": r"\b(?:shut up|go to hell|get lost|drop dead)\b",
}

#: At most so many labelled documents are learnt from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 12_000
STEM_SIZES = (4, 5, 6)
MAX_STEMS = 300
#: A stem votes if it marks so many toxic samples and so few of its documents are clean.
MIN_TOXIC_DOCUMENTS = 5
MIN_PRECISION = 0.7
CUTOFF = 0.7
REMEMBERED_WORDS = 400_000

words_of = re.compile(r"[^\W\d_]+").findall


def terms_of(word: str) -> list[str]:
    """A word and its stems, longest first; a stem ends with a hyphen."""
    return [word, *(f"{word[:n]}-" for n in reversed(STEM_SIZES) if len(word) > n)]


def sampled(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``labelled``, the same ones on every run."""
    share = min(1.0, most / max(1, labelled.count()))
    # The share of all 64-bit hashes, counted from the least one.
    last = int(share * 2 ** 64) - 2 ** 63 - 1
    return labelled.where(F.xxhash64(F.lit("toxicity sample"), "doc_id") <= F.lit(last))


def mine_stems(sample: DataFrame) -> list[str]:
    """Words and stems found in toxic texts and hardly elsewhere, the most telling first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in text_slices(batches):
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text")):
                words = set(words_of((text.as_py() or "").lower()))
                counts.update((term, toxic) for term in {t for w in words for t in terms_of(w)})
        if counts:
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in counts]), pa.array([x for _, x in counts], pa.int32()),
                 pa.array(counts.values(), pa.int64())], names=["term", "toxic", "n"])

    toxic = F.sum(F.col("n") * F.col("toxic"))
    found = (sample.select("text", "toxic").mapInArrow(count, "term string, toxic int, n long")
             .groupBy("term").agg(toxic.alias("n_toxic"), F.sum("n").alias("n_all"))
             .where((F.col("n_toxic") >= MIN_TOXIC_DOCUMENTS)
                    & (F.col("n_toxic") >= MIN_PRECISION * F.col("n_all")))
             .orderBy(F.desc("n_toxic"), "term").limit(MAX_STEMS))
    return [r["term"] for r in found.collect()]


class Vocabulary:
    """Counts, per text, the terms that voters and classifier know."""

    def __init__(self, stems: list[str]) -> None:
        lexicon = [word for words in LEXICON.values() for word in words.split()]
        self.terms = list(dict.fromkeys([*lexicon, *stems]))
        self.number = {term: i for i, term in enumerate(self.terms)}
        self.patterns = [re.compile(p) for p in PATTERNS.values()]
        self.known: dict[str, int] = {}
        self.width = len(self.terms) + len(self.patterns)

    def term_of(self, word: str) -> int:
        return next((self.number[t] for t in terms_of(word) if t in self.number), -1)

    def counts(self, text: str | None) -> np.ndarray:
        """How often each term, then each pattern, occurs; the last number counts all words."""
        text = (text or "").lower()
        words, known = words_of(text), self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.term_of(word)
        found = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        out = np.zeros(self.width + 1)
        out[:len(self.terms)] = np.bincount(found[found >= 0], minlength=len(self.terms))
        if "you" in text or "up" in text or "go" in text or "get" in text or "drop" in text:
            out[len(self.terms):-1] = [len(p.findall(text)) for p in self.patterns]
        out[-1] = len(words)
        return out


def posterior_labels(votes: np.ndarray, expected: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Probability that each row is toxic, from which voters speak up.

    Expectation maximisation over a hidden class: which voters speak up
    together tells each one's rate of doing so in either class.  The accuracy
    ``expected`` of each voter only sets the first guess.  ``rounds`` are few,
    as the hidden class would in time become what most divides the voters,
    such as the language they know.  A text on which all are silent counts as
    clean.  Voters that still agree once the class is accounted for repeat
    each other, so each one's evidence is divided by how many it stands with.
    """
    spoke = votes.astype(np.float64)
    n, rate = len(spoke), spoke.mean(0)
    silent = spoke.sum(1) == 0
    belief = 1 - np.exp(spoke @ np.log(1 - expected))
    for _ in range(rounds):
        toxic = np.clip(belief.sum(), 1.0, n / 2)
        in_toxic = np.clip((belief @ spoke + rate) / (toxic + 1), 1e-6, 0.99)
        in_clean = np.clip(((1 - belief) @ spoke + rate) / (n - toxic + 1), 1e-6, 0.99)
        rest = spoke - (belief[:, None] * in_toxic + (1 - belief)[:, None] * in_clean)
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-9
        agreement = (rest.T @ rest) / n / np.outer(spread, spread)
        weight = 1.0 / np.where(agreement > 0.3, agreement, 0).sum(0).clip(min=1.0)
        odds = (np.log(toxic / (n - toxic)) + spoke @ (weight * np.log(in_toxic / in_clean))
                + (1 - spoke) @ (weight * np.log((1 - in_toxic) / (1 - in_clean))))
        belief = np.where(silent, 0.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return belief


def features_of(counts: np.ndarray) -> np.ndarray:
    """Damped counts, how much is said at all per word, and a constant."""
    said = counts[:, :-1]
    rate = said.sum(1) / np.maximum(counts[:, -1], 20)
    return np.column_stack([np.log1p(said), np.log1p(said.sum(1)), np.sqrt(rate), np.ones(len(said))])


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float, start=None) -> np.ndarray:
    """Logistic regression on probabilities, by Newton's method."""
    weights = np.zeros(features.shape[1]) if start is None else start
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - target) + penalty * weights
        bend = (features * (p * (1 - p) + 1e-6)[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel(NamedTuple):
    stems: list[str]
    weights: np.ndarray
    scale: float
    shift: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        odds = self.scale * (features_of(counts) @ self.weights) + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame,
                   most: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on about ``most`` of the documents with a non-null ``toxic`` label.

    Labels are used to mine stems, to set the first guess of each voter's
    accuracy and to calibrate the final score; what the classifier learns are the
    voters' posterior labels.  Without labelled
    documents every score is low.
    """
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    sample = sampled(marked, most).join(docs.select("doc_id", "text"), "doc_id")
    vocabulary = Vocabulary(mine_stems(sample))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = [vocabulary.counts(text.as_py()) for text in batch.column("text")]
            said = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(said, pa.list_(pa.int64())),
                 pa.array([c[s] for c, s in zip(counts, said)], pa.list_(pa.float64()))],
                names=["toxic", "terms", "counts"])

    rows = sample.select("text", "toxic").mapInArrow(
        vote, "toxic int, terms array<long>, counts array<double>").collect()
    counts = np.zeros((len(rows) + 1, vocabulary.width + 1))
    for i, row in enumerate(rows):
        counts[i, row["terms"]] = row["counts"]
    toxic = np.array([r["toxic"] for r in rows] + [0], np.float64)
    features = features_of(counts)
    votes = counts[:, :-1] > 0
    expected = np.clip((toxic @ votes + 1) / (votes.sum(0) + 2), 0.01, 0.95)
    weights = fit_linear(features, posterior_labels(votes, expected), ridge=1.0)
    odds = np.column_stack([features @ weights, np.ones(len(features))])
    scale, shift = fit_linear(odds, toxic * 0.998 + 0.001, ridge=0.01)
    return ToxicityModel(vocabulary.terms, weights, float(scale), float(shift))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from its whole text.

    Null and empty texts get the score of a text that says nothing toxic.
    Repeated rows come back repeated; only doc_id and text are read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.stems)
        for batch in text_slices(batches):
            counts = np.array([vocabulary.counts(text.as_py()) for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(counts))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity, by a model that never saw the held-out third's labels."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, learn_toxicity(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
