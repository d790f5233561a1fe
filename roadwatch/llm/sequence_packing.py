"""Pack tokenised documents into as few fixed-length training sequences as possible.

Which lengths go together depends only on how many pieces of each length
there are, so the plan is made on that histogram, which has at most one entry
per length however large the corpus is.  Sequences are filled one pattern at
a time: the longest piece left, and the combination of others that comes
closest to the space beside it, found by subset sums held as bits of one
integer.  Pieces then find their places by their rank among equals.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import documents, text_slices, work_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

#: White space, letters and numbers as the insides of character classes: all
#: white space there is, and the letters and numbers below U+0250.  With
#: these, Latin text needs only Python's own, faster regular expressions.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼½¾"

#: Words a Python worker remembers the ids of before it starts anew.
REMEMBERED_WORDS = 300_000


class WordIds(dict):
    """Token ids of a text's words, each word looked up once.

    The tokenizer first splits a normalised text with a pattern and then codes
    every part by itself.  Splitting here and remembering the parts gives the
    same ids several times faster.  A part's value is its number in ``starts``
    and ``sizes``, which place its ids in ``ids``.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        pattern = steps[0]["pattern"]["Regex"].replace(r"\s", WHITE_SPACE)
        self.parts = regex.compile(pattern).findall
        self.latin_parts = re.compile(pattern.replace(r"\p{L}", LATIN_LETTERS)
                                      .replace(r"\p{N}", LATIN_NUMBERS)).findall
        self.beyond_latin = re.compile("[\u0250-\U0010ffff]").search
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids = np.array([END_OF_DOCUMENT], np.uint32)
        self.starts, self.sizes = np.zeros(1, np.int64), np.ones(1, np.int64)

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self.starts) + len(self.new)
        self.new.append(part)
        return number

    def learn(self) -> None:
        """Code the parts met since the last call, those made of letters in one go.

        Each part ends with an id that only ends parts, which cuts the ids up.
        """
        def coded(texts: list[str]) -> list[np.ndarray]:
            return [np.array(e.ids, np.int64) for e in
                    self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        letters = [i for i, part in enumerate(self.new) if part.isalpha()]
        flat = coded([" ".join([self.new[i] for i in letters])])[0]
        ends = np.flatnonzero(self.ends_word[flat]) + 1
        if len(ends) != len(letters):
            letters, ends, flat = [], ends[:0], flat[:0]
        rest = np.setdiff1d(np.arange(len(self.new)), letters)
        single = coded([self.new[i] for i in rest])
        order = np.concatenate([np.array(letters, np.int64), rest])
        sizes = np.concatenate([np.diff(ends, prepend=0),
                                np.fromiter(map(len, single), np.int64, len(single))])
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        back = np.argsort(order)
        self.ids = np.concatenate([self.ids, flat, *single]).astype(np.uint32)
        self.starts = np.concatenate([self.starts, starts[back]])
        self.sizes = np.concatenate([self.sizes, sizes[back]])
        self.new = []

    def split(self, text: str) -> list[str]:
        """The parts of a text after the tokenizer's own normalisation."""
        if text.isascii():
            return self.latin_parts(text.lower())
        # Sigma is the one letter whose lower case depends on its place.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        # Some Latin capitals have a small letter beyond the Latin range.
        return (self.parts if self.beyond_latin(text) else self.latin_parts)(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, closed by the end-of-document id."""
        if len(self) > REMEMBERED_WORDS:
            self.reset()
        numbers, lengths, whole = [], [], {}
        for i, text in enumerate(texts):
            if "<|" in text and any(token in text for token in self.special):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                whole[i], parts = np.array([*ids, END_OF_DOCUMENT], np.uint32), []
            else:
                parts = self.split(text)
            numbers += [np.fromiter(map(self.__getitem__, parts), np.int64, len(parts)),
                        np.zeros(1, np.int64)]
            lengths.append(len(parts) + 1)
        if self.new:
            self.learn()
        numbers = np.concatenate(numbers)
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        flat = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends + sizes, sizes)]
        coded = np.split(flat, ends[np.cumsum(lengths)[:-1] - 1])
        return [whole.get(i, ids) for i, ids in enumerate(coded)]


@functools.cache
def word_ids(path: str) -> WordIds:
    """One memory of words for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str,
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document into pieces of at most ``sequence_tokens`` token ids.

    ``ids`` holds little-endian unsigned 32-bit ids.  Only longer documents
    are cut, and only their last piece may be shorter.  A null or empty text
    is the end-of-document id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_ids(tokenizer_path)
        for batch in text_slices(batches, most=4 << 20):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows = [(doc_id, start // sequence_tokens, start, min(sequence_tokens, len(ids) - start),
                     ids[start:start + sequence_tokens].astype("<u4").tobytes())
                    for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(texts))
                    for start in range(0, len(ids), sequence_tokens)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


class Pattern(NamedTuple):
    lengths: tuple[int, ...]
    times: int


def fullest(space: int, counts: dict[int, int]) -> list[int]:
    """The lengths, each used at most ``counts`` times, that fill ``space`` best.

    Bit s of ``sums`` says that some choice adds up to s.  The sums before
    each length are kept to read the choice back.
    """
    mask, sums, steps = (1 << (space + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= space), reverse=True):
        left, copies = min(counts[length], space // length), 1
        while left and not sums >> space & 1:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & mask
            left, copies = left - copies, copies * 2
        if sums >> space & 1:
            break
    filled, chosen = sums.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> filled & 1:
            chosen += [length] * copies
            filled -= length * copies
    return chosen


def packing_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns of lengths that use up ``counts``, each with the times it is filled.

    A pattern repeats for as long as its lengths last, so there are no more
    patterns than a small multiple of the number of different lengths.
    """
    left, patterns = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        others = {k: n for k, n in left.items() if n}
        chosen = [longest, *fullest(capacity - longest, others)]
        left[longest] += 1
        use = {k: chosen.count(k) for k in set(chosen)}
        times = min(left[k] // n for k, n in use.items())
        patterns.append(Pattern(tuple(chosen), times))
        for k, n in use.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return patterns


def _slots(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """Per length: (first rank, first sequence, offset) of the pieces that fill one slot each time."""
    slots: dict[int, list] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            slots.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + pattern.times
            offset += length
        sequence += pattern.times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def ranked_among_equals(pieces: DataFrame) -> DataFrame:
    """Add ``_rank``, which numbers the pieces of each length from 0.

    Numbering one length in one task would not survive a common length, so
    pieces are dealt into about sqrt(n) buckets, numbered within them, and
    moved on by the sizes of the buckets before.
    """
    buckets = int(max(1, pieces.count() ** 0.5))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy(F.col("length").alias("_length"), F.col("_bucket").alias("_in")).count()
    before = sizes.withColumn("_before", F.coalesce(F.sum("count").over(
        Window.partitionBy("_length").orderBy("_in").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    return (dealt.withColumn("_inside", inside)
            .join(before, (F.col("length") == F.col("_length")) & (F.col("_bucket") == F.col("_in")))
            .withColumn("_rank", F.col("_before") + F.col("_inside") - 1)
            .drop("_length", "_in", "_bucket", "_before", "_inside"))


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``sequence_tokens``);
    other columns pass through.  Pieces of a sequence lie without gaps from
    offset 0.  ``pieces`` is read several times and should be a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_patterns(counts, sequence_tokens))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("_rank").to_numpy()
            sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows):
                    table = slots[int(lengths[rows[0]])]
                    slot = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1]
                    sequence[rows] = slot[:, 1] + ranks[rows] - slot[:, 0]
                    offset[rows] = slot[:, 2]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(sequence), pa.array(offset)],
                names=[*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked_among_equals(pieces).mapInArrow(place, schema)


def packed_sequences(docs: DataFrame, tokenizer_path: str,
                     sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of all documents with the sequence and offset each piece lies at.

    Only lengths take part in the packing; the ids join their places at the end.
    """
    pieces = work_table(token_pieces(docs, tokenizer_path, sequence_tokens).withColumn(
        "_row", F.monotonically_increasing_id()), "token_pieces")
    places = pack_pieces(pieces.select("_row", "doc_id", "piece", "length"), sequence_tokens)
    return pieces.join(places.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(documents(spark, tables_dir), path)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(work_table(digests, "token_pieces"))
