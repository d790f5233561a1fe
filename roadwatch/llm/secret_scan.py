"""Find secrets: keys of known shape, and values that would be costly to guess.

Plain patterns find assignments, access keys and long hex strings.  Beyond
those, a value that stands where a credential is expected counts as a secret
if the cheapest way to guess it, as words, dates, repeats, keyboard walks and
brute force in any mixture, is still expensive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import documents, text_slices

#: Kinds of span, in the order that decides between equal starts.
KINDS = ("assign", "access", "hex", "credential")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_ASSIGN_CHARS = 6

#: Words after which a credential may stand, and what leads from them to the value.
CREDENTIAL_WORDS = ("password", "passwd", "passphrase", "passcode", "pwd", "secret", "token",
                    "apikey", "api_key", "api key", "access key", "access_key", "private key",
                    "private_key", "client_secret", "credential", "authorization", "bearer",
                    "auth_token", "login")
CREDENTIAL_NAME = ("(?ai:" + "|".join(sorted(CREDENTIAL_WORDS, key=len, reverse=True))
                   + r")s?[\"']?")
CREDENTIAL = re.compile(
    CREDENTIAL_NAME + r"(?:\x20+(?ai:is|was)\x20+|\x20*(=>|:=|[:=])\x20*|\x20+)([\"'`]?)(?=[!-~]{8})")
#: A value that only names the credential after it, as in "login password: ...".
ONLY_NAME = re.compile(CREDENTIAL_NAME + "(?:=>|:=|[:=])?")
VALUE = re.compile("[!-~]+")
#: Log2 of the guesses from which on a value counts as a secret.
MIN_GUESS_BITS = 40.0
#: The same for a value that no colon or equals sign introduces, as prose goes on there too.
#: Such a value must also hold a digit.
MIN_PROSE_GUESS_BITS = 60.0

#: Words that guessers try first, most common first; the cost of one is its rank.
COMMON_WORDS = (
    "password pass word admin root user login welcome letmein master secret test guest default "
    "changeme hello love monkey dragon shadow sunshine princess football baseball soccer hockey "
    "superman batman michael jordan jennifer thomas daniel george charlie andrew michelle jessica "
    "ashley summer winter spring autumn january february march april june july august september "
    "october november december monday friday sunday orange apple banana cookie cheese coffee "
    "flower purple silver golden yellow black white green blue red tiger lion eagle horse mustang "
    "ferrari porsche mercedes computer internet server database network system service account "
    "access token key api private public example sample demo dummy placeholder your none null true "
    "false value string number company office home house family friend happy lucky magic freedom "
    "star wars matrix ninja pirate hunter ranger killer angel heaven king queen prince knight "
    "the and for with that this from have not are was you").split()
WORD_BITS = {word: math.log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
LONGEST_WORD = max(map(len, COMMON_WORDS))

#: Other words are told by their syllables; guessing one takes so many bits a letter.
WORD_LETTERS = re.compile("[A-Za-z][a-z]{3,}")
SYLLABLES = re.compile("(?:[b-df-hj-np-tv-xz]{0,3}[aeiouy]{1,3})+[b-df-hj-np-tv-xz]{0,3}")
BITS_A_LETTER, LEAST_WORD_BITS = 1.75, 11.0

#: Keyboard rows; a walk is a run of neighbours in one of them, either way.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEIGHBOURS = {a + b for row in KEY_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}

DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d")
LEET = str.maketrans("4@3106$57", "aaeiobsst")
SEGMENT_BITS = 1.0


def guess_bits(value: str) -> float:
    """Log2 of the guesses the cheapest segmentation of ``value`` takes.

    ``best[i]`` is the least cost of the first ``i`` characters.  Each
    position extends it by a common word, anything else that reads like a
    word, a date, a repeated character or keyboard walk, or one brute-forced
    character; time grows with the length.
    """
    lower, n = value.lower(), len(value)
    plain = lower.translate(LEET)
    kinds = [any(c.islower() for c in value), any(c.isupper() for c in value),
             any(c.isdigit() for c in value), any(not c.isalnum() for c in value)]
    brute = math.log2(max(10, 26 * kinds[0] + 26 * kinds[1] + 10 * kinds[2] + 33 * kinds[3]))
    best = [0.0] + [math.inf] * n
    run_end = walk_end = letters_end = 0
    for i in range(n):
        here = best[i]
        if here + brute < best[i + 1]:
            best[i + 1] = here + brute
        here += SEGMENT_BITS
        for size in range(3, min(LONGEST_WORD, n - i) + 1):
            for text, extra in ((lower, 0.0), (plain, 2.0)):
                bits = WORD_BITS.get(text[i:i + size])
                if bits is not None:
                    capital = 0.0 if value[i:i + size].islower() else 1.0
                    best[i + size] = min(best[i + size], here + bits + extra + capital)
        if i >= letters_end and (letters := WORD_LETTERS.match(value, i)):
            letters_end = letters.end()
            word = SYLLABLES.match(lower, i, letters_end)
            if word and (size := word.end() - i) >= 4:
                best[word.end()] = min(best[word.end()],
                                       here + max(LEAST_WORD_BITS, BITS_A_LETTER * size))
        if date := DATE.match(value, i):
            size = date.end() - i
            best[date.end()] = min(best[date.end()], here + (7.0 if size == 4 else 15.5))
        if i >= run_end:
            run_end = i + 1
            while run_end < n and value[run_end] == value[i]:
                run_end += 1
        if run_end - i >= 3:
            best[run_end] = min(best[run_end], here + brute + math.log2(run_end - i))
        if i >= walk_end - 1:
            walk_end = i + 1
            while walk_end < n and lower[walk_end - 1:walk_end + 1] in NEIGHBOURS:
                walk_end += 1
        if walk_end - i >= 3:
            best[walk_end] = min(best[walk_end], here + 5.5 + math.log2(walk_end - i))
    return best[n]


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def costly_values(text: str, min_bits: float) -> Iterator[Span]:
    """Values after credential words that cost at least ``min_bits`` to guess.

    The search goes on behind each credential word, not behind its value, as
    that may hold or be the word that the real value follows.  What lies
    inside a costly value is not looked at again.  A value in quotes ends at
    its quote.
    """
    run_end = costly_end = 0
    for m in CREDENTIAL.finditer(text):
        start = m.end()
        if start < costly_end:
            continue
        if start >= run_end:
            run_end = VALUE.match(text, start).end()
        closing = text.find(m[2], start, run_end) if m[2] else -1
        value = text[start:run_end if closing < 0 else closing].rstrip("\"'`,;.)]}>")
        telling = str.isdigit if m[1] is None else lambda c: not c.isalpha()
        least = max(min_bits, MIN_PROSE_GUESS_BITS) if m[1] is None else min_bits
        if (any(map(telling, value)) and not ONLY_NAME.fullmatch(value)
                and guess_bits(value) >= least):
            costly_end = start + len(value)
            yield Span(start, 3, costly_end)


def find_secrets(text: str, min_bits: float = MIN_GUESS_BITS) -> list[Span]:
    """All spans of ``text``, by start and kind; ``end`` is exclusive."""
    found = [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
                  if m.end(1) - m.start(1) >= MIN_ASSIGN_CHARS]
    base = sorted(found)
    # A costly value that plain patterns cover to its end is not a second secret.
    covered, at = [], 0
    for span in base:
        if covered and span.start <= covered[-1][1]:
            covered[-1] = (covered[-1][0], max(covered[-1][1], span.end))
        else:
            covered.append((span.start, span.end))
    own = []
    for span in costly_values(text, min_bits) if any(w in lower for w in CREDENTIAL_WORDS) else ():
        while at < len(covered) and covered[at][1] <= span.start:
            at += 1
        if at == len(covered) or covered[at][0] > span.start or covered[at][1] < span.end:
            own.append(span)
    return sorted(base + own)


SCAN_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in text_slices(batches):
        spans = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end}
                  for s in find_secrets(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)],
                                         names=["doc_id", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the spans of its secrets, in code points.

    Null and empty texts have none.  Repeated rows come back repeated;
    columns other than doc_id and text are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, SCAN_SCHEMA)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each plain kind, and where every secret stands."""
    def of_kind(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "credential")
    return scan_secrets(documents(spark, tables_dir)).select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))
