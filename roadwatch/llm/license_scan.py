"""Find license names, notices and texts with an ordered list of signature rules.

Texts are reduced to their words first, so punctuation, line breaks and case
never split a signature.  A rule's regular expression runs only where its
keyword occurs; where detections overlap, the more specific rule wins.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import documents, text_slices

#: Phrases reported wherever their words stand in a row, with their labels.
PHRASES = {
    b"gnu general public license": "gpl",
    b"apache license": "apache",
    b"cc by": "cc-by",
    b"mit license": "mit",
}

#: Licenses by label: the names they go by, as patterns over words.
NAMES = {
    "afl-3.0": r"academic free license(?: version)?(?: v?3(?: 0)?)?",
    "agpl-3.0": r"(?:gnu )?affero general public licen[cs]e(?: version 3| v3)?|agpl ?v?3",
    "apache-1.1": r"apache(?: software)? licen[cs]e(?: version)? v?1 1",
    "apache-2.0": r"apache(?: software)? licen[cs]e(?: version)? v?2(?: 0)?|apache 2 0",
    "artistic-2.0": r"artistic licen[cs]e(?: version)?(?: v?2(?: 0)?)?",
    "bsd-2-clause": r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?|bsd 2 clause",
    "bsd-3-clause": r"(?:new|revised|modified|3 clause|three clause) bsd(?: licen[cs]e)?|bsd 3 clause",
    "bsd-4-clause": r"(?:original|4 clause|four clause) bsd(?: licen[cs]e)?|bsd 4 clause",
    "bsd": r"bsd(?: style)? licen[cs]e",
    "bsl-1.0": r"boost software licen[cs]e(?: version)?(?: v?1 0)?",
    "busl-1.1": r"business source licen[cs]e(?: version)?(?: v?1 1)?",
    "cc0-1.0": r"cc0(?: 1 0)?(?: universal)?|creative commons zero(?: v?1 0)?",
    "cc-by-nc-nd": r"(?:cc|creative commons) by nc nd(?: \d 0)?"
                   r"|creative commons attribution non ?commercial no ?deriv\w+",
    "cc-by-nc-sa": r"(?:cc|creative commons) by nc sa(?: \d 0)?"
                   r"|creative commons attribution non ?commercial share ?alike",
    "cc-by-nc": r"(?:cc|creative commons) by nc(?: \d 0)?|creative commons attribution non ?commercial",
    "cc-by-nd": r"(?:cc|creative commons) by nd(?: \d 0)?|creative commons attribution no ?deriv\w+",
    "cc-by-sa": r"(?:cc|creative commons) by sa(?: \d 0)?|creative commons attribution share ?alike",
    "cc-by": r"(?:cc|creative commons) by(?: \d 0)?|creative commons attribution(?: \d 0)?",
    "cddl-1.0": r"common development and distribution licen[cs]e(?: version)?(?: 1 0)?|cddl(?: 1 0)?",
    "cecill-2.1": r"cecill(?: free software)?(?: licen[cs]e)?(?: agreement)?(?: v?2 1)?",
    "cpl-1.0": r"common public licen[cs]e(?: version)?(?: v?1 0)?",
    "epl-1.0": r"eclipse public licen[cs]e(?: version)? v?1(?: 0)?",
    "epl-2.0": r"eclipse public licen[cs]e(?: version)? v?2(?: 0)?",
    "eupl-1.2": r"european union public licen[cs]e(?: version)?(?: v?1 2)?|eupl(?: v?1 2)?",
    "gfdl-1.3": r"gnu free documentation licen[cs]e(?: version)?(?: v?1 3)?|gfdl(?: v?1 3)?",
    "gpl-2.0": r"(?:gnu )?general public licen[cs]e(?: version)? v?2(?: 0)?|gpl ?v?2(?: 0)?",
    "gpl-3.0": r"(?:gnu )?general public licen[cs]e(?: version)? v?3(?: 0)?|gpl ?v?3(?: 0)?",
    "gpl": r"(?:gnu )?general public licen[cs]e|gnu gpl",
    "isc": r"isc licen[cs]e|internet systems consortium licen[cs]e",
    "lgpl-2.1": r"(?:gnu )?lesser general public licen[cs]e(?: version)? v?2 1|lgpl ?v?2 1",
    "lgpl-3.0": r"(?:gnu )?lesser general public licen[cs]e(?: version)? v?3(?: 0)?|lgpl ?v?3(?: 0)?",
    "lgpl": r"(?:gnu )?(?:lesser|library) general public licen[cs]e|gnu lgpl",
    "lppl-1.3c": r"latex project public licen[cs]e(?: version)?(?: v?1 3c?)?",
    "mit": r"mit(?: expat| x11)? licen[cs]e|expat licen[cs]e|x11 licen[cs]e",
    "mpl-1.1": r"mozilla public licen[cs]e(?: version)? v?1 1|mpl ?1 1",
    "mpl-2.0": r"mozilla public licen[cs]e(?: version)?(?: v?2(?: 0)?)?|mpl ?v?2(?: 0)?",
    "ms-pl": r"microsoft public licen[cs]e|ms pl",
    "ms-rl": r"microsoft reciprocal licen[cs]e|ms rl",
    "ncsa": r"university of illinois ncsa open source licen[cs]e|ncsa licen[cs]e",
    "odbl-1.0": r"open (?:data commons open )?database licen[cs]e(?: v?1 0)?|odbl(?: v?1 0)?",
    "ofl-1.1": r"sil open font licen[cs]e(?: version)?(?: v?1 1)?|ofl ?1 1",
    "openssl": r"openssl licen[cs]e",
    "osl-3.0": r"open software licen[cs]e(?: version)?(?: v?3 0)?",
    "php-3.01": r"php licen[cs]e(?: version)?(?: v?3 01)?",
    "postgresql": r"postgresql licen[cs]e",
    "psf-2.0": r"python software foundation licen[cs]e(?: version)?(?: 2)?|psf licen[cs]e",
    "sspl-1.0": r"server side public licen[cs]e(?: version)?(?: v?1)?|sspl(?: v?1)?",
    "unlicense": r"the unlicense|unlicense org",
    "upl-1.0": r"universal permissive licen[cs]e(?: version)?(?: v?1 0)?",
    "wtfpl": r"do what the f\w+ you want to public licen[cs]e|wtfpl",
    "zlib": r"zlib(?: libpng)? licen[cs]e",
    "zpl-2.1": r"zope public licen[cs]e(?: version)?(?: v?2 1)?",
}

#: What may follow a label where it stands as an identifier, as in GPL-2.0-or-later or CC-BY-4.0.
IDENTIFIER_END = r"(?: \d \d)?(?: only| or later)?"

#: How a name is used, most binding first: (kind, score, keyword, pattern round the name).
USES = (
    ("identifier", 1.0, "spdx", r"spdx license identifier (?:{name})"),
    ("notice", 0.95, "under", r"(?:licensed|released|distributed|available|published|provided)"
                              r"(?: \w+){{0,3}}? under(?: the)?(?: terms of)?(?: the)? (?:{name})"),
    ("reference", 0.9, "see", r"see(?: the)? (?:{name})(?: for(?: more)? details| at | file)?"),
    ("name", 0.8, "", r"(?:{name})"),
)

#: Sentences that only the license text itself, or its standard header, has.
SENTENCES = {
    r"permission is hereby granted free of charge to any person obtaining a copy": "mit",
    r"the software is provided as is without warranty of any kind express or implied": "mit",
    r"permission to use copy modify and or distribute this software for any purpose": "isc",
    r"redistribution and use in source and binary forms with or without modification": "bsd",
    r"neither the name of (?:\w+ ){1,12}nor the names of its contributors": "bsd-3-clause",
    r"all advertising materials mentioning features or use of this software": "bsd-4-clause",
    r"this program is free software you can redistribute it and or modify it": "gpl",
    r"this library is free software you can redistribute it and or modify it": "lgpl",
    r"you may not use this file except in compliance with the license": "apache-2.0",
    r"this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    r"this is free and unencumbered software released into the public domain": "unlicense",
    r"altered source versions must be plainly marked as such": "zlib",
    r"you are free to share copy and redistribute the material": "cc-by",
    r"dedicated (?:the|this) (?:work|software) to the public domain": "public-domain",
    r"all rights reserved": "all-rights-reserved",
}


class Rule(NamedTuple):
    priority: int
    label: str
    score: float
    gate: bytes
    keywords: tuple[bytes, ...]
    pattern: re.Pattern


class Detection(NamedTuple):
    start: int
    end: int
    priority: int
    label: str
    score: float


def _keyword(pattern: str) -> bytes:
    """The longest plain word every match of a single alternative has."""
    plain = re.sub(r"\(\?:[^()]*\)[?*]?|\(\?:[^()]*\)|\[[^\]]*\]|\\\w|\w\?|\w*\{[^}]*\}", "\n", pattern)
    return max(re.findall(r"[a-z0-9]+", plain), key=len, default="").encode()


@functools.cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order: sentences, then each use of each name, specific names first."""
    rules = [Rule(0, label, 1.0, b"", (_keyword(p),), re.compile(rb"(?<= )%s(?= )" % p.encode()))
             for p, label in SENTENCES.items()]
    for priority, (_, score, gate, around) in enumerate(USES, 1):
        for label, name in NAMES.items():
            keywords = tuple(_keyword(part) for part in _alternatives(name))
            if gate == "spdx":  # the label itself is the identifier
                name = f"{re.sub('[-.]', ' ', label)}{IDENTIFIER_END}|{name}"
                keywords = (gate.encode(),)
            pattern = re.compile(rb"(?<= )%s(?= )" % around.format(name=name).encode())
            rules.append(Rule(priority, label, score, gate.encode(), keywords, pattern))
    return tuple(rules)


def _alternatives(pattern: str) -> list[str]:
    """The alternatives of a pattern, cut at bars outside brackets."""
    parts, depth = [""], 0
    for char in pattern:
        depth += (char == "(") - (char == ")")
        if char == "|" and not depth:
            parts.append("")
        else:
            parts[-1] += char
    return parts


#: No rule can match a text without one of these.
GATES = (b"licen", b"cc0", b"cc by", b"gpl", b"creative commons", b"mpl", b"cddl", b"ofl", b"odbl",
         b"eupl", b"wtfpl", b"sspl", b"cecill", b"gfdl", b"bsd", b"apache 2 0", b"ms pl", b"ms rl",
         b"spdx", b"permission is hereby", b"permission to use", b"redistribution and use",
         b"free software you can", b"as is without warranty", b"all rights reserved",
         b"public domain", b"altered source", b"nor the names of", b"advertising materials",
         b"copy and redistribute")

#: Byte table: A-Z to lower case, ASCII other than letters and digits to a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else
                   c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def word_text(text: bytes) -> bytes:
    """The words of a UTF-8 text, lower-cased in A-Z, with one space round each."""
    return b" %s " % b" ".join(text.translate(WORD_BYTES).split())


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """(word index, label) of every place of every phrase."""
    found = []
    for phrase, label in PHRASES.items():
        at, counted, index = words.find(b" %s " % phrase), 0, 0
        while at >= 0:
            index += words.count(b" ", counted, at)
            counted = at
            found.append((index, label))
            at = words.find(b" %s " % phrase, at + 1)
    return sorted(found)


def detect_licenses(words: bytes) -> list[Detection]:
    """Detections that do not overlap, in text order.

    Where detections overlap or contain each other, the rule that comes first
    wins, then the longer match.
    """
    if not any(gate in words for gate in GATES):
        return []
    found = [Detection(m.start(), m.end(), rule.priority, rule.label, rule.score)
             for rule in signature_rules()
             if rule.gate in words and any(k in words for k in rule.keywords)
             for m in rule.pattern.finditer(words)]
    found.sort(key=lambda d: (d.priority, d.start - d.end, d.start))
    kept: list[Detection] = []  # in text order, never overlapping
    for d in found:
        i = bisect.bisect_left(kept, d.start, key=lambda k: k.start)
        if (i == 0 or kept[i - 1].end <= d.start) and (i == len(kept) or kept[i].start >= d.end):
            kept.insert(i, d)
    return kept


SCAN_SCHEMA = ("doc_id long, n_words long, places array<struct<word: long, label: string>>, "
               "detections array<struct<start: long, end: long, label: string, score: double>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places_type = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    found_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                     ("label", pa.string()), ("score", pa.float64())]))
    for batch in text_slices(batches):
        n_words, places, found = [], [], []
        for text in batch.column("text").cast(pa.binary()):
            words = word_text(text.as_py() or b"")
            n_words.append(words.count(b" ") - 1 if len(words) > 2 else 0)
            places.append([{"word": w, "label": x} for w, x in phrase_places(words)])
            found.append([{"start": words.count(b" ", 0, d.start) - 1,
                           "end": words.count(b" ", 0, d.end), "label": d.label, "score": d.score}
                          for d in detect_licenses(words)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()),
             pa.array(places, places_type), pa.array(found, found_type)],
            names=["doc_id", "n_words", "places", "detections"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: word count, places of the plain phrases, and detections.

    Positions count words from 0; a detection's end is exclusive.  Null and
    empty texts have no words and nothing found.  Repeated rows come back
    repeated; columns other than doc_id and text are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, SCAN_SCHEMA)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where license phrases stand, and every license found."""
    phrases, found = F.col("places.label"), F.col("detections.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licenses(documents(spark, tables_dir)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.concat(phrases, found)).alias("labels"),
        F.coalesce(F.array_max("detections.score"),
                   F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"))
