"""The manifest against a plain version of itself, on small tables of every height."""

from __future__ import annotations

import hashlib

import pytest

from pyspark.sql import functions as F

from roadwatch.llm.merkle_manifest import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, root int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root, and for each leaf the runs it passes with its place in each."""
    ways = [[] for _ in hashes]
    at = list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i:i + 16] for i in range(0, len(hashes), 16)]
        for way, i in zip(ways, at):
            way.append((runs[i // 16], i % 16))
        at = [i // 16 for i in at]
        hashes = [digest(*run) for run in runs]
    return hashes[0], ways


def plain_manifest(rows: list[tuple]) -> set[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    by_source = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([row_hash(r[0], r[3], r[2], r[4], r[1]) for r in own])
             for s, own in by_source.items()}
    root, top_ways = tree([trees[s][0] for s in sources])
    out = set()
    for source, top in zip(sources, top_ways):
        subroot, ways = trees[source]
        for (doc_id, text, lang, _, n_chars, *_), way in zip(by_source[source], ways):
            leaf = row_hash(doc_id, source, lang, n_chars, text)
            seen = text if text is None or doc_id % 5 else text.upper()
            folded = row_hash(doc_id, source, lang, n_chars, seen)
            siblings = []
            for run, i in way + top:
                siblings += run[:i] + run[i + 1:]
                folded = digest(*run[:i], folded, *run[i + 1:])
            out.add((doc_id, leaf, subroot, root, digest(*siblings), folded, folded == root))
    return out


@pytest.mark.parametrize("rows", [
    [(i, None if i % 50 == 3 else f"Text ÉA {i}", None if i % 7 else "en",
      None if i % 9 == 0 else "hot" if i % 3 else f"s{i % 40}", None if i % 11 else i, "x", 1)
     for i in range(900)],
    [(i, "One SOURCE", "en", "a", 1, "x", 1) for i in range(17)],
    [(5, "Alone", None, None, None, "x", 1)],
    [],
], ids=["many sources", "one source", "one row", "no rows"])
def test_manifest_equals_a_plain_version(spark, rows):
    """Every fifth text is corrupted here, by writing it in capitals."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn(
        "found", F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text")))
    found = [tuple(r) for r in manifest(docs, "found").collect()]
    assert len(found) == len(rows)
    assert set(found) == (plain_manifest(rows) if rows else set())


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "Twice", "en", "a", 5, "x", 1)] * 2 + [(None, "No id", "en", "a", 5, "x", 1)]
    found = manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.verified for r in found)
    assert len(found) == 3 and len({r.root for r in found}) == 1
    assert sum(r.doc_id == 1 for r in found) == 2 and any(r.doc_id is None for r in found)
