"""Line dedup, quality measures, n-gram groups and scans against plain versions of themselves."""

from __future__ import annotations

import collections
import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from roadwatch.llm import license_scan, line_dedup, ngram_join, quality_rules, secret_scan

SPACE = "\t\n\x0b\x0c\r "
ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
words_of = re.compile(r"[^\x20\x09-\x0D]+").findall


def test_shared_lines_stay_in_one_document(docs, no_docs, texts):
    lines = {i: [(x, x.translate(ascii_lower).strip(SPACE)) for x in (t or "").split("\n")]
             for i, t in texts.items()}
    holders = collections.defaultdict(set)
    for i, own in lines.items():
        for _, key in own:
            if len(key) >= 20:
                holders[key].add(i)
    kept = {i: [x for x, key in own if len(holders[key]) < 3 or max(holders[key]) == i]
            for i, own in lines.items()}
    found = line_dedup.dedup_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: "\n".join(x) for i, x in kept.items()}
    assert {r["doc_id"]: r["n_dropped"] for r in found} == {
        i: len(lines[i]) - len(x) for i, x in kept.items()}
    assert max(r["n_dropped"] for r in found) == 1
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_repeated_rows_count_as_one_document(docs):
    twice = docs.where("doc_id in (0, 2)").union(docs.where("doc_id in (0, 2)"))
    assert {r["n_dropped"] for r in line_dedup.dedup_lines(twice).collect()} == {0}


def test_quality_measures(docs, no_docs, texts):
    for row in quality_rules.judge_quality(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert row["kept"] <= (not row["base_failed"])
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_sources_that_are_merely_different_stay(spark):
    """Made-up prose, and program texts from another source."""
    prose = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", "web")
             for i in range(1200)]
    programs = [(5000 + i, " ".join(f"x{k}_{i} = f{k}({{a}}[{i}]);" for k in range(60)), "en", "code")
                for i in range(200)]
    docs = spark.createDataFrame(prose + programs, "doc_id long, text string, lang string, source string")
    assert quality_rules.judge_quality(docs).where("not kept").count() == 0


def test_junk_heavy_sources_and_small_languages_are_judged(spark):
    """Made-up texts: 40 % of one source is junk, and so is the only text of one language."""
    def text(i, junk):
        return " ".join(f"w{i}x{k}" + "#$%&" * junk for k in range(60))

    rows = [(i, text(i, False), "en", "clean") for i in range(600)]
    rows += [(1000 + i, text(i, i % 5 < 2), "en", "hot") for i in range(150)]
    rows += [(2000, text(0, True), "xx", "one"), (2001, text(0, False), "yy", "one"),
             (2002, "too short", "zz", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.judge_quality(docs).collect() if r["kept"]}
    assert kept == {i for i, t, _, _ in rows if "#" not in t and i != 2002}


def plain_groups(texts, size, percent):
    def grams(text):
        words = (text or "").translate(ascii_lower)
        words = words_of(words)
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, least = {i: grams(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i != j and sets[i] and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((least[i], least[j]))
                least = {k: a if v == b else v for k, v in least.items()}
    return {i: (len(sets[i]), least[i]) for i in texts}


def test_ngram_groups(docs, no_docs, texts):
    for size, percent in ((3, 90), (5, 80)):
        found = {r["doc_id"]: (r["n_grams"], r["component_id"])
                 for r in ngram_join.ngram_groups(docs, size, percent).collect()}
        assert found == plain_groups(texts, size, percent)
    assert ngram_join.ngram_groups(no_docs).count() == 0


def test_similar_sets_share_a_block_key_without_their_spare_ones():
    """Made-up n-grams: the smaller set lies within the larger one."""
    def looked_up(grams, percent):
        return np.concatenate([np.sort(keys)[:len(keys) - spare] for _, spare, keys
                               in ngram_join.block_keys(grams, percent / 100)])

    draw = np.random.default_rng(3)
    for percent, small, large in ((50, 100, 180), (50, 100, 200), (30, 40, 130), (80, 100, 125),
                                  (80, 4, 5), (80, 8, 10), (90, 10, 11), (90, 300, 333)):
        for _ in range(50):
            grams = np.unique(draw.integers(0, 2 ** 64, large, np.uint64, endpoint=False))
            part = np.sort(draw.permutation(grams)[:small])
            assert len(np.intersect1d(looked_up(part, percent), looked_up(grams, percent)))


def test_shared_passages_do_not_make_groups(spark):
    """Made-up texts: all share a third of their words, and one pair is nearly equal."""
    passage = " ".join(f"shared{i}" for i in range(100))
    texts = {i: f"{passage} " + " ".join(f"own{i}x{j}" for j in range(200)) for i in range(60)}
    texts[60] = texts[7] + " more"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    shared = ngram_join.shared_blocks(docs, 5, 0.8, 3)
    assert shared.agg({"n_sets": "max"}).first()[0] > 10
    rare = ngram_join.rarest_blocks(shared).select("node").distinct()
    assert rare.count() == 2
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.ngram_groups(docs).collect()} == {
        i: 7 if i == 60 else i for i in texts}


def test_heavy_groups_are_compared_in_slices(spark, monkeypatch):
    """Made-up texts: each lacks a few more words of one text, so sizes span several bands."""
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(words[:400 - 11 * i]) for i in range(24)}
    texts |= {50 + i: " ".join(words[:60 + i]) for i in range(6)}
    monkeypatch.setattr(ngram_join, "SLICE_GRAMS", 1500)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_grams"], r["component_id"])
             for r in ngram_join.ngram_groups(docs).collect()}
    assert found == plain_groups(texts, 5, 80)


def test_secrets():
    key = "AKIA" + "Q7" * 8  # made up
    text = f'API_KEY = "{key}" password: abc token:\'a1b2c3d4\' {"0f" * 12} {"0f" * 11}'
    kinds = [(secret_scan.KINDS[s.kind], text[s.start:s.end]) for s in secret_scan.find_secrets(text)]
    assert kinds == [("assign", f'API_KEY = "{key}'), ("access", key), ("assign", "token:'a1b2c3d4"),
                     ("hex", "0f" * 12)]
    # Made-up values: the second is a walk, a word and a year.
    assert secret_scan.guess_bits("x7#Qp!m2Vz9&") > secret_scan.MIN_GUESS_BITS
    assert secret_scan.guess_bits("qwertyDragon1999") < secret_scan.MIN_GUESS_BITS
    assert [s.kind for s in secret_scan.find_secrets("my pwd is x7#Qp!m2Vz9& ok")] == [3]
    assert secret_scan.find_secrets("") == []
    assert math.isfinite(secret_scan.guess_bits("a" * 5000))


def test_secrets_are_found_whole():
    """Made-up credentials, behind two credential words or with marks that plain patterns stop at."""
    def values(text):
        return [text[s.start:s.end] for s in secret_scan.find_secrets(text) if s.kind == 3]

    assert values("login passphrase: correct-Horse7-battery") == ["correct-Horse7-battery"]
    assert values("login password: $kV9!mQ2x#z") == ["$kV9!mQ2x#z"]
    assert values("password=Tr0ub4dor$#9xK!") == ["Tr0ub4dor$#9xK!"]
    assert values('{"token":"a1b2c3d4e5f6","passcode":"x7#Qp!m2Vz9&","n":1}') == ["x7#Qp!m2Vz9&"]
    assert values("token=a1b2c3d4e5f6g7h8") == []


def test_prose_after_credential_words_is_no_secret():
    """Made-up sentences, and made-up values in quotes with marks behind them."""
    for text in ("The password is case-sensitive and long", "a secret world-famous sauce",
                 "login middle-aged users", "enter a password (optional) here",
                 "password: case-sensitive", "secret: world-famous"):
        assert {s.kind for s in secret_scan.find_secrets(text)} <= {0}, text  # plain assignments stay
    for text in ("<b token='a1b2c3d4e5f6g7h8'>/x", '[{"secret": "a1b2c3d4e5f6g7h8"}]#'):
        assert [s.kind for s in secret_scan.find_secrets(text)] == [0]


def test_scans_take_odd_rows(docs, no_docs, texts):
    for scan in (license_scan.scan_licenses, secret_scan.scan_secrets):
        assert scan(docs).count() == len(texts)
        assert scan(no_docs).count() == 0


def test_licenses():
    words = license_scan.word_text("See the Apache-License, Version 2.0; CC BY-NC 4.0 (MIT License)".encode())
    assert license_scan.phrase_places(words) == [(2, "apache"), (7, "cc-by"), (12, "mit")]
    assert [d.label for d in license_scan.detect_licenses(words)] == ["apache-2.0", "cc-by-nc", "mit"]
    assert license_scan.detect_licenses(license_scan.word_text(b"")) == []


def test_license_identifiers():
    """Every label that stands for a license of its own is found as an identifier."""
    def found(text):
        return [d.label for d in license_scan.detect_licenses(license_scan.word_text(text.encode()))]

    for label in license_scan.NAMES:
        assert found(f"// SPDX-License-Identifier: {label.upper()}\nimport os") == [label]
    assert found("SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl-2.0"]
    assert found("SPDX-License-Identifier: CC-BY-SA-4.0") == ["cc-by-sa"]
    assert found("Creative Commons Attribution-NonCommercial-ShareAlike") == ["cc-by-nc-sa"]


def test_block_keys_are_compared_in_little_memory():
    """Made-up keys: sets 2n and 2n + 1 share one, and set 0 came from two slices."""
    n_sets, n_keys = 200, 2000
    own = np.array([(node, 5, 1, n_keys) for node in range(n_sets)])
    keys = np.random.default_rng(2).integers(0, 2 ** 48, (n_sets, n_keys))
    keys[1::2, 0] = keys[::2, 0]
    short = keys.view(np.uint8).reshape(n_sets, n_keys * 8).reshape(n_sets, n_keys, 8)[:, :, :ngram_join.KEY_BYTES]
    table = pa.table({"bucket": pa.array([3] * (n_sets + 1), pa.int32()),
                      "keys": [s.tobytes() for s in short] + [short[0].tobytes()],
                      "sets": [o.tobytes() for o in own] + [own[0].tobytes()]})
    tracemalloc.start()
    found = [row for part in range(ngram_join.KEY_PARTS) for batch in ngram_join.shared_keys(table, part)
             for row in batch.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(row["node"] for row in found) == list(range(n_sets))
    assert {row["n_sets"] for row in found} == {2}
    assert peak < 16 * keys.size  # bytes a key; all at once take over 30
