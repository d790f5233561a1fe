"""Learned labels on held-out rows, packing round trips, mixing budgets and vector links."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadwatch.llm import embedding_dedup, language_id, sequence_packing, source_mixing, toxicity


def test_packing_fills_sequences_and_keeps_every_token(docs, no_docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.TOKENIZER_FILE)
    coder = Tokenizer.from_file(path)
    rows = sequence_packing.packed_sequences(docs, path, 256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = coder.encode(text or "", add_special_tokens=False).ids + [1]
        joined = b"".join(pieces[i][k] for k in sorted(pieces[i]))
        assert zlib.crc32(joined) == zlib.crc32(np.array(ids, "<u4").tobytes())
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= 256
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= -(-total // 256) + 1
    assert sequence_packing.packed_sequences(no_docs, path).count() == 0


def test_fullest_combination():
    assert sum(sequence_packing.fullest(10, {7: 1, 4: 2, 3: 1, 9: 1})) == 10
    assert sequence_packing.fullest(2, {3: 5}) == []


def test_language_and_toxicity_on_held_out_documents(spark, data_dir, no_docs):
    tables = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, tables).join(known, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out")
    right = scored.select(F.avg((F.col("toxic") == F.col("predicted")).cast("double"))).first()[0]
    assert right > 0.94


def test_models_take_odd_rows_and_no_rows(docs, no_docs, texts, spark):
    model = language_id.learn_languages(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {40, 41, 46}
    assert language_id.learn_languages(no_docs).languages == []
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, no_labels)).collect()
    assert len(scores) == len(texts) and all(0 <= r["score"] < 0.7 for r in scores)


def test_toxicity_sample_keeps_its_size(spark):
    many = spark.range(30_000_000).withColumnRenamed("id", "doc_id")
    assert 5 <= toxicity.sampled(many, 20).count() <= 40
    assert toxicity.sampled(many.limit(1000), 1000).count() == 1000


def test_mixing_meets_its_budget(docs, no_docs):
    rows = source_mixing.mix_sources(docs, budget_share=0.5, max_epochs=2).collect()
    words = docs.select(F.sum(source_mixing.word_count(F.col("text")))).first()[0]
    assert sum(r["tokens"] * r["repeats"] for r in rows) <= 0.5 * words + 1
    assert all(1 <= r["repeats"] <= 2 for r in rows)
    everything = source_mixing.mix_sources(docs, budget_share=5.0, max_epochs=1)
    assert everything.count() == docs.where("text rlike '[^ \\n\\t]'").count()
    assert source_mixing.mix_sources(no_docs).count() == 0


def test_mixing_ends_at_the_nearest_document_border(spark):
    """Made-up texts of 90 words, ten in all; the budgets are worth 2.4, 2.6 and 2.95 of them."""
    docs = spark.createDataFrame([(i, "word " * 90, "en", "s") for i in range(10)],
                                 "doc_id long, text string, lang string, source string")
    used = [source_mixing.mix_sources(docs, budget_share=share, max_epochs=1).count()
            for share in (0.24, 0.26, 0.295)]
    assert used == [2, 3, 3]


def test_label_model_finds_out_which_voters_are_good():
    """Made-up votes of six good and three useless voters, all expected to be right half the time."""
    random = np.random.default_rng(1)
    toxic = random.random(6000) < 0.2
    good = random.random((6000, 6)) < np.where(toxic, 0.5, 0.04)[:, None]
    votes = np.hstack([good, random.random((6000, 3)) < 0.12])
    belief = toxicity.posterior_labels(votes, np.full(9, 0.5))
    assert ((belief > 0.5) == toxic).mean() > 0.93
    precision = belief @ votes / votes.sum(0)
    assert precision[:6].min() > 0.7 and precision[6:].max() < 0.5


def test_branches_without_weight_leave_their_share_to_others(spark):
    """Made-up texts: half the words are in a language of weight 0."""
    docs = spark.createDataFrame([(i, "word " * 50, "en" if i % 2 else "xx", f"s{i % 3}") for i in range(40)],
                                 "doc_id long, text string, lang string, source string")
    mixed = source_mixing.mix_sources(docs, {"lang": {"xx": 0.0}}, budget_share=0.5, max_epochs=1)
    assert sorted(r["doc_id"] for r in mixed.collect()) == list(range(1, 40, 2))


def test_vector_links(spark):
    """Made-up vectors: clusters, copies and rows that link with nothing."""
    random = np.random.default_rng(2)
    base = np.repeat(random.normal(size=(12, 64)), 5, 0)
    rows = [(i, v.astype("float32").tolist(), int(i % 2 == 0))
            for i, v in enumerate(base + random.normal(size=base.shape) * 0.05)]
    rows += [(60, rows[0][1], 1), (61, rows[0][1], None), (62, None, 1), (63, [0.0] * 64, 1),
             (64, [float("nan")] * 64, 1), (65, [None] * 64, 1), (66, [], 1), (67, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows[:61]}
    label = {i: x for i, _, x in rows}
    links = {i: sum(i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.98 for j in unit)
             for i in unit}
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(df).collect()}
    assert len(found) == 68 and sum(links.values()) > 60
    assert sum(found[i]["n_links"] for i in links) >= 0.9 * sum(links.values())
    assert all(found[i]["n_links"] <= links[i] for i in links)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(61, 68))
    assert embedding_dedup.near_duplicates(df.where("vec_id < 0")).count() == 0


def test_every_letter_gets_the_tokenizers_ids():
    """Each code point within made-up words, in texts of neighbouring code points."""
    coder = sequence_packing.word_ids(os.path.join(os.environ["TOKENIZER_DIR"],
                                                   sequence_packing.TOKENIZER_FILE))
    texts = [" ".join(f"ab{chr(c)}Cd {chr(c)}" for c in range(start, start + 8))
             for start in range(0x80, 0x30000, 8) if not 0xd800 <= start < 0xe000]
    expected = [[*e.ids, 1] for e in coder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    wrong = [ascii(text) for text, ids, own in zip(texts, expected, coder.encode(texts)) if ids != own.tolist()]
    assert not wrong, (len(wrong), wrong[:5])


def test_numbers_are_no_letters():
    assert language_id.words_of("½ ² ① Ⅷ 12") == []
    assert language_id.words_of("x² ½ état") == ["x", "état"]


def test_labelling_languages_takes_little_memory_for_large_batches():
    """Made-up texts of 16 MB in one batch, with 60,000 different words."""
    model = language_id.LanguageModel(["en", "fr"], {}, np.zeros((1, 2), np.float32), {})
    names = ["".join(chr(97 + i // 26 ** k % 26) for k in range(4)) for i in range(60_000)]
    texts = [" ".join(names[i * 15:i * 15 + 15] * 53) for i in range(4000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    rows = sum(found.num_rows for found in language_id.label_batches(iter([batch]), model))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 40 << 20
