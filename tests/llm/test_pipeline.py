"""The stages in a row on invented documents; the credential is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_weak_labels import plain_text


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    texts = [plain_text(rng, 200) for _ in range(120)]
    texts[5] += " token = 0123456789abcdef0123456789abcdef"
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(500 + i, texts[i], "en", "copy", len(texts[i])) for i in range(10)]
    rows += [(700, "NO!! " * 90, "en", "s1", 450), (701, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        seen.append(docs)
        if name != "pack_sequences":
            assert docs.columns == columns
    good, distinct, masked, mixed, packed = seen
    assert {r.doc_id for r in good.collect()} == {r[0] for r in rows} - {700, 701}
    assert {r.doc_id for r in distinct.collect()} == set(range(120))
    assert "[SECRET]" in masked.where("doc_id = 5").first().text
    assert mixed.count() > 120
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {
        r.doc_id for r in mixed.select("doc_id").distinct().collect()}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0
