"""The whole pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(40)]
    texts += [texts[0], None, "123", "", texts[1] + " " + " ".join(draw.choices(words, k=90))]
    docs = [(i, x, "en", "web", len(x or "")) for i, x in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {*range(40), 44} - {5}
    assert all(out[i].text == texts[i] for i in range(40) if i != 5)
    assert len(out[44].text.split()) == 90
