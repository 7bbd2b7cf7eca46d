"""The corpus pipeline on a small table with odd rows; its texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def test_each_stage_drops_only_what_it_is_for(spark, scratch):
    rng = random.Random(11)
    leaked, clean = sentence(rng, 40), [sentence(rng, 100) for _ in range(6)]
    texts = [None, "123 456", clean[0], clean[0], clean[1], clean[1] + " more", f"{clean[2]} {leaked}", *clean[3:]]
    docs = [(i, t, "en", f"src{i}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {2, 4, 7, 8, 9}


def test_an_empty_corpus_passes_all_stages(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
