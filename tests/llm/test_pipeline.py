"""What the corpus pipeline keeps and returns, on the smallest tables with a few planted documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_its_documents_out(spark, data_dir, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    given = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{given}/documents.parquet")
    item = spark.read.parquet(f"{given}/benchmark.parquet").orderBy("item_id").first()["text"]
    # Mixed words of one language make texts that are like no other.
    words = " ".join(r["text"] for r in docs.where("lang = 'en' AND n_chars BETWEEN 500 AND 3000").orderBy("doc_id").limit(20).collect()).split()
    mixed = lambda seed: " ".join(random.Random(seed).choices(words, k=300))
    texts = {10**6: mixed(1), 10**6 + 1: mixed(1), 10**6 + 2: f"{mixed(2)} {item} {mixed(3)}", 10**6 + 3: "12 345 6789", 10**6 + 4: mixed(4)}
    planted = spark.createDataFrame([(i, t, "en", "planted.example", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(planted).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{given}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")

    found = pipeline.run(spark, scratch)
    kept = {r.doc_id: r for r in found.where(F.col("doc_id") >= 10**6).collect()}
    assert set(kept) == {10**6, 10**6 + 4}
    assert all(r.round_trip and r.n_tokens == len(r.ids) > 300 for r in kept.values())
    assert found.count() > 0.6 * docs.count()
