"""Approximate jobs: error bounds against exact answers, on skewed built input and on the test tables."""

from __future__ import annotations

import os

from tallyline.plans import purchases, words
from tallyline.sources.tables import table


def _lines(spark, lines):
    return spark.createDataFrame([("d", i + 1, s) for i, s in enumerate(lines)], "src string, line_no long, line string")


def _check_top_words(spark, doc_lines):
    exact = {r.word: r["count"] for r in words.word_count(doc_lines).collect()}
    total = sum(exact.values())
    top = words.approx_top_words(doc_lines).collect()
    assert len(top) <= 100
    for row in top:
        c = exact[row.word]
        assert c <= row.count_estimate <= c + total / 1000, row
        assert c >= total / 1000, row
    returned = {r.word for r in top}
    assert {w for w, c in exact.items() if c >= total / 100} <= returned


def test_top_words_on_skewed_input(spark):
    # A made-up corpus: one token holds a third of all tokens, then a long tail.
    lines = ["hot " * 40] * 300 + [" ".join(f"w{i}_{j}" for j in range(20)) for i in range(1200)] + ["", "  "] * 50
    doc = _lines(spark, lines).repartition(6)
    _check_top_words(spark, doc)


def test_frequent_words_survive_when_the_sketch_drops_others(spark):
    # Made-up words: far more different ones than the sketch follows.
    lines = [" ".join(["often", *(f"w{i}_{j}" for j in range(12)), *(["some"] if i % 2 else [])]) for i in range(3000)]
    top = {r.word: r.count_estimate for r in words.approx_top_words(_lines(spark, lines).repartition(5), k=20, tracked=4000).collect()}
    total = 3000 * 13 + 1500
    assert set(top) == {"often", "some"}
    assert 3000 <= top["often"] <= 3000 + total / 200 and 1500 <= top["some"] <= 1500 + total / 200


def test_approx_counts_within_ten_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tx, users, docs = (table(spark, folder, n) for n in ("purchase_lines", "shopper_lines", "doc_lines"))
    exact = dict(purchases.countries_by_quantity_valid(tx, users).collect())
    approx = dict(purchases.approx_countries_by_quantity(tx, users).collect())
    assert set(exact) == set(approx)
    for q, c in exact.items():
        assert (approx[q] == 0) if c == 0 else abs(approx[q] - c) <= 0.1 * c
    exact_buyers = {r.country: r.buyer_count for r in purchases.top_countries_by_buyers(tx, users, k=10**6).collect()}
    approx_buyers = dict(purchases.approx_buyers_by_country(tx, users).collect())
    assert set(exact_buyers) == set(approx_buyers)
    assert all(abs(approx_buyers[k] - v) <= 0.1 * v for k, v in exact_buyers.items())
    stats = words.word_stats(docs).first()
    est = words.approx_distinct_words(docs).first()
    assert est.token_count == stats.token_count
    assert abs(est.distinct_estimate - stats.distinct_tokens) <= 0.1 * stats.distinct_tokens
    _check_top_words(spark, docs)
