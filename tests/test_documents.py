"""Running totals over several ranges, and what the token budget writes."""

from __future__ import annotations

import random

from tallyline.operators.ordered import running_total
from tallyline.plans.documents import write_token_budget


def test_running_totals_cross_ranges(spark):
    """One group holds most rows, so it spans several tasks; null is a group of its own."""
    draw = random.Random(1)
    rows = [(i, draw.choice(["a"] * 8 + ["b", None]), draw.randrange(10)) for i in range(5000)]
    draw.shuffle(rows)
    found = running_total(spark.createDataFrame(rows, "id long, kind string, n long").repartition(5), "kind", "id", "n").collect()
    sums: dict = {}
    expected = {}
    for i, kind, n in sorted(rows):
        sums[kind] = expected[i] = sums.get(kind, 0) + n
    assert {r.id: r.running_total for r in found} == expected
    assert len(found) == len(rows)


def test_picked_documents_are_written_whole(spark, scratch):
    rows = [(1, "a b c", "en", 5), (2, "d e", "en", 3), (3, "f", "en", 1), (4, "", "fr", 0), (5, "g h", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    judged = {r.doc_id: r.picked for r in write_token_budget(docs, f"{scratch}/picked", budget=4).collect()}
    assert judged == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/picked").collect())) == [rows[0], rows[4]]
