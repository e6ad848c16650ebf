"""Product sets against a count of all subsets, on built lines and on the test tables."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import pytest

from tallyline.plans.baskets import baskets, products_bought_together


def _lines(spark, bought: dict[int, str]):
    """Each buyer bought every product named by a letter; all values are made up for the test."""
    rows = [("a.tsv", n, f"{n}\t1\t{user}\t5\t{product}") for n, (user, product) in enumerate((u, p) for u, ps in bought.items() for p in ps)]
    return spark.createDataFrame(rows + [("a.tsv", 999, "x\t1\t77\t5\ta"), ("b.tsv", 1, "")], "src string, line_no long, line string")


def _counted(found: list, least: float, buyers: int) -> set[tuple]:
    counts = Counter(s for items in found for n in range(2, len(items) + 1) for s in combinations(sorted(items, key=lambda p: p.encode()), n))
    return {(s, n, round(n / buyers, 12)) for s, n in counts.items() if n * 1000 >= round(least * 1000) * buyers}


def _rows(df) -> set[tuple]:
    return {(tuple(r.products), r.buyer_count, round(r.support, 12)) for r in df.collect()}


@pytest.mark.parametrize("buyers", [10, 30, 70])
def test_sets_exactly_at_the_minimum_are_found(spark, buyers):
    """0.1 of 30 or 70 is a little over 3 or 7 in floating point."""
    least = buyers // 10
    bought = {u: "abc" if u < least else "ade" if u < 2 * least - 1 else "bbb" for u in range(buyers)}
    expected = _counted([set(ps) for ps in bought.values()], 0.1, buyers)
    assert (("a", "b", "c"), least, 0.1) in expected
    assert _rows(products_bought_together(_lines(spark, bought))) == expected


def test_no_purchases(spark):
    assert products_bought_together(_lines(spark, {})).collect() == []


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_given_lines(spark, data_dir, which):
    lines = spark.read.parquet(os.path.join(data_dir, which, "purchase_lines.parquet"))
    found = [r.products for r in baskets(lines).collect()]
    assert _rows(products_bought_together(lines)) == _counted(found, 0.1, len(found))
