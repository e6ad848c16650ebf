"""Segments and pseudonymous purchases: properties that every right result has."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import JOB_FAILED, duck_rows
from tallyline.plans.buyers import buyer_segments, write_shareable_purchases
from tallyline.plans.ingest import CURRENT_USERS_SQL, TRANSACTIONS_DEDUP_SQL
from tallyline.sinks import workdir

LINES = "src string, line_no long, line string"


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_buyers_are_nearest_to_their_own_segment(spark, data_dir, which):
    path = os.path.join(data_dir, which, "purchase_lines.parquet")
    rows = buyer_segments(spark.read.parquet(path)).collect()
    totals = defaultdict(lambda: [0, 0, 0])
    for _, quantity, user, price, *_ in duck_rows(TRANSACTIONS_DEDUP_SQL, {"purchase_lines": path, "shopper_lines": path}):
        totals[user] = [a + b for a, b in zip(totals[user], (1, quantity, quantity * price))]
    assert {r.user_id: [r.purchase_count, r.units, r.revenue] for r in rows} == totals
    figures = np.array([(math.log(r.purchase_count), r.units / r.purchase_count, r.revenue / r.purchase_count) for r in rows])
    figures = (figures - figures.mean(0)) / figures.std(0)
    segment = np.array([r.segment for r in rows])
    assert sorted(set(segment)) == [1, 2, 3, 4, 5]
    centres = np.array([figures[segment == s].mean(0) for s in range(1, 6)])
    distance = np.linalg.norm(figures[:, None] - centres[None], axis=2)
    assert np.mean(distance[np.arange(len(rows)), segment - 1] <= distance.min(1) + 1e-9) >= 0.999
    means = [np.mean([r.purchase_count for r in rows if r.segment == s]) for s in range(1, 6)]
    assert means == sorted(means)
    assert len({(r.purchase_count, r.units, r.revenue, r.segment) for r in rows}) == len({(r.purchase_count, r.units, r.revenue) for r in rows})


def test_few_buyers_and_none(spark):
    lines = [("a.tsv", i, f"{i}\t1\t{i % 4}\t5\tx") for i in range(8)]
    assert {r.segment for r in buyer_segments(spark.createDataFrame(lines, LINES)).collect()} == {1}
    assert buyer_segments(spark.createDataFrame([], LINES)).collect() == []


def test_purchases_are_shared_without_small_groups(spark, data_dir, scratch):
    names = ("purchase_lines", "shopper_lines", "language_codes", "country_codes")
    paths = {n: os.path.join(data_dir, "sf0.001", f"{n}.parquet") for n in names}
    lines, users = (spark.read.parquet(paths[n]) for n in names[:2])
    country = {r[0]: r[4] for r in duck_rows(CURRENT_USERS_SQL, paths)}
    purchases = duck_rows(TRANSACTIONS_DEDUP_SQL, paths)
    sizes = Counter(country.get(u) for u in {p[2] for p in purchases})
    group = lambda u: country[u] if u in country and sizes[country[u]] >= 3 else "other"
    expected = Counter((p[1], p[3], p[4], group(p[2])) for p in purchases)
    first = write_shareable_purchases(lines, users, f"{scratch}/one", "made-up secret", smallest=3).collect()
    assert Counter(tuple(r)[1:] for r in first) == expected
    assert len({r.buyer for r in first}) == len({p[2] for p in purchases})
    assert Counter(map(tuple, write_shareable_purchases(lines, users, f"{scratch}/two", "made-up secret", smallest=3).collect())) == Counter(map(tuple, first))
    other = write_shareable_purchases(lines, users, f"{scratch}/three", smallest=3).collect()
    assert not {r.buyer for r in other} & {r.buyer for r in first}


def test_too_small_a_rest_is_left_out(spark, scratch):
    lines = spark.createDataFrame([("a.tsv", i, f"{i}\t1\t{i}\t5\tx") for i in range(12)], LINES)
    users = spark.createDataFrame([("u.tsv", i, f"{i}\tu@example.com\ten\t{'us' if i < 10 else 'fr'}") for i in range(11)], LINES)
    assert [r.country for r in write_shareable_purchases(lines, users, f"{scratch}/out").collect()] == ["US"] * 10


def test_a_failed_job_leaves_no_table_that_names_buyers(spark, scratch, monkeypatch):
    monkeypatch.setattr(workdir, "shared_dir", lambda _: f"{scratch}/shared")
    lines = spark.createDataFrame([("a.tsv", i, f"{i}\t1\t{i}\t5\tx") for i in range(12)], LINES)
    lines.write.parquet(f"{scratch}/taken")
    with pytest.raises(JOB_FAILED):
        write_shareable_purchases(lines, lines.limit(0), f"{scratch}/taken")
    assert os.listdir(f"{scratch}/shared/tallyline") == []
