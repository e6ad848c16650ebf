"""URL verdicts by rules and by aliases. All addresses and pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tallyline.llm import queries
from tallyline.llm.url_filters import alias_links, connected, judge_urls

PAGES = "page_id long, url string, html string"


def _canonical(href: str) -> str:
    return f'<html><head><LINK href="{href}" data-x="1" rel="canonical"></head></html>'


def _judged(spark, rows: list[tuple], redirects: list[tuple] | None = None) -> dict:
    # The extra columns bear names that the operator uses itself.
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 AS host", "2 AS address", "3 AS found")
    links = spark.createDataFrame(redirects, "source string, target string") if redirects else None
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, queries.URL_RULES, links).collect()}


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("http://A.Example.NET/en/1?x#y", ("a.example.net", "/en/1", "example.net/en/", "allow")),
        ("http://example.net/de/", ("example.net", "/de/", "net/", "block")),
        ("http://badexample.net/en/", ("badexample.net", "/en/", "net/", "block")),
        ("http://net", ("net", "", None, "allow")),
        ("http://x.example.com/de/?q=://z", ("x.example.com", "/de/", "example.com/de/", "block")),
        ("http://x.org/fr", ("x.org", "/fr", None, "allow")),
        ("http://É.org/fr/a", ("É.org", "/fr/a", "org/fr/", "allow")),
        ("x://y?z://a.net/", ("y", "", None, "allow")),
        ("://net/", ("net", "/", "net/", "block")),
        ("example.net/", ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_rules(spark, url, expected):
    assert _judged(spark, [(1, url, None)]) == {1: expected}


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    rows = [
        (1, "http://a.com/1", _canonical("http://b.com/x?p=1&amp;q=2")),
        (2, "http://B.com/x?p=1&q=2#part", "<meta http-equiv=refresh content='0; URL=//bad.net/home'>"),
        (3, "http://c.example.net/en/", _canonical("http://bad.net/home")),  # allowed by a rule of its own
        (4, "http://d.com/dir/page", _canonical("other")),
        (5, "http://d.com/dir/other", None),
        (6, "http://e.com/", "<a href='http://bad.net/home'>no alias</a>"),
        (7, "http://d.com/dir/page", _canonical("other")),
    ]
    verdicts = {i: v[3] for i, v in _judged(spark, rows).items()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    moved = {i: v[3] for i, v in _judged(spark, rows, [("http://gone.net/", "http://d.com/dir/other"), (None, "x"), ("y", None)]).items()}
    assert moved == verdicts | {4: "block", 5: "block", 7: "block"}


def test_relative_targets(spark):
    base = "HTTP://h.com/a/b?c"
    rows = [(1, base, _canonical(t)) for t in ("/r", "s", "?q", "//o.com/", "https://p.com")] + [(2, "http://h.com", _canonical("t")), (3, None, _canonical("u"))]
    found = {r.target for r in alias_links(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {"HTTP://h.com/r", "HTTP://h.com/a/s", "HTTP://h.com/a/b?q", "HTTP://o.com/", "https://p.com", "http://h.com/t"}


def test_components_equal_a_plain_union(spark):
    """A long chain, a star, a ring, and random links."""
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)] + [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    links += [(draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(180)] + [(5, 5)]
    root = {n: n for link in links for n in link}

    def top(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[top(a)] = top(b)
    groups: dict = {}
    for n in {n for a, b in links if a != b for n in (a, b)}:
        groups.setdefault(top(n), set()).add(n)
    found: dict = {}
    for r in connected(spark.createDataFrame(links, "left long, right long")).collect():
        found.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_no_pages(spark):
    assert _judged(spark, []) == {}
