"""The Merkle manifest against a plain recomputation, on built rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tallyline.llm import manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(row: tuple, n_chars: int | None) -> str:
    doc_id, text, lang, source, _ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _climb(leaves: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """The root over ``leaves``, and for each leaf its siblings ('' for none) with whether they stand before."""
    level, ways, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            other = i ^ 1
            way.append((level[other] if other < len(level) else "", other < i))
        level = [_digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], ways


def _expected(rows: list[tuple]) -> list[tuple]:
    by_lang: dict = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        found = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, _record(r, r[4])))
        trees[lang] = (found, *_climb([_record(r, r[4]) for r in found]))
    root, upper = _climb([trees[lang][1] for lang in langs])
    made = []
    for lang, above in zip(langs, upper):
        found, subroot, ways = trees[lang]
        for row, way in zip(found, ways):
            tampered = row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = _record(row, row[4] + 1 if tampered else row[4])
            for sibling, before in way + above:
                folded = _digest(sibling, folded) if before else _digest(folded, sibling)
            proof = _digest(*(s for s, _ in way + above))
            made.append((row[0], _record(row, row[4]), subroot, root, proof, folded, folded == root))
    return made


def _table(spark, folder: str, rows: list[tuple]) -> str:
    # The extra columns bear names that the operator uses itself.
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS item", "'x' AS tree", "2 AS at", "3 AS leaf")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


ODD = [(None, "no id", "en", "a", 5), (7, None, None, None, None), (8, "", "", "", 0), (9, "é\n", "é", "b", 2), (10, "x", "=en", None, 1)]


@pytest.mark.parametrize("levels", [2, 10])
def test_checks_equal_a_plain_recomputation(spark, scratch, monkeypatch, levels):
    """With two levels a row, the trees have several layers; with few leaves a copy, nodes are listed often."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 1 << levels)
    monkeypatch.setattr(manifest, "LEAVES_PER_COPY", 5)
    rows = ODD + [(100 + i, f"text {i}", ("en", "de", "fr")[i % 7 % 3], "s", 6 + i) for i in range(150)]
    rows += [(100, "text 0", "en", "s", 6), (100, "another text", "en", "s", 6)]  # a repeated row and a repeated id
    found = queries.manifest_checks(spark, _table(spark, scratch, rows)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_expected(rows), key=repr)
    assert not all(r.verified for r in found)


def test_single_and_no_documents(spark, scratch):
    one = [(1, "alone", "en", "s", 5)]
    assert [tuple(r) for r in queries.manifest_checks(spark, _table(spark, f"{scratch}/one", one)).collect()] == _expected(one)
    assert queries.manifest_checks(spark, _table(spark, f"{scratch}/none", [])).collect() == []
