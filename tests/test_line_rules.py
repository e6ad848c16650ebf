"""Line rules against a plain-Python statement of them, on built and random lines."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions.lines import SPACE_TAB_RUN, field_int, field_text, is_blank, tokens

WS = "[ \t\n\x0b\f\r]+"


def py_fields(line: str, sep: str = WS) -> list[str]:
    return re.split(sep, line)


def py_field(line: str, i: int, sep: str = WS):
    parts = py_fields(line, sep)
    if i < len(parts) and parts[i] != "":
        return parts[i]
    return None


def py_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def py_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    if trimmed == "":
        return []
    return trimmed.split(" ")


def py_blank(line: str) -> bool:
    return all(ord(c) <= 0x20 for c in line)


# Lines built for the test, covering each rule; none comes from real data.
BUILT_LINES = [
    "",
    " ",
    "\t",
    " \t ",
    "\x01",
    "1\t2\t3\t300\tjumper",
    "5   1   3   300 jumper",
    " 9 2 3 10 hat",
    "x 2 3 oops red hat",
    "1 2 3",
    "1 2",
    "+7 007 -3 0 p",
    "1.0 2 3 4 p",
    "1 2147483648 3 4 p",
    "1 2 -2147483648 4 p",
    "a  b ",
    "1\x0b2\x0c3\r4\n5",
    "1  2 3",
    "1 ٣ 3",
    "transaction_id\tquantity\tuser_id\tprice\tproduct",
    "1 2 3 4 p " + "x " * 500,
    "A a a. a\tb",
    "  a  b  ",
]


def _rows(spark, lines):
    return spark.createDataFrame([(s,) for s in lines], "line string")


def test_fields_and_integers_match_python(spark):
    df = _rows(spark, BUILT_LINES)
    cols = [field_int(F.col("line"), i).alias(f"i{i}") for i in range(5)]
    cols += [field_text(F.col("line"), i).alias(f"t{i}") for i in range(5)]
    cols += [field_int(F.col("line"), i, SPACE_TAB_RUN).alias(f"p{i}") for i in range(3)]
    got = df.select("line", *cols, is_blank(F.col("line")).alias("blank"), tokens(F.col("line")).alias("tok")).collect()
    for row in got:
        line = row["line"]
        for i in range(5):
            assert row[f"i{i}"] == py_int(py_field(line, i)), (line, i)
            assert row[f"t{i}"] == py_field(line, i), (line, i)
        for i in range(3):
            assert row[f"p{i}"] == py_int(py_field(line, i, "[ \t]+")), (line, i)
        assert row["blank"] == py_blank(line), line
        assert list(row["tok"]) == py_tokens(line), line


def test_token_rule_examples(spark):
    df = _rows(spark, ["", "  ", " a", "a  b "])
    got = [list(r[0]) for r in df.select(tokens(F.col("line"))).collect()]
    assert got == [[""], [], ["", "a"], ["a", "", "b"]]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=" \t\x0b\r\n+-0123456789ab  .", max_size=24), min_size=200, max_size=200))
def test_random_lines_match_python(spark, lines):
    df = _rows(spark, lines)
    got = df.select(
        "line",
        field_int(F.col("line"), 1).alias("q"),
        field_int(F.col("line"), 2).alias("u"),
        field_text(F.col("line"), 3).alias("c"),
        tokens(F.col("line")).alias("tok"),
    ).collect()
    for row in got:
        line = row["line"]
        assert row["q"] == py_int(py_field(line, 1)), line
        assert row["u"] == py_int(py_field(line, 2)), line
        assert row["c"] == py_field(line, 3), line
        assert list(row["tok"]) == py_tokens(line), line


def test_lines_containing_is_literal_and_case_sensitive(spark):
    from tallyline.plans.words import line_match_counts, lines_containing

    lines = spark.createDataFrame([(s,) for s in ["aa", "ab", "A", "a.b", "", "x.y"]], "line string")
    assert sorted(r[0] for r in lines_containing(lines, "a").collect()) == ["a.b", "aa", "ab"]
    assert sorted(r[0] for r in lines_containing(lines, ".").collect()) == ["a.b", "x.y"]
    assert lines_containing(lines, "b").count() == 2
    assert tuple(line_match_counts(lines).first()) == (3, 2)
    assert tuple(line_match_counts(lines.limit(0)).first()) == (0, 0)
