"""The flagship count and its variants on small built inputs, through text files and DataFrames."""

from __future__ import annotations

import os

import pytest

from helpers import JOB_FAILED

from tallyline.plans import jobs, purchases

# Users and transactions with a known result, which mix tabs with runs of spaces.
USERS = ["1\tu1@example.com     EN\tUS", "2   u2@example.com    FR  FR", "3\tu3@example.com\t    EN\tGB"]
TRANSACTIONS = [
    "1\t1\t1\t300\tjumper",
    "2\t1\t2\t500\tblazer",
    "3\t1\t2\t300\tjumper",
    "4\t2\t3\t100\tshirt",
    "5   1   3   300 jumper",
]
GOLDEN = {(1, 3), (2, 1)}


def write_text(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{i // 3}", i + 1, s) for i, s in enumerate(lines)], "src string, line_no long, line string")


def result(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("reader", ["fields", "prefix"])
def test_golden_through_text_files(spark, scratch, reader):
    tx = write_text(scratch, "tx", TRANSACTIONS)
    users = write_text(scratch, "users", USERS)
    out = os.path.join(scratch, "out")
    got = jobs.run_countries_by_quantity(spark, tx, users, out, reader=reader)
    assert result(got) == GOLDEN
    written = sorted(r[0] for r in spark.read.text(out).collect())
    assert written == ["1\t3", "2\t1"]


def test_tuple_form_and_existing_folder(spark, scratch):
    tx = write_text(scratch, "tx", TRANSACTIONS)
    users = write_text(scratch, "users", USERS)
    out = os.path.join(scratch, "out")
    jobs.run_countries_by_quantity(spark, tx, users, out, form="tuples")
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["(1,3)", "(2,1)"]
    with pytest.raises(JOB_FAILED):
        jobs.run_countries_by_quantity(spark, tx, users, out, form="tuples")


def test_same_country_counts_once_and_repeated_ids_count_each_country(spark):
    users = ["1 a en US", "2 b en US", "3 c en FR", "3 c en DE"]
    tx = ["1 1 1 1 p", "2 1 2 1 p", "3 2 3 1 p", "3 2 3 1 p", "", " \t"]
    got = result(purchases.countries_by_quantity(lines_df(spark, tx), lines_df(spark, users)))
    assert got == {(1, 1), (2, 2)}


def test_unknown_buyer_fails_under_collect_and_count(spark):
    users = ["1 a en US"]
    tx = ["1 1 1 1 p", "2 3 9 1 p"]
    df = purchases.countries_by_quantity(lines_df(spark, tx), lines_df(spark, users))
    with pytest.raises(JOB_FAILED, match="user_id=9"):
        df.collect()
    with pytest.raises(JOB_FAILED, match="user_id=9"):
        df.count()


def test_lenient_form_counts_zero_for_orphan_only_quantity(spark):
    users = ["1 a en US"]
    tx = ["1 1 1 1 p", "2 3 9 1 p", "bad line", ""]
    got = result(purchases.countries_by_quantity_valid(lines_df(spark, tx), lines_df(spark, users)))
    assert got == {(1, 1), (3, 0)}


@pytest.mark.parametrize(
    "users, tx",
    [
        (["1 a en US", ""], ["1 1 1 1 p"]),
        (["1 a en "], ["1 1 1 1 p"]),
        (["1 a en US"], ["1 1.0 1 1 p"]),
        (["1 a en US"], ["1 2147483648 1 1 p"]),
        (["1 a en US"], ["1 1"]),
    ],
)
def test_bad_lines_fail(spark, users, tx):
    with pytest.raises(JOB_FAILED):
        purchases.countries_by_quantity(lines_df(spark, tx), lines_df(spark, users)).collect()


def test_bad_user_line_fails_even_without_purchases(spark):
    with pytest.raises(JOB_FAILED, match="invalid user line"):
        purchases.countries_by_quantity(lines_df(spark, ["", "  "]), lines_df(spark, ["x y z"])).collect()


def test_leading_blank_shifts_fields_and_signs_parse(spark):
    users = ["2 a en US", "3 b en FR", "7 c en GB"]
    tx = [" 9 2 3 10 hat", "x 2 3 oops red hat", "1 +7 007 1 p", "1 2 3"]
    got = result(purchases.countries_by_quantity(lines_df(spark, tx), lines_df(spark, users)))
    # " 9 2 3 10 hat": quantity 9, user 2; "x 2 3 ...": quantity 2, user 3; "+7 007": quantity 7, user 7.
    assert got == {(9, 1), (2, 1), (7, 1)}


def test_prefix_reader_splits_only_at_spaces_and_tabs(spark):
    users = ["1 a en US"]
    assert result(
        purchases.countries_by_quantity(lines_df(spark, ["1 2 1"]), lines_df(spark, users), reader="prefix")
    ) == {(2, 1)}
    with pytest.raises(JOB_FAILED):
        purchases.countries_by_quantity(
            lines_df(spark, ["1 2\x0b1 5 p"]), lines_df(spark, users), reader="prefix"
        ).collect()


def test_failed_job_writes_nothing(spark, scratch):
    tx = write_text(scratch, "tx", TRANSACTIONS + ["6 1 99 1 p"])
    users = write_text(scratch, "users", USERS)
    out = os.path.join(scratch, "out")
    with pytest.raises(JOB_FAILED):
        jobs.run_countries_by_quantity(spark, tx, users, out)
    assert not os.path.exists(out)


def test_valid_job_writes_result_and_quarantine(spark, scratch):
    tx = write_text(scratch, "tx", TRANSACTIONS + ["6 1 99 1 p", "header line", ""])
    users = write_text(scratch, "users", USERS + ["4 x"])
    out, bad = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    got = jobs.run_countries_by_quantity_valid(spark, tx, users, out, bad)
    assert result(got) == GOLDEN
    reasons = sorted((r["source"], r["reason"]) for r in spark.read.parquet(bad).collect())
    assert reasons == [("transactions", "blank"), ("transactions", "quantity"), ("transactions", "unknown_user"), ("users", "no_country")]


def test_plan_parses_each_line_once_and_stays_in_the_jvm(spark):
    df = purchases.countries_by_quantity(lines_df(spark, TRANSACTIONS), lines_df(spark, USERS))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Generate inline") == 3  # purchases once, users once for the join and once for the check
    # quantity and user id per purchase line; user id and country per user line, in each of the two user scans
    assert plan.count("regexp_extract") == 6


def test_lines_set_aside_are_parsed_once_and_not_shuffled(spark):
    ids = spark.createDataFrame([(99,)], "user_id int")
    lines = lines_df(spark, ["1 2 3", "6 1 99 1 p", "7 x 99 1 p", "8 1 x", " "])
    found = purchases.purchase_set_aside(lines, ids.hint("broadcast"))
    assert sorted(r["reason"] for r in found.collect()) == ["blank", "quantity", "unknown_user", "user_id"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def _line_tables(spark, folder, tx_lines, user_lines):
    lines_df(spark, tx_lines).write.parquet(os.path.join(folder, "clean_purchase_lines.parquet"))
    lines_df(spark, user_lines).write.parquet(os.path.join(folder, "clean_shopper_lines.parquet"))
    return folder


@pytest.mark.parametrize(
    "run",
    [
        jobs.countries_by_quantity_from_tables,
        jobs.countries_by_quantity_prefix_from_tables,
        jobs.countries_by_quantity_tuples_from_tables,
    ],
)
def test_table_runners_write_and_read_back_the_golden_result(spark, scratch, run):
    folder = _line_tables(spark, scratch, TRANSACTIONS + ["", " \t "], USERS)
    got = run(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == [
        ("quantity", "int"),
        ("country_count", "bigint"),
    ]
    assert result(got) == GOLDEN


def test_table_runner_fails_on_a_header_line(spark, scratch):
    folder = _line_tables(spark, scratch, ["transaction_id\tquantity\tuser_id\tprice\tproduct"] + TRANSACTIONS, USERS)
    with pytest.raises(JOB_FAILED):
        jobs.countries_by_quantity_tuples_from_tables(spark, folder).collect()
