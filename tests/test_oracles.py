"""Every job with a DuckDB statement of its result, compared with DuckDB on built tables and on the test tables."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pytest

from helpers import assert_same
from tallyline.plans import baskets, documents, feed, ingest, jobs, purchases, sessions, words

TABLES = ("documents", "purchase_lines", "shopper_lines", "doc_lines", "purchase_feed", "country_codes", "language_codes", "product_prices")

# name -> (runner over a table folder, DuckDB statement of its result)
CASES = {
    "countries_by_quantity_valid": (jobs.countries_by_quantity_valid_from_tables, purchases.COUNTRIES_BY_QUANTITY_VALID_SQL),
    "quantity_country_pairs": (purchases.quantity_country_pairs_from_tables, purchases.QUANTITY_COUNTRY_PAIRS_SQL),
    "quantity_country_counts": (purchases.quantity_country_counts_from_tables, purchases.QUANTITY_COUNTRY_COUNTS_SQL),
    "transactions_by_country": (purchases.transactions_by_country_from_tables, purchases.TRANSACTIONS_BY_COUNTRY_SQL),
    "units_by_country": (purchases.units_by_country_from_tables, purchases.UNITS_BY_COUNTRY_SQL),
    "transactions_by_quantity": (purchases.transactions_by_quantity_from_tables, purchases.TRANSACTIONS_BY_QUANTITY_SQL),
    "buyers_by_quantity": (purchases.buyers_by_quantity_from_tables, purchases.BUYERS_BY_QUANTITY_SQL),
    "languages_by_quantity": (purchases.languages_by_quantity_from_tables, purchases.LANGUAGES_BY_QUANTITY_SQL),
    "countries_by_product": (purchases.countries_by_product_from_tables, purchases.COUNTRIES_BY_PRODUCT_SQL),
    "orphan_transactions": (purchases.orphan_transactions_from_tables, purchases.ORPHAN_TRANSACTIONS_SQL),
    "duplicate_user_ids": (purchases.duplicate_user_ids_from_tables, purchases.DUPLICATE_USER_IDS_SQL),
    "price_conflicts": (purchases.price_conflicts_from_tables, purchases.PRICE_CONFLICTS_SQL),
    "revenue_by_product": (purchases.revenue_by_product_from_tables, purchases.REVENUE_BY_PRODUCT_SQL),
    "revenue_by_country": (purchases.revenue_by_country_from_tables, purchases.REVENUE_BY_COUNTRY_SQL),
    "users_without_transactions": (purchases.users_without_transactions_from_tables, purchases.USERS_WITHOUT_TRANSACTIONS_SQL),
    "users_by_country": (purchases.users_by_country_from_tables, purchases.USERS_BY_COUNTRY_SQL),
    "top_countries_by_buyers": (purchases.top_countries_by_buyers_from_tables, purchases.TOP_COUNTRIES_BY_BUYERS_SQL),
    "hot_buyers": (purchases.hot_buyers_from_tables, purchases.HOT_BUYERS_SQL),
    "users_quarantine": (jobs.users_quarantine_from_tables, ingest.USERS_QUARANTINE_SQL),
    "transactions_quarantine": (jobs.transactions_quarantine_from_tables, ingest.TRANSACTIONS_QUARANTINE_SQL),
    "transactions_dedup": (jobs.transactions_dedup_from_tables, ingest.TRANSACTIONS_DEDUP_SQL),
    "transaction_lines_by_source": (ingest.transaction_lines_by_source_from_tables, ingest.TRANSACTION_LINES_BY_SOURCE_SQL),
    "transaction_resends": (ingest.transaction_resends_from_tables, ingest.TRANSACTION_RESENDS_SQL),
    "word_count": (jobs.word_count_from_tables, words.WORD_COUNT_SQL),
    "word_count_tuples": (jobs.word_count_tuples_from_tables, words.WORD_COUNT_SQL),
    "word_count_by_source": (words.word_count_by_source_from_tables, words.WORD_COUNT_BY_SOURCE_SQL),
    "word_count_top_k": (words.word_count_top_k_from_tables, words.WORD_COUNT_TOP_K_SQL),
    "word_stats": (words.word_stats_from_tables, words.WORD_STATS_SQL),
    "line_match_counts": (jobs.line_match_counts_from_tables, words.LINE_MATCH_COUNTS_SQL),
    "line_match_counts_by_source": (words.line_match_counts_by_source_from_tables, words.LINE_MATCH_COUNTS_BY_SOURCE_SQL),
    "line_match_counts_for": (words.line_match_counts_for_from_tables, words.LINE_MATCH_COUNTS_FOR_SQL),
    "current_users": (jobs.current_users_from_tables, ingest.CURRENT_USERS_SQL),
    "purchase_history": (jobs.purchase_history_from_tables, ingest.PURCHASE_HISTORY_SQL),
    "buyer_sessions": (sessions.buyer_sessions_from_tables, sessions.BUYER_SESSIONS_SQL),
    "documents_by_token_budget": (documents.documents_by_token_budget_from_tables, documents.DOCUMENTS_BY_TOKEN_BUDGET_SQL),
    "document_keywords": (documents.document_keywords_from_tables, documents.DOCUMENT_KEYWORDS_SQL),
    "stream_feed_quality_by_partition": (feed.stream_feed_quality_by_partition_from_tables, feed.STREAM_FEED_QUALITY_BY_PARTITION_SQL),
    "recommended_products": (baskets.recommended_products_from_tables, baskets.RECOMMENDED_PRODUCTS_SQL),
    "buyer_retention": (sessions.buyer_retention_from_tables, sessions.BUYER_RETENTION_SQL),
    "document_phrases": (documents.document_phrases_from_tables, documents.DOCUMENT_PHRASES_SQL),
    "late_messages": (feed.late_messages_from_tables, feed.LATE_MESSAGES_SQL),
    "feed_quality_by_partition": (feed.feed_quality_by_partition_from_tables, feed.FEED_QUALITY_BY_PARTITION_SQL),
    "stream_transactions_ingest": (feed.stream_transactions_ingest_from_tables, feed.STREAM_TRANSACTIONS_INGEST_SQL),
    "stream_transactions_dedup": (feed.stream_transactions_dedup_from_tables, feed.STREAM_TRANSACTIONS_DEDUP_SQL),
    "stream_countries_by_quantity": (feed.stream_countries_by_quantity_from_tables, feed.STREAM_COUNTRIES_BY_QUANTITY_SQL),
    "stream_orphan_transactions": (feed.stream_orphan_transactions_from_tables, feed.STREAM_ORPHAN_TRANSACTIONS_SQL),
    "stream_window_counts": (feed.stream_window_counts_from_tables, feed.STREAM_WINDOW_COUNTS_SQL),
    "stream_word_count": (feed.stream_word_count_from_tables, words.WORD_COUNT_SQL),
}


def _lines(rows):
    return pd.DataFrame(rows, columns=["src", "line_no", "line"])


def build_tables(folder: str) -> None:
    """Small tables with the dirt the jobs must handle; every value is made up for the test."""
    purchase = [
        ("a.tsv", 1, "transaction_id\tquantity\tuser_id\tprice\tproduct"),
        ("a.tsv", 2, "1\t1\t1\t300\tjumper"),
        ("a.tsv", 3, "2   1   2   500 blazer"),
        ("a.tsv", 3, "2   1   2   500 blazer"),
        ("a.tsv", 4, ""),
        ("a.tsv", 5, " \t "),
        ("a.tsv", 6, " 9\t2\t3\t10\thät"),
        ("a.tsv", 7, "3\ttwo\t2\t300\tjumper"),
        ("a.tsv", 8, "4\t+3\t007\t300\tjumper "),
        ("a.tsv", 9, "5\t4\t99\t300\tjumper"),
        ("a.tsv", 10, "6\t2\t1\t1.0\tshirt"),
        ("a.tsv", 11, "7\t2\t1"),
        ("a.tsv", 12, "8\t5\t2\t310\tjumper\textra\t" + "z" * 3000),
        ("b.tsv", 1, "1\t1\t1\t300\tjumper"),
        ("b.tsv", 2, "9\t1\t2147483648\t300\tjumper"),
        ("b.tsv", 3, "10\t3\t8\t100\tshirt"),
        ("c.tsv", 1, "10\t3\t8\t100\tshirt"),
    ]
    shopper = [
        ("u.tsv", 1, "1\tu1@example.com\ten\tUS"),
        ("u.tsv", 2, "2   u2@example.com    fr  FR"),
        ("u.tsv", 3, "007\tu7@example.com\tEN\tNA"),
        ("u.tsv", 4, "2\tu2@example.com\tfr\tBE"),
        ("u.tsv", 5, "2\tu2@example.com\tfr\tBE"),
        ("u.tsv", 6, ""),
        ("u.tsv", 7, "4\tu4@example.com\tde"),
        ("u.tsv", 8, " 5\tu5@example.com\tde\tDE"),
        ("u.tsv", 9, "6\tu6@example.com\tde\tus "),
        ("u.tsv", 10, "3\tu3@example.com\ten\tGB"),
    ]
    docs = [
        ("d1", 1, "A a a. a\tb"),
        ("d1", 2, ""),
        ("d1", 3, "  "),
        ("d1", 4, " a"),
        ("d1", 5, "a  b "),
        ("d2", 1, "“quoted” — dash, b"),
        ("d2", 2, "thin space no break"),
        ("d2", 3, "aa ab A"),
        ("d3", 1, "ΟΔΟΣ οδός, ΟΔΟς 5% of the Time. The"),
    ]
    t0 = datetime.datetime(2026, 11, 1, tzinfo=datetime.timezone.utc)
    feed_rows = [
        ("purchases", 0, 0, t0, None, "101\t1\t1\t300\tjumper"),
        ("purchases", 0, 1, t0 + datetime.timedelta(minutes=30), "102", "102\t2\t2\t500\tblazer"),
        ("purchases", 0, 2, t0 + datetime.timedelta(minutes=5), None, "103\t2\t99\t100\tshirt"),
        ("purchases", 0, 3, t0 + datetime.timedelta(minutes=30), "102", "102\t2\t2\t500\tblazer"),
        ("purchases", 0, 4, t0 + datetime.timedelta(minutes=31), None, None),
        ("purchases", 1, 0, t0 + datetime.timedelta(minutes=1), None, "  "),
        ("purchases", 1, 1, t0 + datetime.timedelta(minutes=2), None, "bad value"),
        ("purchases", 1, 2, t0 + datetime.timedelta(days=1), None, "104\t3\t3"),
        ("purchases", 1, 3, t0 + datetime.timedelta(hours=2), None, "105\t3\t3\t100\tshirt"),
        ("purchases", 1, 4, t0 + datetime.timedelta(hours=2, minutes=30), None, "106\t1\t3\t100\tshirt"),
        ("purchases", 1, 5, t0 + datetime.timedelta(hours=2, minutes=59, seconds=59), None, "107\t1\t3\t100\tshirt"),
        ("purchases", 1, 6, t0 + datetime.timedelta(hours=3, minutes=1), "a", "107\t1\t3\t100\tshirt"),
        ("purchases", 1, 7, t0 + datetime.timedelta(hours=3, minutes=1), "107\t1\t3\t100\tshirt", None),
        ("purchases", 1, 8, t0, None, "10\t3\t8\t100\tshirt"),
    ]
    feed_df = pd.DataFrame(
        feed_rows, columns=["topic", "kafka_partition", "kafka_offset", "created_at", "msg_key", "msg_value"]
    ).astype({"kafka_partition": "int32", "kafka_offset": "int64"})
    languages = pd.DataFrame([("en", "Enish"), ("fr", "Frish")], columns=["code", "name"])
    countries = pd.DataFrame([("US", "Usland"), ("NA", "Naland"), ("BE", "Beland")], columns=["code", "name"])
    texts = [(3, "a b\tc\nd", "en"), (1, "x " * 60_000, "en"), (2, "y " * 40_000, "en"), (4, None, None), (5, "", "fr"), (6, "z " * 100_001, "fr"), (7, "w", "fr")]
    pd.DataFrame(texts, columns=["doc_id", "text", "lang"]).to_parquet(os.path.join(folder, "documents.parquet"), index=False)
    languages.to_parquet(os.path.join(folder, "language_codes.parquet"), index=False)
    countries.to_parquet(os.path.join(folder, "country_codes.parquet"), index=False)
    _lines(purchase).to_parquet(os.path.join(folder, "purchase_lines.parquet"), index=False)
    _lines(shopper).to_parquet(os.path.join(folder, "shopper_lines.parquet"), index=False)
    _lines(docs).to_parquet(os.path.join(folder, "doc_lines.parquet"), index=False)
    feed_df["created_at"] = feed_df["created_at"].astype("datetime64[us, UTC]")
    feed_df.to_parquet(os.path.join(folder, "purchase_feed.parquet"), index=False)


def _tables(folder: str) -> dict:
    return {t: os.path.join(folder, f"{t}.parquet") for t in TABLES if os.path.exists(os.path.join(folder, f"{t}.parquet"))}


@pytest.fixture(scope="module")
def built(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("built-tables"))
    build_tables(folder)
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_built_tables(spark, built, name):
    run, sql = CASES[name]
    assert_same(run(spark, built), sql, _tables(built))


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_given_tables(spark, data_dir, name, which):
    folder = os.path.join(data_dir, which)
    run, sql = CASES[name]
    assert_same(run(spark, folder), sql, _tables(folder))
