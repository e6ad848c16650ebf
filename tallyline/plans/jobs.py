"""End-to-end jobs: read lines, compute, and write results.

``write_*`` functions take line DataFrames and output paths; ``run_*``
functions read text files and call them. Jobs that must write nothing when
the input is bad compute first and write after: small results are
checkpointed to the session's shared checkpoint folder, and large typed tables
are written only after a validation pass has found no bad line. Every writer
refuses an existing output folder unless ``mode`` says otherwise.

The ``*_from_tables`` runners apply the writers to line tables in a folder of
Parquet tables, write to a fresh folder under the checkpoint folder, and
return the rows read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import ingest, purchases, words
from tallyline.sinks.text import key_value_lines, tuple_lines, write_lines
from tallyline.sinks.workdir import new_run_dir, stored
from tallyline.sources.tables import table
from tallyline.sources.text import read_key_value_lines, read_lines, read_plain_lines, read_tuple_lines


def _first_failure(check: DataFrame) -> None:
    """Run ``check`` (a DataFrame whose evaluation fails on bad input) without keeping its rows."""
    check.write.format("noop").mode("overwrite").save()


def write_countries_by_quantity(
    purchase_lines: DataFrame,
    shopper_lines: DataFrame,
    output_path: str,
    reader: str = "fields",
    form: str = "key_value",
    mode: str = "errorifexists",
    repair: bool = False,
) -> DataFrame:
    """Compute the strict flagship count over line DataFrames, then write it to ``output_path``.

    The result (a few rows) is checkpointed before anything is written, so a
    bad line or an unknown buyer fails the job with no output folder created.
    ``form='key_value'`` writes ``quantity<TAB>country_count`` lines and
    ``form='tuples'`` writes ``(quantity,country_count)`` lines. Returns the
    checkpointed result.
    """
    if form not in ("key_value", "tuples"):
        raise ValueError(f"form must be 'key_value' or 'tuples', not {form!r}")
    result = purchases.countries_by_quantity(purchase_lines, shopper_lines, reader=reader, repair=repair).checkpoint(
        eager=True
    )
    lines = key_value_lines if form == "key_value" else tuple_lines
    write_lines(lines(result, "quantity", "country_count"), output_path, mode)
    return result


def run_countries_by_quantity(
    spark: SparkSession,
    transactions_path: str,
    users_path: str,
    output_path: str,
    reader: str = "fields",
    form: str = "key_value",
    mode: str = "errorifexists",
) -> DataFrame:
    """The flagship job: distinct buyer countries per quantity, from text files.

    Fails, writing nothing, on an invalid transaction or user line or an
    unknown buyer. Writes ``quantity<TAB>country_count`` lines (``form='key_value'``)
    or ``(quantity,country_count)`` lines (``form='tuples'``) to a new folder,
    and returns the checkpointed result.
    """
    return write_countries_by_quantity(
        read_plain_lines(spark, transactions_path, repair=False),
        read_plain_lines(spark, users_path, repair=False),
        output_path,
        reader=reader,
        form=form,
        mode=mode,
        repair=True,
    )


def write_countries_by_quantity_valid(
    purchase_lines: DataFrame,
    shopper_lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """The lenient flagship over line DataFrames: counts over valid lines, the rest set aside.

    Writes the set-aside lines (``src, line_no, line, reason``, with
    ``source`` telling transactions from users) as Parquet under
    ``quarantine_path`` and ``quantity<TAB>country_count`` lines to
    ``output_path``. Never fails on data. Returns the counts.

    The purchases are read twice: for the distinct buyers of each quantity,
    which also give the unknown buyers, and for the lines set aside.
    """
    buyers = stored(purchases.quantity_buyers(purchase_lines), "quantity-buyers")
    countries = stored(purchases.buyer_countries(shopper_lines), "buyer-countries")
    unknown = stored(buyers.select("user_id").distinct().join(countries, "user_id", "left_anti"), "unknown-buyers")
    result = purchases.count_buyer_countries(buyers, countries)
    set_aside = (
        purchases.purchase_set_aside(purchase_lines, unknown)
        .withColumn("source", F.lit("transactions"))
        .unionByName(purchases.user_set_aside(shopper_lines).withColumn("source", F.lit("users")))
    )
    set_aside.write.mode(mode).parquet(quarantine_path)
    write_lines(key_value_lines(result, "quantity", "country_count"), output_path, mode)
    return result


def run_countries_by_quantity_valid(
    spark: SparkSession,
    transactions_path: str,
    users_path: str,
    output_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """The lenient flagship over text files; see :func:`write_countries_by_quantity_valid`."""
    return write_countries_by_quantity_valid(
        read_lines(spark, transactions_path), read_lines(spark, users_path), output_path, quarantine_path, mode
    )


def write_users_table(shopper_lines: DataFrame, table_path: str, mode: str = "errorifexists") -> DataFrame:
    """Typed users as a Parquet table; a bad line fails the job before anything is written."""
    users = ingest.users_ingest(shopper_lines)
    _first_failure(users)
    users.write.mode(mode).parquet(table_path)
    return shopper_lines.sparkSession.read.parquet(table_path)


def run_users_ingest(spark: SparkSession, users_path: str, table_path: str, mode: str = "errorifexists") -> DataFrame:
    """Load user text files into a typed Parquet table; a bad line fails the job before anything is written."""
    return write_users_table(read_plain_lines(spark, users_path), table_path, mode)


def write_transactions_table(purchase_lines: DataFrame, table_path: str, mode: str = "errorifexists") -> DataFrame:
    """Typed transactions as a Parquet table, blank lines skipped.

    Any other line that is not full fails the job before anything is written.
    """
    tx = ingest.transactions_ingest(purchase_lines)
    _first_failure(tx)
    tx.write.mode(mode).parquet(table_path)
    return purchase_lines.sparkSession.read.parquet(table_path)


def run_transactions_ingest(
    spark: SparkSession, transactions_path: str, table_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Load transaction text files into a typed Parquet table; see :func:`write_transactions_table`."""
    return write_transactions_table(read_plain_lines(spark, transactions_path), table_path, mode)


def _write_split(good: DataFrame, bad: DataFrame, table_path: str, quarantine_path: str, mode: str):
    good.write.mode(mode).parquet(table_path)
    bad.write.mode(mode).parquet(quarantine_path)
    read = good.sparkSession.read
    return read.parquet(table_path), read.parquet(quarantine_path)


def write_users_quarantine(
    shopper_lines: DataFrame, table_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write valid users to a typed table and rejected lines, with a reason, to a quarantine table."""
    good, bad = ingest.users_quarantine(shopper_lines)
    return _write_split(good, bad, table_path, quarantine_path, mode)


def run_users_quarantine(
    spark: SparkSession, users_path: str, table_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """User text files split into a typed table and a quarantine table."""
    return write_users_quarantine(read_lines(spark, users_path), table_path, quarantine_path, mode)


def write_transactions_quarantine(
    purchase_lines: DataFrame, table_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write full transaction lines to a typed table and other non-blank lines to a quarantine table."""
    good, bad = ingest.transactions_quarantine(purchase_lines)
    return _write_split(good, bad, table_path, quarantine_path, mode)


def run_transactions_quarantine(
    spark: SparkSession, transactions_path: str, table_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Transaction text files split into a typed table and a quarantine table."""
    return write_transactions_quarantine(read_lines(spark, transactions_path), table_path, quarantine_path, mode)


def write_transactions_dedup(purchase_lines: DataFrame, table_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write one typed row per transaction id, keeping the first ``(src, line_no)``."""
    ingest.transactions_dedup(purchase_lines).write.mode(mode).parquet(table_path)
    return purchase_lines.sparkSession.read.parquet(table_path)


def run_transactions_dedup(
    spark: SparkSession, transactions_path: str, table_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Transaction text files deduplicated by transaction id into a typed table."""
    return write_transactions_dedup(read_lines(spark, transactions_path), table_path, mode)


def write_current_users(
    shopper_lines: DataFrame, language_codes: DataFrame, country_codes: DataFrame, table_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write one row per user for lookups; see :func:`ingest.current_users`."""
    ingest.current_users(shopper_lines, language_codes, country_codes).write.mode(mode).parquet(table_path)
    return shopper_lines.sparkSession.read.parquet(table_path)


def write_purchase_history(
    purchase_lines: DataFrame, feed: DataFrame, shopper_lines: DataFrame, table_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write all purchases of files and topic to one table, and what isn't a full transaction to a quarantine table."""
    return _write_split(*ingest.purchase_history(purchase_lines, feed, shopper_lines), table_path, quarantine_path, mode)


def run_word_count(spark: SparkSession, documents_path: str, output_path: str, mode: str = "errorifexists") -> DataFrame:
    """Count tokens in text files and write one ``word: count`` line per token."""
    counts = words.word_count(read_plain_lines(spark, documents_path))
    write_lines(words.word_count_report(counts), output_path, mode)
    return spark.read.text(output_path)


def run_word_count_tuples(
    spark: SparkSession, documents_path: str, output_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Count tokens in text files and write one ``(word,count)`` line per token."""
    counts = words.word_count(read_plain_lines(spark, documents_path))
    write_lines(words.word_count_tuple_lines(counts), output_path, mode)
    return spark.read.text(output_path)


def run_line_match_counts(spark: SparkSession, documents_path: str) -> str:
    """Count lines containing ``a`` and ``b`` in one pass and return the one-line report."""
    report = words.line_match_report(words.line_match_counts(read_plain_lines(spark, documents_path)))
    return report.first()["value"]


# Runners over a folder of Parquet tables. Each writes its text output to a
# fresh folder under the session's shared checkpoint folder and returns the
# rows read back from what was written, typed again, so the written form is
# what gets checked.


def _quantity_counts(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("first").cast("int").alias("quantity"), F.col("second").cast("long").alias("country_count")
    )


def _flagship_written(spark: SparkSession, folder: str, reader: str, form: str) -> DataFrame:
    out = new_run_dir(spark, f"countries-by-quantity-{form}")
    write_countries_by_quantity(
        table(spark, folder, "clean_purchase_lines"), table(spark, folder, "clean_shopper_lines"), out, reader=reader, form=form
    )
    written = read_tuple_lines(spark, out) if form == "tuples" else read_key_value_lines(spark, out)
    return _quantity_counts(written)


def countries_by_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _flagship_written(spark, folder, "fields", "key_value")


def countries_by_quantity_prefix_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _flagship_written(spark, folder, "prefix", "key_value")


def countries_by_quantity_tuples_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _flagship_written(spark, folder, "fields", "tuples")


def word_count_tuples_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "word-count-tuples")
    write_lines(words.word_count_tuple_lines(words.word_count(table(spark, folder, "doc_lines"))), out)
    return read_tuple_lines(spark, out).select(
        F.col("first").alias("word"), F.col("second").cast("long").alias("count")
    )


def countries_by_quantity_valid_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "countries-by-quantity-valid")
    write_countries_by_quantity_valid(
        table(spark, folder, "purchase_lines"), table(spark, folder, "shopper_lines"), f"{out}/result", f"{out}/set-aside"
    )
    return _quantity_counts(read_key_value_lines(spark, f"{out}/result"))


def users_ingest_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return write_users_table(table(spark, folder, "clean_shopper_lines"), new_run_dir(spark, "users"))


def transactions_ingest_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return write_transactions_table(table(spark, folder, "clean_purchase_lines"), new_run_dir(spark, "transactions"))


def transactions_ingest_prefix_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Written before anything is returned, so that a bad line anywhere fails the job without rows."""
    return stored(ingest.transactions_ingest_prefix(table(spark, folder, "clean_purchase_lines")), "transactions-prefix")


def word_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ``word: count`` report and returns the counts."""
    counts = stored(words.word_count(table(spark, folder, "doc_lines")), "word-count")
    write_lines(words.word_count_report(counts), new_run_dir(spark, "word-count-report"))
    return counts


def line_match_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the one-line report and returns the counts."""
    counts = stored(words.line_match_counts(table(spark, folder, "doc_lines")), "line-matches")
    write_lines(words.line_match_report(counts), new_run_dir(spark, "line-matches-report"))
    return counts


def users_quarantine_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "users-quarantine")
    return write_users_quarantine(table(spark, folder, "shopper_lines"), f"{out}/users", f"{out}/rejected")[1]


def transactions_quarantine_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "transactions-quarantine")
    return write_transactions_quarantine(table(spark, folder, "purchase_lines"), f"{out}/transactions", f"{out}/rejected")[1]


def transactions_dedup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return write_transactions_dedup(table(spark, folder, "purchase_lines"), new_run_dir(spark, "transactions-dedup"))


def current_users_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = [table(spark, folder, name) for name in ("shopper_lines", "language_codes", "country_codes")]
    return write_current_users(*tables, new_run_dir(spark, "current-users"))


def purchase_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = [table(spark, folder, name) for name in ("purchase_lines", "purchase_feed", "shopper_lines")]
    out = new_run_dir(spark, "purchase-history")
    return write_purchase_history(*tables, f"{out}/purchases", f"{out}/set-aside")[0]
