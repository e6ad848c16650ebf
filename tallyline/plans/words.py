"""Word and line statistics over document lines.

A line's tokens follow ``String.split(" ")``: an empty line gives one empty
token, trailing spaces are dropped, a line that becomes empty gives none, and
the rest splits at every single space. Case, punctuation, tabs and other space
characters are kept inside tokens.

Counting is a map-side partial aggregate followed by one shuffle on the token,
so a very frequent token costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.lines import tokens
from tallyline.operators.relational import top_ranked
from tallyline.sinks.text import report_lines, tuple_lines
from tallyline.sources.tables import table


def words(doc_lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence: ``word`` plus the ``keep`` columns."""
    return doc_lines.select(*keep, F.explode(tokens(F.col("line"))).alias("word"))


def word_count(doc_lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all lines: ``word, count``."""
    return words(doc_lines).groupBy("word").agg(F.count("*").alias("count"))


def word_count_by_source(doc_lines: DataFrame) -> DataFrame:
    """Occurrences of each token per document: ``src, word, count``."""
    return words(doc_lines, "src").groupBy("src", "word").agg(F.count("*").alias("count"))


def word_count_top_k(doc_lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ranked by count descending then token ascending."""
    return top_ranked(word_count(doc_lines), k, [F.col("count").desc(), F.col("word").asc()], ["word", "count"])


def word_stats(doc_lines: DataFrame) -> DataFrame:
    """Corpus size figures in one row.

    ``line_count, empty_lines, token_count, distinct_tokens, empty_tokens``.
    The line figures come from a scalar subquery over the lines, so no join
    is needed to put the two aggregates side by side.
    """
    line_figures = doc_lines.agg(
        F.struct(
            F.count("*").alias("line_count"),
            F.count_if(F.col("line") == "").alias("empty_lines"),
        ).alias("lines")
    ).scalar()
    per_word = word_count(doc_lines)
    totals = per_word.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("token_count"),
        F.count("*").alias("distinct_tokens"),
        F.coalesce(F.sum(F.when(F.col("word") == "", F.col("count"))), F.lit(0)).alias("empty_tokens"),
    )
    return totals.select(
        line_figures.getField("line_count").alias("line_count"),
        line_figures.getField("empty_lines").alias("empty_lines"),
        F.col("token_count").cast("long").alias("token_count"),
        "distinct_tokens",
        F.col("empty_tokens").cast("long").alias("empty_tokens"),
    )


def lines_containing(doc_lines: DataFrame, needle: str) -> DataFrame:
    """The lines holding ``needle`` as a literal, case-sensitive substring (no pattern syntax)."""
    return doc_lines.filter(F.col("line").contains(needle))


def line_match_counts(doc_lines: DataFrame, needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Lines containing each needle, case-sensitively, in one pass over the input.

    Columns ``lines_with_<needle>``; a line counts once per needle however
    often it occurs, and may count for both. Empty input gives zeros.
    """
    return doc_lines.agg(
        *[F.count_if(F.col("line").contains(n)).alias(f"lines_with_{n}") for n in needles]
    )


def line_match_counts_for(doc_lines: DataFrame, substrings: tuple[str, ...] = ("a", "b", "The", "of the", ".", "—", "%")) -> DataFrame:
    """Lines containing each of ``substrings``, one row each (substring, line_count), in one pass over the input.

    A substring is literal and listed once, however often it is given. One found
    nowhere has 0, also on empty input, and every line contains an empty one.
    """
    wanted = sorted(set(substrings))
    if not wanted:
        return doc_lines.sparkSession.createDataFrame([], "substring string, line_count long")
    count = lambda text: F.struct(F.lit(text).alias("substring"), F.count_if(F.col("line").contains(text)).alias("line_count"))
    return doc_lines.agg(F.array(*map(count, wanted)).alias("counts")).select(F.inline("counts"))


def line_match_counts_by_source(doc_lines: DataFrame, needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Per document: its line count and the lines containing each needle."""
    return doc_lines.groupBy("src").agg(
        F.count("*").alias("line_count"),
        *[F.count_if(F.col("line").contains(n)).alias(f"lines_with_{n}") for n in needles],
    )


def line_match_report(counts: DataFrame) -> DataFrame:
    """The one-line report ``Lines with a: N, lines with b: M``."""
    return report_lines(counts, "Lines with a: %d, lines with b: %d", ["lines_with_a", "lines_with_b"])


def word_count_report(counts: DataFrame) -> DataFrame:
    """One ``word: count`` line per token."""
    return report_lines(counts, "%s: %d", ["word", "count"])


def word_count_tuple_lines(counts: DataFrame) -> DataFrame:
    """One ``(word,count)`` line per token, with no escaping."""
    return tuple_lines(counts, "word", "count")


def approx_distinct_words(doc_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct tokens, in one aggregate."""
    return words(doc_lines).agg(
        F.count("*").alias("token_count"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_estimate"),
    )


def approx_top_words(doc_lines: DataFrame, k: int = 100, tracked: int = 50_000) -> DataFrame:
    """Frequent tokens with over-estimated counts, from sketches of bounded size.

    ``tracked`` is the number of tokens a sketch follows. It over-estimates a
    count by a small share of all ``T`` tokens, well below ``T / (10 * k)`` for
    the defaults. Only tokens estimated at ``T / (5 * k)`` or more are returned,
    so each holds ``T / (10 * k)`` at least, and every token with ``T / k`` is
    among them. At most ``k`` rows.
    """
    found = words(doc_lines).agg(F.expr(f"approx_top_k(word, {2 * k}, {tracked})").alias("top"), F.count("*").alias("total"))
    items = found.select("total", F.explode("top").alias("item")).where(F.col("item.count") * (5 * k) >= F.col("total"))
    ranked = items.orderBy(F.col("item.count").desc(), F.col("item.item")).limit(k)
    return ranked.select(F.col("item.item").alias("word"), F.col("item.count").cast("double").alias("count_estimate"))


# Runners over a folder of Parquet tables.


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "doc_lines")


def word_count_by_source_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_by_source(_docs(spark, folder))


def word_count_top_k_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_top_k(_docs(spark, folder))


def word_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_stats(_docs(spark, folder))


def line_match_counts_by_source_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return line_match_counts_by_source(_docs(spark, folder))


def line_match_counts_for_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return line_match_counts_for(_docs(spark, folder))


def approx_distinct_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_words(_docs(spark, folder))


def approx_top_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_words(_docs(spark, folder))


# DuckDB statements of what each job returns, over doc_lines; the tests compare the jobs with them.

TOKENS_SQL = """
WITH toks AS (
  SELECT src, unnest(CASE WHEN line = '' THEN ['']
                          WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM doc_lines)
"""

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS count FROM toks GROUP BY word"

WORD_COUNT_BY_SOURCE_SQL = TOKENS_SQL + "SELECT src, word, count(*) AS count FROM toks GROUP BY src, word"

WORD_COUNT_TOP_K_SQL = TOKENS_SQL + """
, counts AS (SELECT word, count(*) AS count FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
"""

WORD_STATS_SQL = TOKENS_SQL + """
SELECT (SELECT count(*) FROM doc_lines) AS line_count,
       (SELECT count(*) FILTER (WHERE line = '') FROM doc_lines) AS empty_lines,
       (SELECT count(*) FROM toks) AS token_count,
       (SELECT count(DISTINCT word) FROM toks) AS distinct_tokens,
       (SELECT count(*) FILTER (WHERE word = '') FROM toks) AS empty_tokens
"""

LINE_MATCH_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM doc_lines
"""

LINE_MATCH_COUNTS_FOR_SQL = """
SELECT substring, (SELECT count(*) FROM doc_lines WHERE contains(line, substring)) AS line_count
FROM (SELECT unnest(['a', 'b', 'The', 'of the', '.', '—', '%']) AS substring)
"""

LINE_MATCH_COUNTS_BY_SOURCE_SQL = """
SELECT src, count(*) AS line_count,
       count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM doc_lines GROUP BY src
"""
