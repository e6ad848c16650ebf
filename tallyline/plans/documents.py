"""Choosing and describing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.ordered import running_total
from tallyline.sinks.workdir import new_run_dir, stored
from tallyline.sources.tables import table


def documents_by_token_budget(documents: DataFrame, budget: int = 100_000) -> DataFrame:
    """For every document whether it belongs to the first ones, by ``doc_id``, that fit its language's ``budget`` of tokens.

    Gives doc_id, lang, token_count, running_total and picked. Tokens are what
    spaces and line ends separate. Null is a language of its own, and a null
    text has no tokens. A document without tokens is never picked.
    """
    counted = documents.select("doc_id", "lang", F.coalesce(F.regexp_count("text", F.lit("[^ \\n\\r]+")), F.lit(0)).cast("long").alias("token_count"))
    # Written first: the ranges are sampled, which would count the tokens twice.
    totals = running_total(stored(counted, "token-counts"), "lang", "doc_id", "token_count")
    return totals.withColumn("picked", (F.col("token_count") > 0) & (F.col("running_total") <= budget))


def write_token_budget(documents: DataFrame, table_path: str, budget: int = 100_000, mode: str = "errorifexists") -> DataFrame:
    """Write the picked documents as a table, with all their columns, and return the verdict on every document."""
    judged = stored(documents_by_token_budget(documents, budget), "token-budget")
    documents.join(judged.where("picked").select("doc_id"), "doc_id", "left_semi").write.mode(mode).parquet(table_path)
    return judged


def letter_words(doc_lines: DataFrame) -> DataFrame:
    """One row (src, word) per longest run of letters in a line, in lower case, with ``σ`` in place of a final ``ς``."""
    runs = F.explode(F.regexp_extract_all("line", F.lit(r"(\p{L}+)"), F.lit(1))).alias("run")
    return doc_lines.select("src", runs).select("src", F.translate(F.lower("run"), "ς", "σ").alias("word"))


def document_keywords(doc_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that characterise each document (``src``) best: frequent in it and rare in the others.

    Gives src, rank, word, occurrences and score, which is occurrences times
    ln((N + 1) / (d + 1)) for ``d`` of ``N`` documents with the word. Equal
    scores rank by word in code point order.
    """
    counts = stored(letter_words(doc_lines).groupBy("src", "word").agg(F.count("*").alias("occurrences")), "document-words")
    # Written first, so that the join can split a word that all documents have.
    spread = stored(counts.groupBy("word").agg(F.count("*").alias("holders")), "word-spread")
    documents = doc_lines.agg(F.count_distinct("src")).first()[0]
    rarity = F.log(F.lit(documents + 1) / (F.col("holders") + 1))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("occurrences") * rarity, 9))
    rank = F.row_number().over(Window.partitionBy("src").orderBy(F.col("score").desc(), "word"))
    return scored.select("src", rank.alias("rank"), "word", "occurrences", "score").where(F.col("rank") <= k)


def document_phrases(doc_lines: DataFrame, min_count: int = 5, min_association: float = 10.83) -> DataFrame:
    """Neighbouring words that stand together far more often than chance would have it.

    Gives first_word, second_word, occurrences and association, the
    log-likelihood ratio of the pair's fourfold table. Words are runs of
    letters; whatever stands between two of them in a line doesn't matter.
    """
    runs = F.regexp_extract_all("line", F.lit(r"(\p{L}+)"), F.lit(1))
    words = doc_lines.select(F.transform(runs, lambda w: F.translate(F.lower(w), "ς", "σ")).alias("words")).where(F.size("words") > 1)
    side = lambda start: F.slice("words", F.lit(start), F.size("words") - 1)
    found = words.select(F.inline(F.arrays_zip(side(1).alias("first_word"), side(2).alias("second_word"))))
    pairs = stored(found.groupBy("first_word", "second_word").agg(F.count("*").alias("occurrences")), "word-pairs")
    # Written first, so that the joins can split a word that most pairs share.
    total = lambda word, name: stored(pairs.groupBy(word).agg(F.sum("occurrences").alias(name)), name)
    every = pairs.agg(F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0]
    n, row, column, all_pairs = F.col("occurrences"), F.col("first_total"), F.col("second_total"), F.lit(float(every))
    cells = [(n, row, column), (row - n, row, all_pairs - column), (column - n, all_pairs - row, column), (all_pairs - row - column + n, all_pairs - row, all_pairs - column)]
    part = lambda count, across, down: F.when(count > 0, count * F.log(count * all_pairs / (across.cast("double") * down))).otherwise(0.0)
    association = 2 * sum((part(*cell) for cell in cells), F.lit(0.0))
    frequent = pairs.where(n >= min_count).join(total("first_word", "first_total"), "first_word").join(total("second_word", "second_total"), "second_word")
    unexpected = frequent.where(n * all_pairs > row.cast("double") * column)
    return unexpected.select("first_word", "second_word", "occurrences", association.alias("association")).where(F.col("association") >= min_association)


def document_phrases_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return document_phrases(table(spark, folder, "doc_lines"))


def documents_by_token_budget_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return write_token_budget(table(spark, folder, "documents"), new_run_dir(spark, "picked-documents"))


def document_keywords_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return document_keywords(table(spark, folder, "doc_lines"))


DOCUMENTS_BY_TOKEN_BUDGET_SQL = r"""
WITH counted AS (
  SELECT doc_id, lang, CAST(coalesce(len(regexp_extract_all(text, '[^ \n\r]+')), 0) AS BIGINT) AS token_count FROM documents),
totals AS (
  SELECT *, CAST(sum(token_count) OVER (PARTITION BY lang ORDER BY doc_id) AS BIGINT) AS running_total FROM counted)
SELECT doc_id, lang, token_count, running_total, token_count > 0 AND running_total <= 100000 AS picked FROM totals
"""

LETTER_WORDS_SQL = r"""
WITH found AS (
  SELECT src, replace(lower(run), 'ς', 'σ') AS word
  FROM (SELECT src, unnest(regexp_extract_all(line, '\p{L}+')) AS run FROM doc_lines))
"""

DOCUMENT_KEYWORDS_SQL = LETTER_WORDS_SQL + """
, counts AS (SELECT src, word, count(*) AS occurrences FROM found GROUP BY src, word),
scored AS (
  SELECT src, word, occurrences,
         round(occurrences * ln(((SELECT count(DISTINCT src) FROM doc_lines) + 1) / (count(*) OVER (PARTITION BY word) + 1)), 9) AS score
  FROM counts),
ranked AS (SELECT src, CAST(row_number() OVER (PARTITION BY src ORDER BY score DESC, word) AS INTEGER) AS rank, word, occurrences, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10
"""

DOCUMENT_PHRASES_SQL = r"""
WITH words AS (
  SELECT list_transform(regexp_extract_all(line, '\p{L}+'), lambda w: replace(lower(w), 'ς', 'σ')) AS w FROM doc_lines),
found AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM words WHERE len(w) > 1),
pairs AS (SELECT first_word, second_word, count(*) AS occurrences FROM found GROUP BY 1, 2),
totals AS (
  SELECT *, CAST(occurrences AS DOUBLE) AS a, sum(occurrences) OVER (PARTITION BY first_word)::DOUBLE AS r,
         sum(occurrences) OVER (PARTITION BY second_word)::DOUBLE AS c, sum(occurrences) OVER ()::DOUBLE AS n
  FROM pairs),
scored AS (
  SELECT first_word, second_word, occurrences,
         2 * (a * ln(a * n / (r * c))
              + CASE WHEN r > a THEN (r - a) * ln((r - a) * n / (r * (n - c))) ELSE 0 END
              + CASE WHEN c > a THEN (c - a) * ln((c - a) * n / ((n - r) * c)) ELSE 0 END
              + CASE WHEN n - r - c + a > 0 THEN (n - r - c + a) * ln((n - r - c + a) * n / ((n - r) * (n - c))) ELSE 0 END) AS association
  FROM totals WHERE occurrences >= 5 AND a * n > r * c)
SELECT * FROM scored WHERE association >= 10.83
"""
