"""A pipeline from raw documents to token ids for language-model training.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import decontamination, language_id, line_dedup, near_dedup, queries, transducer
from tallyline.sinks.workdir import stored
from tallyline.sources.tables import table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told: those without letters, and those that fit two languages alike."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.identify_language(rows, language_id.language_dictionaries(docs), keep=("row",))
    return found.where("reliable").select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that ten sites or more share out of the texts. Every document stays."""
    rows = line_dedup.dedup_lines(docs).select("row.*")
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    return transducer.encode_texts(docs, queries.piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stage's result written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
