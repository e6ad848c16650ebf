"""The text operators with production settings, over a folder of Parquet tables.

Each function takes a session and the folder and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    bitplane_clusters,
    decontamination,
    language_id,
    line_dedup,
    lz_dedup,
    manifest,
    near_dedup,
    quality,
    suffix_dedup,
    token_counts,
    toxicity,
    transducer,
    url_filters,
)
from tallyline.sources.tables import table

PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_FROM = 0.3
URL_RULES = [
    url_filters.Rule("net", "/", "block"),
    url_filters.Rule("example.net", "/en/", "allow"),
    url_filters.Rule("example.com", "/de/", "block"),
    url_filters.Rule("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def _remainder(n: int) -> Column:
    """Splits documents into ``n`` folds by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(-1))


def piece_model(folder: str | None = None) -> bytes:
    """The tokenizer model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return transducer.load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _documents(spark, folder), F.col("fold") == 0
    learned = language_id.language_dictionaries(docs.where(_remainder(5) != 0))
    return language_id.identify_language(docs.withColumn("fold", _remainder(5)), learned, keep=("doc_id", "fold")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "reliable"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    n = F.col("n_words")
    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    return quality.judge_quality(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word-piece tokens of every document, to budget training data."""
    pieces = list(transducer.PieceTransducer.load(piece_model()).pieces)
    return token_counts.count_tokens(_documents(spark, folder), pieces)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = _documents(spark, folder), table(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs.withColumn("fold", _remainder(4)), labels.where(_remainder(4) != 2), keep=("doc_id", "fold"))
    return scored.select("doc_id", (F.col("fold") == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    return transducer.encode_texts(_documents(spark, folder), piece_model())


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that ten sites or more share."""
    return line_dedup.dedup_lines(_documents(spark, folder)).select("row.doc_id", "row.text", "n_removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(_documents(spark, folder), table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_dedup.near_duplicates(_documents(spark, folder)).select("doc_id", "class_id")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without its repeated strings of 400 bytes, and a digest of the rest."""
    found = suffix_dedup.remove_repeated_strings(_documents(spark, folder), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without its repeated passages of 35 words, and a digest of the rest."""
    found = lz_dedup.remove_repeated_sequences(_documents(spark, folder), 35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every embedding of 64 components, with distances and the centroid's digest."""
    return bitplane_clusters.describe_clusters(bitplane_clusters.cluster_vectors(table(spark, folder, "embeddings")))


def manifest_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether a copy with some tampered lengths still fits it."""
    record = lambda n_chars: manifest.record_digest("doc_id", "source", "lang", n_chars, "text")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    copied = F.when(tampered, F.col("n_chars").cast("long") + 1).otherwise(F.col("n_chars"))
    leaves = _documents(spark, folder).select("doc_id", "lang", record(F.col("n_chars")).alias("leaf"), record(copied).alias("found"))
    checked = manifest.check_leaves(manifest.build_manifest(leaves, "lang", "doc_id"), "found")
    text = lambda digest: F.lower(F.hex(digest))
    return checked.select(
        "item.doc_id", text("item.leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        F.sha2(text("proof"), 256).alias("proof_sha256"), text("folded").alias("folded_root"), "verified",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by its address and its aliases."""
    return url_filters.judge_urls(table(spark, folder, "pages"), URL_RULES)
