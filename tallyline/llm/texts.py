"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Characters handed to a text function at once; a longer text comes alone.
CHUNK_CHARS = 2_000_000


def slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``sizes`` that sum to ``limit`` at most; a larger item makes a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(docs: DataFrame, prepare: Callable, columns: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One result row per document: the ``keep`` columns and what a function makes of the text.

    ``prepare()`` runs once per task and returns a function from a list of
    texts (``None`` for null) to one list or array per entry of ``columns``, a
    DDL string. Only the columns named are read. Texts arrive in lists of
    about ``CHUNK_CHARS`` characters, which bounds a task's memory.
    """
    made = StructType.fromDDL(columns)
    types = [f.type for f in to_arrow_schema(made)]
    names, n = [*keep, *made.names], len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            texts = batch.column(n).to_pylist()
            for a, b in slices([len(t or "") for t in texts], CHUNK_CHARS):
                results = [pa.array(c, t) for c, t in zip(work(texts[a:b]), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(a, b - a) for i in range(n)] + results, names)

    source = docs.select(*[F.col(c) for c in keep], F.col(text).cast("string"))
    return source.mapInArrow(run, StructType([source.schema[i] for i in range(n)] + made.fields))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """128 bits that identify a document by its id and whole text, null or not.

    Rows that agree in both share a key, and every operator treats them alike.
    """
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(F.lit(1), text, doc_id).alias("b"))
