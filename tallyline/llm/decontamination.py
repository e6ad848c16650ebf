"""Benchmark decontamination with a BM25 index and block-max WAND.

The benchmark's items form a small inverted index. Every passage of every
training text is a query against it. Each term knows the most it can add to any
item, and each block of items the most within the block, so passages and items
that can't reach the threshold are skipped without being scored. What is
retrieved counts as a leak once both the question and the answer of the item
are found again in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tallyline.llm.texts import CHUNK_CHARS, map_texts, row_key, slices
from tallyline.sinks.workdir import stored

WORDS = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
K1, B = 1.2, 0.75
# Blocks per index; a block has at least four items.
BLOCKS = 64
# Characters of benchmark text indexed at once; a larger benchmark is searched in several passes.
INDEX_CHARS = 4_000_000


def _words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def _pairs(words: list[str]) -> set[tuple[str, str]]:
    """Neighbouring words; a single word stands for itself."""
    return set(zip(words, words[1:])) or {(w, "") for w in words}


class Benchmark(NamedTuple):
    """Figures of all items with words: their number, their words in sum and at most, and how many items hold each word."""

    n: int
    words: int
    longest: int
    holders: dict[str, int]


class BenchmarkIndex:
    """BM25 postings of ``items``, some or all of those in ``whole``, scaled so that an item's own text scores 1."""

    def __init__(self, items: list[tuple[object, str]], whole: Benchmark):
        items = [(i, t, _words(t)) for i, t in items]
        self.items = [(i, t, w) for i, t, w in items if w]
        counts = [Counter(w) for _, _, w in self.items]
        holders, n, mean = whole.holders, whole.n, whole.words / max(whole.n, 1)
        # A passage overlaps the next by half, so an item always lies in one of them whole.
        self.stride = max(64, whole.longest)
        self.terms = {t: k for k, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        per_block = max(4, -(-len(counts) // BLOCKS))
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        # The last row stands for all words that no item has.
        self.most = np.zeros((len(self.terms) + 1, -(-len(counts) // per_block)))
        for at, count in enumerate(counts):
            weight = {
                t: math.log(1 + (n - holders[t] + 0.5) / (holders[t] + 0.5)) * f * (K1 + 1) / (f + K1 * (1 - B + B * len(self.items[at][2]) / mean))
                for t, f in count.items()
            }
            own, block = math.fsum(weight.values()), at // per_block
            for t, w in weight.items():
                term = self.terms[t]
                self.postings[term, block].append((at, w / own))
                self.most[term, block] = max(self.most[term, block], w / own)
        self.most_anywhere = self.most.max(1, initial=0.0)
        self.parts = [self._question_and_answer(text) for _, text, _ in self.items]

    @staticmethod
    def _question_and_answer(text: str) -> tuple[set, set]:
        """Word pairs of all sentences but the last, and of the last; an item of one sentence is halved."""
        sentences = [s for s in map(_words, SENTENCE_END.split(text)) if s]
        if len(sentences) > 1:
            return _pairs([w for s in sentences[:-1] for w in s]), _pairs(sentences[-1])
        words = sentences[0]
        return _pairs(words[: (len(words) + 1) // 2]), _pairs(words[len(words) // 2 :])

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Every item that scores ``threshold`` or more for the distinct ``terms``, by block-max WAND."""
        reach = self.most[terms].sum(0)
        return [hit for block in np.flatnonzero(reach >= threshold) for hit in self._search_block(terms, int(block), threshold)]

    def _search_block(self, terms: np.ndarray, block: int, threshold: float) -> Iterator[tuple[int, float]]:
        """Walk a cursor per term through the block's postings, ordered by item.

        The first item at which the maxima of the terms so far reach the
        threshold is the pivot. Nothing before it can, so all cursors move on
        to it.
        """
        cursors = [(iter(p), float(self.most[t, block])) for t in terms.tolist() if (p := self.postings.get((t, block)))]
        heads = [(*next(c), most, c) for c, most in cursors]
        while heads:
            heads.sort(key=lambda head: head[0])
            reach = np.cumsum([most for _, _, most, _ in heads])
            k = int(np.searchsorted(reach, threshold))
            if k == len(heads):
                return
            pivot = heads[k][0]
            if heads[0][0] == pivot:
                score = math.fsum(w for at, w, _, _ in heads if at == pivot)
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            moved = []
            for at, w, most, cursor in heads:
                while at is not None and at < pivot:
                    at, w = next(cursor, (None, 0.0))
                if at is not None:
                    moved.append((at, w, most, cursor))
            heads = moved

    def leaks(self, words: list[str], threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """By item: score, and the shares of its question and of its answer found, from the passage that matches best."""
        unknown = len(self.terms)
        known = np.fromiter(map(self.terms.get, words, repeat(unknown)), np.int64, len(words))
        total = np.concatenate([[0.0], np.cumsum(self.most_anywhere[known])])
        starts = np.arange(0, max(len(words) - self.stride, 1), self.stride)
        ends = np.minimum(starts + 2 * self.stride, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        for k in np.flatnonzero(total[ends] - total[starts] >= threshold):
            inside = np.unique(known[starts[k] : ends[k]])
            hits = self.search(inside, threshold)
            if not hits:
                continue
            passage = words[starts[k] : ends[k]]
            pairs = set(zip(passage, passage[1:])) | {(w, "") for w in passage}
            for at, score in hits:
                question, answer = (len(part & pairs) / len(part) for part in self.parts[at])
                if min(question, answer) >= overlap:
                    found[at] = max(found.get(at, (0.0, 0.0, 0.0)), (score, question, answer))
        return found


def _describe_items() -> Callable:
    """The distinct words of each item, and how many words it has in all."""

    def work(texts: list[str]) -> list:
        words = [_words(t) for t in texts]
        return [[sorted(set(w)) for w in words], [len(w) for w in words]]

    return work


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.7, keep: tuple[str, ...] = ("doc_id",), item_id: str = "item_id"
) -> DataFrame:
    """One row per document and leaked item: ``keep``, item_id, score, question_overlap, answer_overlap.

    ``score`` is the passage's BM25 score as a share of what the item's own
    text would score; ``threshold`` is the least that is retrieved. ``overlap``
    is the share of neighbouring word pairs that must be found of the question
    and of the answer. Null and empty texts match nothing on either side, and
    repeated rows give repeated results. The driver holds about ``INDEX_CHARS``
    of the benchmark at a time and makes a pass over the documents for each
    part. Scores don't depend on the parts.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = size // INDEX_CHARS + 1
    described = items.select(F.col("item_id"), "text", F.pmod(F.xxhash64("text"), F.lit(parts)).alias("part"))
    worded = stored(map_texts(described, _describe_items, "words array<string>, n int", keep=("part",)).where("n > 0"), "benchmark-words")
    n, words, longest = worded.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    listed = worded.select("part", F.explode("words").alias("word"))
    holders = stored(listed.groupBy("word").agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts")), "benchmark-holders")

    def search(k: int) -> DataFrame:
        known = {r["word"]: r["holders"] for r in holders.where(F.array_contains("parts", k)).select("word", "holders").collect()}
        own = described.where(F.col("part") == k).select("item_id", "text").collect()
        return _search_all(docs, own, Benchmark(n, words, longest, known), items.schema["item_id"], threshold, overlap, keep)

    # Written part by part, so that the driver can forget each part before the next.
    return search(0) if parts == 1 else reduce(DataFrame.unionAll, [stored(search(k), "leaks") for k in range(parts)])


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Null and empty texts stay."""
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("key"), "text")
    leaked = stored(find_leaks(keyed, benchmark, keep=("key",)).select("key").distinct(), "leaked-documents")
    return keyed.select("row", "key").join(leaked, "key", "left_anti").select("row.*")


def _search_all(docs: DataFrame, rows: list, whole: Benchmark, item_id: StructField, threshold: float, overlap: float, keep: tuple[str, ...]) -> DataFrame:
    items = sorted(((r["item_id"], r["text"]) for r in rows), key=lambda x: (x[0] is None, x[0] if x[0] is not None else 0, x[1]))
    n, id_type = len(keep), to_arrow_type(item_id.dataType)

    def prepare() -> Callable:
        index = BenchmarkIndex(items, whole)

        def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            texts = batch.column(n).to_pylist()
            for a, b in slices([len(t) for t in texts], CHUNK_CHARS):
                hits = [(i, index.items[k][0], *found) for i in range(a, b) for k, found in index.leaks(_words(texts[i]), threshold, overlap).items()]
                at, ids, *figures = zip(*hits, strict=True) if hits else [()] * 5
                rows = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).take(rows) for i in range(n)] + [pa.array(ids, id_type)] + [pa.array(f, pa.float64()) for f in figures], names
                )

        return run

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = prepare()
        for batch in batches:
            yield from run(batch)

    source = docs.where(F.col("text").isNotNull()).select(*keep, "text")
    made = StructType([source.schema[c] for c in keep] + [StructField("item_id", item_id.dataType)])
    for name in ("score", "question_overlap", "answer_overlap"):
        made = made.add(name, "double")
    names = made.names
    return source.mapInArrow(search, made)
