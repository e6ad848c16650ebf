"""Finding text windows that occur more than once in a corpus.

A window is a fixed number of consecutive symbols: bytes, or words. Comparing
all windows of a large corpus would move it many times over, so windows are
grouped into runs first. Every window picks an anchor, the least of the gram
hashes at its first ``reach`` positions, which depends on its own content only.
Neighbouring windows that pick the same anchor make a run. All windows of a run
hold the symbols that follow the anchor (its core), so equal windows always lie
in runs of equal cores.

That leaves three cases. A run whose core is unique holds no repeated window.
Copies of a whole run are counted by aggregation and compared once. What
remains are runs with equal cores and different margins. Their texts meet in
blocks, where a function given by the caller compares them.

If a core has too many different runs for one block, they are cut into shorter
runs, always at the same distances from the anchor. Equal windows stay in runs of
equal cores, and the shorter a run, the more of its symbols belong to its core.
The text of a run holds all its windows, so the documents aren't needed for that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import CHUNK_CHARS, row_key, slices
from tallyline.sinks.workdir import discard, stored

BLOCK_BYTES = 2_000_000
# Symbols in different runs of one core, above which the runs are cut.
CROWD = BLOCK_BYTES // 4
RUN = "k1 long, k2 long, first int, n int, core long, full long"
RUN_TEXT = "core long, full long, n int, crowded boolean, piece binary"
# Symbols looked at together; a longer text is cut into overlapping pieces.
PIECE = 1 << 22
ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95
BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
BLANKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Windows(NamedTuple):
    """``length`` symbols a window, of which the first ``reach`` offer grams of ``gram`` symbols (a power of 2) as anchors.

    ``symbols`` turns UTF-8 texts, joined by newlines, into symbol hashes and the
    byte ranges of the symbols.
    """

    length: int
    reach: int
    gram: int
    symbols: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * ODD
    return h ^ (h >> np.uint64(29))


class RangeHash:
    """64-bit hashes of any ranges of ``codes``, from running sums."""

    def __init__(self, codes: np.ndarray):
        powers = np.full(len(codes) + 1, BASE, np.uint64)
        inverse = np.full(len(codes) + 1, pow(BASE, -1, 2**64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(powers)[:-1])])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def byte_symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte is a symbol."""
    at = np.arange(len(data))
    return BYTE_CODES[data], at, at + 1


def word_symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every stretch without ASCII blanks is a symbol."""
    edge = np.diff(np.concatenate([[False], ~BLANKS[data], [False]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return RangeHash(BYTE_CODES[data])(start, end), start, end


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def runs(codes: np.ndarray, sizes: np.ndarray, windows: Windows, width: int) -> tuple[np.ndarray, ...]:
    """The runs of several texts in a row: text, first window, number of windows, hash of the core, hash of all symbols.

    They are cut at each multiple of ``width`` before the anchor; ``reach`` leaves them whole.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    at = np.flatnonzero(ends - np.arange(len(codes)) >= windows.length)
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams, span = codes, 1
    while span < windows.gram:
        grams = grams[:-span] * (ODD + np.uint64(2 * span)) + grams[span:]
        span *= 2
    low = np.uint64(2 * PIECE - 1)
    anchors = (_least(mixed(grams) & ~low | np.arange(len(grams), dtype=np.uint64), windows.reach)[at] & low).astype(np.int64)
    cut = (anchors - at) // width
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(at) != 1) | (np.diff(cut) != 0)]))
    count, first, anchor, hashed = np.diff(np.append(new, len(at))), at[new], anchors[new], RangeHash(codes)
    text = np.searchsorted(np.cumsum(sizes), first, "right")
    nearest = cut[new] * width
    core = hashed(anchor - nearest, anchor + windows.length - np.minimum(nearest + width, windows.reach) + 1)
    return text, first - (np.cumsum(sizes) - sizes)[text], count, core, hashed(first, first + count - 1 + windows.length)


def _bytes(texts: list[str | bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.encode() if isinstance(t, str) else t or b"" for t in texts]
    return np.frombuffer(b"\n".join(parts), np.uint8), np.cumsum([0] + [len(p) + 1 for p in parts])


def text_symbols(texts: list[str | bytes | None], symbols: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Symbol hashes of the texts in a row, and the number in each text."""
    data, starts = _bytes(texts)
    codes, first, last = symbols(data)
    owner = np.searchsorted(starts, first, "right") - 1
    inside = last < starts[owner + 1]  # the newline between two texts is no symbol of either
    return codes[inside], np.bincount(owner[inside], minlength=len(texts))


def _find_runs(windows: Windows, width: int) -> Callable:
    """Runs of the texts in the third column, under the key in the first two."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            # In bytes, so that only a text by itself can reach the size of a piece.
            for a, b in slices(pc.binary_length(batch.column(2)).to_pylist(), CHUNK_CHARS):
                codes, sizes = text_symbols(texts[a:b], windows.symbols)
                step = len(codes) if len(codes) < PIECE else PIECE - windows.length
                for offset in range(0, len(codes), max(step, 1)):
                    piece = codes[offset : offset + step + windows.length - 1]
                    text, first, count, core, full = runs(piece, sizes if step == len(codes) else np.array([len(piece)]), windows, width)
                    keys = [batch.column(i).slice(a, b - a).take(pa.array(text)) for i in (0, 1)]
                    made = [(first + offset).astype(np.int32), count.astype(np.int32), core.view(np.int64), full.view(np.int64)]
                    yield pa.RecordBatch.from_arrays(keys + [pa.array(m) for m in made], ["k1", "k2", "first", "n", "core", "full"])

    return find


def _cut_texts(windows: Windows) -> Callable:
    """Takes the texts of listed runs out of their documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column(0)[i].as_py()
                _, start, end = windows.symbols(np.frombuffer(data, np.uint8))
                wanted = batch.column(1).slice(i, 1).flatten()
                first, n, core, full, crowded = (wanted.field(f) for f in ("first", "n", "core", "full", "crowded"))
                texts = [data[start[a] : end[a + m + windows.length - 2]] for a, m in zip(first.to_pylist(), n.to_pylist(), strict=True)]
                made = [core, full, n, crowded, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(made, ["core", "full", "n", "crowded", "piece"])

    return cut


def _compare(repeated: Callable) -> Callable:
    """Hands runs to ``repeated`` in blocks that never part equal cores."""

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(rows).combine_chunks()
        flags = repeated(block["piece"].to_pylist(), block["n"].to_pylist())
        ranges = []
        for found in flags:
            edge = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]])))
            ranges.append([{"from": int(a), "to": int(b)} for a, b in zip(edge[::2], edge[1::2])])
        spans = pa.array(ranges, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))
        return pa.RecordBatch.from_arrays([block["core"].chunk(0), block["full"].chunk(0), spans], ["core", "full", "spans"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            core = batch["core"].to_numpy()
            starts = [0, *np.flatnonzero(np.diff(core)) + 1, len(core)]
            for a, b in zip(starts, starts[1:]):
                same = bool(held) and held[-1]["core"][-1].as_py() == core[a] if a < b else True
                if size >= BLOCK_BYTES and not same:
                    yield settle(held)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += held[-1]["piece"].nbytes
        if size:
            yield settle(held)

    return compare


def repeated_windows(docs: DataFrame, windows: Windows, repeated: Callable, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Where each document repeats windows found elsewhere in the corpus or in itself.

    Gives ``key`` (see ``row_key``) and ``spans``, ranges of window numbers
    (``from`` to ``to``, the end excluded), for documents that have any.

    ``repeated`` gets a list of run texts (UTF-8 bytes) with equal cores among
    them and the number of windows in each, and returns a flag per window that
    tells whether an equal one starts elsewhere in the list.
    """
    keyed = docs.select(row_key(doc_id, text).alias("key"), F.col(text).cast("binary").alias("text")).where(F.col("text").isNotNull())
    spans = _repeats_in_texts(keyed, windows, windows.reach, repeated)
    return spans.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _pair(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b")).alias("key")


def _repeats_in_texts(texts: DataFrame, windows: Windows, width: int, repeated: Callable) -> DataFrame:
    """Repeated windows of ``texts`` (key and text), as key and spans, with a row for each run that has any.

    The result is stored, and the tables on the way to it are deleted.
    """
    found = stored(texts.select("key.a", "key.b", "text").mapInArrow(_find_runs(windows, width), RUN), "runs")
    # Written first, so that the join can split a core that a large part of all runs share.
    shared_cores = stored(found.groupBy("core").count().where("count > 1").select("core"), "shared-cores")
    shared = stored(found.join(shared_cores, "core"), "shared-runs")
    discard(found, shared_cores)

    # The different runs, with the number of copies and the place of one. Copies are
    # collapsed before any join by core, which would gather them in one task.
    one = F.min(F.struct("k1", "k2", "first", "n")).alias("one")
    kinds = stored(shared.groupBy("core", "full").agg(F.count("*").alias("copies"), one), "different-runs")
    crowded = (F.sum(F.col("one.n") + windows.length - 1) > CROWD).alias("crowded")
    several = stored(kinds.groupBy("core").agg(F.count("*").alias("kinds"), crowded).where("kinds > 1").drop("kinds"), "cores-to-compare")
    runs_of = F.collect_list(F.struct("one.first", "one.n", "core", "full", "crowded")).alias("runs")
    wanted = kinds.join(several, "core").groupBy(_pair("one.k1", "one.k2")).agg(runs_of)
    pieces = stored(texts.join(wanted, "key").select("text", "runs").mapInArrow(_cut_texts(windows), RUN_TEXT), "run-texts")
    discard(several)

    compared = (
        pieces.where("not crowded")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(_compare(repeated), "core long, full long, spans array<struct<from:int,to:int>>")
    )
    whole = F.array(F.struct(F.lit(0).alias("from"), F.col("one.n").alias("to")))
    copied = kinds.where("copies > 1").select("core", "full", whole.alias("spans"))
    settled, own = copied.unionByName(compared.where(F.size("spans") > 0)), [kinds, pieces]
    # Repeated rows give the text of a run more than once.
    crowd = stored(pieces.where("crowded").dropDuplicates(["core", "full"]).select(_pair("core", "full"), F.col("piece").alias("text")), "crowded-runs")
    own.append(crowd)
    if not crowd.isEmpty():
        cut = _repeats_in_texts(crowd, windows, max(width // 8, 1), repeated)
        settled = settled.unionByName(cut.select(F.col("key.a").alias("core"), F.col("key.b").alias("full"), "spans"))
        own.append(cut)
    settled = stored(settled, "repeated-runs")
    discard(*own)

    moved = F.transform("spans", lambda s: F.struct((s["from"] + F.col("first")).alias("from"), (s["to"] + F.col("first")).alias("to")))
    spans = stored(shared.join(settled, ["core", "full"]).select(_pair("k1", "k2"), moved.alias("spans")), "repeated-spans")
    discard(shared, settled)
    return spans


def covered(spans: list[dict] | None, n: int, length: int) -> np.ndarray:
    """Flags for the ``n`` symbols of a text: whether a window that starts in ``spans`` covers it."""
    steps = np.zeros(n + 1, np.int64)
    for span in spans or ():
        steps[span["from"]] += 1
        steps[min(span["to"] + length - 1, n)] -= 1
    return np.cumsum(steps[:-1]) > 0
