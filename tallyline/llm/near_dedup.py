"""Near-duplicate classes with BagMinHash signatures.

A text is a multiset of five-word shingles. Each shingle runs Poisson processes
over time, one per doubling of its count, and a point counts if it lies within
the count. Every register of a signature keeps its earliest point. Two texts
agree in a register with the probability of their weighted Jaccard similarity:
the sum of the smaller counts over the sum of the larger.

Texts that agree in all registers of a band meet in a bucket. Each is first
compared with the centre of one of its buckets, on their whole multisets, and
texts found similar join one class. In buckets that still hold several classes,
texts of different classes meet in cells of bounded size. A large bucket has
several cells, and if it holds several classes after that, every two of its
cells meet, so that all its texts of different classes are compared. Pairs whose
signatures agree in too few registers are left out before their texts are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.repeats import ODD, mixed, text_symbols, word_symbols
from tallyline.llm.texts import CHUNK_CHARS, map_texts, row_key, slices
from tallyline.sinks.workdir import stored

SHINGLE = 5
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
# Texts of a bucket that meet at once.
CELL = 32
# Texts on each side where two cells of a large bucket meet.
SIDE = 256
# Shingles whose places in the texts of a block are multiplied at once.
COLUMNS = 4096
CONTENT = "struct<c1:long,c2:long>"


def shingles(texts: list[str | None], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of each text: owner, 64-bit shingle and count, ordered by both. A shorter text is one shingle."""
    codes, sizes = text_symbols(texts, word_symbols)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(codes))
    code = np.zeros(len(codes), np.uint64)
    for j in range(size):
        inside = np.minimum(place + j, len(codes) - 1)
        code = code * ODD + np.where(place + j < ends[owner], codes[inside], np.uint64(j))
    first = place == (ends - sizes)[owner]
    whole = (place + size <= ends[owner]) | first
    code, owner = mixed(code[whole]), owner[whole]
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(code) != 0) | (np.diff(owner) != 0)])) if len(code) else np.zeros(0, np.int64)
    return owner[new], code[new], np.diff(np.append(new, len(code)))


def bag_min_hash(owner: np.ndarray, code: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """A signature per text: the time of the earliest point in each register, infinite without shingles."""
    weight = np.bincount(owner, count, minlength=n_texts)
    signature = np.full((n_texts, REGISTERS), np.inf)
    # Process 0 covers weights from 0 to 1, process k those from 2^(k-1) to 2^k.
    levels = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    source = np.repeat(np.arange(len(code)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = mixed(code[source] + level.astype(np.uint64) * ODD)
    who, most = owner[source], count[source]
    # By then a register is still empty once in about 500 times; such texts go on for twice as long.
    until = (np.log(REGISTERS) + 2) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        live = np.flatnonzero(open_texts[who])
        time, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            draw = mixed(seed[live] + np.uint64(2 * step * int(ODD) % 2**64))
            time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / (REGISTERS * width[live])
            early = time <= until[who[live]]
            live, time, draw = live[early], time[early], draw[early]
            other = mixed(draw + ODD)
            weight_at = low[live] + (other >> np.uint64(16)).astype(float) / 2**48 * width[live]
            counts = weight_at < most[live]
            np.minimum.at(signature, (who[live[counts]], (other[counts] % np.uint64(REGISTERS)).astype(np.int64)), time[counts])
        open_texts &= np.isinf(signature).any(1)
        until = until * 2
    return signature


def _describe() -> Callable:
    def work(texts: list[str | None]) -> list:
        owner, code, count = shingles(texts)
        content = []
        for salt in (1, 2):
            total = np.zeros(len(texts), np.uint64)
            np.add.at(total, owner, mixed(code + np.uint64(salt)) * count.astype(np.uint64))
            content.append(total.view(np.int64))
        registers = bag_min_hash(owner, code, count, len(texts)).view(np.uint64)
        bands = registers.reshape(len(texts), BANDS, ROWS)
        key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(texts), 1), np.uint64)
        for row in range(ROWS):
            key = mixed(key * ODD + bands[:, :, row])
        buckets = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, key.ravel().view(np.int64))
        # One byte of each register is enough to estimate a similarity.
        signature = [row.tobytes() for row in mixed(registers).astype(np.uint8)]
        return [*content, buckets, signature, np.bincount(owner, minlength=len(texts)) > 0]

    return work


def _registers(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, a second signature, by the share of registers in which it agrees with the one before."""
    for batch in batches:
        *same, other = batch.columns
        alike = (_registers(same[-1]) == _registers(other)).mean(1)
        yield pa.RecordBatch.from_arrays([*same, pa.array(alike)], [*batch.schema.names[:-1], "likeness"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same ordered rows in batches that split no cell. The columns ``bucket`` and ``cell`` name a row's cell."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([rest, batch]) if rest else batch
        cut = _cell_starts(rows)[-1]
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut)
    if rest:
        yield rest


def _cell_starts(rows: pa.RecordBatch) -> np.ndarray:
    bucket, cell = (rows.column(name).to_numpy() for name in ("bucket", "cell"))
    return np.flatnonzero(np.concatenate([[True], (np.diff(bucket) != 0) | (np.diff(cell) != 0)]))


def _candidates(rows: pa.RecordBatch, min_likeness: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs within a cell that are of different classes, and whose signatures agree well enough."""
    starts, group, registers = _cell_starts(rows), rows.column("class").to_numpy(), _registers(rows.column("signature"))
    ends = np.repeat(np.append(starts[1:], rows.num_rows), np.diff(np.append(starts, rows.num_rows)))
    found, at, step = [np.zeros((2, 0), np.int64)], np.arange(rows.num_rows), 1
    while len(at := at[at + step < ends[at]]):
        apart = at[group[at] != group[at + step]]
        left = apart[(registers[apart] == registers[apart + step]).mean(1) >= min_likeness]
        found.append(np.stack([left, left + step]))
        step += 1
    return tuple(np.concatenate(found, 1))


def _rows_with_candidates(min_likeness: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            yield rows.take(pa.array(np.unique(np.concatenate(_candidates(rows, min_likeness)))))

    return run


def _jaccard(owner: np.ndarray, code: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """The weighted similarity of ``n`` pairs of multisets. ``owner`` is the pair that a shingle of either side belongs to."""
    order = np.lexsort((code, owner))
    owner, code, count = owner[order], code[order], count[order]
    both = np.flatnonzero((np.diff(code) == 0) & (np.diff(owner) == 0))
    shared = np.bincount(owner[both], np.minimum(count[both], count[both + 1]), minlength=n)
    return shared / (np.bincount(owner, count, minlength=n) - shared)


def _block_jaccard(owner: np.ndarray, code: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """The weighted similarity of every two of ``n`` multisets.

    Each repeat of a shingle is an element of its own. The smaller of two counts
    is then a number of common elements, which a matrix product gives for all pairs.
    """
    who = np.repeat(owner, count)
    repeat = np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)
    _, element, times = np.unique(mixed(np.repeat(code, count) + repeat.astype(np.uint64) * ODD), return_inverse=True, return_counts=True)
    common = times[element] > 1
    column, row = (np.cumsum(times > 1) - 1)[element[common]], who[common]
    order = np.argsort(column)
    column, row = column[order], row[order]
    shared = np.zeros((n, n))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((n, COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        shared += holds @ holds.T
    size = np.bincount(owner, count, minlength=n)
    return shared / np.maximum(size[:, None] + size - shared, 1)


def _links_in_cells(min_similarity: float, min_likeness: float) -> Callable:
    """Links between the similar texts of each cell, as few as connect them."""

    def links(rows: pa.RecordBatch) -> pa.RecordBatch:
        left, right = _candidates(rows, min_likeness)
        owner, code, count = shingles(rows.column("text").to_pylist())
        start = np.searchsorted(owner, np.arange(rows.num_rows + 1))
        size, root = np.diff(start), list(range(rows.num_rows))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        # Where a good part of all texts meet, one product for all is faster than pair after pair.
        block = _block_jaccard(owner, code, count, rows.num_rows) if len(left) > max(rows.num_rows**2 // 16, CELL**2) else None
        for a, b in slices((size[left] + size[right]).tolist(), CHUNK_CHARS):
            if block is None:
                side = np.concatenate([left[a:b], right[a:b]])
                pair = np.repeat(np.tile(np.arange(b - a), 2), size[side])
                place = np.arange(len(pair)) + np.repeat(start[side] - np.cumsum(size[side]) + size[side], size[side])
                likeness = _jaccard(pair, code[place], count[place], b - a)
            else:
                likeness = block[left[a:b], right[a:b]]
            similar = np.flatnonzero(likeness >= min_similarity) + a
            for i, j in zip(left[similar].tolist(), right[similar].tolist(), strict=True):
                i, j = top(i), top(j)
                root[max(i, j)] = min(i, j)
        joined = [i for i in range(rows.num_rows) if root[i] != i]
        content = rows.column("content")
        return pa.RecordBatch.from_arrays([content.take(pa.array(x, pa.int64())) for x in (joined, [top(i) for i in joined])], ["left", "right"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            bounds = np.append(_cell_starts(rows), rows.num_rows)
            chars = np.append(0, np.cumsum([len(t) for t in rows.column("text").to_pylist()]))
            for a, b in slices(np.diff(chars[bounds]).tolist(), CHUNK_CHARS):
                yield links(rows.slice(bounds[a], bounds[b] - bounds[a]))

    return run


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first two columns, and the weighted Jaccard similarity of the two texts that follow."""
    for batch in batches:
        left, right = (batch.column(i).to_pylist() for i in (2, 3))
        for a, b in slices([len(x) + len(y) for x, y in zip(left, right, strict=True)], CHUNK_CHARS):
            both = map(np.concatenate, zip(shingles(left[a:b]), shingles(right[a:b]), strict=True))
            same = [batch.column(i).slice(a, b - a) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(_jaccard(*both, b - a))], ["left", "right", "similarity"])


def _links_to_centres(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Those ``pairs`` (left, right) whose whole texts are similar."""
    text = lambda side: texts.select(F.col("content").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(text("left"), "left").join(text("right"), "right").select("left", "right", "text_left", "text_right")
    measured = both.mapInArrow(_similarity, f"left {CONTENT}, right {CONTENT}, similarity double")
    return stored(measured.where(F.col("similarity") >= min_similarity).select("left", "right"), "links")


def _connected(links: DataFrame) -> DataFrame:
    """The class of each text that ``links`` (left, right) name: content and class, the smallest content linked to it.

    Every text takes the smallest label among its neighbours, then the label
    that this one has by now, until nothing changes.
    """
    both = stored(links.select("left", "right").union(links.select("right", "left")), "all-links")
    labels = stored(both.groupBy("left").agg(F.least(F.min("right"), F.col("left")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("left").alias("right"), F.col("label").alias("near")), "right")
        least = near.groupBy("left").agg(F.min("near").alias("near"))
        stepped = labels.join(least, "left").select("left", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        jump = labels.select(F.col("left").alias("label"), F.col("label").alias("next"))
        moved = stored(stepped.join(jump, "label").select("left", F.least("label", "next").alias("label"), "old"), "labels")
        labels = moved.select("left", "label")
        if moved.where("label != old").isEmpty():
            return labels.select(F.col("left").alias("content"), F.col("label").alias("class"))


def _in_cells(known: DataFrame) -> DataFrame:
    """Deals the buckets that hold several classes into cells of about ``CELL`` texts."""
    several = known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return known.join(several.select("bucket"), "bucket").withColumn("cell", F.pmod(F.xxhash64("content"), F.ceil(F.col("n") / CELL)))


def _in_pairs_of_cells(known: DataFrame) -> DataFrame:
    """Deals the large buckets that hold several classes so that every two texts of different classes share a cell.

    The texts of a bucket's largest class and the others are dealt into sides of
    about ``SIDE`` texts. Every two sides make a cell, except two of the largest class.
    """
    sizes = known.where(F.col("n") > CELL).groupBy("bucket", "class").agg(F.count("*").alias("size"))
    top = F.max(F.struct("size", "class")).alias("top")
    several = sizes.groupBy("bucket").agg(top, F.sum("size").alias("all"), F.count("*").alias("classes")).where("classes > 1")
    sides = lambda n: F.ceil(n / SIDE).alias("sides")
    split = several.select("bucket", F.col("top.class").alias("largest"), sides(F.col("top.size")).alias("a"), sides(F.col("all") - F.col("top.size")).alias("b"))
    # Written first, so that the join can split a bucket that holds a large part of all texts.
    met = known.join(stored(split, "open-buckets"), "bucket")
    drawn = F.xxhash64("content")
    side = F.when(F.col("class") == F.col("largest"), F.pmod(drawn, "a")).otherwise(F.col("a") + F.pmod(drawn, "b"))
    others = "filter(sequence(0L, a + b - 1), x -> x != side and greatest(x, side) >= a)"
    cells = F.expr(f"explode(transform({others}, x -> least(x, side) * (a + b) + greatest(x, side)))")
    return met.withColumn("side", side).withColumn("cell", cells)


def _links_within_buckets(members: DataFrame, classes: DataFrame, texts: DataFrame, deal: Callable, min_similarity: float, min_likeness: float) -> DataFrame:
    """Links between texts that share a bucket, and a cell as dealt by ``deal``, but no class yet."""
    known = members.join(classes, "content", "left").select("bucket", "n", "content", "signature", F.coalesce("class", "content").alias("class"))
    dealt = deal(known).select("bucket", "cell", "content", "signature", F.col("class.c1").alias("class"))
    in_order = lambda rows: rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    # Signatures meet first, so that only texts with a likely partner are moved.
    likely = stored(in_order(dealt).mapInArrow(_rows_with_candidates(min_likeness), dealt.schema), "likely")
    found = in_order(likely.join(texts, "content")).mapInArrow(_links_in_cells(min_similarity, min_likeness), f"left {CONTENT}, right {CONTENT}")
    return stored(found.distinct(), "links")


def near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The class of every document: key (see ``row_key``), doc_id, class_id and first.

    Documents are in one class if links of at least ``min_similarity`` lead
    from one to the other. ``class_id`` is the smallest id in the class, and
    ``first`` marks the document that has it (the smallest key among equal
    ids). Texts with the same shingles in the same numbers are copies and are
    compared once. Null, empty and blank texts are copies of each other.
    Repeated rows share a key and a class.
    """
    # Five standard errors below: a similar pair falls short once in a million times.
    min_likeness = min_similarity - 5 * (min_similarity * (1 - min_similarity) / REGISTERS) ** 0.5
    keyed = docs.select("doc_id", row_key().alias("key"), "text")
    flat = keyed.select("doc_id", "key.a", "key.b", "text")
    made = "c1 long, c2 long, buckets array<long>, signature binary, has_words boolean"
    described = map_texts(flat, _describe, made, keep=("doc_id", "a", "b"))
    key, content = F.struct("a", "b").alias("key"), F.struct("c1", "c2").alias("content")
    found = stored(described.select("doc_id", key, content, "buckets", "signature", "has_words"), "signatures")

    one = F.min(F.struct("key", "buckets", "signature")).alias("one")
    texts = stored(found.where("has_words").groupBy("content").agg(one).select("content", "one.*"), "distinct-texts")
    placed = texts.select("content", "key", "signature", F.explode("buckets").alias("bucket"))
    centre = F.min(F.struct("content", "signature")).alias("centre")
    # Written first, so that the join can split a bucket that holds a large part of all texts.
    crowded = stored(placed.groupBy("bucket").agg(F.count("*").alias("n"), centre).where("n > 1"), "crowded-buckets")
    centre, other = F.col("centre.content").alias("centre"), F.col("centre.signature").alias("other")
    met = placed.join(crowded, "bucket").select("bucket", "n", "content", "key", centre, "signature", other)
    kinds = f"bucket long, n long, content {CONTENT}, key struct<a:long,b:long>, centre {CONTENT}, signature binary, likeness double"
    members = stored(met.mapInArrow(_likeness, kinds), "members")
    wanted = members.select("content", "key").distinct()
    sources = stored(keyed.select("key", "text").join(wanted, "key").dropDuplicates(["key"]).select("content", "text"), "candidate-texts")

    # First each text meets one centre, if possible one that it resembles. That gathers large groups with few comparisons.
    best = F.min(F.struct((F.col("likeness") < min_similarity).alias("doubtful"), "centre")).alias("best")
    likely = members.where((F.col("content") != F.col("centre")) & (F.col("likeness") >= min_likeness)).groupBy("content").agg(best)
    pairs = stored(likely.select(F.col("content").alias("left"), F.col("best.centre").alias("right")), "pairs")
    classes = _connected(_links_to_centres(pairs, sources, min_similarity))
    for deal in (_in_cells, _in_pairs_of_cells):
        links = _links_within_buckets(members, classes, sources, deal, min_similarity, min_likeness)
        if not links.isEmpty():
            classes = _connected(links.union(classes))

    labelled = found.join(classes, "content", "left").select("doc_id", "key", F.coalesce("class", "content").alias("class"))
    labelled = stored(labelled, "labelled")
    # Null ids come last here, so that a class has a number if any member does.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("head")
    # Written first, so that the join can split a class with a large part of all documents.
    heads = stored(labelled.groupBy("class").agg(first), "class-heads")
    return labelled.join(heads, "class").select(
        "key", "doc_id", F.col("head.doc_id").alias("class_id"), (F.col("key") == F.col("head.key")).alias("first")
    )


def drop_near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id; of repeated rows, one."""
    kept = near_duplicates(docs, min_similarity).where("first").select("key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    return keyed.join(kept, "key").dropDuplicates(["key"]).select("row.*")
