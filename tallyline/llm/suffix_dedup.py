"""Removal of long byte strings that occur more than once, with suffix arrays.

Texts that may share a string meet in blocks (see ``repeats``). Each block gets
a suffix array by two-stage sorting: only suffixes smaller than their
successors are sorted directly, and scanning the buckets in order puts the
others in place. A string that starts two suffixes makes them neighbours with a
common prefix of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.repeats import Windows, byte_symbols, covered, repeated_windows
from tallyline.llm.texts import row_key

END = b"\xff"  # no byte of UTF-8, and larger than all of them


def suffix_order(data: bytes, needed: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes marked in ``needed``, and those that place them, in order of their first ``depth`` bytes.

    ``data`` ends with ``END``.
    """
    codes = np.frombuffer(data, np.uint8)
    n = len(codes)
    # A suffix is smaller than its successor if the next other byte is larger.
    change = np.append(np.flatnonzero(np.diff(codes)), n - 1)
    run_end = change[np.searchsorted(change, np.arange(n))]
    small = np.append(codes, 0)[run_end + 1] > codes
    small[-1] = True
    # A larger suffix is placed by its successor, up to the next small one.
    stops = np.flatnonzero(small)
    wanted = np.flatnonzero(needed)
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, wanted, 1)
    np.add.at(steps, stops[np.searchsorted(stops, wanted)] + 1, -1)
    needed = np.cumsum(steps[:-1]) > 0

    direct = sorted(np.flatnonzero(small & needed).tolist(), key=lambda i: data[i : i + depth])
    direct = np.array(direct, np.int64)
    heads = codes[direct]
    larger = needed & ~small
    placed: dict[int, list[np.ndarray]] = defaultdict(list)
    order = []
    for byte in range(256):
        grown = np.concatenate([*placed.pop(byte, []), direct[:0]])
        bucket = [grown]
        while len(grown):  # suffixes of this bucket may place others of the same bucket
            before = grown[grown > 0] - 1
            grown = before[larger[before] & (codes[before] == byte)]
            bucket.append(grown)
        bucket.append(direct[np.searchsorted(heads, byte) : np.searchsorted(heads, byte, "right")])
        ready = np.concatenate(bucket)
        if not len(ready):
            continue
        order.append(ready)
        before = ready[ready > 0] - 1
        before = before[larger[before] & (codes[before] > byte)]
        if len(before):
            before = before[np.argsort(codes[before], kind="stable")]
            for part in np.split(before, np.flatnonzero(np.diff(codes[before])) + 1):
                placed[int(codes[part[0]])].append(part)
    return np.concatenate(order)


def repeated_strings(length: int) -> Callable:
    """A comparison for ``repeated_windows``: flags of strings of ``length`` bytes that start at two places."""

    def repeated(texts: list[bytes], counts: list[int]) -> list[np.ndarray]:
        data = END.join(texts) + END
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        counts = np.array(counts)
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        is_start = np.zeros(len(data), bool)
        is_start[at] = True
        order = suffix_order(data, is_start, length)
        order = order[is_start[order]]
        places = order.tolist()
        prefixes = (data[i : i + length] for i in places)
        last, equal = None, []
        for prefix in prefixes:
            equal.append(prefix == last)
            last = prefix
        same = np.flatnonzero(equal)
        flags = np.zeros(len(data), bool)
        flags[order[same]] = flags[order[same - 1]] = True
        return np.split(flags[at], np.cumsum(counts)[:-1])

    return repeated


def _remove(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                gone = covered(spans, len(data), length)
                n_spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                rows.append((len(data), int(gone.sum()), int(n_spans), data[~gone].tobytes()))
            made = list(zip(*rows, strict=True)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, made, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return remove


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Gives doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and
    kept, the remaining bytes joined. Strings never cross documents, overlaps
    count, and all occurrences go, the first too. Texts are UTF-8 bytes, and a
    null text is empty. A removed stretch may begin or end within a character,
    so ``kept`` is binary. Repeated rows are documents of their own and remove
    each other's strings.
    """
    reach = max(length * 12 // 25, 1)
    found = repeated_windows(docs, Windows(length, reach, 16, byte_symbols), repeated_strings(length))
    joined = docs.select("doc_id", "text", row_key().alias("key")).join(found, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_remove(length), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
