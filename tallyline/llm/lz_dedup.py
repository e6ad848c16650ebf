"""Removal of long word sequences that occur more than once, by relative Lempel-Ziv parsing.

Texts that may share a sequence meet in blocks (see ``repeats``), and each block
is indexed as a reference. A text is then parsed greedily into factors, each the
longest sequence up to its end that also ends elsewhere in the reference. A
factor as long as a window makes that window a duplicate. A shorter one can't be
made longer, so no window that holds it and the word before it is a duplicate,
and the parse goes on at the first window that crosses the factor's border.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.repeats import Windows, covered, repeated_windows, word_symbols
from tallyline.llm.texts import row_key


class Reference:
    """An index of ``codes`` that finds factors of up to ``length`` symbols.

    It ranks all places by the 1, 2, 4 ... symbols that end there, and sorts
    them by the last ``length``, so the best match of a place is one of its two
    neighbours.
    """

    def __init__(self, codes: np.ndarray, length: int):
        self.length = length
        # A symbol of its own before the first, so that looking back never leaves the reference.
        ranks = np.unique(np.concatenate([np.full(length, codes.max(initial=0) + 1, codes.dtype), codes]), return_inverse=True)[1]
        self.ranks, span = [ranks], 1
        while span * 2 <= length:
            joint = ranks[span:].astype(np.int64) * (ranks.max() + 1) + ranks[:-span]
            ranks = np.concatenate([np.full(span, -1), np.unique(joint, return_inverse=True)[1]])
            self.ranks.append(ranks)
            span *= 2
        places = np.arange(length, length + len(codes))
        self.order = places[np.lexsort((ranks[places - length + span], ranks[places]))]
        self.position = np.empty(length + len(codes), np.int64)
        self.position[self.order] = np.arange(len(codes))

    def _common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols that end at ``one`` also end at ``other``, ``length`` at most."""
        common = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.ranks))):
            fits = common + (1 << k) <= self.length
            back = np.where(fits, common, 0)
            common += np.where(fits & (self.ranks[k][one - back] == self.ranks[k][other - back]), 1 << k, 0)
        return common

    def factors(self, ends: np.ndarray) -> np.ndarray:
        """The lengths of the longest factors that end at ``ends``."""
        places = ends + self.length
        at = self.position[places]
        before, after = self.order[np.maximum(at - 1, 0)], self.order[np.minimum(at + 1, len(self.order) - 1)]
        longest = lambda other: np.where(other == places, 0, self._common(places, other))
        return np.maximum(longest(before), longest(after))


def duplicate_windows(reference: Reference, starts: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Parses texts with ``counts`` windows from ``starts`` on, all at a time, and flags their duplicate windows."""
    flags = [np.zeros(n, bool) for n in counts]
    at, active = np.zeros(len(counts), np.int64), np.flatnonzero(counts > 0)
    while len(active):
        size = reference.factors(starts[active] + at[active] + reference.length - 1)
        for i in active[size >= reference.length].tolist():
            flags[i][at[i]] = True
        at[active] += np.maximum(reference.length - size, 1)
        active = active[at[active] < counts[active]]
    return flags


def repeated_sequences(length: int) -> Callable:
    """A comparison for ``repeated_windows``: flags of sequences of ``length`` words that start at two places."""

    def repeated(texts: list[bytes], counts: list[int]) -> list[np.ndarray]:
        codes = word_symbols(np.frombuffer(b"\n".join(texts), np.uint8))[0]
        codes = np.unique(codes, return_inverse=True)[1]
        counts = np.array(counts)
        # A symbol of its own between two texts keeps factors within them.
        ends = np.cumsum(counts + length - 1)
        borders = codes.max(initial=0) + 1 + np.arange(len(ends))
        starts = ends - counts - length + 1 + np.arange(len(ends))
        return duplicate_windows(Reference(np.insert(codes, ends, borders), length), starts, counts)

    return repeated


def _remove(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or "").encode().split()
                gone = covered(spans, len(words), length)
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if spans else words
                rows.append((len(words), int(gone.sum()), b" ".join(kept).decode()))
            made = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, made, (pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept"]
            )

    return remove


def remove_repeated_sequences(docs: DataFrame, length: int = 35) -> DataFrame:
    """Every document without the words covered by a sequence of ``length`` words that also starts anywhere else.

    Gives doc_id, n_words, n_removed and kept, the remaining words joined by
    blanks. Words are what ASCII blanks separate, unchanged. Sequences never
    cross documents, overlaps count, and all occurrences go, the first too. A
    null text has no words. Repeated rows are documents of their own and remove
    each other's sequences.
    """
    gram = 4 if length >= 12 else 1
    found = repeated_windows(docs, Windows(length, max(length * 3 // 5, 1), gram, word_symbols), repeated_sequences(length))
    joined = docs.select("doc_id", "text", row_key().alias("key")).join(found, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_remove(length), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
