"""SentencePiece encoding and decoding as a shortest path through a transducer.

A model is compiled into three machines: a normaliser that turns blanks into
``▁``, a piece machine with one arc per vocabulary piece, and a byte fallback
with one arc per character that no piece covers. Composed with an input, they
make a lattice of piece sequences. Weights add along a path, and the lightest
path is the encoding.

In a unigram model an arc weighs the piece's negative score. In a byte-pair
model pieces weigh nothing, and a piece may follow another only if merging
their joint text would keep them apart; every other pair weighs infinity. That
leaves one path, which is what the merges give.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyline.llm.texts import map_texts

BLANK = "▁"
REMEMBERED = 300_000
UNIGRAM, BPE = 1, 2
# Weight of a character that only the byte fallback covers.
UNCOVERED = 1e6


class PieceTransducer:
    """The compiled machines: ``pieces`` (id by text), ``scores`` (by id), and ``byte_ids`` (the ids of the 256 bytes)."""

    def __init__(self, pieces: dict[str, int], scores: dict[int, float], byte_ids: list[int], kind: int):
        self.pieces, self.scores, self.byte_ids, self.kind = pieces, scores, byte_ids, kind
        self.text = {i: p for p, i in pieces.items()}
        self.longest = max(map(len, pieces), default=1)
        self.links: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        # An input may be cut where no piece can cross: before a run of blanks, and around a newline.
        free = not any(BLANK in p.lstrip(BLANK) or "\n" in p for p in pieces)
        self.units = re.compile(r" +[^ \n]*|\n|[^ \n]+" if free and kind == BPE else r"(?s).+")

    @classmethod
    def load(cls, model: bytes) -> PieceTransducer:
        """Compile a serialized SentencePiece model with byte fallback and the identity normaliser."""
        from sentencepiece import sentencepiece_model_pb2 as schema

        spec = schema.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback:
            raise ValueError("only models with byte fallback that keep the text as it is are supported")
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i)
        ids = [i for i in range(processor.get_piece_size()) if not special(i)]
        return cls(
            {processor.id_to_piece(i): i for i in ids},
            {i: processor.get_score(i) for i in ids},
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
            spec.trainer_spec.model_type,
        )

    def _halves(self, piece: str) -> tuple[str, ...]:
        """The two parts that the last merge joins into ``piece``; a single character has none."""
        parts = list(piece)
        while len(parts) > 2:
            joint = [self.pieces.get(a + b) for a, b in zip(parts, parts[1:])]
            k = min((-self.scores[i], k) for k, i in enumerate(joint) if i is not None)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return tuple(parts) if len(parts) == 2 else ()

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one end of ``piece`` while it's merged, last first, each with the rank of the merge that ends it."""
        edge = self.edges.get((piece, side))
        if edge is None:
            edge, part, until = [], piece, math.inf
            while True:
                edge.append((part, until))
                halves = self._halves(part)
                if not halves:
                    break
                part, until = halves[side], -self.scores[self.pieces[part]]
            self.edges[piece, side] = edge
        return edge

    def _linked(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` in a byte-pair model; the pair weighs infinity if not.

        It may if no merge across their border comes before the merges that
        make the two pieces. Of equal merges the leftmost comes first.
        """
        linked = self.links.get((left, right))
        if linked is None:
            if len(self.links) >= REMEMBERED:
                self.links.clear()
            linked = True
            for a, a_until in self._edge(left, 1):
                for b, b_until in self._edge(right, 0):
                    joint = self.pieces.get(a + b)
                    if joint is not None and -self.scores[joint] < a_until and -self.scores[joint] <= b_until:
                        linked = False
            self.links[left, right] = linked
        return linked

    def _only_path(self, text: str) -> list[str]:
        """The one path of finite weight in a byte-pair model, found depth first with long pieces tried first."""
        pieces, path, dead, at = self.pieces, [], set(), 0
        size = min(self.longest, len(text))
        while at < len(text):
            while size:
                piece = text[at : at + size]
                if (size == 1 or piece in pieces) and at + size not in dead and (not path or self._linked(path[-1], piece)):
                    break
                size -= 1
            if size:
                path.append(piece)
                at += size
                size = min(self.longest, len(text) - at)
            else:
                dead.add(at)
                size = len(path.pop())
                at -= size
                size -= 1
        return path

    def _lightest_path(self, text: str) -> list[str]:
        """The path of least total weight in a unigram model; of equal ones, that with the longer last piece."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            arcs = []
            for start in range(max(0, end - self.longest), end):
                known = self.pieces.get(text[start:end])
                if known is not None or start == end - 1:
                    arcs.append((best[start][0] + (UNCOVERED if known is None else -self.scores[known]), start))
            best.append(min(arcs))
        path, end = [], len(text)
        while end:
            start = best[end][1]
            path.append(text[start:end])
            end = start
        return path[::-1]

    def path(self, text: str) -> list[int]:
        """The ids on the shortest path for a normalised text."""
        ids: list[int] = []
        for piece in self._only_path(text) if self.kind == BPE else self._lightest_path(text):
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return ids

    def encoder(self) -> Callable[[str], bytes]:
        """A function from a whole text to its ids, as 32-bit integers in a row."""

        class Units(dict):
            def __missing__(units, unit: str) -> bytes:
                if len(units) >= REMEMBERED:
                    units.clear()
                ids = units[unit] = np.array(self.path(unit.replace(" ", BLANK)), np.int32).tobytes()
                return ids

        known, cut = Units(), self.units.findall
        return lambda text: b"".join(map(known.__getitem__, cut(" " + text.replace(BLANK, " ")))) if text else b""

    def decoder(self) -> Callable[[np.ndarray], str]:
        """A function from ids to text. Control ids give nothing, and bytes that are no UTF-8 give U+FFFD."""
        table = {i: p.replace(BLANK, " ").encode() for i, p in self.text.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        size = max(table) + 1
        parts = [table.get(i, b"") for i in range(size)]

        def decode(ids: np.ndarray) -> str:
            text = b"".join([parts[i] for i in ids.tolist()]).decode("utf-8", "replace")
            return text[1:] if text[:1] == " " else text

        return decode


def load_model(path: str) -> bytes:
    """A model file's content. The driver reads it once and sends it to the tasks."""
    with open(os.path.expanduser(path), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ids (the whole text's tokens), n_tokens, and round_trip.

    ``round_trip`` tells whether decoding the ids gives the text back, with
    ``▁`` read as a blank as the normaliser does. A null text has null ids, no
    tokens and a null round trip; an empty text has an empty list. Repeated
    rows give repeated results.
    """

    def prepare() -> Callable:
        machine = PieceTransducer.load(model)
        encode, decode = machine.encoder(), machine.decoder()

        def work(texts: list[str | None]) -> list:
            coded = [np.frombuffer(encode(t or ""), np.int32) for t in texts]
            offsets = np.cumsum([0] + [len(c) for c in coded]).astype(np.int32)
            gone = pa.array([t is None for t in texts], pa.bool_())
            values = pa.array(np.concatenate(coded) if coded else [], pa.int32())
            ids = pa.ListArray.from_arrays(pa.array(offsets), values, mask=gone)
            same = [None if t is None else decode(c) == t.replace(BLANK, " ") for t, c in zip(texts, coded, strict=True)]
            return [ids, np.diff(offsets), same]

        return work

    return map_texts(docs, prepare, "ids array<int>, n_tokens int, round_trip boolean", keep=keep)


def decode_ids(coded: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and text, from a column of token ids. Null ids give a null text."""
    source = coded.select(*keep, "ids")
    made = StructType([source.schema[c] for c in keep]).add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = PieceTransducer.load(model).decoder()
        for batch in batches:
            texts = [None if ids is None else decode(np.array(ids, np.int64)) for ids in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(texts, pa.string())], made.names)

    return source.mapInArrow(run, made)
