"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each
language a zstandard raw-content dictionary is cut from labelled texts. Every
whole text is encoded with each dictionary, and the smallest total names the
language. Where the runner-up is almost as small, the answer is not reliable.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.texts import map_texts

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Bytes encoded at a time. Short pieces keep a long text from becoming its own dictionary.
PIECE_BYTES = 3_000
LEVEL = 5


def _letters(text: str) -> bytes:
    return NOT_LETTERS.sub(" ", text.lower()).encode()


def language_dictionaries(labelled: DataFrame, texts_per_language: int = 60, chars_per_text: int = 1_000) -> dict[str, bytes]:
    """Dictionary content for each value of ``lang``, from a bounded sample of the labelled texts.

    At most ``texts_per_language`` texts give ``chars_per_text`` characters
    each, from a place that the text's hash picks. The texts with the smallest
    hashes are taken, copies once, so the sample doesn't depend on the row
    order. Rows with a null text or language are left out; without any other,
    the result is empty.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", F.xxhash64("text").alias("order"), "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    drawn = known.select("lang", "order").distinct().withColumn("rank", rank).where(F.col("rank") <= texts_per_language)
    start = F.pmod("order", F.greatest(F.length("text") - chars_per_text, F.lit(1))).cast("int") + 1
    piece = F.substring("text", start, F.lit(chars_per_text)).alias("piece")
    # At most texts_per_language rows a language are broadcast.
    sample = known.join(F.broadcast(drawn), ["lang", "order"]).select("lang", "rank", piece).distinct()
    found: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", "rank", "piece").collect():
        found.setdefault(row["lang"], []).append(_letters(row["piece"]))
    return {lang: b" ".join(pieces) for lang, pieces in found.items()}


def _classifier(dictionaries: dict[str, bytes], min_margin: float) -> Callable:
    def prepare() -> Callable:
        encoders = {}
        for lang, content in sorted(dictionaries.items()):
            # zstandard wants at least 8 bytes of dictionary.
            shared = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            encoders[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)

        def one(text: str | None) -> tuple[str, float, float, bool]:
            if not text or not encoders or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, 0.0, False
            data = _letters(text)
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = {lang: sum(len(e.compress(p)) for p in pieces) for lang, e in encoders.items()}
            best = min(sizes, key=sizes.get)
            excess = sorted(s / sizes[best] - 1 for s in sizes.values())
            margin = excess[1] if len(excess) > 1 else 1.0
            # A tenth more bytes makes a language e^4 times less likely.
            return best, 1 / sum(math.exp(-40 * e) for e in excess), margin, margin >= min_margin

        return lambda texts: list(zip(*map(one, texts), strict=True)) or [[], [], [], []]

    return prepare


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.002, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of every whole text: ``keep``, lang_pred, score, margin, reliable.

    ``margin`` is how much larger the second-smallest encoding is, as a share.
    A null text, a text without a letter, or an empty set of dictionaries gives
    ``und`` with score 0. Of equal sizes, the language first in the alphabet
    wins, unreliably. Repeated rows give repeated results.
    """
    return map_texts(docs, _classifier(dictionaries, min_margin), "lang_pred string, score double, margin double, reliable boolean", keep=keep)
