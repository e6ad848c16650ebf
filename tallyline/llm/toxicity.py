"""Toxicity scoring with class-conditional Kneser-Ney models.

Two character models, one of toxic and one of ordinary texts, predict each
letter of a word from the letters before it. Both fall back on one shared model
of continuation counts, so a rare expression gets much the same probability from
both and says little. Each text is judged by how much likelier all its words are
if it is toxic. Toxic texts consist of ordinary words for the most part, so their
words are taken as drawn from the toxic model now and then, else from the other.

The counts are Spark tables that grow with the labelled texts. The ratios of
letters in the most frequent contexts are at hand where the texts are read. Words
with any other context are looked up in the tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import CHUNK_CHARS, map_texts, slices
from tallyline.sinks.workdir import stored

# Letters before the predicted one, in the models and in the shared one they fall back on.
CONTEXT, SHORT_CONTEXT = 7, 2
DISCOUNT = 0.75
# The share of words that a toxic text draws from the toxic model.
TOXIC_SHARE = 0.01
# A word's log-likelihood ratio counts up to here, since larger ones can't be raised to a power.
MOST = 500.0
# Added to a text's number of words, so that a single insult doesn't condemn a very short text.
FEW_WORDS = 20
# How many letters have their ratios at hand where texts are read, at most.
LETTERS_AT_HAND = 4_000_000
CALIBRATION_TEXTS = 20_000
BLANK = 32


class AtHand(NamedTuple):
    """The letters of the most frequent contexts, by hashes in ascending order. ``complete``: no other context was seen."""

    letters: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray
    complete: bool


class ToxicityModel(NamedTuple):
    """``letters``: the ratio of each letter after its context, ``contexts``: that of unseen letters."""

    letters: DataFrame
    contexts: DataFrame
    at_hand: AtHand


def _letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def _letters(texts: list[str], is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row in lower case, blanks where there's no letter, and where each text begins."""
    data = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(data).encode("utf-32-le", "replace"), np.uint32)
    return np.where(is_letter[np.minimum(codes, (1 << 16) - 1)], codes, BLANK).astype(np.uint32), np.cumsum([0] + [len(t) for t in data])


def _context_hashes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """64 bits for each context that ends ``at`` a character and reaches back to the blank before the word at most."""
    hashed, inside = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
    for back in range(CONTEXT):
        code = codes[np.maximum(at - back, 0)].astype(np.uint64)
        hashed = np.where(inside, hashed * np.uint64(0x9E3779B97F4A7C15) + code + np.uint64(1), hashed)
        inside &= (at > back) & (code != BLANK)
    return _mixed(hashed)


def _mixed(hashed: np.ndarray) -> np.ndarray:
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ (hashed >> np.uint64(32))


def _letter_hashes(contexts: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return _mixed(contexts * np.uint64(0x9E3779B97F4A7C15) + letters.astype(np.uint64) + np.uint64(1))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of ``wanted`` is in the ascending ``keys``, and its value or 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter = _letter_table()
    for batch in batches:
        texts, toxic = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for a, b in slices([len(t) for t in texts], CHUNK_CHARS):
            for label in (0, 1):
                codes, _ = _letters([t for t, x in zip(texts[a:b], toxic[a:b], strict=True) if x == label], is_letter)
                counts = Counter(codes.tobytes().decode("utf-32-le").split())
                n = pa.array(counts.values(), pa.int64())
                zero = pa.array(np.zeros(len(n), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), *((zero, n) if label else (n, zero))], ["word", "ordinary", "toxic"])


def _spelled(words: DataFrame, *keep: str) -> DataFrame:
    """Each letter of each ``word``, and its end, with the letters before it back to the word's start."""
    letter = lambda i: F.struct(
        F.substring("padded", F.greatest(i - CONTEXT, F.lit(1)), F.least(i - 1, F.lit(CONTEXT))).alias("context"), F.substring("padded", i, F.lit(1)).alias("letter")
    )
    padded = words.withColumn("padded", F.concat(F.lit(" "), F.col("word"), F.lit(" ")))
    return padded.select(*keep, F.inline(F.transform(F.sequence(F.lit(2), F.length("padded")), letter)))


def _discounted(n: Column, kinds: Column, total: Column, lower: Column) -> Column:
    """Kneser-Ney: a count less a discount, plus a share of the lower-order probability for what the discounts left."""
    return (F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * lower) / total


def _weighed(words: DataFrame, letters: DataFrame, contexts: DataFrame) -> DataFrame:
    """Each ``word``, given once, and its weight: the log of how much likelier it is in a toxic text than in an ordinary one."""
    spelled = _spelled(words, "word").join(letters, ["context", "letter"], "left").join(contexts, "context", "left")
    ratios = spelled.groupBy("word").agg(F.sum(F.coalesce("ratio", "unseen", F.lit(0.0))).alias("ratio"))
    return ratios.select("word", F.log1p(TOXIC_SHARE * F.expm1(F.least("ratio", F.lit(MOST)))).alias("weight"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of contexts, each with a letter or null, and their ratios."""
    for batch in batches:
        contexts, letters = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        codes = np.frombuffer("".join(contexts).encode("utf-32-le"), np.uint32)
        hashes = _context_hashes(codes, np.cumsum([len(c) for c in contexts], dtype=np.int64) - 1)
        has_letter = np.array([x is not None for x in letters], bool)
        following = np.frombuffer("".join(x or " " for x in letters).encode("utf-32-le"), np.uint32)
        hashes = np.where(has_letter, _letter_hashes(hashes, following), hashes)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(2)], ["hash", "ratio"])


def _sorted_ratios(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.mapInArrow(_hashed, "hash long, ratio double").toArrow()
    hashes, ratios = table["hash"].to_numpy().view(np.uint64), table["ratio"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], ratios[order]


def _at_hand(letters: DataFrame, contexts: DataFrame, most: int) -> AtHand:
    """All letters of the contexts that occur most often, ``most`` letters at most."""
    level = F.floor(8 * F.log2("seen"))
    taken, lowest, complete = 0, float("inf"), True
    for row in letters.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        taken += row["n"]
        if taken > most:
            complete = False
            break
        lowest = row["level"]
    frequent = lambda df: df.where(level >= lowest)
    known = _sorted_ratios(frequent(letters).select("context", "letter", "ratio"))
    return AtHand(*known, *_sorted_ratios(frequent(contexts).select("context", F.lit(None).cast("string"), "unseen")), complete)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on all rows of ``text`` and ``toxic`` (0 or 1). Rows with a null text or another label are left out."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))
    words = rows.mapInArrow(_count_words, "word string, ordinary long, toxic long").groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counts = _spelled(words, "ordinary", "toxic").groupBy("context", "letter").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counts = stored(counts.withColumn("short", F.right("context", F.lit(SHORT_CONTEXT))), "letter-counts")

    # The shared model counts in how many contexts a letter follows, not how often.
    follows = counts.groupBy("short", "letter").agg(F.count("*").alias("n"))
    sums = follows.groupBy("short").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"))
    alphabet = max(counts.select(F.count_distinct("letter")).first()[0], 1)
    lower = follows.join(sums, "short").select("short", "letter", _discounted(F.col("n"), F.col("kinds"), F.col("total"), F.lit(1 / alphabet)).alias("lower"))
    lower = stored(lower, "shared-letters")

    of_class = lambda c: [F.sum(c).alias(f"{c}_total"), F.count_if(F.col(c) > 0).alias(f"{c}_kinds")]
    contexts = stored(counts.groupBy("context").agg(*of_class("ordinary"), *of_class("toxic")), "contexts")
    seen = lambda c: F.col(f"{c}_total") > 0
    likely = lambda c: F.when(seen(c), _discounted(F.col(c), F.col(f"{c}_kinds"), F.col(f"{c}_total"), F.col("lower"))).otherwise(F.col("lower"))
    left = lambda c: F.when(seen(c), DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0)
    ratio = F.log(likely("toxic")) - F.log(likely("ordinary"))
    seen_times = (F.col("ordinary_total") + F.col("toxic_total")).alias("seen")
    letters = counts.join(lower, ["short", "letter"]).join(contexts, "context").select("context", "letter", ratio.alias("ratio"), seen_times)
    letters = stored(letters, "letter-ratios")

    unseen = contexts.select("context", (F.log(left("toxic")) - F.log(left("ordinary"))).alias("unseen"), seen_times)
    return ToxicityModel(letters.drop("seen"), unseen.drop("seen"), _at_hand(letters, unseen, LETTERS_AT_HAND))


def _add_words(model: AtHand) -> Callable:
    """The number of words of each text, the sum of their weights, and the words to look up with their number."""

    def prepare() -> Callable:
        is_letter = _letter_table()

        def work(texts: list[str | None]) -> list:
            codes, starts = _letters([t or "" for t in texts], is_letter)
            edge = np.flatnonzero(np.diff((codes != BLANK).astype(np.int8)))
            owner = np.searchsorted(starts, edge[::2] + 1, "right") - 1
            spelled = codes.tobytes().decode("utf-32-le").split()
            number: dict[str, int] = {}
            kind = np.array([number.setdefault(w, len(number)) for w in spelled], np.int64)
            words = list(number)

            # Each word is weighed once, in a row with the others.
            codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
            at = np.arange(1, len(codes) if words else 1)
            contexts = _context_hashes(codes, at - 1)
            has_ratio, ratio = _look_up(model.letters, model.ratios, _letter_hashes(contexts, codes[at]))
            has_context, unseen = _look_up(model.contexts, model.unseen, contexts)
            word = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
            ratios = np.bincount(word, np.where(has_ratio, ratio, unseen), len(words))
            missing = np.bincount(word, ~has_context, len(words)) > (len(codes) if model.complete else 0)

            weights = np.where(missing, 0.0, np.log1p(TOXIC_SHARE * np.expm1(np.minimum(ratios, MOST))))
            listed: list[Counter] = [Counter() for _ in texts]
            for i in np.flatnonzero(missing[kind]).tolist():
                listed[owner[i]][spelled[i]] += 1
            total = np.bincount(owner, weights[kind], len(texts))
            return [np.bincount(owner, minlength=len(texts)), total, [[{"word": w, "n": n} for w, n in counts.items()] for counts in listed]]

        return work

    return prepare


def toxic_signs(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and figure: the log-likelihood ratio of all words of a text, for each of its words.

    The figure is on a scale on which weak and strong insults lie closer together.
    """
    columns = "length long, at_hand double, words array<struct<word:string,n:long>>"
    found = map_texts(docs, _add_words(model.at_hand), columns, keep=keep)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "text-words")
    listed = found.select("row", F.inline("words"))
    # Each word is weighed once, however many texts have it.
    weighed = stored(_weighed(listed.select("word").distinct(), model.letters, model.contexts), "word-weights")
    totals = listed.join(weighed, "word").groupBy("row").agg(F.sum(F.col("n") * F.col("weight")).alias("total"))
    ratio = (F.col("at_hand") + F.coalesce("total", F.lit(0.0))) / (F.col("length") + FEW_WORDS)
    return found.select(*keep, "row", "length", "at_hand").join(totals, "row", "left").select(*keep, F.asinh(10 * ratio).alias("figure"))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, slightly drawn to 0 so that separable labels converge."""
    if not 0 < y.sum() < len(y):
        return 1.0, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design.T * (p * (1 - p))) @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def toxicity_scale(figures: DataFrame, most: int = CALIBRATION_TEXTS) -> Callable[[Column], Column]:
    """Turns figures into probabilities, from rows of doc_id, figure and toxic that no model has counted.

    About ``most`` rows are used at most, drawn by a hash of their ids. Without
    any, an even chance belongs to a text without words.
    """
    labelled = stored(figures.where(F.col("toxic").isin(0, 1)).select("doc_id", "figure", "toxic"), "calibration")
    share = min(1.0, most / max(labelled.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit("scale"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = labelled.where(drawn).select("figure", "toxic").toArrow().sort_by([("figure", "ascending"), ("toxic", "ascending")])
    slope, offset = _fit_line(rows["figure"].to_numpy(), rows["toxic"].to_numpy().astype(float))
    return lambda figure: 1 / (1 + F.exp(-(figure * max(slope, 0.0) + offset)))


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and score, the probability that the whole text of each document is toxic.

    Learns from the documents in ``labels`` (doc_id, toxic): four fifths of the
    texts, chosen by hash, make the models, and the rest relate figures to
    probabilities. A null text, an empty one and one without letters get the
    score of a text whose words say nothing. Repeated rows give repeated results.
    """
    scaling = F.pmod(F.xxhash64(F.lit("fold"), "text"), F.lit(5)) == 0
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # Labels grow with the documents, so they're merged at every size instead of being sent to all tasks.
    model = fit_toxicity(docs.where(~scaling).select("doc_id", "text").join(known.hint("merge"), "doc_id"))
    columns = tuple(dict.fromkeys([*keep, "doc_id", "scaling"]))
    figures = stored(toxic_signs(docs.withColumn("scaling", F.coalesce(scaling, F.lit(False))), model, columns), "toxic-signs")
    scale = toxicity_scale(figures.where("scaling").join(known, "doc_id"))
    return figures.select(*keep, scale(F.col("figure")).alias("score"))
