"""Quality filtering by weak supervision.

Plain rules each vote that a text is good, vote that it is bad, or abstain. No
rule decides alone. Expectation-maximisation over the vote patterns of all
documents estimates how each rule votes on good and on bad texts, and Bayes'
rule then gives every pattern a probability of being good.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import map_texts
from tallyline.sinks.workdir import stored

SYMBOLS = "#*$%&|<>"
NO_LETTERS = re.compile(r"[\W\d_]+")
SPACES = " \t\n\v\f\r"
WINDOW = 5
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_letters long, n_upper long, n_lower long, n_marks long, n_distinct long"
GOOD, ABSTAIN, BAD = 1, 0, -1


def repeated_window_words(codes: np.ndarray, owners: np.ndarray, n_texts: int, window: int = WINDOW) -> np.ndarray:
    """Per text, how many words lie in a window of words that its text holds at least twice.

    ``codes`` are 64-bit word hashes of all texts in a row, ``owners`` the text of each.
    """
    n = len(codes) - window + 1
    if n < 2:
        return np.zeros(n_texts, np.int64)
    mixers = np.random.default_rng(5).integers(1, 2**63, window + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    key = owners[:n].astype(np.uint64) * mixers[window]
    for j in range(window):
        key += codes[j : j + n] * mixers[j]
    whole = np.flatnonzero(owners[:n] == owners[window - 1 :])
    order = whole[np.argsort(key[whole], kind="stable")]
    equal = key[order[1:]] == key[order[:-1]]
    repeated = np.concatenate([order[1:][equal], order[:-1][equal]])
    covered = np.zeros(len(codes), bool)
    for j in range(window):
        covered[repeated + j] = True
    return np.bincount(owners[covered], minlength=n_texts)


def _features() -> Callable:
    def work(texts: list[str | None]) -> list:
        texts = [t or "" for t in texts]
        # bytes.split() cuts at exactly the six ASCII blanks.
        words = [t.encode().split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        codes = np.fromiter((hash(w) for ws in words for w in ws), np.int64, counts.sum()).view(np.uint64)
        owners = np.repeat(np.arange(len(texts)), counts)
        lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in texts]
        cased = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        return [
            counts,
            [len(t) - sum(map(t.count, SPACES)) for t in texts],
            [sum(map(t.count, SYMBOLS)) for t in texts],
            [len(x) - len(set(x)) for x in lines],
            repeated_window_words(codes, owners, len(texts)),
            [len(NO_LETTERS.sub("", t)) for t in texts],
            [np.count_nonzero((c >= 65) & (c <= 90)) for c in cased],
            [np.count_nonzero((c >= 97) & (c <= 122)) for c in cased],
            [t.count("!") + t.count("?") for t in texts],
            [len(set(w)) for w in words],
        ]

    return work


def text_features(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, one row per document. A null text counts as empty."""
    return map_texts(docs, _features, FEATURES)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The vote of each rule over the columns of ``text_features``."""
    n = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    cased = F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    length = chars / n
    never = F.lit(False)
    return {
        "symbols": _vote(F.col("n_symbols") / chars > 0.03, F.col("n_symbols") / chars < 0.005),
        "letters": _vote(F.col("n_letters") / chars < 0.75, F.col("n_letters") / chars > 0.92),
        "capitals": _vote(F.col("n_upper") / cased > 0.4, never),
        "marks": _vote(F.col("n_marks") / n > 0.2, never),
        "repetition": _vote((F.col("n_repeat_words") / n > 0.2) | (n >= 50) & (F.col("n_distinct") / n < 0.2), never),
        "repeated_lines": _vote(F.col("n_dup_lines") * 20 > n, never),
        "word_length": _vote((length < 2.5) | (length > 12), (length > 3.5) & (length < 7)),
        "size": _vote(F.col("n_words") < 10, never),
    }


def fit_vote_model(patterns: np.ndarray, weights: np.ndarray, steps: int = 50) -> np.ndarray:
    """The probability that each vote pattern comes from a good text.

    ``patterns`` has a row per distinct pattern and a column per rule,
    ``weights`` the number of texts with it. Expectation-maximisation starts
    from "bad if any rule says so" and keeps one table of vote frequencies per
    rule and class, with one pseudo-count per entry.
    """
    good = np.where((patterns == BAD).any(1), 0.1, 0.9)
    for _ in range(steps):
        logs = []
        for share in (weights * good, weights * (1 - good)):
            total = np.full(len(weights), np.log(share.sum() + 1))
            for votes in patterns.T:
                seen = np.array([share[votes == v].sum() for v in (BAD, ABSTAIN, GOOD)]) + 1
                total += np.where(votes == ABSTAIN, 0, np.log(seen / seen.sum())[votes + 1])
            logs.append(total)
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every document's counts and ``p_good``, the probability that its text is good.

    The driver sees one row per distinct vote pattern, at most 3 to the power
    of the number of rules, with counts over all documents. Null and empty
    texts have no words, which is a vote against them. Repeated rows count each
    and give repeated results; an empty table gives an empty result.
    """
    votes = rule_votes()
    found = stored(text_features(docs), "quality-features")
    counts = found.groupBy(*[v.cast("int").alias(k) for k, v in votes.items()]).count().collect()
    if not counts:
        return found.withColumn("p_good", F.lit(0.0))
    patterns = np.array([r[:-1] for r in counts], int)
    good = fit_vote_model(patterns, np.array([r[-1] for r in counts], float))
    pattern = F.concat_ws(",", *[v.cast("string") for v in votes.values()])
    chance = found.sparkSession.createDataFrame(
        [(",".join(map(str, p)), float(g)) for p, g in zip(patterns.tolist(), good, strict=True)], "pattern string, p_good double"
    )
    return found.withColumn("pattern", pattern).join(F.broadcast(chance), "pattern").drop("pattern")
