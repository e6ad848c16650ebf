"""Word-piece token counts without building the pieces.

Greedy longest-match tokenizing takes the longest vocabulary piece at the start
of what is left of a word. A trie of the pieces with failure links does it in
one pass: each node knows how many tokens its text gives up before the match
goes on elsewhere in the trie.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

from tallyline.llm.texts import map_texts

WORD_START = "▁"
# Word lengths remembered per task.
REMEMBERED = 400_000


class LongestMatch:
    """Token counts of words under greedy longest match.

    A word is matched with ``WORD_START`` before it. A character that is no
    piece by itself counts as its UTF-8 bytes where no longer piece covers it.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        tokens = [0]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    tokens.append(0)
                node = self.next[node][c]
            tokens[node] = 1
        for c, node in self.next[0].items():
            tokens[node] = tokens[node] or len(c.encode())
        self.fail, self.popped = [0] * len(tokens), tokens
        queue = deque(self.next[0].values())
        while queue:
            node = queue.popleft()
            for c, child in self.next[node].items():
                if not tokens[child]:
                    self.popped[child], self.fail[child] = self._leave(node, c)
                queue.append(child)

    def _leave(self, node: int, c: str) -> tuple[int, int]:
        """Tokens given up, and the node reached, when ``c`` follows the text of ``node`` but not in one piece."""
        count = self.popped[node]
        node = self.fail[node]
        while node and c not in self.next[node]:
            count += self.popped[node]
            node = self.fail[node]
        return (count, self.next[node][c]) if c in self.next[node] else (count + len(c.encode()), 0)

    def count(self, word: str) -> int:
        """The number of tokens of ``word``."""
        node = total = 0
        for c in WORD_START + word:
            child = self.next[node].get(c)
            if child is None:
                count, child = self._leave(node, c)
                total += count
            node = child
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


class _Counts(dict):
    def __init__(self, matcher: LongestMatch):
        super().__init__()
        self.matcher = matcher

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = self.matcher.count(word.decode())
        return n


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text.

    Words are what ASCII blanks separate. ``pieces`` is the vocabulary, with
    ``WORD_START`` at the head of pieces that begin a word. A null or empty
    text has no words and no tokens. Repeated rows give repeated results.
    """

    def prepare() -> Callable:
        counts = _Counts(LongestMatch(pieces))

        def work(texts: list[str | None]) -> list:
            words = [(t or "").encode().split() for t in texts]
            return [np.array([len(w) for w in words]), np.array([sum(map(counts.__getitem__, w)) for w in words])]

        return work

    return map_texts(docs, prepare, "n_words long, n_tokens long")
