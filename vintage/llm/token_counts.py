"""Greedy word-piece counts in linear time.

A word is cut into pieces by always taking the longest vocabulary entry that comes next. The
vocabulary is a trie whose nodes know where to go on when no longer entry matches (the failure
link) and how many pieces are complete by then. Counting therefore reads every byte once and
builds no pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from vintage.llm.bpe import parse_ranks

REMEMBERED_WORDS = 200_000


class PieceCounter(dict):
    """Counts the pieces of words; frequent words are looked up instead of read again.

    A byte that starts no vocabulary entry is a piece of its own.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in {*vocabulary, *(bytes([b]) for b in range(256))}:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][byte]
            ends[node] = bool(piece)
        # fail[n]: the node for what is left of n's text after its first pieces; popped[n]: their number.
        self.fail, self.popped = [0] * len(ends), [0] * len(ends)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                if ends[node]:
                    self.popped[node] = 1
                else:
                    at, popped = self.fail[parent], self.popped[parent]
                    while byte not in self.next[at]:
                        at, popped = self.fail[at], popped + self.popped[at]
                    self.fail[node], self.popped[node] = self.next[at][byte], popped
                queue.append(node)

    def count(self, word: bytes) -> int:
        node = pieces = 0
        for byte in word:
            while byte not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.next[node][byte]
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces

    def __missing__(self, word: bytes) -> int:
        pieces = self.count(b" " + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = pieces
        return pieces


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> PieceCounter:
    return PieceCounter(parse_ranks(ranks))


def count_pieces(text: Column, ranks: bytes) -> Column:
    """How many vocabulary pieces the words of ``text`` take; 0 for null and empty texts.

    ``ranks`` is the content of a rank file. Words are what ASCII white space separates, and are
    looked up with a space before them, as the vocabulary has them.
    """

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(ranks)
        for batch in texts:
            yield pd.Series([sum(map(counter.__getitem__, t.encode("utf-8", "replace").split())) for t in batch], dtype="int64")

    return of(F.coalesce(text, F.lit("")))
