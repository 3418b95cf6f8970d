"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie with failure links. When no piece goes on with the next byte,
the link leads to the rest that is still open after the longest pieces before it are taken,
and the node holds how many pieces those are. So every byte is read once, whatever the
vocabulary, and the count is the sum of the numbers passed.

Texts are split as the vocabulary's pattern says; repeated words are counted once.

Defined results: a NULL or empty text has no tokens; a byte that no piece starts with counts
as one token; repeated rows get equal results.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.byte_bpe import CACHED_LENGTH, CACHED_PIECES, SPLIT_PATTERN, text_blocks


class PieceCounter:
    """The automaton; node 0 is the root."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}
        self.link, self.taken = [0], [0]
        ends, parents = {0}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                place = node << 8 | byte
                if place not in self.next:
                    self.next[place] = len(self.link)
                    self.link.append(0)
                    self.taken.append(0)
                    parents.append((len(self.link) - 1, node, byte, len(parents) + 1))
                node = self.next[place]
            ends.add(node)
        depth = [0] * len(self.link)
        for node, parent, _, _ in parents:
            depth[node] = depth[parent] + 1
        for node, parent, byte, _ in sorted(parents, key=lambda p: depth[p[0]]):
            if node in ends or parent == 0:
                self.taken[node] = 1
            else:
                # The parent's pieces are taken, and more until the byte fits the open rest.
                self.link[node], more = self._step(self.link[parent], byte)
                self.taken[node] = self.taken[parent] + more

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """The node after one more byte, and the pieces taken on the way."""
        taken = 0
        while (found := self.next.get(node << 8 | byte)) is None:
            if node == 0:
                return 0, taken + 1
            taken += self.taken[node]
            node = self.link[node]
        return found, taken

    def count(self, data: bytes) -> int:
        node = total = 0
        following = self.next
        for byte in data:
            found = following.get(node << 8 | byte)
            if found is None:
                found, taken = self._step(node, byte)
                total += taken
            node = found
        while node:
            total += self.taken[node]
            node = self.link[node]
        return total


class TextCounter:
    def __init__(self, pieces: Iterable[bytes], pattern: str):
        self.counter, self.split = PieceCounter(pieces), regex.compile(pattern)
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        total, known = 0, self.known
        for block in text_blocks(text):
            for piece in self.split.findall(block):
                found = known.get(piece)
                if found is None:
                    found = self.counter.count(piece.encode())
                    if len(piece) <= CACHED_LENGTH:
                        if len(known) > CACHED_PIECES:
                            known.clear()
                        known[piece] = found
                total += found
        return total


@functools.lru_cache(maxsize=2)
def _text_counter(pieces: tuple[bytes, ...], pattern: str) -> TextCounter:
    return TextCounter(pieces, pattern)


def count_tokens(df: DataFrame, pieces: Iterable[bytes], text: str = "text",
                 out: str = "n_tokens", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``out``, the number of pieces that greedy longest match cuts ``text`` into.

    ``pieces`` is the vocabulary; it is broadcast, and its size does not depend on the data.
    A column named ``out`` is replaced.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(tuple(pieces))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _text_counter(vocabulary.value, pattern)
        for texts in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return df.withColumn(out, counted(F.col(text).cast("string")))
