"""Byte-level BPE: token ids and character offsets of whole texts, and texts back from ids.

The vocabulary is a rank file (base64 token and rank per line). The driver turns it into
a ``tokenizers`` model once and broadcasts it; its size is that of the vocabulary. Every
text is split into words and these, by the vocabulary's pattern, into pieces; the model
merges each new piece once, so repeated words cost a dictionary lookup.

Defined results: a NULL or empty text has no tokens and decodes to no bytes; repeated
rows get equal results; a column that already has an output's name is replaced.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from matchmart.llm.batches import add_columns, lists

# The split pattern of the public byte-level BPE rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
BLOCK_CHARS = 1 << 18
CACHED_PIECES = 200_000
CACHED_LENGTH = 1000
SPACE_AFTER_SPACE = re.compile(r"\s ")


def byte_characters() -> list[str]:
    """One printable character per byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b if b in printable else next(spare)) for b in range(256)]


TO_CHARACTER = dict(enumerate(byte_characters()))
TO_BYTE = {ord(c): b for b, c in TO_CHARACTER.items()}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_CHARACTER)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def model_json(ranks: dict[bytes, int]) -> str:
    """A tokenizers model that joins the same neighbours, in the same order, as the ranks do.

    Any two neighbours whose join is a token may merge, the lowest rank first; a piece that
    is a token itself is never split.
    """
    merges = [(as_characters(token[:cut]), as_characters(token[cut:]))
              for token in sorted(ranks, key=ranks.get) for cut in range(1, len(token))
              if token[:cut] in ranks and token[cut:] in ranks]
    vocabulary = {as_characters(token): rank for token, rank in ranks.items()}
    return Tokenizer(BPE(vocabulary, merges, ignore_merges=True)).to_str()


def text_blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """The text in blocks of about ``size`` characters, cut only where no piece can cross.

    A space after a visible character always starts a new piece.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class Codec:
    """Encodes and decodes with one model; keeps the ids of short pieces it has met."""

    def __init__(self, model: str):
        self.merges = Tokenizer.from_str(model).model
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        names = Tokenizer.from_str(model).get_vocab()
        self.token_bytes = [b""] * (max(names.values(), default=-1) + 1)
        for name, token in names.items():
            self.token_bytes[token] = name.translate(TO_BYTE).encode("latin-1")
        self.token_lengths = np.array([len(b) for b in self.token_bytes], dtype=np.int64)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(self._block(block) for block in text_blocks(text))

    def _block(self, text: str) -> bytes:
        """Looks up words with the space before them; only new ones are split and merged."""
        words = self._words(text)
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        new = [w for w in set(words) if w not in known]
        for word in new:
            ids = b""
            for piece in self.split.findall(word):
                found = known.get(piece)
                if found is None:
                    merged = self.merges.tokenize(as_characters(piece.encode()))
                    found = known[piece] = array("I", [t.id for t in merged]).tobytes()
                ids += found
            known[word] = ids
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > CACHED_LENGTH:
                known.clear()
                break
        return ids

    def _words(self, text: str) -> list[str]:
        """Parts that are encoded alike alone: a space after a visible character starts one."""
        if SPACE_AFTER_SPACE.search(text):
            return self.split.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + word for word in others]]

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and next character of every token; parts of one character share its place."""
        if not len(ids):
            return ids, ids
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.token_lengths[ids])
        return character[ends - self.token_lengths[ids]], character[ends - 1] + 1

    def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def token_texts(self, ids) -> list[str]:
        """The text that each token completes: a split character goes to its last token."""
        import codecs
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        return [reader.decode(self.token_bytes[i]) for i in ids]


@functools.lru_cache(maxsize=2)
def codec(model: str) -> Codec:
    return Codec(model)


def load_model(spark: SparkSession, ranks_path: str):
    """The model of a rank file as a broadcast variable, for ``encode`` and ``decode``."""
    return spark.sparkContext.broadcast(model_json(read_ranks(ranks_path)))


def encode(df: DataFrame, model, text: str = "text", out: str = "token_ids",
           offsets: bool = False, packed: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Add ``out``, the token ids of ``text``.

    With ``offsets``, also ``<out>_start`` and ``<out>_end``: the characters of the text
    that each token covers, end exclusive. With ``packed``, also ``<out>_packed``: the ids
    as little-endian unsigned 32-bit integers in one binary value. ``keep`` limits the other
    columns returned.
    """
    fields = f"{out} array<int>"
    fields += f", {out}_start array<int>, {out}_end array<int>" if offsets else ""
    fields += f", {out}_packed binary" if packed else ""

    def encoded(texts: pa.Array) -> list[pa.Array]:
        use = codec(model.value)
        values = [t.as_py() or "" for t in texts]
        data = [use.encode(t) for t in values]
        ids = [np.frombuffer(d, dtype="<i4") for d in data]
        columns = [lists(ids, pa.int32())]
        if offsets:
            columns += [lists(x, pa.int32()) for x in zip(*map(use.offsets, values, ids))]
        return columns + ([pa.array(data, pa.binary())] if packed else [])

    return add_columns(df, text, fields, encoded, keep)


def decode(df: DataFrame, model, ids: str = "token_ids", out: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``out``, the bytes that ``ids`` stand for.

    Bytes and not text, since a list that was cut may end inside a character; casting them
    to text is safe for the ids of a whole text.
    """
    def decoded(values: pa.Array) -> list[pa.Array]:
        use = codec(model.value)
        return [pa.array([use.decode(v.as_py() or ()) for v in values], pa.binary())]

    return add_columns(df, ids, f"{out} binary", decoded, keep)
