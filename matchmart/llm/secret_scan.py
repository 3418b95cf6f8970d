"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are assignments to names such as ``password``, access key ids and long hex
strings. Every other unbroken string of ``MIN_LENGTH`` or more key characters is tested:
its encoding is inferred (hexadecimal, base32 or base64), and three tests compare it with
ordinary text and with random strings:

* a chi-squared test of how evenly the encoding's alphabet is used,
* a runs test of how often letters, capitals and digits take turns,
* a serial-correlation test, which rules out counted and repeated strings.

The joint p-value of the first two, of text looking so random, decides under false-discovery
control over the strings of all documents. Strings are judged among others of like length, since short ones offer less
evidence and are more frequent.

Defined results: NULL counts as an empty text, which has no spans; repeated rows get equal
spans; very long texts are read whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that hold secrets, with their values; access key ids; hexadecimal strings.
ASSIGN = re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
MIN_SECRET = 12

MIN_LENGTH = 12
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % MIN_LENGTH)
LENGTH_CLASSES = (MIN_LENGTH, 20, 28, 40, 64, 128)
FALSE_DISCOVERY_RATE = 0.01
BINS_PER_DECADE, MOST_DECADES = 10, 30

# Encodings by their alphabets, the narrowest first.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
# How ordinary text differs from random strings: its letters' distance from even use (the
# chi-squared distance per character), and how often it changes the kind of character.
TEXT_DISTANCE = {16: 0.6, 32: 1.1, 66: 3.2}
TEXT_CHANGES = 0.2
# Neighbours in random strings correlate by fewer standard errors than this.
MOST_CORRELATION = 3.0


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def text_p_value(string: str) -> float:
    """How likely ordinary text is to look at least as random as ``string``."""
    string = string.rstrip("=")
    size = len(string)
    alphabet = next((a for a in ENCODINGS if set(string) <= set(a)), ENCODINGS[-1])
    symbols, distance = len(alphabet), TEXT_DISTANCE[len(alphabet)]
    even = size / symbols
    spread = sum((n - even) ** 2 for n in Counter(string).values()) / even
    spread += (symbols - len(set(string))) * even
    centre = symbols - 1 + size * distance
    uniform = _upper_tail((centre - spread) / math.sqrt(2 * (symbols - 1 + 2 * size * distance)))

    kinds = [c.isdigit() + 2 * c.isupper() + 4 * (not c.isalnum()) for c in string]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    usual = (size - 1) * TEXT_CHANGES
    runs = _upper_tail((changes - 0.5 - usual) / math.sqrt(usual * (1 - TEXT_CHANGES)))

    places = [alphabet.index(c) for c in string]
    mean = sum(places) / size
    total = sum((p - mean) ** 2 for p in places)
    serial = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:]))
    correlation = min(abs(serial / total), 0.999) if total else 0.999
    if math.atanh(correlation) * math.sqrt(size - 3) > MOST_CORRELATION:
        return 1.0

    # Fisher's method for two p-values: chi-squared with four degrees of freedom.
    half = -math.log(max(uniform, 1e-300)) - math.log(max(runs, 1e-300))
    return math.exp(-half) * (1 + half)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of the known forms, leftmost matches of each kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_SECRET]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _length_class(size: int) -> int:
    return sum(size >= least for least in LENGTH_CLASSES) - 1


def _bin(p: float) -> int:
    """Tenths of decades below one: the higher, the less likely as ordinary text."""
    return min(int(-math.log10(max(p, 1e-300)) * BINS_PER_DECADE), MOST_DECADES * BINS_PER_DECADE)


def _tested(text: str, known: list) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length class, bin) of strings outside the known spans, which are sorted."""
    place, covered = 0, 0
    for match in STRING.finditer(text):
        start, end = match.span()
        while place < len(known) and known[place][0] < end:
            covered = max(covered, known[place][2])
            place += 1
        if covered <= start:
            yield start, end, _length_class(end - start), _bin(text_p_value(match[0]))


def discovery_bins(df: DataFrame, text: str = "text",
                   rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Per length class, the first bin whose strings are reported (Benjamini and Hochberg).

    The driver sees one count per class and bin, whatever the size of the corpus.
    """
    @F.arrow_udf("array<int>")
    def tested(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[c * 1000 + b for _, _, c, b in _tested(t, known_spans(t))]
                            for t in (x.as_py() or "" for x in texts)], pa.list_(pa.int32()))

    counts = (df.select(F.explode(tested(F.col(text).cast("string"))).alias("at"))
              .groupBy("at").count().collect())
    found: dict[int, Counter] = {}
    for row in counts:
        found.setdefault(row["at"] // 1000, Counter())[row["at"] % 1000] = row["count"]
    return {c: first for c, bins in found.items()
            if (first := _first_bin(bins, rate)) is not None}


def _first_bin(bins: Counter, rate: float) -> int | None:
    total, below, first = sum(bins.values()), 0, None
    for place in sorted(bins, reverse=True):
        below += bins[place]
        if 10 ** (-place / BINS_PER_DECADE) * total <= rate * below:
            first = place
    return first


def scan(df: DataFrame, text: str = "text", out: str = "secrets",
         first_bins: dict[int, int] | None = None) -> DataFrame:
    """Add ``out``: an array of (start, kind, end) in order; positions are characters.

    ``first_bins`` comes from ``discovery_bins`` over the corpus the documents belong to;
    by default it is computed from ``df``.
    """
    chosen = discovery_bins(df, text) if first_bins is None else first_bins

    @F.arrow_udf("array<struct<start: int, kind: string, end: int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()),
                                   ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in
                             spans_of(t.as_py() or "", chosen)] for t in texts], kind)

    return df.withColumn(out, found(F.col(text).cast("string")))


def spans_of(text: str, first_bins: dict[int, int]) -> list[tuple[int, int, int]]:
    known = known_spans(text)
    return sorted(known + [(s, 3, e) for s, e, c, b in _tested(text, known)
                           if b >= first_bins.get(c, 1000)])


def redact(df: DataFrame, text: str = "text", mask: str = "[SECRET]",
           first_bins: dict[int, int] | None = None) -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping spans become one mask."""
    chosen = discovery_bins(df, text) if first_bins is None else first_bins

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([masked_text(t.as_py(), chosen, mask) for t in texts], pa.string())

    return df.withColumn(text, masked(F.col(text).cast("string")))


def masked_text(text: str | None, first_bins: dict[int, int], mask: str) -> str | None:
    if not text:
        return text
    parts, done = [], 0
    for start, _, end in spans_of(text, first_bins):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]
