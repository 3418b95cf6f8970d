"""Language identification in two steps: first the family, then the language within it.

Texts become counts of hashed letter groups (one to three neighbouring letters of a word).
One linear classifier per family against the rest picks the family; inside it, one linear
support vector machine for each pair of languages votes, so closely related languages are
told apart by what separates just those two. The models are fitted on a bounded sample of
labelled rows (``SAMPLE_PER_LANGUAGE``); the prediction reads every whole text.

Defined results: a text that is NULL or has no letter gets ``und`` with score 0; rows with
a NULL language are not learned from; with one learned language everything else gets it,
with none (an empty table) every text gets ``und``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 400
BUCKETS = 4096
BLOCK_CHARS = 1 << 18
DRAWS = 1_000_000

# Families of closely related languages (ISO 639-1). Any other language stands alone.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "pt", "it", "ca", "gl", "oc", "ro"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indic": ("hi", "ur", "mr", "ne", "bn", "pa", "gu"),
    "semitic": ("ar", "he", "mt", "am"),
    "uralic": ("fi", "et", "hu"),
}

LETTERS = regex.compile(r"\p{L}")


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed letter groups; all zero without letters."""
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text), BLOCK_CHARS):
        block = text[start:start + BLOCK_CHARS].lower()
        points = np.frombuffer(block.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32)
        # Letters keep their code; all else becomes one word boundary.
        letter = (points >= 0x80) | ((points >= 0x61) & (points <= 0x7A))
        points = np.where(letter, points, 0)
        points = np.concatenate([[0], points, [0]]).astype(np.uint32)
        points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
        one = points * np.uint32(0x9E3779B1)
        two = one[:-1] * np.uint32(31) + one[1:]
        three = two[:-1] * np.uint32(31) + one[2:]
        for group in (one[points != 0], two, three):
            mixed = (group ^ (group >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1.0))


def fit_linear(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-3,
               steps: int = 150) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss; the last column of ``rows`` is 1.

    Accelerated gradient descent with equal total weight for both classes; the step follows
    from the other columns having length one.
    """
    target = np.where(positive, 1.0, -1.0).astype(rows.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1),
                     0.5 / max((~positive).sum(), 1)).astype(rows.dtype)
    weights = ahead = np.zeros(rows.shape[1], dtype=rows.dtype)
    for step in range(steps):
        slack = np.maximum(0.0, 1.0 - target * (rows @ ahead))
        gradient = penalty * ahead - 2.0 * rows.T @ (share * slack * target)
        moved = ahead - gradient / (4.0 + penalty)
        ahead, weights = moved + step / (step + 3.0) * (moved - weights), moved
    return weights


@dataclass
class LanguageModel:
    """Family classifiers, and one classifier per pair of languages of a family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: dict[str, np.ndarray] = field(default_factory=dict)
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families or not LETTERS.search(text):
            return UNDETERMINED, 0.0
        row = np.append(features(text), 1.0)
        family, score = next(iter(self.families)), 1.0
        if self.family_weights:
            margins = {name: float(row @ w) for name, w in self.family_weights.items()}
            family = max(margins, key=margins.get)
            score = _share(margins[family])
        members = self.families[family]
        votes = dict.fromkeys(members, 0.0)
        for first, second in itertools.combinations(members, 2):
            likely = _share(float(row @ self.pair_weights[first, second]))
            votes[first] += likely
            votes[second] += 1.0 - likely
        best = max(votes, key=votes.get)
        if len(members) > 1:
            score *= votes[best] / (len(members) - 1)
        return best, score


def _share(margin: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(3.0 * margin, -30.0, 30.0))))


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each language, chosen by a hash of the row."""
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text"),
                           F.pmod(F.xxhash64(key, text), F.lit(DRAWS)).alias("turn"))
    rows = rows.where("language IS NOT NULL AND text IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    # A little more than the sample is drawn by hash where the texts lie, then cut to size.
    drawn = F.lit(False)
    for name, size in sizes.items():
        most = int(min(1.0, 1.3 * per_language / size) * DRAWS)
        drawn |= (F.col("language") == name) & (F.col("turn") < most)
    rows = rows.where(drawn).limit(2 * per_language * max(len(sizes), 1))

    @F.arrow_udf("binary")
    def vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t.as_py()).astype("<f4").tobytes() for t in texts], pa.binary())

    found = rows.select("language", "turn", vector("text").alias("row")).toPandas()
    found = found.sort_values(["language", "turn"]).groupby("language").head(per_language)
    model = LanguageModel()
    if found.empty:
        return model
    names = found["language"].to_numpy(dtype=object)
    table = np.ones((len(found), BUCKETS + 1), dtype=np.float32)
    for place, row in enumerate(found.pop("row")):
        table[place, :-1] = np.frombuffer(row, dtype="<f4")
    for name in sorted(set(names)):
        model.families.setdefault(family_of(name), []).append(name)
    families = np.array([family_of(name) for name in names], dtype=object)
    if len(model.families) > 1:
        model.family_weights = {f: fit_linear(table, families == f) for f in model.families}
    for members in model.families.values():
        for pair in itertools.combinations(members, 2):
            own = np.isin(names, pair)
            model.pair_weights[pair] = fit_linear(table[own], names[own] == pair[0])
    return model


def predict(df: DataFrame, model: LanguageModel, text: str = "text",
            language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add ``language`` and ``score`` (0 to 1); columns of these names are replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return (df.withColumn("_found", identified(F.col(text).cast("string")))
            .withColumn(language, F.col("_found.language"))
            .withColumn(score, F.col("_found.score")).drop("_found"))


def held_out(key: str) -> Column:
    """One fifth of the rows, by a checksum of the key's text, kept from the fit for testing."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))
