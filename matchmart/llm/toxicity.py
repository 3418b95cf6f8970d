"""Toxicity by a classifier chain: each category's model also sees the ones before it.

The categories are predicted in order. Every model is a logistic regression over the
presence of telling words and the probabilities of the earlier categories. In training,
those probabilities come from models that have not seen the row (out of fold), so a later
model learns how far to trust them.

Every category is a label column. The last one is toxicity itself; those before it, such as the
quality of a text, tell it more about the text. The models are fitted on at most ``SAMPLE_ROWS``
rows of either toxicity label; the prediction reads every whole text.

Defined results: a NULL or empty text has no words and is judged by the models' offsets
alone; very long texts are read whole, in blocks; rows without a toxicity label are not learned
from, and a row without another label is left out of that category's model only; if no row has a
category, its probability is 0 everywhere; repeated rows get equal results. Columns of the input
named like a result are replaced.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOXIC = "toxic"
# Label columns in the order of the chain.
CATEGORIES = ("quality", TOXIC)
SAMPLE_ROWS = 3000
MOST_TERMS = 300
# A term is used if its share differs between the labels by this chi-squared value and it
# occurs in this many sampled texts.
LEAST_CHI_SQUARED, LEAST_TEXTS = 25.0, 5
FOLDS = 5
BLOCK_CHARS = 1 << 18

WORD = regex.compile(r"\p{L}+")


def words_of(text: str | None) -> set[str]:
    """Different lower-cased words, read in blocks."""
    found: set[str] = set()
    start, text = 0, text or ""
    while start < len(text):
        end = start + BLOCK_CHARS
        while end < len(text) and text[end].isalpha():
            end += 1
        found.update(WORD.findall(text[start:end].lower()))
        start = end
    return found


def fit_logistic(rows: np.ndarray, positive: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, the last one the offset, by Newton's method; both labels weigh the same."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights = np.zeros(rows.shape[1])
    if not positive.any():
        weights[-1] = -np.inf
        return weights
    each = np.where(positive, len(rows) / (2 * positive.sum()),
                    len(rows) / (2 * max((~positive).sum(), 1)))
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        chance = probability(rows[:, :-1], weights)
        gradient = rows.T @ (each * (chance - positive)) + ridge * weights
        curve = (rows * (each * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ rows
        weights = weights - np.linalg.solve(curve + np.diag(ridge), gradient)
    return weights


def probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -40, 40)))


@dataclass
class ToxicityChain:
    """Models by category, in the order of the chain."""

    terms: dict[str, int] = field(default_factory=dict)
    models: dict[str, np.ndarray] = field(default_factory=dict)

    def predict(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        rows = np.zeros((len(texts), len(self.terms)))
        for row, text in zip(rows, texts):
            row[[self.terms[w] for w in words_of(text) & self.terms.keys()]] = 1.0
        found = {}
        for name, weights in self.models.items():
            chance = probability(rows, weights)
            found[name] = np.where(chance < 1e-15, 0.0, chance)
            rows = np.hstack([rows, found[name][:, None]])
        return found


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        categories: tuple[str, ...] = CATEGORIES, sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Fit on up to ``sample_rows`` documents of either value of the last category, by a hash of the key.

    ``labels`` has a column of 0 and 1 for each category. A document with several labels has the highest.
    """
    names = [f"_label{i}" for i in range(len(categories))]
    known = labels.where(F.col(key).isNotNull()).groupBy(key).agg(*[
        F.max(c).cast("int").alias(n) for c, n in zip(categories, names)])
    chosen = [known.where(F.col(names[-1]) == value).orderBy(F.xxhash64(key), key).limit(sample_rows)
              for value in (0, 1)]

    @F.arrow_udf("array<string>")
    def words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([sorted(words_of(t.as_py())) for t in texts], pa.list_(pa.string()))

    sample = (documents.select(key, F.col(text).cast("string").alias("text"))
              .join(F.broadcast(chosen[0].union(chosen[1])), key)
              .select(F.xxhash64(key).alias("turn"), *names, words("text").alias("words"))
              .orderBy("turn").limit(2 * sample_rows).toLocalIterator())
    # Texts share most words; each is held once.
    found = [({sys.intern(w) for w in r["words"]}, [r[n] for n in names]) for r in sample]
    values = np.array([row for _, row in found], dtype=float).reshape(-1, len(names))
    return fit_chain([words for words, _ in found], dict(zip(categories, values.T)))


def fit_chain(texts: list[set[str]], labels: dict[str, np.ndarray]) -> ToxicityChain:
    """Fit the models in the order of ``labels``, whose values are 1, 0 or, if unknown, NaN.

    A model sees the telling words of its own category and the probabilities of the earlier ones.
    """
    if not texts:
        return ToxicityChain({}, {name: np.append(np.zeros(i), -np.inf) for i, name in enumerate(labels)})
    telling = {}
    for name, target in labels.items():
        known = np.flatnonzero(~np.isnan(target))
        telling[name] = telling_words([texts[i] for i in known], target[known] == 1)
    chain = ToxicityChain({w: i for i, w in enumerate(dict.fromkeys(w for own in telling.values() for w in own))})
    rows = np.zeros((len(texts), len(chain.terms)))
    for row, words in zip(rows, texts):
        row[[chain.terms[w] for w in words & chain.terms.keys()]] = 1.0
    fold = np.arange(len(texts)) % FOLDS
    for place, (name, target) in enumerate(labels.items()):
        known, positive = ~np.isnan(target), target == 1
        seen = [chain.terms[w] for w in telling[name]] + [len(chain.terms) + i for i in range(place)]

        def fitted(learned: np.ndarray) -> np.ndarray:
            weights = np.zeros(rows.shape[1] + 1)
            weights[[*seen, -1]] = fit_logistic(rows[np.ix_(learned, seen)], positive[learned])
            return weights

        chain.models[name] = fitted(known)
        unseen = np.zeros(len(texts))
        for part in range(FOLDS):
            out = fold == part
            unseen[out] = probability(rows[out], fitted(known & ~out))
        rows = np.hstack([rows, unseen[:, None]])
    return chain


def telling_words(texts: list[set[str]], positive: np.ndarray) -> list[str]:
    """Words whose presence differs most between texts of a category and others (chi-squared)."""
    inside, everywhere = Counter(), Counter()
    for words, belongs in zip(texts, positive):
        everywhere.update(words)
        if belongs:
            inside.update(words)
    total, positives = len(texts), int(positive.sum())
    worth = {}
    for word, count in everywhere.items():
        if LEAST_TEXTS <= count < total and 0 < positives < total:
            apart = inside[word] * total - count * positives
            value = apart * apart * total / (count * (total - count) * positives * (total - positives))
            if value >= LEAST_CHI_SQUARED:
                worth[word] = value
    return sorted(worth, key=lambda w: (-worth[w], w))[:MOST_TERMS]


def predict(df: DataFrame, chain: ToxicityChain, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``toxic`` (boolean) and a probability ``<category>_score`` for each category."""
    shared = df.sparkSession.sparkContext.broadcast(chain)
    names = list(chain.models)

    @F.arrow_udf(f"struct<{', '.join(f'{n}: double' for n in names)}>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = shared.value.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(found[n], pa.float64()) for n in names], names)

    df = df.withColumn("_found", judged(F.col(text).cast("string")))
    df = df.withColumn(TOXIC, F.col("_found")[TOXIC] >= threshold)
    return df.withColumns({f"{n}_score": F.col("_found")[n] for n in names}).drop("_found")
