"""How game figures decide games: logistic regression on what one side has ahead of the other.

The model is fitted by Newton's method. Each step is one aggregate over all games, for the gradient
and the curvature, so only sums reach the driver, whatever the number of games.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.text import nan_to_null

FIGURES = ("fg_pct", "fg3_pct", "ft_pct", "reb", "ast", "stl", "blk", "tov")
STEPS, TOLERANCE = 25, 1e-8
# Weight of the penalty that keeps the model finite if figures tell winners and losers apart entirely.
PENALTY = 1e-3
# Probabilities stay this far from 0 and 1.
MARGIN = 1e-9


@dataclass
class WinModel:
    """Weights of each figure's lead, in units of its usual size, and of being the home side."""
    home: float
    weights: dict[str, float]
    scales: dict[str, float]

    def probability(self) -> Column:
        """The home side's chance, over columns named as the figures (see ``leads``)."""
        score = F.lit(self.home)
        for figure, weight in self.weights.items():
            score = score + F.col(figure) * (weight / self.scales[figure])
        return F.least(F.greatest(1 / (1 + F.exp(-score)), F.lit(MARGIN)), F.lit(1 - MARGIN))

    def table(self, spark: SparkSession) -> DataFrame:
        """(figure, usual_lead, weight, odds_factor): how a usual lead in each figure multiplies the odds."""
        rows = [(f, self.scales[f], w, float(np.exp(w))) for f, w in self.weights.items()]
        return spark.createDataFrame(rows, "figure string, usual_lead double, weight double, odds_factor double")


def leads(figures: tuple[str, ...] = FIGURES) -> dict[str, Column]:
    """What the home side has ahead of the away side in each figure; 0 if either is missing."""
    return {f: F.coalesce(nan_to_null(F.col(f"{f}_home")) - nan_to_null(F.col(f"{f}_away")), F.lit(0.0)) for f in figures}


def fit(games: DataFrame, label: str, figures: tuple[str, ...] = FIGURES) -> WinModel:
    """Learn from ``games``, which have the figures as columns (see ``leads``) and ``label``, 1 or 0.

    Without games every chance is even.
    """
    spread = games.agg(*(F.sqrt(F.avg(F.col(f) * F.col(f))).alias(f) for f in figures)).first()
    scales = {f: spread[f] or 1.0 for f in figures}
    inputs = [F.lit(1.0), *(F.col(f) / scales[f] for f in figures)]
    size, weights = len(inputs), np.zeros(len(inputs))
    corners = [(i, j) for i in range(size) for j in range(i, size)]
    rows = games.select(F.col(label).cast("double").alias("won"), *(x.alias(f"x{i}") for i, x in enumerate(inputs)))
    for _ in range(STEPS):
        score = sum((F.col(f"x{i}") * float(w) for i, w in enumerate(weights)), F.lit(0.0))
        chance = rows.withColumn("chance", 1 / (1 + F.exp(-score)))
        sums = chance.agg(
            *(F.sum((F.col("won") - F.col("chance")) * F.col(f"x{i}")) for i in range(size)),
            *(F.sum(F.col("chance") * (1 - F.col("chance")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in corners)).first()
        sums = np.array([s or 0.0 for s in sums])
        curvature = np.zeros((size, size))
        for (i, j), value in zip(corners, sums[size:]):
            curvature[i, j] = curvature[j, i] = value
        step = np.linalg.solve(curvature + PENALTY * np.eye(size), sums[:size] - PENALTY * weights)
        weights += step
        if np.abs(step).max() < TOLERANCE:
            break
    return WinModel(float(weights[0]), dict(zip(figures, weights[1:].tolist())), scales)
