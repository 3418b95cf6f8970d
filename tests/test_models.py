"""Season ratings and the win model: their defining conditions, and quality on later seasons."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from matchmart.operators import ratings, win_model
from matchmart.plans import models


def test_conditions_hold_in_two_groups_of_teams(spark):
    # Teams 1 to 4 and 11 to 13 never meet across the groups.
    games = [(1, 2, 7), (2, 3, -3), (3, 1, 10), (3, 4, 1), (4, 1, 2), (4, 1, 30), (11, 12, 5), (12, 13, 8)]
    meetings, margins = np.zeros((7, 7)), np.zeros(7)
    place = {team: i for i, team in enumerate([1, 2, 3, 4, 11, 12, 13])}
    for a, b, margin in games:
        for own, other, sign in ((a, b, 1), (b, a, -1)):
            meetings[place[own], place[other]] += 1
            margins[place[own]] += sign * margin
    found = ratings.solve_ratings(meetings, margins)
    played = meetings.sum(axis=1)
    assert np.abs(found - margins / played - meetings @ found / played).max() < 1e-9
    assert abs(found[:4].sum()) < 1e-9 and abs(found[4:].sum()) < 1e-9
    rows = [(2000, own, other, float(m)) for a, b, margin in games for own, other, m in ((a, b, margin), (b, a, -margin))]
    table = ratings.season_ratings(spark.createDataFrame(rows, "season long, team_id long, opponent_id long, margin double"))
    assert {r["team_id"]: r["rating"] for r in table.collect()} == {t: round(found[i], 6) for t, i in place.items()}


def test_season_ratings_of_a_league(spark, sf001):
    found = defaultdict(list)
    for r in models.season_strength_ratings_job(spark, sf001).collect():
        found[r["season"]].append(r)
    assert len(found) > 50
    for rows in found.values():
        assert len(rows) == len({r["team_id"] for r in rows}) <= 30
        assert abs(sum(r["rating"] for r in rows)) < 1e-4
        assert abs(sum(r["games"] * r["avg_margin"] for r in rows)) < 1e-6


def test_win_model_on_later_seasons(spark, sf001, scratch):
    rows = models.win_model_from_box_score(spark, sf001, scratch).collect()
    assert len(rows) > 500 and {r["season"] >= 2015 for r in rows} == {True}
    right = np.mean([(r["win_probability"] > 0.5) == (r["home_won"] == 1) for r in rows])
    loss = -np.mean([math.log(r["win_probability"] if r["home_won"] else 1 - r["win_probability"]) for r in rows])
    assert right >= 0.75 and loss <= 0.5, (right, loss)
    weights = {r["figure"]: r["weight"] for r in spark.read.parquet(f"{scratch}/figure_weights").collect()}
    assert weights.keys() == set(win_model.FIGURES) and weights["fg_pct"] > 0


def test_model_recovers_made_up_weights(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(4000, 2))
    won = draw.random(4000) < 1 / (1 + np.exp(-(0.5 + 2 * values[:, 0] - values[:, 1])))
    games = spark.createDataFrame([(float(a), float(b), int(w)) for (a, b), w in zip(values, won)], "a double, b double, won int")
    model = win_model.fit(games, "won", ("a", "b"))
    assert abs(model.home - 0.5) < 0.15
    assert abs(model.weights["a"] / model.scales["a"] - 2) < 0.25 and abs(model.weights["b"] / model.scales["b"] + 1) < 0.2
    parted = win_model.fit(games.selectExpr("a", "int(a > 0) AS won"), "won", ("a",))
    assert math.isfinite(parted.weights["a"])
    assert win_model.fit(games.limit(0), "won", ("a", "b")).weights == {"a": 0.0, "b": 0.0}
