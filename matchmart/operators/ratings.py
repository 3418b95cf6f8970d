"""Strength ratings: point margins, adjusted for how strong the opponents were.

A team's rating is its mean margin plus the mean rating of its opponents. Within a season these
conditions are a system of linear equations with one unknown per team.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(meetings: np.ndarray) -> np.ndarray:
    """For each team the smallest number of a team that it is linked to, itself included.

    ``meetings`` is the symmetric table of how often two teams met.
    """
    near = (meetings > 0) | np.eye(len(meetings), dtype=bool)
    group = np.arange(len(meetings))
    while True:
        least = np.where(near, group, len(group)).min(axis=1)
        if (least == group).all():
            return group
        group = least


def solve_ratings(meetings: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Ratings that fulfil the conditions, with mean zero in each group of linked teams.

    ``margins`` are the teams' summed margins. The conditions leave a constant per group open; the
    number of a group's teams in the system fixes it.
    """
    group = linked_groups(meetings)
    same = group[:, None] == group[None, :]
    system = np.diag(meetings.sum(axis=1)) - meetings + same
    ratings = np.linalg.solve(system, margins)
    ratings += np.linalg.solve(system, margins - system @ ratings)
    return ratings - (same @ ratings) / same.sum(axis=1)


def season_ratings(sides: DataFrame) -> DataFrame:
    """(season, team_id, games, avg_margin, rating) from rows (season, team_id, opponent_id, margin).

    ``sides`` has a row for each side of every game. The games of two teams in a season are summed up
    first, so the rows that meet in one task are at most the pairs of a season's teams, however many
    games there are.
    """
    pairs = sides.groupBy("season", "team_id", "opponent_id").agg(
        F.count("*").alias("games"), F.sum("margin").alias("margin"))

    def rated(season: pd.DataFrame) -> pd.DataFrame:
        teams = np.unique(season[["team_id", "opponent_id"]])
        own, other = (np.searchsorted(teams, season[c]) for c in ("team_id", "opponent_id"))
        meetings, margins = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
        np.add.at(meetings, (own, other), season["games"])
        np.add.at(margins, own, season["margin"])
        games = meetings.sum(axis=1)
        return pd.DataFrame({"season": season["season"].iloc[0], "team_id": teams, "games": games.astype("int64"),
                             "avg_margin": margins / games, "rating": solve_ratings(meetings, margins).round(6)})

    return pairs.groupBy("season").applyInPandas(
        rated, "season long, team_id long, games long, avg_margin double, rating double")
