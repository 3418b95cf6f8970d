"""Reshaping wide home/away tables into one row per team and game.

The unpivot is ``inline(array(struct, struct))``: one scan of the wide table, no
union of two scans and no shuffle; repeated rows and all-NULL sides are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.text import nan_to_null

SIDES = ("home", "away")


def unpivot_sides(df: DataFrame, shared: list[str], paired: list[str], label: str = "side",
                  labels: dict[str, str] | None = None,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """Turn ``<col>_home`` / ``<col>_away`` twins into two labelled rows per input row.

    ``shared`` columns are copied to both rows; ``paired`` names the unsuffixed
    measures; ``labels`` maps each side to its label value; ``rename`` renames
    unsuffixed measures on output. Missing suffixed columns become NULL.
    """
    labels = labels or {s: s for s in SIDES}
    rename = rename or {}
    present = set(df.columns)

    def side_struct(side: str) -> Column:
        fields = [F.col(c).alias(c) for c in shared]
        fields.append(F.lit(labels[side]).alias(label))
        for p in paired:
            src = f"{p}_{side}"
            value = F.col(src) if src in present else F.lit(None)
            fields.append(value.alias(rename.get(p, p)))
        return F.struct(*fields)

    return df.select(F.inline(F.array(*[side_struct(s) for s in SIDES])))


def game_sides_long(game: DataFrame) -> DataFrame:
    """Clean wide game table -> one row per game and side ('home', 'away'), nothing dropped."""
    return unpivot_sides(
        game, ["game_id", "season_id", "game_date", "season_type"],
        ["team_id", "team_abbreviation", "team_name", "matchup", "wl", "pts", "reb", "ast",
         "plus_minus"])


def team_games(game: DataFrame) -> DataFrame:
    """Team-game rows as the analysis reads them.

    Columns game_id, game_date, season_id, team_id, pts, win, fg_pct, tov, is_home,
    year. ``win`` is true exactly when wl is 'W' (NULL is a loss); NaN counts as NULL
    in the doubles; rows whose pts is NULL are dropped.
    """
    rows = unpivot_sides(game, ["game_id", "game_date", "season_id"],
                         ["team_id", "pts", "wl", "fg_pct", "tov"], label="is_home",
                         labels={"home": 1, "away": 0})
    return (rows
            .select("game_id", "game_date", "season_id", "team_id",
                    nan_to_null(F.col("pts")).alias("pts"),
                    F.col("wl").eqNullSafe("W").alias("win"),
                    nan_to_null(F.col("fg_pct")).alias("fg_pct"),
                    nan_to_null(F.col("tov")).alias("tov"),
                    F.col("is_home").cast("int").alias("is_home"),
                    F.year("game_date").alias("year"))
            .filter(F.col("pts").isNotNull()))


def opponent_points(game: DataFrame) -> DataFrame:
    """(team_id, opp_pts): each game row pairs each side's team with the other side's points.

    Own points are not looked at, so a row whose own score is missing still counts.
    """
    return game.select(F.inline(F.array(
        F.struct(F.col("team_id_home").alias("team_id"),
                 nan_to_null(F.col("pts_away")).alias("opp_pts")),
        F.struct(F.col("team_id_away").alias("team_id"),
                 nan_to_null(F.col("pts_home")).alias("opp_pts")))))
