"""Per-team metrics, composite score and the business questions built on them.

All per-team metrics come from one ``groupBy(team_id)`` over the team-game rows,
so the game table is scanned once and aggregated partially on every executor
before the shuffle; a team holding a large share of the rows only enlarges map-side
partial aggregates. The latest year is a one-row scalar subquery over a pruned scan;
the scaling bounds and ranks are windows over team-level frames, whose size is
bounded by the team dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.text import nan_to_null
from matchmart.operators.reshape import opponent_points
from matchmart.operators.sequence import longest_true_runs

RECENT_YEARS = 10          # "recent" = latest year and the ten before it
MIN_GAMES = 10             # eligible teams have strictly more games than this
# Composite score weights, over the min-max scaled metrics of the eligible teams.
SCORE_WEIGHTS = {"winrate": 0.4, "momentum": 0.2, "fg_pct": 0.2,
                 "opp_pts_inverse": 0.1, "consistency_inverse": 0.1}
SCALED_METRICS = ("winrate", "momentum", "fg_pct", "opp_pts", "ppg_std", "win_std")
# Values an eligible team must have.
ELIGIBILITY_REQUIRED = ["full_name", "abbreviation", "winrate", "ppg", "fg_pct", "tov"]


def _win01(col: str = "win") -> Column:
    return F.col(col).cast("int").cast("double")


def latest_year(team_games: DataFrame) -> Column:
    """The largest non-NULL year among all team-game rows, as a scalar subquery."""
    return team_games.agg(F.max("year")).scalar()


def filter_eligible(df: DataFrame, required: list[str], min_games: int) -> DataFrame:
    """Rows with every ``required`` column present and strictly more than ``min_games`` games."""
    return df.dropna(subset=required).filter(F.col("games") > min_games)


def distinct_games(rows: DataFrame) -> DataFrame:
    """(team_id, games): different non-NULL game ids per team.

    Counted apart from the other metrics: a distinct count beside them would carry all
    their partial results through a shuffle by team and game.
    """
    return rows.select("team_id", "game_id").distinct().groupBy("team_id").agg(
        F.count("game_id").alias("games"))


def _named(team_games: DataFrame) -> DataFrame:
    return team_games.filter(F.col("team_id").isNotNull())


def team_metrics(team_games: DataFrame) -> DataFrame:
    """games (distinct game_id), winrate, ppg, fg_pct, tov per non-NULL team_id."""
    rows = _named(team_games)
    means = rows.groupBy("team_id").agg(
        F.avg(_win01()).alias("winrate"),
        F.avg("pts").alias("ppg"),
        F.avg("fg_pct").alias("fg_pct"),
        F.avg("tov").alias("tov"))
    return distinct_games(rows).join(means, "team_id")


def points_allowed(game: DataFrame) -> DataFrame:
    """Mean opponent points per team over every game row, own score missing or not."""
    return (opponent_points(game).filter(F.col("team_id").isNotNull())
            .groupBy("team_id").agg(F.avg("opp_pts").alias("opp_pts")))


def _recent(year_max: Column, years: int = RECENT_YEARS) -> Column:
    return F.col("year") >= year_max - years


def team_momentum(team_games: DataFrame, years: int = RECENT_YEARS) -> DataFrame:
    """winrate, winrate_recent (last ``years``+1 calendar years) and their difference."""
    y = latest_year(team_games)
    return (_named(team_games).groupBy("team_id")
            .agg(F.avg(_win01()).alias("winrate"),
                 F.avg(F.when(_recent(y, years), _win01())).alias("winrate_recent"))
            .withColumn("momentum", F.col("winrate_recent") - F.col("winrate")))


def team_volatility(team_games: DataFrame) -> DataFrame:
    """Sample standard deviations of points and of the win flag (NULL for one row)."""
    return _named(team_games).groupBy("team_id").agg(
        F.stddev_samp("pts").alias("ppg_std"),
        F.stddev_samp(_win01()).alias("win_std"))


def team_age(team_games: DataFrame) -> DataFrame:
    """first_year played and age = latest year in the data - first_year."""
    y = latest_year(team_games)
    return (_named(team_games).groupBy("team_id").agg(F.min("year").alias("first_year"))
            .filter(F.col("first_year").isNotNull())
            .select("team_id", F.col("first_year").cast("int").alias("first_year"),
                    (y - F.col("first_year")).cast("int").alias("age")))


def team_summary(game: DataFrame, team: DataFrame, years: int = RECENT_YEARS,
                 min_games: int = MIN_GAMES) -> DataFrame:
    """Eligible teams with names and every per-team metric, from one scan and one aggregate.

    Each game row is unpivoted once into its two sides, each carrying the other side's
    points, so points allowed (which also counts rows whose own score is missing) and
    the team-game metrics (rows with a score only) come out of the same aggregate.
    Eligible: named in ``team``, all of name, abbreviation, winrate, ppg, fg_pct and
    tov present, and strictly more than ``min_games`` distinct games.
    """
    sides = game.select(F.col("game_id"), F.year("game_date").alias("year"), F.inline(F.array(*[
        F.struct(F.col(f"team_id_{s}").alias("team_id"),
                 nan_to_null(F.col(f"pts_{s}")).alias("pts"),
                 F.col(f"wl_{s}").eqNullSafe("W").alias("win"),
                 nan_to_null(F.col(f"fg_pct_{s}")).alias("fg_pct"),
                 nan_to_null(F.col(f"tov_{s}")).alias("tov"),
                 nan_to_null(F.col(f"pts_{o}")).alias("opp_pts"))
        for s, o in (("home", "away"), ("away", "home"))])))
    played = sides.filter(F.col("pts").isNotNull())
    y = played.agg(F.max("year")).scalar()
    scored = F.col("pts").isNotNull()
    win = F.when(scored, _win01())
    metrics = sides.filter(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.avg(win).alias("winrate"),
        F.avg("pts").alias("ppg"),
        F.avg(F.when(scored, F.col("fg_pct"))).alias("fg_pct"),
        F.avg(F.when(scored, F.col("tov"))).alias("tov"),
        F.avg(F.when(scored & _recent(y, years), _win01())).alias("winrate_recent"),
        F.stddev_samp("pts").alias("ppg_std"),
        F.stddev_samp(win).alias("win_std"),
        F.avg("opp_pts").alias("opp_pts"))
    names = team.select("team_id", "full_name", "abbreviation")
    named = metrics.join(distinct_games(_named(played)), "team_id").join(names, "team_id")
    return (filter_eligible(named, ELIGIBILITY_REQUIRED, min_games)
            .select("team_id", "full_name", "abbreviation", "games", "winrate", "ppg",
                    "fg_pct", "tov", "opp_pts", "winrate_recent",
                    (F.col("winrate_recent") - F.col("winrate")).alias("momentum"),
                    "ppg_std", "win_std"))


def min_max_scale(df: DataFrame, cols=SCALED_METRICS, suffix: str = "_scaled") -> DataFrame:
    """Add ``<col>_scaled = (x - min) / (max - min)`` over all rows, ignoring NULLs.

    NULL when x is NULL or the column is constant. Meant for team-level frames (one
    row per named team, bounded by the team dimension): the bounds are a window over
    the whole frame, computed in the same pass with no extra job.
    """
    whole = Window.partitionBy()
    scaled = {}
    for c in cols:
        lo = F.min(c).over(whole)
        hi = F.max(c).over(whole)
        scaled[f"{c}{suffix}"] = F.try_divide(F.col(c) - lo, F.when(hi != lo, hi - lo))
    return df.withColumns(scaled)


def team_scorecard(summary: DataFrame) -> DataFrame:
    """Summary plus consistency_scaled, performance_score and rank (score desc, NULLs last).

    The team-level frame holds one row per named team, so the global rank window
    runs over a small, bounded input.
    """
    scaled = min_max_scale(summary)
    w = SCORE_WEIGHTS
    consistency = (F.col("ppg_std_scaled") + F.col("win_std_scaled")) / 2
    score = (w["winrate"] * F.col("winrate_scaled") + w["momentum"] * F.col("momentum_scaled")
             + w["fg_pct"] * F.col("fg_pct_scaled")
             + w["opp_pts_inverse"] * (1 - F.col("opp_pts_scaled"))
             + w["consistency_inverse"] * (1 - F.col("consistency_scaled")))
    ranking = Window.orderBy(F.col("performance_score").desc_nulls_last(), F.col("team_id"))
    return (scaled.withColumn("consistency_scaled", consistency)
            .withColumn("performance_score", score)
            .withColumn("rank", F.row_number().over(ranking))
            .select(*summary.columns, "consistency_scaled", "performance_score", "rank"))


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based rank (a TakeOrderedAndProject)."""
    head = df.orderBy(*order).limit(k)
    return (head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", *columns))


def top_teams_by_score(scorecard: DataFrame, k: int = 10) -> DataFrame:
    return top_k(scorecard, [F.col("performance_score").desc_nulls_last(), F.col("team_id")], k,
                 ["team_id", "full_name", "abbreviation", "winrate", "ppg", "performance_score"])


def most_consistent_teams(scorecard: DataFrame, k: int = 10) -> DataFrame:
    return top_k(scorecard, [F.col("consistency_scaled").asc_nulls_last(), F.col("team_id")], k,
                 ["team_id", "full_name", "ppg_std", "win_std", "consistency_scaled"])


def top_recent_winrate(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, [F.col("winrate_recent").desc_nulls_last(), F.col("team_id")], k,
                 ["team_id", "full_name", "abbreviation", "winrate_recent", "ppg"])


def efficiency_proxies(summary: DataFrame) -> DataFrame:
    """off_eff = fg_pct - tov / 100 and def_eff = -opp_pts per eligible team."""
    return summary.select("team_id", "full_name",
                          (F.col("fg_pct") - F.col("tov") / 100).alias("off_eff"),
                          (-F.col("opp_pts")).alias("def_eff"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; NULL with fewer than two pairs or a constant side."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def age_winrate_pairs(summary: DataFrame, ages: DataFrame) -> DataFrame:
    """(team_id, full_name, age, winrate) of the teams of ``summary`` that have both values."""
    return (summary.join(ages.select("team_id", "age"), "team_id")
            .filter(F.col("age").isNotNull() & F.col("winrate").isNotNull())
            .select("team_id", "full_name", "age", "winrate"))


def age_winrate_correlation(summary: DataFrame, ages: DataFrame) -> DataFrame:
    pairs = age_winrate_pairs(summary, ages).select(
        F.col("age").cast("double").alias("x"), F.col("winrate").alias("y"))
    return pairs.agg(F.count(F.lit(1)).alias("teams"),
                     F.when(F.count(F.lit(1)) >= 2, pearson(F.col("x"), F.col("y")))
                     .alias("correlation"))


def home_advantage(team_games: DataFrame, team: DataFrame, k: int = 10) -> DataFrame:
    """Home and away win rates per named team; top ``k`` by home_edge (no games minimum)."""
    rates = _named(team_games).groupBy("team_id").agg(
        F.avg(F.when(F.col("is_home") == 1, _win01())).alias("home_wr"),
        F.avg(F.when(F.col("is_home") == 0, _win01())).alias("away_wr"))
    named = (rates.join(team.select("team_id", "full_name", "abbreviation"), "team_id")
             .filter(F.col("full_name").isNotNull())
             .withColumn("home_edge", F.col("home_wr") - F.col("away_wr")))
    return top_k(named, [F.col("home_edge").desc_nulls_last(), F.col("team_id")], k,
                 ["team_id", "full_name", "abbreviation", "home_wr", "away_wr", "home_edge"])


def scoring_trend(team_games: DataFrame) -> DataFrame:
    """Mean points per team-game and row count per calendar year, all teams."""
    return (team_games.filter(F.col("year").isNotNull()).groupBy("year")
            .agg(F.avg("pts").alias("avg_pts"), F.count(F.lit(1)).alias("team_games")))


def undrafted_count(player_info: DataFrame) -> DataFrame:
    """Profiles whose draft_round is NULL or a number equal to zero."""
    rnd = F.col("draft_round")
    as_number = F.trim(rnd.cast("string")).try_cast("double")
    return player_info.agg(F.count_if(rnd.isNull() | (as_number == 0)).alias("undrafted"))


def height_weight_pairs(player_info: DataFrame) -> DataFrame:
    """Numeric (height in whole feet, height_inches, weight) for plotting; incomplete rows dropped."""
    from matchmart.functions.text import first_number
    from matchmart.operators.cleaning import height_in_inches
    return (player_info.select("player_id", first_number(F.col("height")).alias("height"),
                               height_in_inches(F.col("height")).alias("height_inches"), "weight")
            .filter(F.col("height").isNotNull() & F.col("weight").isNotNull()))


def longest_win_streaks(team_games: DataFrame, team: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per named team, ordered by date then game_id."""
    named = team.filter(F.col("full_name").isNotNull()).select("team_id", "full_name")
    rows = (team_games.filter(F.col("game_date").isNotNull())
            .join(named.select("team_id"), "team_id", "left_semi")
            .select("team_id", "game_date", "game_id", "is_home", "win"))
    runs = longest_true_runs(rows, "team_id", ["game_date", "game_id", "is_home"], "win",
                             "game_id")
    return (runs.join(named, "team_id")
            .select("team_id", "full_name", F.col("longest").alias("longest_streak"),
                    "first_game_id", "last_game_id"))


def season_standings(game: DataFrame, season_type: str = "Regular Season") -> DataFrame:
    """Per season and team: games, wins, losses, win rate and rank within the season.

    Reads the wide game table (one row per game, team keys repaired): each game gives
    one team-game row per side, the result decided by the score (a tie or a missing
    score counts as a game, neither win nor loss). The season is the start year in
    ``season_id``; only ``season_type`` games count, and the unknown team 0 is left
    out. The rank (win rate descending, then team_id) is a window over one row per
    team and season, bounded by the teams in a season.
    """
    sides = game.filter(F.col("season_type") == season_type).select(
        (F.col("season_id") % 10000).cast("int").alias("season"),
        F.inline(F.array(
            F.struct(F.col("team_id_home").alias("team_id"), F.col("pts_home").alias("pts"),
                     F.col("pts_away").alias("opp")),
            F.struct(F.col("team_id_away").alias("team_id"), F.col("pts_away").alias("pts"),
                     F.col("pts_home").alias("opp")))))
    per_team = (sides.filter(F.col("team_id").isNotNull() & (F.col("team_id") != 0))
                .groupBy("season", "team_id")
                .agg(F.count(F.lit(1)).alias("games"),
                     F.count_if(F.col("pts") > F.col("opp")).alias("wins"),
                     F.count_if(F.col("pts") < F.col("opp")).alias("losses")))
    per_team = per_team.withColumn(
        "win_rate", F.try_divide(F.col("wins").cast("double"), F.col("games").cast("double")))
    order = Window.partitionBy("season").orderBy(F.col("win_rate").desc_nulls_last(), "team_id")
    return per_team.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "season", "team_id", "games", "wins", "losses", "win_rate", "rank")


def head_to_head(game: DataFrame) -> DataFrame:
    """Per unordered pair of known teams that met: games played and wins of each.

    One aggregate over the wide game rows keyed by (lower id, higher id); a win is
    decided by the score, and the unknown team 0 is left out.
    """
    h, w = F.col("team_id_home"), F.col("team_id_away")
    home_won = F.col("pts_home") > F.col("pts_away")
    away_won = F.col("pts_home") < F.col("pts_away")
    a_is_home = h < w
    rows = game.filter(h.isNotNull() & w.isNotNull() & (h != 0) & (w != 0) & (h != w))
    return (rows.groupBy(F.least(h, w).alias("team_a"), F.greatest(h, w).alias("team_b"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.when(a_is_home, home_won).otherwise(away_won)).alias("wins_a"),
                 F.count_if(F.when(a_is_home, away_won).otherwise(home_won)).alias("wins_b")))
