"""Star-schema operators: date and game dimensions, team-game facts, warehouse checks.

Facts are built from one scan of the wide game row: both sides and the opponent's
points come out of a single ``inline(array(struct, struct))``, so the with-win fact
needs no self-join and no window. Joins to the dimensions are equi-joins on
game_id (the warehouse build stages both sides bucketed on game_id, so the join reads
them co-partitioned) or on team_id (the team dimension is broadcast when Spark
measures it under the threshold).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.dates import calendar_columns, date_key
from matchmart.operators.quality import dup_rows_null_counted, matched_flag, null_count
from matchmart.operators.reshape import unpivot_sides

# Box-score measures carried by the team-game fact, per side.
FACT_MEASURES = ["pts", "fgm", "fga", "fg3m", "ftm", "fta", "oreb", "dreb", "ast", "tov", "blk",
                 "stl", "plus_minus"]
FACT_COLUMNS = ["game_id", "game_date", "date_key", "team_id", "side", "team_abbr", "team_name",
                *FACT_MEASURES]
SIDE_LABELS = {"home": "HOME", "away": "AWAY"}


class PublishRefused(RuntimeError):
    """A rule on a published table failed; nothing was published."""


# ---------------------------------------------------------------- dimensions

def dim_date(summary: DataFrame, col: str = "game_date_est") -> DataFrame:
    """One row per observed calendar day of ``col`` (days without games are absent)."""
    days = summary.select(F.to_date(F.col(col)).alias("_day")).filter(F.col("_day").isNotNull())
    return days.distinct().select(*calendar_columns(F.col("_day")))


def dim_game_rows(summary: DataFrame) -> DataFrame:
    """Candidate game-dimension rows: game_id, game_date, date_key, status id and text."""
    day = F.to_date(F.col("game_date_est"))
    return summary.select("game_id", day.alias("game_date"), date_key(day).alias("date_key"),
                          F.col("game_status_id").cast("int").alias("game_status_id"),
                          "game_status_text")


def dim_game(summary: DataFrame) -> DataFrame:
    """One row per game_id; raises when a game has conflicting rows or a NULL id or date.

    One aggregate finds, per game, the smallest and largest row; they differ exactly
    when the game's rows conflict. Only the one-row check result reaches the driver.
    """
    rows = dim_game_rows(summary)
    payload = ["game_date", "date_key", "game_status_id", "game_status_text"]
    row = F.struct(*[F.col(c) for c in payload])
    per_game = rows.groupBy("game_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    problems = per_game.agg(
        F.count_if(F.col("game_id").isNull()).alias("null_ids"),
        F.count_if(F.col("_lo.game_date").isNull() | F.col("_hi.game_date").isNull()).alias("null_dates"),
        F.count_if(F.col("_lo") != F.col("_hi")).alias("conflicts")).first()
    if problems["null_ids"] or problems["null_dates"] or problems["conflicts"]:
        raise ValueError(f"game dimension refused: {problems.asDict()}")
    return per_game.select("game_id", *[F.col(f"_lo.{c}").alias(c) for c in payload])


def append_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target`` (the rows an append inserts)."""
    return source.join(target.select(key), key, "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is absent from source, plus every source row; nothing deleted."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


# ---------------------------------------------------------------- facts

def fact_game_team(game: DataFrame, dim_game_df: DataFrame, team: DataFrame,
                   with_win: bool = False) -> DataFrame:
    """Two rows per game in the game dimension: HOME and AWAY with that side's measures.

    ``game`` carries repaired team ids; names come from the game row. With
    ``with_win`` each row also gets opp_pts (the other side's pts) and win (1, 0, or
    NULL on a tie or a missing score), taken from the same wide row.
    """
    dims = dim_game_df.select("game_id", "game_date", "date_key")
    paired = ["team_id", "team_abbreviation", "team_name", *FACT_MEASURES]
    rename = {"team_abbreviation": "team_abbr"}
    wide = game.drop("game_date").join(dims, "game_id", "inner")
    if with_win:
        wide = wide.withColumns({"opp_pts_home": F.col("pts_away"),
                                 "opp_pts_away": F.col("pts_home")})
        paired = paired + ["opp_pts"]
    rows = unpivot_sides(wide, ["game_id", "game_date", "date_key"], paired, "side",
                         SIDE_LABELS, rename)
    rows = rows.join(team.select("team_id").distinct(), "team_id", "left_semi")
    cols = list(FACT_COLUMNS)
    if with_win:
        pts, opp = F.col("pts"), F.col("opp_pts")
        rows = rows.withColumn("win", F.when(pts > opp, 1).when(pts < opp, 0).cast("int"))
        cols += ["opp_pts", "win"]
    return rows.select(*cols)


def fact_other_stats_team(other_stats: DataFrame, dim_game_df: DataFrame) -> DataFrame:
    """Turnovers, team rebounds and points off turnovers per side of each summarised game."""
    dims = dim_game_df.select("game_id", "game_date", "date_key")
    wide = other_stats.drop("game_date").join(dims, "game_id", "inner")
    return unpivot_sides(
        wide, ["game_id", "game_date", "date_key"],
        ["team_id", "team_turnovers", "team_rebounds", "pts_off_to"], "side", SIDE_LABELS,
        {"team_turnovers": "turnovers", "team_rebounds": "rebounds",
         "pts_off_to": "pts_off_turnovers"}
    ).select("game_id", "game_date", "date_key", "team_id", "side", "turnovers", "rebounds",
             "pts_off_turnovers")


OTHER_STATS_SIDE_COLUMNS = ["team_id", "team_abbreviation", "team_city", "pts_paint",
                            "pts_2nd_chance", "pts_fb", "largest_lead", "team_turnovers",
                            "total_turnovers", "team_rebounds", "pts_off_to"]


def fact_team_game_long(other_stats: DataFrame) -> DataFrame:
    """other_stats as one row per game and venue ('home', 'away') with unsuffixed columns."""
    shared = ["game_id", "league_id", "lead_changes", "times_tied"]
    out = unpivot_sides(other_stats, shared, OTHER_STATS_SIDE_COLUMNS, "venue")
    return out.select(*shared, *OTHER_STATS_SIDE_COLUMNS, "venue")


# ---------------------------------------------------------------- checks

def grain_violations(fact: DataFrame, key: str = "game_id", expected: int = 2) -> DataFrame:
    """Games whose fact row count is not ``expected``."""
    return (fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") != expected))


def metric_violations(fact: DataFrame, limit: int = 20) -> DataFrame:
    """Up to ``limit`` fact rows with NULL or negative points, by game_id then side."""
    return (fact.filter(F.col("pts").isNull() | (F.col("pts") < 0))
            .orderBy("game_id", "side").limit(limit)
            .select("game_id", "side", "team_id", "pts"))


def season_date_violations(summary: DataFrame) -> DataFrame:
    """Distinct (game_id, season, game_date) whose calendar year is not season or season+1."""
    day = F.to_date(F.col("game_date_est"))
    rows = (summary.select("game_id", "season", day.alias("game_date"))
            .filter(F.col("game_date").isNotNull() & F.col("season").isNotNull()))
    year = F.year("game_date")
    return (rows.filter((year != F.col("season")) & (year != F.col("season") + 1))
            .distinct())


def team_year_kpis(fact_with_win: DataFrame) -> DataFrame:
    """Games, wins, mean points, rebounds, assists and field-goal rate per team and year."""
    both = F.col("fgm").isNotNull() & F.col("fga").isNotNull()
    reb = F.when(F.col("oreb").isNotNull() & F.col("dreb").isNotNull(),
                 F.col("oreb") + F.col("dreb"))
    return (fact_with_win.groupBy("team_id", F.year("game_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("win") == 1).alias("wins"),
                 F.avg("pts").alias("avg_pts"),
                 F.avg(reb).alias("avg_reb"),
                 F.avg("ast").alias("avg_ast"),
                 F.sum(F.when(both, F.col("fgm"))).alias("_fgm"),
                 F.sum(F.when(both, F.col("fga"))).alias("_fga"))
            .withColumn("fg_rate", F.try_divide(F.col("_fgm"), F.when(F.col("_fga") != 0,
                                                                      F.col("_fga"))))
            .drop("_fgm", "_fga"))


# Game figures compared with winning, over the columns of the team-game fact.
WIN_METRICS = {"pts": "pts", "fg3m": "fg3m", "ftm": "ftm", "ast": "ast", "tov": "tov", "blk": "blk",
               "stl": "stl", "reb": "oreb + dreb", "fg_rate": "try_divide(fgm, fga)"}


def metric_win_impact(fact_with_win: DataFrame) -> DataFrame:
    """Per team and game figure: its mean in wins and in losses, and its correlation with winning.

    Games without a winner are left out, and for each figure the games that lack it. The
    correlation is NULL where the figure or the result never changes.
    """
    figures = ", ".join(f"'{name}', CAST({value} AS double)" for name, value in WIN_METRICS.items())
    values = (fact_with_win.where("win IS NOT NULL")
              .selectExpr("team_id", "win", f"stack({len(WIN_METRICS)}, {figures}) AS (metric, value)")
              .where("value IS NOT NULL AND NOT isnan(value)"))
    varies = "min(value) < max(value) AND min(win) < max(win)"
    return values.groupBy("team_id", "metric").agg(
        F.count("value").alias("games"),
        F.avg(F.when(F.col("win") == 1, F.col("value"))).alias("mean_win"),
        F.avg(F.when(F.col("win") == 0, F.col("value"))).alias("mean_loss"),
        F.expr(f"CASE WHEN {varies} THEN round(try_divide(covar_pop(value, win),"
               " stddev_pop(value) * stddev_pop(win)), 6) END").alias("correlation"))


# ---------------------------------------------------------------- constraint rules

PUBLISHED = ("team", "dim_date", "dim_game", "fact_game_team")
PK_RULES = [("team", "team_id"), ("player", "player_id"), ("common_player_info", "player_id"),
            ("game", "game_id"), ("game_summary", "game_id"), ("other_stats", "game_id"),
            ("dim_date", "date_key"), ("dim_game", "game_id")]
FK_RULES = [("game", "team_id_home", "team", "team_id"), ("game", "team_id_away", "team", "team_id"),
            ("other_stats", "team_id_home", "team", "team_id"),
            ("other_stats", "team_id_away", "team", "team_id"),
            ("common_player_info", "team_id", "team", "team_id"),
            ("fact_game_team", "team_id", "team", "team_id"),
            ("common_player_info", "player_id", "player", "player_id"),
            ("game_summary", "game_id", "game", "game_id")]
NOT_NULL_RULES = [("dim_game", "game_date"), ("dim_game", "date_key")]


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per primary-key, foreign-key and not-NULL rule with its violation count.

    Primary keys count rows beyond the first per key plus NULL keys; foreign keys count
    non-NULL values without a parent; not-NULL rules count NULLs. All rules of a table come from
    one aggregate over it. Rules that need a table which is not given are left out.
    """
    parts = []
    for table, df in tables.items():
        parents = [(col, parent, key) for child, col, parent, key in FK_RULES if child == table and parent in tables]
        rules = [("pk", col, None, dup_rows_null_counted(col)) for t, col in PK_RULES if t == table]
        rules += [("not_null", col, None, null_count(col)) for t, col in NOT_NULL_RULES if t == table]
        df = df.select(*dict.fromkeys([col for _, col, _, _ in rules] + [col for col, _, _ in parents]))
        for i, (col, parent, key) in enumerate(parents):
            df = matched_flag(df, col, tables[parent], key, f"_found{i}")
            rules.append(("fk", col, f"{parent}.{key}", F.count_if(F.col(col).isNotNull() & ~F.col(f"_found{i}"))))
        if rules:
            counts = df.agg(*[count.alias(f"n{i}") for i, (*_, count) in enumerate(rules)])
            parts.append(counts.select(F.inline(F.array(*[F.struct(
                F.lit(f"{kind}:{table}.{col}").alias("rule"), F.lit(kind).alias("kind"),
                F.lit(f"{table}.{col}").alias("target"), F.lit(parent).cast("string").alias("parent"),
                F.col(f"n{i}").alias("violations"), F.lit(table in PUBLISHED).alias("published"))
                for i, (kind, col, parent, _) in enumerate(rules)]))))
    return reduce(DataFrame.unionByName, parts)


def require_rules(checks: DataFrame) -> None:
    """Raise ``PublishRefused`` when a rule on a published table has violations."""
    failing = checks.filter(F.col("published") & (F.col("violations") > 0)).collect()
    if failing:
        raise PublishRefused("; ".join(f"{r['rule']}={r['violations']}" for r in failing))
