"""Key checks, dimensions, facts and warehouse rules on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchmart.operators import mart as M
from matchmart.operators import quality as Q


def test_duplicate_counts_null_semantics(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k bigint")
    assert df.agg(Q.dup_rows_null_equal(["k"])).first()[0] == 2
    assert df.agg(Q.dup_rows_null_counted("k")).first()[0] == 3
    assert Q.pk_check(df, "t", ["k"]).first().dup_rows == 2
    missing = Q.pk_check(df, "t", ["nope"]).first()
    assert missing.dup_rows is None and missing.ok is False


def test_references_are_counted_per_child(spark):
    from matchmart.plans.quality import _reference_counts
    tables = {"c": spark.createDataFrame([(1, 2), (2, 1), (2, None), (None, 1)], "a bigint, b bigint"),
              "p": spark.createDataFrame([(1,), (None,)], "id bigint")}
    rows = _reference_counts(tables, [("c", "a", "p", "id"), ("c", "b", "p", "id")]).collect()
    assert [(r.child, r.rows, r.matched, r.unmatched) for r in rows] == [("c.a", 4, 1, 3), ("c.b", 4, 2, 2)]


def test_dim_date_example(spark):
    summary = spark.createDataFrame([(dt.datetime(2024, 1, 7, 0, 0),), (dt.datetime(2024, 1, 7, 0, 0),),
                                     (None,)], "game_date_est timestamp_ntz")
    rows = M.dim_date(summary).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date_key, r.month_name, r.quarter, r.weekday, r.weekday_name) == (
        20240107, "January", 1, 1, "Sunday")


def test_dim_game_refuses_conflicts(spark):
    ok = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 3, "Final")] * 2,
                               "game_id bigint, game_date_est timestamp_ntz, game_status_id bigint, "
                               "game_status_text string")
    assert M.dim_game(ok).count() == 1
    bad = ok.union(spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 3, "PPD")], ok.schema))
    with pytest.raises(ValueError):
        M.dim_game(bad)
    no_date = spark.createDataFrame([(2, None, 3, "Final")], ok.schema)
    with pytest.raises(ValueError):
        M.dim_game(no_date)


def test_merge_upsert_and_append(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string")
    merged = {r.k: r.v for r in M.merge_upsert(target, source, "k").collect()}
    assert merged == {1: "a", 2: "B", 3: "C"}
    assert [r.k for r in M.append_missing(target, source, "k").collect()] == [3]


def _game(spark, rows):
    schema = ("game_id bigint, game_date timestamp_ntz, team_id_home bigint, team_id_away bigint, "
              "team_abbreviation_home string, team_abbreviation_away string, team_name_home string, "
              "team_name_away string, pts_home double, pts_away double")
    game = spark.createDataFrame(rows, schema)
    extra = [c for c in M.FACT_MEASURES if c != "pts"]
    return game.withColumns({f"{m}_{s}": F.lit(None).cast("double") for m in extra
                             for s in ("home", "away")})


def test_fact_with_win_ties_and_missing(spark):
    game = _game(spark, [(1, None, 10, 20, "A", "B", "Ay", "Bee", 100.0, 90.0),
                         (2, None, 10, 20, "A", "B", "Ay", "Bee", 95.0, 95.0),
                         (3, None, 10, 20, "A", "B", "Ay", "Bee", None, 80.0),
                         (4, None, 10, 20, "A", "B", "Ay", "Bee", 1.0, 2.0)])
    dims = spark.createDataFrame([(g, dt.date(2020, 1, g), 20200100 + g) for g in (1, 2, 3)],
                                 "game_id bigint, game_date date, date_key int")
    team = spark.createDataFrame([(10,), (20,)], "team_id bigint")
    fact = M.fact_game_team(game, dims, team, with_win=True)
    wins = {(r.game_id, r.side): (r.opp_pts, r.win) for r in fact.collect()}
    assert wins[(1, "HOME")] == (90.0, 1) and wins[(1, "AWAY")] == (100.0, 0)
    assert wins[(2, "HOME")] == (95.0, None)
    assert wins[(3, "HOME")] == (80.0, None) and wins[(3, "AWAY")] == (None, None)
    assert (4, "HOME") not in wins
    assert M.grain_violations(fact).count() == 0
    assert M.grain_violations(fact.union(fact)).count() == 3
    bad = M.metric_violations(M.fact_game_team(game, dims, team)).collect()
    assert [(r.game_id, r.side) for r in bad] == [(3, "HOME")]


def test_team_year_kpis(spark):
    fact = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), 100.0, 10.0, 5.0, 20.0, 40.0, 80.0, 1),
         (1, dt.date(2020, 5, 1), 90.0, None, 5.0, None, 0.0, 0.0, 0)],
        "team_id bigint, game_date date, pts double, oreb double, dreb double, ast double, "
        "fgm double, fga double, win int")
    r = M.team_year_kpis(fact).first()
    assert (r.games, r.wins, r.avg_pts, r.avg_reb, r.avg_ast, r.fg_rate) == (2, 1, 95.0, 15.0, 20.0, 0.5)


def test_metric_win_impact(spark):
    nan = float("nan")
    games = [(7, 100.0, 3.0, 10.0, 5.0, 40.0, 80.0, 1), (7, 90.0, 3.0, None, 5.0, 0.0, 0.0, 0),
             (7, 80.0, 3.0, 12.0, nan, 30.0, 90.0, 0), (7, 110.0, 3.0, 8.0, 4.0, 44.0, 80.0, 1),
             (7, 500.0, 9.0, 1.0, 1.0, 1.0, 1.0, None), (8, 70.0, None, 1.0, 1.0, 1.0, 2.0, 1)]
    fact = spark.createDataFrame(
        [(*g, *[None] * 4) for g in games],
        "team_id bigint, pts double, ast double, oreb double, dreb double, fgm double, fga double, "
        "win int, fg3m double, ftm double, tov double, blk double").withColumn("stl", F.lit(None).cast("double"))
    found = {(r.team_id, r.metric): tuple(r)[2:] for r in M.metric_win_impact(fact).collect()}
    assert found.keys() == {(7, "pts"), (7, "ast"), (7, "reb"), (7, "fg_rate"), (8, "pts"), (8, "reb"),
                            (8, "fg_rate")}
    # Points 100, 90, 80, 110 against 1, 0, 0, 1: 5 / (sqrt(125) * 0.5).
    assert found[7, "pts"] == (4, 105.0, 85.0, 0.894427)
    assert found[7, "ast"] == (4, 3.0, 3.0, None)
    assert found[7, "reb"] == (2, 13.5, None, None)
    assert found[7, "fg_rate"][0] == 3 and found[8, "pts"] == (1, 70.0, None, None)


def test_season_date_violations(spark):
    summary = spark.createDataFrame(
        [(1, 2019, dt.datetime(2019, 11, 1)), (2, 2019, dt.datetime(2020, 3, 1)),
         (3, 2019, dt.datetime(2021, 1, 1)), (3, 2019, dt.datetime(2021, 1, 1)),
         (4, None, dt.datetime(2021, 1, 1))],
        "game_id bigint, season bigint, game_date_est timestamp_ntz")
    rows = M.season_date_violations(summary).collect()
    assert [(r.game_id, r.game_date) for r in rows] == [(3, dt.date(2021, 1, 1))]


def test_constraint_rules_flag_published_tables(spark):
    def one(col, values):
        return spark.createDataFrame([(v,) for v in values], f"{col} bigint")
    team = one("team_id", [0, 1])
    tables = {
        "team": team, "player": one("player_id", [1]),
        "common_player_info": spark.createDataFrame([(1, 0)], "player_id bigint, team_id bigint"),
        "game": spark.createDataFrame([(1, 1, 5)], "game_id bigint, team_id_home bigint, team_id_away bigint"),
        "game_summary": one("game_id", [1, 2]),
        "other_stats": spark.createDataFrame([(1, 1, 1)], "game_id bigint, team_id_home bigint, team_id_away bigint"),
        "dim_date": spark.createDataFrame([(1,)], "date_key int"),
        "dim_game": spark.createDataFrame([(1, None, 1)], "game_id bigint, game_date date, date_key int"),
        "fact_game_team": one("team_id", [1, 0]),
    }
    rules = {r.rule: r for r in M.constraint_check(tables).collect()}
    assert rules["fk:game.team_id_away"].violations == 1
    assert rules["fk:game_summary.game_id"].violations == 1
    assert rules["not_null:dim_game.game_date"].violations == 1
    assert rules["not_null:dim_game.game_date"].published is True
    assert rules["pk:game.game_id"].published is False
    assert all(r.kind in ("pk", "fk", "not_null") for r in rules.values())
    assert M.constraint_check(tables).filter(F.col("published") & (F.col("violations") > 0)).count() == 1
