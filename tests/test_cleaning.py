"""Cleaning and key-repair operators on small frames built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from matchmart.functions.names import canonical_key_name, snake_case, snake_case_mapping
from matchmart.operators import cleaning as C
from matchmart.operators import keys as K


@pytest.mark.parametrize("raw,clean", [
    ("Team ID", "team_id"), ("playerID", "player_id"), ("FG3M", "fg3_m"), ("FG%", "fg"),
    ("Año", "año"), ("__x__y__", "x_y"), ("already_snake", "already_snake")])
def test_snake_case_examples_and_idempotence(raw, clean):
    assert snake_case(raw) == clean
    assert snake_case(clean) == clean


def test_snake_case_collision_is_an_error():
    with pytest.raises(ValueError):
        snake_case_mapping(["Team ID", "team_id"], "t")


@pytest.mark.parametrize("col,table,new", [
    ("id", "team", "team_id"), ("id", "player", "player_id"), ("id", "team_player", "team_id"),
    ("id", "game", "id"), ("person_id", "x", "player_id"), ("PlayerID", "x", "player_id"),
    ("teamid", "x", "team_id"), ("gameid", "x", "game_id")])
def test_canonical_key_names(col, table, new):
    assert canonical_key_name(col, table) == new


def test_drop_empty_rows_keeps_blank_text_and_drops_nan_only_rows(spark):
    df = spark.createDataFrame(
        [(None, None, None), ("  ", None, None), (None, float("nan"), None), ("a", 1.0, 2)],
        "s string, d double, i bigint")
    out = C.drop_empty_rows(df).collect()
    assert len(out) == 2
    assert C.drop_empty_rows(C.drop_empty_rows(df)).count() == 2


def test_null_tokens_are_case_sensitive_and_trim_unicode_space(spark):
    df = spark.createDataFrame(
        [("\ta ",), ("None",), ("none",), ("NULL",), ("null",), ("",), ("NaN",), ("Q4   -",)],
        "s string")
    got = [r.s for r in C.normalize_null_tokens(df).collect()]
    assert got == ["a", None, "none", None, "null", None, None, "Q4   -"]
    again = [r.s for r in C.normalize_null_tokens(C.normalize_null_tokens(df)).collect()]
    assert again == got


def test_coerce_id_columns_whole_numbers_only(spark):
    df = spark.createDataFrame([("0042", 1.0), ("7.0", 2.5), ("x", float("nan")), ("1.5", None)],
                               "team_id string, video_available double")
    out = C.coerce_id_columns(df).collect()
    assert [r.team_id for r in out] == [42, 7, None, None]
    assert [r.video_available for r in out] == [1, None, None, None]


def test_coerce_date_columns(spark):
    df = spark.createDataFrame([("2020-01-02",), ("2020-01-02 03:04:05",), ("2020-01-02T03:04:05",),
                                ("TBD",), ("2020-02-30",), (None,)], "game_date string")
    got = [r.game_date for r in C.coerce_date_columns(df).collect()]
    assert [g is None for g in got] == [False, False, False, True, True, True]
    assert str(got[2]) == "2020-01-02 03:04:05"


def test_clean_table_chain(spark):
    df = spark.createDataFrame(
        [(" 1 ", "  Final ", "2020-01-02T00:00:00"), (None, None, None), ("2", "NULL", "TBD")],
        "`Game ID` string, `Status Text` string, `Game Date EST` string")
    out = C.clean_table(df, "game_summary")
    assert out.columns == ["game_id", "status_text", "game_date_est"]
    rows = out.collect()
    assert [r.game_id for r in rows] == [1, 2]
    assert [r.status_text for r in rows] == ["Final", None]
    assert rows[1].game_date_est is None
    assert dict(out.dtypes)["game_date_est"] == "timestamp_ntz"


def test_normalize_player_info(spark):
    df = spark.createDataFrame(
        [(1, "6-10", "500", "R"), (2, None, "501", None), (3, "nan", "9000", "3.0"),
         (4, "6,2", "x", "4.5")],
        "person_id bigint, height string, weight string, season_exp string")
    out = C.normalize_player_info(df).collect()
    assert [r.player_id for r in out] == [1, 2, 3, 4]
    assert [r.height for r in out] == ["6,10", None, "nan", "6,2"]
    assert [r.height_inches for r in out] == [82, None, None, 74]
    assert out[0].weight == 500 and math.isclose(out[1].weight, 50.1) and out[2].weight == 900
    assert out[3].weight is None
    assert [r.season_exp for r in out] == [0, 0, 3, 0]


def test_cast_best_effort_keeps_type_on_failure(spark):
    df = spark.createDataFrame([("1", 5), ("x", 3_000_000_000)], "a string, b bigint")
    out, report = C.cast_best_effort(df, {"a": "int", "b": "int"}, "t")
    rows = {r.column: r for r in report.collect()}
    assert rows["a"].failures == 1 and not rows["a"].applied
    assert rows["b"].failures == 1 and not rows["b"].applied
    assert dict(out.dtypes) == {"a": "string", "b": "bigint"}
    ok, rep = C.cast_best_effort(spark.createDataFrame([(1,), (None,)], "a bigint"), {"a": "int"})
    assert rep.first().applied and dict(ok.dtypes)["a"] == "int"


def test_remap_out_of_range_bounds_and_idempotence(spark):
    ids = [1610612737, 1610612766, 1610612736, 1610612767, None, 0]
    df = spark.createDataFrame([(i, i) for i in ids], "team_id_home bigint, team_id_away bigint")
    once = K.remap_out_of_range(df, ["team_id_home", "team_id_away"])
    got = [r.team_id_home for r in once.collect()]
    assert got == [1610612737, 1610612766, 0, 0, 0, 0]
    twice = K.remap_out_of_range(once, ["team_id_home", "team_id_away"])
    assert [r.team_id_home for r in twice.collect()] == got


def test_unknown_member_and_orphan_remap(spark):
    team = spark.createDataFrame([(5, "Five", "FIV", None, "C", None, 1950.0)],
                                 "team_id bigint, full_name string, abbreviation string, "
                                 "nickname string, city string, state string, year_founded double")
    with_unknown = K.ensure_unknown_member(team)
    assert sorted(r.team_id for r in with_unknown.collect()) == [0, 5]
    assert K.ensure_unknown_member(with_unknown).count() == 2
    unknown = with_unknown.filter("team_id = 0").first()
    assert (unknown.abbreviation, unknown.full_name, unknown.city) == ("UNK", "Unknown Team", "N/A")
    info = spark.createDataFrame([(1, 5), (2, 7), (3, None), (3, None)], "player_id bigint, team_id bigint")
    fixed = K.remap_orphans(info, ["team_id"], with_unknown)
    assert sorted(r.team_id for r in fixed.collect()) == [0, 0, 0, 5]


def test_remap_via_xref(spark):
    game = spark.createDataFrame([(1, 100, 200), (2, 300, None)], "game_id bigint, a bigint, b bigint")
    xref = spark.createDataFrame([(100, 7), (200, None)], "legacy_team_id bigint, team_id bigint")
    out = {r.game_id: (r.a, r.b) for r in K.remap_via_xref(game, ["a", "b"], xref).collect()}
    assert out == {1: (7, 200), 2: (300, None)}


def test_latest_per_key_uses_storage_order(spark):
    df = spark.createDataFrame(
        [(1, "old", "f1", 0), (1, "new", "f1", 5), (2, "only", "f2", 0), (None, "x", "f1", 9),
         (3, "a", "f1", 9), (3, "b", "f2", 0)],
        "game_id bigint, v string, _source_file string, _source_row bigint")
    out = {r.game_id: r.v for r in K.latest_per_key(df, "game_id").collect()}
    assert out == {1: "new", 2: "only", 3: "b"}


def test_snake_case_report_over_frames(spark):
    df = spark.createDataFrame([(1,)], "`Team ID` bigint")
    rows = C.snake_case_report({"t": df}).collect()
    assert [(r.table, r.column, r.clean_name) for r in rows] == [("t", "Team ID", "team_id")]
    assert C.empty_rows_report({"t": df}).select(F.col("rows_after")).first()[0] == 1


def test_restricted_columns_keep_the_same_rows(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (None, "b", None), (None, None, float("nan")),
                                (None, None, None), (None, None, 2.0), (3, None, None)],
                               "k bigint, name string, d double")
    df.write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    keys = [r.k for r in C.restrict_columns(df, ["k"]).collect()]
    assert sorted(keys, key=str) == [1, 3, None, None]
    assert C.restrict_columns(df, ["d"]).count() == C.drop_empty_rows(df).count()
    assert C.restrict_columns(df, ["k"], keep_unfilled=False).count() == 2
