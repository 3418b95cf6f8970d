"""Profiles and ordered scans against brute-force answers computed here."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from matchmart.operators import profiling as P
from matchmart.operators import quantiles


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    r = P.profile_numeric(df, "t").first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert (r.n, r.min, r.max) == (4, 1.0, 4.0)
    assert abs(r.missing_pct - 100 * 2 / 6) < 1e-9


def test_exact_quartiles_match_numpy_with_repeats_and_skew(spark):
    rng = random.Random(7)
    values = [rng.choice([5, 5, 5, 5, 7]) if i % 3 else rng.randint(-50, 50) for i in range(3000)]
    other = [rng.random() for _ in range(57)]
    tables = {"a": spark.createDataFrame([(float(v),) for v in values], "x double"),
              "b": spark.createDataFrame([(v,) for v in other], "x double")}
    got = {r.table: r for r in P.profile_numeric_tables(tables).collect()}
    for name, data in (("a", values), ("b", other)):
        want = np.quantile(np.array(data, dtype=float), [0.25, 0.5, 0.75])
        assert np.allclose([got[name].q25, got[name].q50, got[name].q75], want)


def test_exact_quartiles_of_many_values(spark):
    """Enough values that most lie outside the brackets, in sizes around whole ranks."""
    for size in (1, 2, 3, 5, 6, 50_001):
        df = spark.range(size, numPartitions=3).selectExpr(
            "double(pmod(xxhash64(id), 1000003)) AS x", "double(id % 3) AS y", "double(NULL) AS z")
        got = {r.column: r for r in P.profile_numeric(df, "t").collect()}
        data = df.toPandas()
        for c in ("x", "y"):
            want = np.quantile(data[c], [0.25, 0.5, 0.75])
            assert np.allclose([got[c].q25, got[c].q50, got[c].q75], want), (size, c)
        assert got["z"].q50 is None and got["z"].missing_pct == 100.0


def test_exact_quartiles_of_close_extreme_and_signed_values(spark):
    """Values that differ in their last bits only, infinities, both zeros, and tasks that hold few groups."""
    rng = np.random.default_rng(3)
    columns = {
        "close": 1.0 + rng.integers(0, 4000, 2001) * 2.0 ** -52,
        "signed": rng.normal(0, 1, 2001) * 10.0 ** rng.integers(-300, 300, 2001),
        "zeros": rng.choice([0.0, -0.0, -5e-324, 5e-324], 2001),
        "endless": rng.choice([-np.inf, np.inf, 1.0], 2001, p=[0.3, 0.3, 0.4]),
        "ids": 2.0 ** 52 + rng.integers(0, 900, 2001),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(5)
    got = quantiles.exact_quantiles({"t": df}, {("t", c): 2001 for c in columns}, (0.0, 0.25, 0.5, 0.75, 1.0),
                                    most_held=5)
    for c, data in columns.items():
        assert got["t", c] == [sorted(data)[i] for i in (0, 500, 1000, 1500, 2000)], c


def test_approx_quartiles_within_rank_error(spark):
    data = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in data], "x double")
    r = P.profile_numeric_approx(df, "t").first()
    for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert abs(q - p * (len(data) - 1)) <= 0.01 * len(data)


def test_histogram_bins_cover_all_values(spark):
    df = spark.createDataFrame([(float(v), 3.0) for v in [0, 1, 2, 5, 10, 10]] + [(None, 3.0)],
                               "a double, c double")
    rows = P.profile_histogram(df, "t").collect()
    a = sorted((r for r in rows if r.column == "a"), key=lambda r: r.bin)
    assert len(a) == 20 and sum(r.n for r in a) == 6
    assert a[-1].n == 2 and a[0].lower == 0.0 and a[-1].upper == 10.0
    c = [r for r in rows if r.column == "c"]
    assert sum(r.n for r in c) == 7 and min(r.lower for r in c) == 2.5


def test_nulls_top_values_year_counts_and_keys(spark):
    df = spark.createDataFrame(
        [(1, "b", "x", "2001.0", 1), (1, "a", None, "Undrafted", 1), (None, "b", None, None, 2)],
        "player_id bigint, s1 string, s2 string, draft_year string, team_id bigint")
    nulls = P.profile_nulls(df, "t").collect()
    assert [(r.rank, r.column, r.nulls) for r in nulls][:2] == [(1, "s2", 2), (2, "player_id", 1)]
    assert nulls[0].null_pct == 66.7
    top = {(r.column, r.rank): (r.value, r.n) for r in P.profile_top_values(df, "t").collect()}
    assert top[("s1", 1)] == ("b", 2) and top[("s1", 2)] == ("a", 1)
    years = [(r.column, r.value, r.n) for r in P.profile_year_counts(df, "t").collect()]
    assert years == [("draft_year", 2001, 1)]
    dups = P.profile_id_duplicates(df, "t").first()
    assert (dups.id_columns, dups.dup_rows) == ("player_id,team_id", 1)
    shape = {r.type: r.n_columns for r in P.profile_shape(df, "t").collect()}
    assert shape == {"bigint": 2, "string": 3}


def _brute_runs(rows):
    best = {}
    for team in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == team), key=lambda r: (r[1], r[2]))
        top, cur, start = (0, None, None), 0, None
        for r in seq:
            if r[3]:
                cur, start = cur + 1, start if cur else r[2]
                if cur > top[0]:
                    top = (cur, start, r[2])
            else:
                cur = 0
        best[team] = top
    return best


def test_standings_and_head_to_head_match_brute_force(spark):
    from matchmart.operators.analytics import head_to_head, season_standings
    rng = random.Random(5)
    rows = []
    for gid in range(600):
        h, w = rng.sample([0, 1, 2, 3, 4], 2)
        ph, pa = float(rng.randint(90, 100)), float(rng.randint(90, 100))
        kind = "Regular Season" if gid % 7 else "Playoffs"
        rows.append((gid, 22000 + gid % 3, kind, h, w, ph if gid % 11 else None, pa))
    game = spark.createDataFrame(rows, "game_id bigint, season_id bigint, season_type string, "
                                       "team_id_home bigint, team_id_away bigint, pts_home double, "
                                       "pts_away double")
    got = {(r.team_a, r.team_b): (r.games, r.wins_a, r.wins_b)
           for r in head_to_head(game).collect()}
    want = {}
    for _, _, _, h, w, ph, pa in rows:
        if 0 in (h, w):
            continue
        a, b = min(h, w), max(h, w)
        g, wa, wb = want.get((a, b), (0, 0, 0))
        pa_, pb_ = (ph, pa) if h == a else (pa, ph)
        won_a = pa_ is not None and pb_ is not None and pa_ > pb_
        won_b = pa_ is not None and pb_ is not None and pa_ < pb_
        want[(a, b)] = (g + 1, wa + won_a, wb + won_b)
    assert got == want
    table = season_standings(game).collect()
    totals = {}
    for _, sid, kind, h, w, ph, pa in rows:
        if kind != "Regular Season":
            continue
        for team, own, opp in ((h, ph, pa), (w, pa, ph)):
            if team == 0:
                continue
            g, wn, ls = totals.get((sid % 10000, team), (0, 0, 0))
            win = own is not None and opp is not None and own > opp
            loss = own is not None and opp is not None and own < opp
            totals[(sid % 10000, team)] = (g + 1, wn + win, ls + loss)
    assert {(r.season, r.team_id): (r.games, r.wins, r.losses) for r in table} == totals
    for season in {r.season for r in table}:
        ranked = sorted((r for r in table if r.season == season), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(x.win_rate >= y.win_rate for x, y in zip(ranked, ranked[1:]))
