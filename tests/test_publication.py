"""Publication: broken rules refuse it, later publications keep earlier days and games."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchmart.operators.mart import PublishRefused
from matchmart.plans import catalog, mart
from matchmart.sources import versioned
from matchmart.sources.raw import RAW_TABLES
from tests.conftest import data_dir


def _league(spark, folder, seasons):
    """A copy of the smallest league with only the summaries whose season is in a range."""
    for table in RAW_TABLES:
        df = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        if table == "game_summary":
            df = df.where(F.col("season").between(*seasons))
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_catalog_keeps_earlier_days_and_games(spark, scratch):
    early = _league(spark, os.path.join(scratch, "early"), (1900, 2000))
    late = _league(spark, os.path.join(scratch, "late"), (2001, 2100))
    where, namespace = os.path.join(scratch, "catalog"), "league_kept_test"
    first = {r["name"]: r["rows"] for r in
             catalog.publish_mart_catalog(spark, early, where, namespace).collect()}
    games = {r["game_id"] for r in spark.table(f"{namespace}.dim_game").collect()}
    assert set(spark.table(f"{namespace}.src_game").columns) == set(mart.BUILD_COLUMNS["game"])
    again = {r["name"]: r["rows"] for r in
             catalog.publish_mart_catalog(spark, early, where, namespace).collect()}
    assert again == first and first["dim_game"] == len(games) > 0
    both = {r["name"]: r["rows"] for r in
            catalog.publish_mart_catalog(spark, late, where, namespace).collect()}
    added = mart.dim_game_job(spark, late).count()
    assert both["dim_game"] == first["dim_game"] + added
    assert both["dim_date"] == first["dim_date"] + mart.dim_date_job(spark, late).count()
    assert games <= {r["game_id"] for r in spark.table(f"{namespace}.dim_game").collect()}
    assert both["fact_game_team"] > first["fact_game_team"]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("matchmart_stage")
                and t.name.endswith("dim_game")]


def test_refused_publication_changes_nothing(spark, scratch):
    root = os.path.join(scratch, "mart")
    fact = mart.star_schema_build(spark, data_dir("sf0.001"), root)
    rows = fact.count()
    assert versioned.read_current(spark, f"{root}/key_audit").count() > 0
    checks = versioned.read_current(spark, f"{root}/constraint_check")
    assert checks.where("published AND violations > 0").count() == 0 < checks.count()
    built = mart.build_mart(mart.prepare_sources(spark, data_dir("sf0.001")))
    built.dim_date = built.dim_date.union(built.dim_date)
    with pytest.raises(PublishRefused):
        mart.publish_mart(built, root)
    built.release()
    assert versioned.committed_versions(spark, f"{root}/fact_game_team_with_win") == [0]
    assert versioned.read_current(spark, f"{root}/fact_game_team_with_win").count() == rows
    assert versioned.read_current(spark, f"{root}/constraint_check").where(
        "published AND violations > 0").count() == 1
