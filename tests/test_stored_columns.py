"""Tables whose stored columns differ from the declared ones: nothing is lost without a word."""

from __future__ import annotations

import os
import shutil

import pytest

from matchmart.plans import cleaning
from tests.conftest import data_dir


def _league(folder, spark, change):
    """A copy of the smallest league whose team table is changed."""
    shutil.copytree(data_dir("sf0.001"), folder, ignore=shutil.ignore_patterns("team.parquet"))
    team = spark.read.parquet(f"{data_dir('sf0.001')}/team.parquet")
    os.chmod(folder, 0o755)
    change(team).write.parquet(f"{folder}/team.parquet")
    return folder


def test_two_columns_with_one_clean_name_are_refused(spark, scratch):
    league = _league(f"{scratch}/league", spark, lambda team: team.selectExpr(
        "*", "id AS `Team ID`", "id AS team_id"))
    with pytest.raises(ValueError, match="team_id"):
        cleaning.snake_case_columns_job(spark, league)
