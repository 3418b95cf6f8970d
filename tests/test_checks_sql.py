"""Cleaning, key and warehouse-check jobs against their reference SQL (sf0.01 and odd tables)."""

from __future__ import annotations

import pytest

from matchmart.plans import checks_sql, cleaning, mart, quality
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (cleaning.table_row_counts_job, "TABLE_ROW_COUNTS_SQL"),
    (quality.audit_null_keys_job, "AUDIT_NULL_KEYS_SQL"),
    (quality.audit_duplicate_keys_job, "AUDIT_DUPLICATE_KEYS_SQL"),
    (quality.pk_duplicate_check_job, "PK_DUPLICATE_CHECK_SQL"),
    (quality.fk_orphan_check_job, "FK_ORPHAN_CHECK_SQL"),
    (quality.orphan_key_report_job, "ORPHAN_KEY_REPORT_SQL"),
    (cleaning.remap_out_of_range_team_keys_job, "REMAP_OUT_OF_RANGE_TEAM_KEYS_SQL"),
    (cleaning.remap_legacy_team_ids_job, "REMAP_LEGACY_TEAM_IDS_SQL"),
    (cleaning.dedupe_games_by_key_job, "DEDUPE_GAMES_BY_KEY_SQL"),
    (mart.dim_date_job, "DIM_DATE_SQL"),
    (mart.season_date_violations_job, "SEASON_DATE_VIOLATIONS_SQL"),
    (cleaning.unknown_team_member_job, "UNKNOWN_TEAM_MEMBER_SQL"),
    (cleaning.remap_orphan_team_keys_job, "REMAP_ORPHAN_TEAM_KEYS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same(job(spark, d), getattr(checks_sql, sql), d)
