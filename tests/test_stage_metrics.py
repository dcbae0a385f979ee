"""Jobs over stage and task lists, compared with their SQL statements."""

from __future__ import annotations

import pytest

from skewkit.plans import stage_metrics as sm
from tests.conftest import assert_matches_sql

SQL_CASES = [
    ("stage_shuffle_totals", sm.STAGE_SHUFFLE_TOTALS_SQL),
    ("task_spill_totals", sm.TASK_SPILL_TOTALS_SQL),
    ("shuffle_io_report", sm.SHUFFLE_IO_REPORT_SQL),
    ("spill_report", sm.SPILL_REPORT_SQL),
    ("stage_task_skew", sm.STAGE_TASK_SKEW_SQL),
    ("executor_spill_load", sm.EXECUTOR_SPILL_LOAD_SQL),
    ("failed_task_report", sm.FAILED_TASK_REPORT_SQL),
    ("stage_retry_report", sm.STAGE_RETRY_REPORT_SQL),
    ("stage_durations", sm.STAGE_DURATIONS_SQL),
    ("stage_partition_skew", sm.STAGE_PARTITION_SKEW_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(sm, name)(spark, base), sql, base)


def test_run_without_stages_is_kept_in_io_and_dropped_in_spill(spark, sf001):
    io = {r["app_id"]: r for r in sm.shuffle_io_report(spark, sf001).collect()}
    spill = {r["app_id"] for r in sm.spill_report(spark, sf001).collect()}
    without = [a for a, r in io.items() if not r["has_metrics"]]
    assert without, "the tables promise runs whose stage list could not be read"
    for app in without:
        assert io[app]["shuffle_read_mb"] == 0.0 and io[app]["shuffle_write_mb"] == 0.0
        assert app not in spill
