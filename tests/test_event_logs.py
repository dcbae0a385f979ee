"""Jobs over raw event-log lines, compared with SQL over the same lines."""

from __future__ import annotations

import pytest

from skewkit.plans import event_logs as el
from skewkit.sources import eventlog
from tests.conftest import assert_matches_sql

SQL_CASES = [
    ("eventlog_run_table", el.EVENTLOG_RUN_TABLE_SQL),
    ("eventlog_stage_io", el.EVENTLOG_STAGE_IO_SQL),
    ("eventlog_task_spill", el.EVENTLOG_TASK_SPILL_SQL),
    ("eventlog_stage_durations", el.EVENTLOG_STAGE_DURATIONS_SQL),
    ("eventlog_run_report", el.EVENTLOG_RUN_REPORT_SQL),
    ("eventlog_quarantine", el.EVENTLOG_QUARANTINE_SQL),
    ("eventlog_executor_load", el.EVENTLOG_EXECUTOR_LOAD_SQL),
    ("eventlog_task_skew", el.EVENTLOG_TASK_SKEW_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd", "sf01"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(el, name)(spark, base), sql, base)


def test_validity_rules(spark):
    # Made-up log lines for the test: valid objects, a cut-off line, non-objects.
    lines = [
        '{"Event":"SparkListenerLogStart"}',
        '{"Event":"SomethingNew","x":1}   ',
        '{"Event":"SparkListenerTaskEnd","Stage ID":3,"Task Info":{"Task ID":7',
        "[1,2]",
        "null",
        "",
        '{"Event":"A"} trailing',
        '{"Event":"A"}{"Event":"B"}',
        '{"Event":"A"} {"Event":"B"}',
        '{"Event":"A","x":"}{ inside a string"}',
        '{"Event":"A","y":[{"b":1},{"c":"}x"}]}',
        '{"Event":"A","z":"\\"}{"}',
    ]
    df = spark.createDataFrame(
        [("logs/eventlog_v2_app-1/events_1", i + 1, l) for i, l in enumerate(lines)],
        "file string, line_no long, line string",
    )
    got = [r["valid"] for r in eventlog.parse_events(df).orderBy("line_no").collect()]
    assert got == [True, True, False, False, False, False, False, False, False, True, True, True]
    assert eventlog.parse_events(df).select("app_id").distinct().collect()[0][0] == "app-1"
