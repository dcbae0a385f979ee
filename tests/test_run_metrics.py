"""Listing and event-log metrics brought together, on rows made up for the tests and against SQL."""

from __future__ import annotations

import tempfile

import pytest

from skewkit.plans import run_metrics
from skewkit.sources.keyed_table import latest_version, merge, read_keyed_table, upsert
from tests.conftest import assert_matches_sql

LISTING = "app_id string, name string, manager string, workload string, size string, " + ", ".join(
    f"{m} double" for m in run_metrics.METRICS
)
NAME = ("Bench-hash-sort-2m", "hash", "sort", "2m")


def listing_rows(spark):
    rows = [
        ("whole", *NAME, 9.0, 1.0, 2.0, 0.0, 0.0, True),
        ("gaps", *NAME, None, 0.0, 2.0, None, None, False),
        ("no tasks", *NAME, None, 0.0, 0.0, None, None, False),
        ("no log", *NAME, 5.0, 0.0, 0.0, None, None, False),
    ]
    return spark.createDataFrame(rows, LISTING + ", has_metrics boolean")


def log_rows(spark):
    rows = [
        ("whole", *NAME, 8.0, 1.0, 7.0, 3.0, 0.0, True),
        ("gaps", *NAME, 4.0, 6.0, 7.0, 0.0, None, True),
        ("no tasks", *NAME, 3.0, 0.0, 0.0, 0.0, 0.0, False),
        ("new", *NAME, None, 0.0, 0.0, 0.0, 0.0, False),
    ]
    return spark.createDataFrame(rows, LISTING + ", has_tasks boolean")


def test_only_gaps_take_the_logs_values(spark, scratch):
    path = tempfile.mkdtemp(prefix="runs-", dir=scratch)
    stored = listing_rows(spark).drop("has_metrics").selectExpr("*", "'listing' as origin")
    upsert(spark, path, stored, ["app_id"])
    expected = {
        "whole": (9.0, 1.0, 2.0, 0.0, 0.0, "listing"),
        "gaps": (4.0, 6.0, 2.0, 0.0, None, "filled"),
        "no tasks": (3.0, 0.0, 0.0, None, None, "filled"),
        "no log": (5.0, 0.0, 0.0, None, None, "listing"),
        "new": (None, 0.0, 0.0, 0.0, 0.0, "log"),
    }
    for version in (2, 3):
        assert run_metrics.fill_from_logs(spark, log_rows(spark), path) == version
        found = {r["app_id"]: tuple(r)[5:] for r in read_keyed_table(spark, path, stored.schema).collect()}
        assert found == expected
    with pytest.raises(ValueError):
        merge(spark, f"{path}/none", log_rows(spark), ["app_id"], {})


def test_statuses_by_hand(spark):
    found = run_metrics.compare_metrics(listing_rows(spark), log_rows(spark)).collect()
    status = {(r["app_id"], r["metric"]): r["status"] for r in found}
    assert len(found) == len(status) == 25
    assert [status["whole", m] for m in run_metrics.METRICS] == ["differs", "same", "differs", "differs", "same"]
    assert [status["gaps", m] for m in run_metrics.METRICS] == ["log only"] * 4 + ["neither"]
    assert [status["no tasks", m] for m in run_metrics.METRICS] == ["log only"] + ["neither"] * 4
    assert [status["no log", m] for m in run_metrics.METRICS] == ["listing only"] + ["neither"] * 4
    assert {status["new", m] for m in run_metrics.METRICS} == {"neither"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (run_metrics.listing_log_comparison, run_metrics.LISTING_LOG_COMPARISON_SQL),
        (run_metrics.run_metrics_backfill, run_metrics.RUN_METRICS_BACKFILL_SQL),
    ],
)
def test_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), sql, base)


def test_a_second_run_changes_nothing(spark, sf0001, scratch):
    out = tempfile.mkdtemp(prefix="runs-", dir=scratch)
    tables = [run_metrics.read_table(spark, sf0001, t) for t in ("apps", "stage_attempts", "stage_tasks", "run_event_lines")]
    results = []
    for _ in range(2):
        listing = run_metrics.listing_metrics(*tables[:3])
        paths = [f"{out}/{name}" for name in ("runs", "report", "quarantine")]
        table = run_metrics.backfill_run_metrics(spark, listing, tables[3], *paths)
        results.append(sorted(map(str, table.collect())))
    assert results[0] == results[1] and results[0] and latest_version(spark, f"{out}/runs") == 4
