"""Readers of saved history-service JSON, and the small series operators."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from skewkit.operators import runs, series, stages
from skewkit.sources import listing


def _write(path: str, payload) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        json.dump(payload, handle)


def test_saved_listing_feeds_the_run_jobs(spark, scratch):
    root = tempfile.mkdtemp(prefix="listing-", dir=scratch)
    # Made-up listing and stage/task JSON in the shape the history service saves.
    _write(
        os.path.join(root, "apps", "applications.json"),
        [
            {"id": "app-1", "name": "Bench-sort-sort-skew-8m", "attempts": [
                {"startTime": "2026-03-01T10:00:00.000GMT", "endTime": "2026-03-01T10:00:20.500GMT",
                 "lastUpdated": "2026-03-01T10:00:21.000GMT", "duration": 20500, "sparkUser": "u",
                 "completed": True}]},
            {"id": "app-2", "name": "Bench-hash-reduce-2m", "attempts": [
                {"startTime": "2026-03-01T11:00:00.000GMT", "endTime": "1969-12-31T23:59:59.999GMT",
                 "lastUpdated": "2026-03-01T11:00:05.000GMT", "duration": 0, "sparkUser": "u",
                 "completed": False}]},
        ],
    )
    _write(
        os.path.join(root, "stages", "app_id=app-1", "stages.json"),
        [
            {"stageId": 0, "attemptId": 0, "status": "COMPLETE", "name": "map", "numTasks": 2,
             "submissionTime": "2026-03-01T10:00:01.000GMT", "completionTime": "2026-03-01T10:00:05.000GMT",
             "shuffleReadBytes": 0, "shuffleWriteBytes": 2097152},
            {"stageId": 1, "attemptId": 0, "status": "COMPLETE", "name": "sort", "numTasks": 2,
             "submissionTime": "2026-03-01T10:00:05.000GMT", "completionTime": "2026-03-01T10:00:20.000GMT",
             "shuffleReadBytes": 2097152},
        ],
    )
    _write(
        os.path.join(root, "tasks", "app_id=app-1", "stage-1-0.json"),
        {"stageId": 1, "attemptId": 0, "tasks": {
            "10": {"taskId": 10, "index": 0, "attempt": 0, "launchTime": "2026-03-01T10:00:06.000GMT",
                   "duration": 9000, "executorId": "1", "host": "h1", "status": "SUCCESS", "speculative": False,
                   "taskMetrics": {"executorRunTime": 8000, "memoryBytesSpilled": 1048576, "diskBytesSpilled": 4096}},
            "11": {"taskId": 11, "index": 1, "attempt": 0, "launchTime": "2026-03-01T10:00:06.000GMT",
                   "duration": 1000, "executorId": "2", "host": "h2", "status": "SUCCESS", "speculative": False}}},
    )
    apps = listing.read_application_listing(spark, os.path.join(root, "apps"))
    table = {r["app_id"]: r for r in runs.benchmark_runs(apps).collect()}
    assert table["app-1"]["workload"] == "sort-skew" and table["app-1"]["runtime_sec"] == 20.5
    assert table["app-2"]["end_ts"] is None and table["app-2"]["completed"] is False

    stage_rows = listing.read_stage_lists(spark, os.path.join(root, "stages"))
    totals = stages.shuffle_totals(stage_rows).collect()
    assert [(r["app_id"], r["stage_attempts"], r["read_bytes"], r["write_bytes"]) for r in totals] == [
        ("app-1", 2, 2097152, 2097152)
    ]
    task_rows = listing.read_stage_task_maps(spark, os.path.join(root, "tasks"))
    spill = stages.spill_totals(task_rows).collect()
    assert [(r["app_id"], r["tasks"], r["memory_spill_bytes"], r["disk_spill_bytes"]) for r in spill] == [
        ("app-1", 2, 1048576, 4096)
    ]


def test_series_helpers(spark):
    rows = spark.createDataFrame(
        [("s", "hash", "sort", 16, 30.0), ("s", "hash", "sort", 2, 10.0), ("s", "sort", "sort", 2, 12.0),
         ("s", "hash", "reduce", 64, 5.0), ("s", "hash", "sort", None, 1.0)],
        "study string, manager string, workload string, size_num int, runtime_sec double",
    )
    assert series.select_runs(rows, "sort", "hash").count() == 3
    assert series.exclude_sizes(rows, [64]).count() == 4
    assert [r["size_num"] for r in series.order_by_size(rows).collect()] == [2, 2, 16, 64, None]
    pts = series.metric_series(
        series.points(series.select_runs(rows, "sort", "hash").where("size_num IS NOT NULL"),
                      series.SERIES, {"y": F.avg("runtime_sec")}),
        series.SERIES, "size_num", "y",
    ).first()
    assert [(p["x"], p["y"]) for p in pts["points"]] == [(2, 10.0), (16, 30.0)]
    cmp = series.compare_variants(rows, ["study", "workload", "size_num"], "manager", "hash", "sort", "runtime_sec")
    got = {(r["workload"], r["size_num"]): r["ratio"] for r in cmp.collect()}
    assert got[("sort", 2)] == 1.2 and got[("sort", 16)] is None
