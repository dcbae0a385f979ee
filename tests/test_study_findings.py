"""Findings, sweeps, disturbances and scaling estimates, on small rows made up for the tests and against SQL."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skewkit.operators import generate, intervals, runs, stages
from skewkit.plans import result_series, run_listing, stage_metrics, study_findings, workload_records
from tests.conftest import assert_matches_sql, duck

HOUR = 3_600_000
RESULTS = "study string, manager string, workload string, size string, runtime_sec double, spill_memory_mb double, spill_disk_mb double"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (stage_metrics.core_scaling_estimate, stage_metrics.CORE_SCALING_ESTIMATE_SQL),
        (stage_metrics.run_disturbance_report, stage_metrics.RUN_DISTURBANCE_REPORT_SQL),
        (run_listing.sweep_report, run_listing.SWEEP_REPORT_SQL),
        (study_findings.study_claims_check, study_findings.STUDY_CLAIMS_CHECK_SQL),
    ],
)
def test_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), sql, base)


def test_time_spent_counts_the_passed_part_of_every_span(spark):
    spans = [(0, 10), (5, 3 * HOUR), (5, 3 * HOUR), (HOUR - 1, HOUR + 1), (9 * HOUR, 9 * HOUR + 4)]
    at = [0, 5, 7, HOUR, HOUR + 5, 2 * HOUR, 3 * HOUR, 8 * HOUR, 9 * HOUR + 2, 20 * HOUR]
    found = intervals.time_spent(
        spark.createDataFrame(spans, "start long, end long"), spark.createDataFrame([(t,) for t in at], "at long")
    )
    wanted = {t: sum(max(min(end, t) - start, 0) for start, end in spans) for t in at}
    assert {r["at"]: r["spent"] for r in found.collect()} == wanted


def test_sweeps_by_hand(spark):
    listed = [
        ("a", "2026-03-02 10:00:00", "2026-03-02 13:00:00", "x"),
        ("b", "2026-03-02 10:00:00", None, "y"),
        ("c", "2026-03-02 13:10:00", "2026-03-02 13:00:00", "y"),
        ("d", "2026-03-02 13:40:00", None, "x"),
        ("f", "2026-03-02 14:10:01", "2026-03-02 14:11:00", "z"),
        ("e", "2026-03-02 14:10:01", "2026-03-02 14:11:00", "x"),
        ("g", None, None, "x"),
    ]
    table = spark.createDataFrame(listed, "app_id string, start_ts string, end_ts string, workload string")
    times = {c: F.col(c).cast("timestamp") for c in ("start_ts", "end_ts")}
    found = runs.sweeps(table.withColumns(times), {"workload": ["x", "y"]}, 1800).collect()
    parts = {(r["first_app_id"], str(r["end_ts"])[11:], r["runs"], r["finished_cells"], r["complete"]) for r in found}
    assert parts == {("a", "13:40:00", 4, 2, True), ("e", "14:11:00", 2, 1, False)}
    assert runs.sweeps(table.withColumns(times), {"workload": ["x"]}, 1801).count() == 1


def test_core_scaling_by_hand(spark):
    tasks = [("a", 1, 0, t, "SUCCESS", ms) for t, ms in enumerate([1000, 1000, 1000, 5000])]
    tasks += [("a", 2, 0, t, "SUCCESS", 1000) for t in range(10, 18)]
    tasks += [("a", 2, 0, 17, "SUCCESS", 1000), ("a", 2, 0, 18, "FAILED", 9000), ("b", 1, 0, 1, "SUCCESS", 0)]
    fields = "app_id string, stage_id int, attempt_id int, task_id long, status string, duration_ms long"
    metrics = "struct<memory_bytes_spilled:long,disk_bytes_spilled:long,executor_run_time_ms:long>"
    table = spark.createDataFrame(tasks, fields).withColumn("metrics", F.lit(None).cast(metrics))
    found = {tuple(r) for r in stages.core_scaling(table, [1, 4, 8]).collect()}
    assert found == {("a", 1, 16.0, 0.0, 1.0), ("a", 4, 7.0, 5.0, 16 / 7), ("a", 8, 6.0, 6.0, 16 / 6)}


def test_claims_without_the_runs_to_judge_by_are_null(spark):
    rows = [
        ("s", "hash", "reduce", "2m", 8.0, 0.0, None),
        ("s", "sort", "reduce", "2m", 10.0, None, None),
        ("s", "hash", "sort-skew", "64m", 16.0, 5.0, 5.0),
        ("s", "hash", "sort", "64m", 10.0, 7.0, 0.0),
        ("t", "hash", "reduce", "2m", 8.0, None, 3.0),
    ]
    found = {(r[0], r[1]): (r[2], r[3]) for r in study_findings.check_claims(spark.createDataFrame(rows, RESULTS)).collect()}
    assert found[("s", "hash_faster_on_reduce")] == (0.8, True)
    assert found[("s", "managers_close_on_sort")] == (None, None)
    assert found[("s", "skew_costs_60_percent")] == (1.6, True)
    assert found[("s", "reduce_never_spills")] == (0.0, True)
    assert found[("s", "sort_manager_never_spills")] == (None, None)
    assert found[("t", "reduce_never_spills")] == (3.0, False)
    assert len(found) == 10


def _errors(y: np.ndarray, columns: list[np.ndarray]) -> float:
    """Sum of squared errors of a least-squares fit on one indicator for each value of each column."""
    design = np.column_stack([np.ones(len(y)), *((c == v).astype(float) for c in columns for v in np.unique(c))])
    return float(((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2).sum())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_factor_shares_match_a_full_fit(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck(base).sql(result_series.REPAIR_RESULT_LABELS_SQL).df().query("runtime_sec > 0")
    y = np.log(rows["runtime_sec"].to_numpy())
    factors = {f: rows[f].to_numpy(str) for f in ("study", "manager", "workload", "size")}
    total, left = _errors(y, []), _errors(y, list(factors.values()))
    found = {r["factor"]: r for r in study_findings.runtime_factor_shares(spark, base).collect()}
    assert set(found) == set(factors)
    for name, values in factors.items():
        without = _errors(y, [c for f, c in factors.items() if f != name])
        assert found[name]["levels"] == len(np.unique(values))
        assert found[name]["r2"] == pytest.approx(1 - left / total, abs=1e-9)
        assert found[name]["share"] == pytest.approx((without - left) / total, abs=1e-9)


def test_factor_shares_without_variation(spark):
    table = spark.createDataFrame([("s", "a", 1.0), ("t", "a", 1.0)], "g string, f string, y double")
    assert {tuple(r) for r in study_findings.factor_shares(table, "y", "g", ["f"]).collect()} == {
        ("g", 2, None, None),
        ("f", 1, None, None),
    }
    assert {tuple(r) for r in study_findings.factor_shares(table.limit(0), "y", "g", ["f"]).collect()} == {
        ("g", 0, None, None),
        ("f", 0, None, None),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stand_in_data_keeps_the_skew(spark, request, folder):
    base = request.getfixturevalue(folder)
    made = workload_records.skew_stand_in_data(spark, base)
    assert_matches_sql(made.groupBy("skew_key").agg(F.count("*").alias("n")), workload_records.SKEW_STAND_IN_COUNTS_SQL, base)
    ids = made.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count("*"), F.avg("value")).first()
    assert (ids[0], ids[1] + 1, ids[2]) == (0, ids[3], ids[3])
    hot = made.where("skew_key = 1").agg(F.avg((F.col("id") < ids[3] / 2).cast("int"))).first()[0]
    if folder == "sf001":
        assert 0.45 < hot < 0.55 and abs(ids[4] - 500_000) < 10_000


def test_stand_in_data_hangs_only_on_counts_and_seed(spark, monkeypatch):
    monkeypatch.setattr(generate, "PIECE_ROWS", 7)
    keys = [5] * 20 + [9] * 3 + [None] * 4
    first, second, third = (
        generate.generate_stand_in(spark.createDataFrame([(k,) for k in rows], "k long"), "k", 2, seed).orderBy("id").collect()
        for rows, seed in ((keys, 1), ([k and k * 7 for k in reversed(keys)], 1), (keys, 2))
    )
    assert first == second != third
    assert sorted(r["skew_key"] for r in first) == [1] * 40 + [2] * 6
