"""Study speeds and runtime parts, on hand-worked rows made up for the tests and against SQL."""

from __future__ import annotations

import pytest

from skewkit.operators.intervals import covered
from skewkit.operators.medians import medians
from skewkit.plans import result_series, run_listing, stage_metrics, text_jobs
from tests.conftest import assert_matches_sql


def test_medians_of_odd_and_even_groups(spark):
    rows = [("a", 3.0), ("a", 1.0), ("a", 1.0), ("b", 4.0), ("b", 1.0), ("b", None), ("c", None), (None, 2.0), ("d", 1.0), ("d", 1.0), ("d", 5.0), ("d", 5.0)]
    found = medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m").collect()
    assert {r["k"]: r["m"] for r in found} == {"a": 1.0, "b": 2.5, None: 2.0, "d": 3.0}


def test_covered_time_counts_overlaps_once(spark):
    rows = [("a", 0, 10), ("a", 2, 4), ("a", 8, 12), ("a", 20, 25), ("a", 20, 25), ("b", 5, 5)]
    found = covered(spark.createDataFrame(rows, "k string, s long, e long"), ["k"], "s", "e").collect()
    assert {tuple(r) for r in found} == {("a", 0, 25, 17), ("b", 5, 5, 0)}


def test_study_speeds_by_hand(spark):
    cells = {"s1": (10.0, 40.0), "s2": (20.0, 40.0), "s3": (30.0, 10.0)}
    rows = [(s, "hash", w, "2m", v) for s, values in cells.items() for w, v in zip(("reduce", "sort"), values)]
    rows += [("s1", "hash", "zero", "2m", 0.0)]
    table = spark.createDataFrame(rows, "study string, manager string, workload string, size string, runtime_sec double")
    found = {r[0]: tuple(r)[1:] for r in result_series.study_speeds(table).collect()}
    assert found == {"s1": (2, 0.75, 1.0), "s2": (2, 1.0, 1.0), "s3": (2, 0.875, 1.5)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (result_series.study_speed_profile, result_series.STUDY_SPEED_PROFILE_SQL),
        (stage_metrics.runtime_breakdown, stage_metrics.RUNTIME_BREAKDOWN_SQL),
        (run_listing.cell_runtime_stats, run_listing.CELL_RUNTIME_STATS_SQL),
        (text_jobs.join_workload, text_jobs.JOIN_WORKLOAD_SQL),
    ],
)
def test_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), sql, base)


def test_parts_add_up_to_the_runtime_and_filters_select_rows(spark, sf001):
    for r in stage_metrics.runtime_breakdown(spark, sf001).collect():
        assert abs(r["startup_sec"] + r["stage_sec"] + r["idle_sec"] + r["closing_sec"] - r["runtime_sec"]) < 1e-6
    everything = result_series.study_speed_profile(spark, sf001).count()
    assert 0 < result_series.study_speed_profile(spark, sf001, "sort", "hash").count() <= everything
    assert result_series.study_speed_profile(spark, sf001, "none").count() == 0
