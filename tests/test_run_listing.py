"""Jobs over the application listing, compared with their SQL statements."""

from __future__ import annotations

import pytest

from skewkit.plans import run_listing as rl
from tests.conftest import assert_matches_sql, to_pandas

SQL_CASES = [
    ("app_runs", rl.APP_RUNS_SQL),
    ("parse_app_names", rl.PARSE_APP_NAMES_SQL),
    ("app_attempt_times", rl.APP_ATTEMPT_TIMES_SQL),
    ("runtime_report", rl.RUNTIME_REPORT_SQL),
    ("latest_runs", rl.LATEST_RUNS_SQL),
    ("unfinished_runs", rl.UNFINISHED_RUNS_SQL),
    ("run_coverage", rl.RUN_COVERAGE_SQL),
    ("cell_latest_run", rl.CELL_LATEST_RUN_SQL),
    ("cell_runtime_stats", rl.CELL_RUNTIME_STATS_SQL),
    ("runtime_change_vs_previous", rl.RUNTIME_CHANGE_VS_PREVIOUS_SQL),
    ("rows_per_second", rl.ROWS_PER_SECOND_SQL),
    ("overlapping_runs", rl.OVERLAPPING_RUNS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(rl, name)(spark, base), sql, base)


def test_name_parsing_examples(spark):
    from pyspark.sql import functions as F

    from skewkit.operators.runs import name_labels

    names = ["Bench-hash-sort-skew-8m", "Bench-reduce", "Bench-sort-sort-64m ", None, "x-y-z-128m"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select("name", *name_labels(F.col("name")))
    got = {r["name"]: tuple(r)[1:] for r in df.collect()}
    assert got["Bench-hash-sort-skew-8m"] == ("Bench", "hash", "sort-skew", "8m", 8)
    assert got["Bench-reduce"] == (None,) * 5
    assert got["Bench-sort-sort-64m "] == (None,) * 5
    assert got[None] == (None,) * 5
    assert got["x-y-z-128m"] == ("x", "y", "z", "128m", 128)


def test_overlap_bucket_width_does_not_matter(spark, sf001):
    frames = [
        to_pandas(rl.overlapping_runs(spark, sf001, width)).sort_values(["app_id_a", "app_id_b"])
        for width in (None, 0.5, 60, 86400)
    ]
    for other in frames[1:]:
        assert frames[0].reset_index(drop=True).equals(other.reset_index(drop=True))


def test_overlaps_match_brute_force(spark):
    import datetime as dt
    import random

    from skewkit.operators.runs import overlapping_pairs

    # Made-up run intervals: many short runs, some long ones, touching and nested ones.
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(120):
        start = base + dt.timedelta(milliseconds=rnd.randrange(0, 4 * 3600 * 1000))
        length = rnd.choice([0, 500, 20_000, 90_000, 2 * 3600 * 1000])
        rows.append((f"app-{i:03d}", start, start + dt.timedelta(milliseconds=length)))
    rows.append(("app-touch-a", base, base + dt.timedelta(seconds=10)))
    rows.append(("app-touch-b", base + dt.timedelta(seconds=10), base + dt.timedelta(seconds=20)))
    runs = spark.createDataFrame(rows, "app_id string, start_ts timestamp, end_ts timestamp")
    expected = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] < b[2] and b[1] < a[2]:
                overlap = (min(a[2], b[2]) - max(a[1], b[1])).total_seconds()
                expected.add((a[0], b[0], round(overlap, 3)))
    assert expected
    for width in (None, 1, 60, 3600):
        got = {
            (r["app_id_a"], r["app_id_b"], round(r["overlap_sec"], 3))
            for r in overlapping_pairs(runs, width).collect()
        }
        assert got == expected, width


def test_results_table_is_replaced_without_removing_anything(spark, sf001, scratch):
    import os
    import tempfile

    from skewkit.sources.snapshots import snapshots

    path = os.path.join(tempfile.mkdtemp(prefix="results-", dir=scratch), "runtime")
    first = rl.runtime_report(spark, sf001, path).count()
    again = rl.runtime_report(spark, sf001, path).count()
    assert first == again > 0
    kept = snapshots(spark, path)
    assert [v for v, _ in kept] == [1, 2] and all(os.path.isdir(f.replace("file:", "")) for _, f in kept)
