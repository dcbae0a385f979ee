"""Jobs over benchmark result rows, compared with SQL and with worked example values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skewkit.operators import series
from skewkit.plans import result_series as rs
from tests.conftest import assert_matches_sql

SQL_CASES = [
    ("repair_result_labels", rs.REPAIR_RESULT_LABELS_SQL),
    ("runtime_series", rs.RUNTIME_SERIES_SQL),
    ("runtime_pivot", rs.RUNTIME_PIVOT_SQL),
    ("shuffle_write_gap_fill", rs.SHUFFLE_WRITE_GAP_FILL_SQL),
    ("shuffle_read_gap_fill", rs.SHUFFLE_READ_GAP_FILL_SQL),
    ("spill_series", rs.SPILL_SERIES_SQL),
    ("distinct_sizes", rs.DISTINCT_SIZES_SQL),
    ("manager_runtime_ratio", rs.MANAGER_RUNTIME_RATIO_SQL),
    ("skew_penalty", rs.SKEW_PENALTY_SQL),
    ("read_write_balance", rs.READ_WRITE_BALANCE_SQL),
    ("scaling_profile", rs.SCALING_PROFILE_SQL),
    ("runtime_extrapolation", rs.RUNTIME_EXTRAPOLATION_SQL),
    ("spill_onset_size", rs.SPILL_ONSET_SIZE_SQL),
    ("spill_growth_profile", rs.SPILL_GROWTH_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(rs, name)(spark, base), sql, base)


def _series(spark, xs, ys):
    return spark.createDataFrame([("s", x, float(y)) for x, y in zip(xs, ys)], "k string, x int, y double")


@pytest.mark.parametrize(
    "xs,ys,filled,flags",
    [
        ([8, 16, 32], [23.821, 0, 104.632], [23.821, 50.758, 104.632], [False, True, False]),
        ([16, 32, 64], [236.911, 0, 948.575], [236.911, 474.132333, 948.575], [False, True, False]),
        ([2, 4, 8, 16], [10, 0, 0, 80], [10, 20, 40, 80], [False, True, True, False]),
        ([2, 4, 8], [0, 5, 0], [0, 5, 0], [False, False, False]),
        ([1, 2, 3, 4], [10, -1, 0, 40], [10, -1, 30, 40], [False, False, True, False]),
    ],
)
def test_gap_fill_examples(spark, xs, ys, filled, flags):
    out = series.fill_zero_gaps(_series(spark, xs, ys), ["k"], "x", "y").orderBy("x").collect()
    assert [round(r["filled"], 6) for r in out] == [round(v, 6) for v in filled]
    assert [r["was_filled"] for r in out] == flags


def test_repair_is_idempotent_and_uses_original_size(spark):
    rows = spark.createDataFrame(
        [("Bench-sort-sort-skew-64m", "sort", "skew"), ("Bench-hash-reduce-8m", "reduce", "8m")],
        "name string, workload string, size string",
    )
    once = series.repair_labels(rows)
    twice = series.repair_labels(once)
    assert once.collect() == twice.collect()
    assert once.collect()[0]["workload"] == "sort-skew" and once.collect()[0]["size"] == "64m"


def test_pivot_and_ratio_examples(spark):
    rows = spark.createDataFrame(
        [("s", "reduce", 64, "hash", 34.996), ("s", "reduce", 64, "sort", 43.617)],
        "study string, workload string, size_num int, manager string, runtime_sec double",
    )
    pivot = rows.groupBy("study", "size_num").pivot("workload", ["reduce"]).avg("runtime_sec").first()
    assert round(pivot["reduce"], 4) == 39.3065
    ratio = rows.agg(
        (series.mean_where(F.col("manager") == "sort", F.col("runtime_sec"))
         / series.mean_where(F.col("manager") == "hash", F.col("runtime_sec"))).alias("r")
    ).first()["r"]
    assert round(ratio, 3) == 1.246


def test_linear_fit_edge_cases(spark):
    points = spark.createDataFrame(
        [("flat", 2, 5.0), ("flat", 4, 5.0), ("flat", 8, 5.0), ("same_x", 4, 1.0), ("same_x", 4, 3.0),
         ("one", 2, 7.0), ("line", 2, 1.0), ("line", 4, 2.0)],
        "k string, size_num int, y double",
    )
    got = {r["k"]: r for r in series.linear_fit(points, ["k"], "size_num", "y").collect()}
    assert (got["flat"]["slope"], got["flat"]["intercept"], got["flat"]["r2"]) == (0.0, 5.0, 1.0)
    assert (got["line"]["slope"], got["line"]["intercept"], got["line"]["r2"]) == (0.5, 0.0, 1.0)
    for k in ("same_x", "one"):
        assert got[k]["slope"] is None and got[k]["intercept"] is None and got[k]["r2"] is None
    assert (got["same_x"]["points"], got["same_x"]["min_sec"], got["same_x"]["max_sec"]) == (2, 1.0, 3.0)
