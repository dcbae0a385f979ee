"""Jobs over typed records, compared with their SQL statements and checked for their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skewkit.operators import skew
from skewkit.plans import workload_records as wr
from tests.conftest import assert_frames_match, assert_matches_sql, duck, to_pandas

SQL_CASES = [
    ("count_by_value", wr.COUNT_BY_VALUE_SQL, None),
    ("count_by_skew_key", wr.COUNT_BY_SKEW_KEY_SQL, None),
    ("sum_value_by_skew_key", wr.SUM_VALUE_BY_SKEW_KEY_SQL, None),
    ("group_then_sum_by_skew_key", wr.SUM_VALUE_BY_SKEW_KEY_SQL, None),
    ("salted_sum_by_skew_key", wr.SUM_VALUE_BY_SKEW_KEY_SQL, None),
    ("salted_count_by_skew_key", wr.COUNT_BY_SKEW_KEY_SQL, None),
    ("hash_partition_load", wr.HASH_PARTITION_LOAD_SQL, None),
    ("key_skew_profile", wr.KEY_SKEW_PROFILE_SQL, None),
    ("skew_band_shares", wr.SKEW_BAND_SHARES_SQL, None),
    ("key_frequency_distribution", wr.KEY_FREQUENCY_DISTRIBUTION_SQL, None),
    ("dedupe_records", wr.DEDUPE_RECORDS_SQL, None),
    ("records_quality_report", wr.RECORDS_QUALITY_REPORT_SQL, None),
    ("sort_records_by_id", wr.SORT_RECORDS_BY_ID_SQL, None),
    ("sort_records_by_skew_key", wr.SORT_RECORDS_BY_SKEW_KEY_SQL, ["position", "skew_key"]),
    ("balanced_skew_sort", wr.BALANCED_SKEW_SORT_SQL, None),
]


@pytest.mark.parametrize("name,sql,columns", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql, columns):
    base = request.getfixturevalue(folder)
    assert_matches_sql(getattr(wr, name)(spark, base), sql, base, columns)


def test_salts_do_not_change_result(spark, odd):
    expected = to_pandas(wr.sum_value_by_skew_key(spark, odd))
    for salts in (1, 3, 64):
        assert_frames_match(to_pandas(wr.salted_sum_by_skew_key(spark, odd, salts)), expected)
        assert_frames_match(to_pandas(wr.group_then_sum_by_skew_key(spark, odd, salts)), expected)


def test_balanced_sort_parts_are_even(spark, sf001):
    from skewkit.operators import ordering
    from skewkit.sources.tables import read_table

    rows = read_table(spark, sf001, "records")
    parts = 20
    sorted_rows = ordering.spread_sort(rows, ["skew_key", "id"], parts)
    sizes = sorted_rows.groupBy(F.spark_partition_id().alias("p")).count().collect()
    total = rows.count()
    largest_copy_group = rows.groupBy("skew_key", "id").count().agg(F.max("count")).first()[0]
    assert len(sizes) == parts
    assert max(r["count"] for r in sizes) <= 2 * math.ceil(total / parts) + largest_copy_group


@pytest.mark.parametrize("folder", ["sf001", "odd", "sf01"])
def test_range_partition_load_laws(spark, request, folder):
    base = request.getfixturevalue(folder)
    out = to_pandas(wr.range_partition_load(spark, base, 16)).sort_values("partition")
    con = duck(base)
    placed = con.sql("SELECT count(*) FROM records WHERE skew_key IS NOT NULL").fetchall()[0][0]
    hottest = con.sql(
        "SELECT max(c) FROM (SELECT count(*) c FROM records WHERE skew_key IS NOT NULL GROUP BY skew_key)"
    ).fetchall()[0][0]
    assert out["rows"].sum() == placed
    assert list(out["partition"]) == list(range(len(out)))
    assert len(out) <= 16
    assert all(out["max_key"].iloc[i] < out["min_key"].iloc[i + 1] for i in range(len(out) - 1))
    assert out["rows"].max() <= 2 * math.ceil(placed / 16) + hottest


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_approx_distinct_within_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    est = wr.approx_distinct_keys(spark, base).first()
    exact = duck(base).sql(
        "SELECT count(DISTINCT skew_key), count(DISTINCT value) FROM records"
    ).fetchall()[0]
    assert abs(est["est_distinct_keys"] - exact[0]) <= 0.05 * exact[0]
    assert abs(est["est_distinct_values"] - exact[1]) <= 0.05 * exact[1]


@pytest.mark.parametrize("folder", ["sf001", "odd", "sf01"])
def test_approx_quantiles_within_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    out = to_pandas(wr.approx_key_quantiles(spark, base)).sort_values("p")
    con = duck(base)
    assert len(out) == 9
    for col, src in (("key_q", "skew_key"), ("value_q", "value")):
        n = con.sql(f"SELECT count({src}) FROM records").fetchall()[0][0]
        assert list(out[col]) == sorted(out[col])
        for p, x in zip(out["p"], out[col]):
            below, upto = con.sql(
                f"SELECT count(*) FILTER (WHERE {src} < {x}), count(*) FILTER (WHERE {src} <= {x}) FROM records"
            ).fetchall()[0]
            assert below <= (p + 0.01) * n and upto >= (p - 0.01) * n


@pytest.mark.parametrize("folder", ["sf001", "odd", "sf01"])
def test_heavy_hitters_within_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r["skew_key"]: r["est_share"] for r in wr.approx_heavy_hitters(spark, base).collect()}
    true = dict(
        duck(base)
        .sql(
            "SELECT skew_key, count(*) / sum(count(*)) OVER () FROM records "
            "WHERE skew_key IS NOT NULL GROUP BY skew_key"
        )
        .fetchall()
    )
    for key, share in true.items():
        if share >= 0.01:
            assert key in got
    for key, est in got.items():
        assert true[key] >= 0.01 - 0.001
        assert abs(est - true[key]) <= 0.001


def test_heavy_hitters_small_summary(spark):
    """A summary far smaller than the key count still finds the planted hot keys."""
    from skewkit.operators import approx

    rows = spark.range(0, 200_000, 1, 4).select(
        F.when(F.col("id") % 10 < 3, F.lit(1)).when(F.col("id") % 10 < 4, F.lit(2)).otherwise(F.col("id")).alias("k")
    )
    got = {r["k"]: r["est_share"] for r in approx.heavy_hitters(rows, "k", 0.05, counters=50).collect()}
    assert set(got) == {1, 2}
    assert abs(got[1] - 0.3) <= 1 / 51 and abs(got[2] - 0.1) <= 1 / 51


def test_quantiles_of_an_all_null_column(spark):
    from skewkit.operators import approx

    df = spark.createDataFrame([(None, 1), (None, 2)], "k bigint, v bigint")
    out = approx.approx_quantiles(df, {"key_q": "k", "value_q": "v"}, [0.1, 0.5, 0.9]).collect()
    assert [r["key_q"] for r in out] == [None, None, None]
    assert [r["value_q"] for r in out] == [1, 1, 2]


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_balanced_skew_sort_writes_even_parts(spark, request, folder):
    import os

    base = request.getfixturevalue(folder)
    df = wr.balanced_skew_sort(spark, base)
    out = os.path.dirname(df.inputFiles()[0].replace("file:", ""))
    sizes = spark.read.parquet(out).groupBy(F.col("_metadata.file_name")).count().collect()
    total = sum(r["count"] for r in sizes)
    copies = duck(base).sql(
        "SELECT max(c) FROM (SELECT count(*) c FROM records GROUP BY skew_key, id)"
    ).fetchall()[0][0]
    assert len(sizes) == 200
    assert max(r["count"] for r in sizes) <= 2 * math.ceil(total / 200) + copies


def test_hot_key_is_spread_over_reducers(spark):
    from skewkit.operators import keyed

    # Made-up rows: 80% share key 1.
    rows = spark.range(0, 40_000, 1, 4).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
    )
    moved = rows.select("k", keyed.salt_slot(16).alias("slot")).repartition(16, "k", "slot")
    per_reducer = (
        moved.where("k = 1").groupBy(F.spark_partition_id().alias("p")).count().collect()
    )
    hot = 32_000
    assert len(per_reducer) >= 8
    assert max(r["count"] for r in per_reducer) <= hot / 4
    totals = {r["k"]: r["total"] for r in keyed.group_then_sum(rows, "k", "v", 16).collect()}
    assert totals[1] == sum(i for i in range(40_000) if i % 10 < 8)


@pytest.mark.parametrize("slices", [1, 3, 64])
def test_value_profile_by_hand(spark, slices):
    big = 2**62
    values = {1: [5, 5, 1, 1, 9, None], 2: [big, big + 2, -big], 3: [None], None: [4, 2], 4: [-7]}
    rows = [(k, v) for k, column in values.items() for v in column]
    found = skew.value_profile(spark.createDataFrame(rows, "k long, v long"), "k", "v", slices).collect()
    assert {r["k"]: tuple(r)[1:] for r in found} == {
        1: (5, 3, 5.0, 1, 2),
        2: (3, 3, float(big), -big, 1),
        3: (0, 0, None, None, 0),
        None: (2, 2, 3.0, 2, 1),
        4: (1, 1, -7.0, -7, 1),
    }
    assert len(found) == 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_value_profile_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(wr.value_profile_by_skew_key(spark, base), wr.VALUE_PROFILE_BY_SKEW_KEY_SQL, base)
