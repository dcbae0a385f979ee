"""The skewed-data generator and the benchmark sweep."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from skewkit.operators import generate
from skewkit.plans import sweep

# The generator's rule in SQL: one draw is the first 12 hex digits of md5('<seed>:<stream>:<id>').
GENERATOR_SQL = """
WITH ids AS (SELECT range AS id FROM range(400000)),
d AS (SELECT id,
        CAST(('0x' || substr(md5('42:v:' || id), 1, 12)) AS BIGINT) AS hv,
        CAST(('0x' || substr(md5('42:r:' || id), 1, 12)) AS BIGINT) % 100 AS r,
        CAST(('0x' || substr(md5('42:s:' || id), 1, 12)) AS BIGINT) AS hs FROM ids)
SELECT id, hv % 1000001 AS value,
       CASE WHEN r < 80 THEN 1 WHEN r < 95 THEN 1 + hs % 10 ELSE 1 + hs % 1000000 END AS skew_key
FROM d
"""


def test_generator_matches_sql_and_ignores_partitioning(spark):
    a = generate.generate_skewed(spark, 400_000, 42, partitions=3)
    b = generate.generate_skewed(spark, 400_000, 42, partitions=17)
    sums = a.agg(F.sum("value"), F.sum("skew_key")).first()
    assert tuple(sums) == (200003841040, 10092997524)
    assert a.orderBy("id").limit(3).collect() == [(0, 685142, 1), (1, 162185, 1), (2, 767767, 1)]
    assert a.exceptAll(b).count() == 0
    expected = duckdb.sql(f"SELECT sum(value), sum(skew_key), count(*) FILTER (WHERE skew_key = 1) FROM ({GENERATOR_SQL})").fetchall()[0]
    hot = a.where("skew_key = 1").count()
    assert (sums[0], sums[1], hot) == tuple(expected)
    assert 0.80 < hot / 400_000 < 0.83


def test_ladder_sizes_are_prefixes(spark):
    ladder = generate.generate_ladder(spark, [1000, 4000, 2000], seed=5)
    counts = {r["size_tag"]: r["count"] for r in ladder.groupBy("size_tag").count().collect()}
    assert counts == {"1000": 1000, "2000": 2000, "4000": 4000}
    small = ladder.where("size_tag = '2000'").drop("size_tag")
    assert small.exceptAll(generate.generate_skewed(spark, 2000, 5)).count() == 0


def test_ladder_folders_feed_the_keyed_jobs(spark, scratch):
    from skewkit.plans import text_jobs
    from skewkit.sources import text

    path = os.path.join(scratch, "ladder")
    generate.write_ladder(generate.generate_ladder(spark, [500, 1500], seed=9), path)
    assert {"size_tag=500", "size_tag=1500"} <= set(os.listdir(path))
    out = os.path.join(scratch, "ladder-reduce")
    text_jobs.run_keyed_job(spark, os.path.join(path, "size_tag=1500"), out, "reduce")
    total = text.read_pairs(spark, out).agg(F.sum("value")).first()[0]
    assert total == 1500


def test_key_by_field(spark):
    from skewkit.operators.lines import key_by_field

    df = spark.createDataFrame([("1,+7,3",), ("2,007,3,x",)], "line string")
    assert [tuple(r) for r in key_by_field(df, 1).collect()] == [(7, 1), (7, 1)]


def test_sweep_runs_every_cell(spark, sf0001, scratch):
    lines = spark.read.parquet(os.path.join(sf0001, "record_lines.parquet"))
    runs = sweep.run_sweep(spark, lines, os.path.join(scratch, "sweep"), copies=(1, 2)).collect()
    assert len(runs) == 2 * 3 * 3
    assert all(r["runtime_sec"] > 0 for r in runs)
    for r in runs:
        assert os.path.exists(os.path.join(r["output_path"], "_SUCCESS"))
    sorted_2x = [r for r in runs if r["workload"] == "sort" and r["copies"] == 2][0]
    written = spark.read.text(sorted_2x["output_path"]).count()
    assert written == 2 * lines.count()


def test_sweep_stores_less_than_its_lines_and_loses_none(spark, scratch):
    lines = spark.range(20_000, numPartitions=4).selectExpr("concat_ws(',', 5000000000 + id * 7919 % 20000, id % 977, 1) AS line")
    runs = sweep.run_sweep(spark, lines, os.path.join(scratch, "sweep-size"), copies=(2,), workloads=("sort-skew",)).collect()
    text_bytes = 2 * lines.selectExpr("sum(length(line) + 1)").first()[0]
    for r in runs:
        files = [f.path for f in os.scandir(r["output_path"]) if f.name.startswith("part-")]
        assert sum(map(os.path.getsize, files)) < text_bytes / 2
        written = spark.read.text(r["output_path"]).groupBy("value").count()
        assert written.where("count = 2").select("value").exceptAll(lines).count() == 0
        assert written.count() == 20_000


def test_sorts_move_each_line_without_its_key(spark):
    from skewkit.plans.text_jobs import keyed_job_frame

    lines = spark.createDataFrame([("3,1,9",), ("1,1,9",), ("2,1,-4",)], "line string")
    for split_ties in (True, False):
        ordered = keyed_job_frame(lines, "sort", split_ties=split_ties, move_key=False)
        assert [r["line"] for r in ordered.collect()] == ["1,1,9", "2,1,-4", "3,1,9"]
        plan = ordered._jdf.queryExecution().optimizedPlan().toString()
        below_exchange = plan[plan.index("RepartitionByExpression") :].split("\n", 1)[1]
        assert "sort_key" not in below_exchange
