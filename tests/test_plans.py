"""Physical plan shapes: where aggregation happens, what is exchanged, what is scanned."""

from __future__ import annotations

import contextlib
import io

import pytest

from skewkit.operators import series
from skewkit.plans import result_series, run_listing, stage_metrics, text_jobs, workload_records
from skewkit.sources import text
from skewkit.sources.tables import table_path


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def operators(plan: str) -> list[str]:
    """Operator names of the plan tree, top to bottom."""
    tree = plan.split("\n\n\n")[0]
    names = []
    for line in tree.splitlines()[1:]:
        name = line.strip(" :+-").split(" (")[0].strip()
        if name:
            names.append(name)
    return names


def test_counts_combine_before_the_exchange(spark, sf001):
    plan = plan_text(workload_records.count_by_skew_key(spark, sf001))
    ops = operators(plan)
    exchange = ops.index("Exchange")
    assert ops[exchange - 1] == "HashAggregate" and ops[exchange + 1] == "HashAggregate"
    assert "partial_count" in plan
    assert "ReadSchema: struct<skew_key:bigint>" in plan


def test_group_then_sum_moves_rows_before_summing(spark, sf001):
    plan = plan_text(workload_records.group_then_sum_by_skew_key(spark, sf001))
    ops = operators(plan)
    first_exchange = max(i for i, op in enumerate(ops) if op == "Exchange")
    assert "HashAggregate" not in ops[first_exchange + 1 :]
    assert "REPARTITION_BY_COL" in plan and "__salt" in plan


def test_reduce_workload_plan(spark, sf001):
    lines = text.read_lines(spark, table_path(sf001, "record_lines"), "parquet")
    plan = plan_text(text_jobs.keyed_job_frame(lines, "reduce"))
    assert "partial_count" in plan and "ReadSchema: struct<line:string>" in plan


def test_skewed_sort_ranges_on_key_and_tie(spark, sf001):
    lines = text.read_lines(spark, table_path(sf001, "record_lines"), "parquet")
    plan = plan_text(text_jobs.keyed_job_frame(lines, "sort-skew", text_jobs._row_id("parquet")))
    assert "rangepartitioning(sort_key" in plan and "__tie" in plan.split("rangepartitioning(")[1].split(")")[0]
    assert "xxhash64" in plan and "monotonically_increasing_id" not in plan


def test_gap_fill_exchanges_series_once(spark):
    points = spark.createDataFrame(
        [("s", "m", "w", x, float(x % 3)) for x in (2, 4, 8, 16)],
        "study string, manager string, workload string, size_num int, y double",
    )
    plan = plan_text(series.fill_zero_gaps(points, series.SERIES, "size_num", "y"))
    assert operators(plan).count("Exchange") == 1


def test_dedupe_of_copies_is_hash_based(spark, sf001):
    plan = plan_text(stage_metrics.task_spill_totals(spark, sf001))
    assert "SortAggregate" not in plan
    plan = plan_text(run_listing.app_runs(spark, sf001))
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "job",
    [
        workload_records.count_by_value,
        workload_records.salted_sum_by_skew_key,
        workload_records.key_skew_profile,
        workload_records.hash_partition_load,
        run_listing.runtime_report,
        stage_metrics.spill_report,
        result_series.shuffle_write_gap_fill,
    ],
)
def test_no_python_in_plans(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
