"""Inputs at the edge of the formats, with hand-written results. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skewkit.functions.labels import size_num
from skewkit.operators.lines import parse_fields, parse_pairs
from skewkit.operators.ordering import read_parquet_in_written_order, read_text_in_written_order
from skewkit.operators.runs import applications
from skewkit.plans import event_logs, run_listing, stage_metrics
from skewkit.sources.eventlog import parse_events
from skewkit.sources.keyed_table import read_keyed_table, upsert
from skewkit.sources.results import read_results, write_results
from skewkit.sources.tables import SCHEMAS, read_table
from skewkit.streaming.eventlog_ingest import eventlog_incremental_ingest
from skewkit.streaming.task_spill import task_stream_spill_totals


def new_folder(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="odd-", dir=scratch)


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    base = new_folder(scratch)
    for table in ("stage_tasks", "event_log_lines"):
        read_table(spark, sf001, table).repartition(3).write.parquet(f"{base}/{table}.parquet")
    totals = stage_metrics.task_spill_totals(spark, base)
    assert totals.count() and rows(task_stream_spill_totals(spark, base).select(*totals.columns)) == rows(totals)
    assert rows(eventlog_incremental_ingest(spark, base)) == rows(event_logs.eventlog_run_report(spark, base))


def test_part_files_are_ordered_by_number(spark, scratch):
    path = new_folder(scratch)
    for number, line in ((99999, "first"), (100000, "second\rhalf")):
        with open(f"{path}/part-{number:05d}-x-c000.txt", "w", newline="") as file:
            file.write(line + "\n")
    found = read_text_in_written_order(spark, path).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(0, "first"), (1, "second\rhalf")]
    ordered = f"{path}/ordered"
    spark.range(0, 50, 1, 5).write.option("maxRecordsPerFile", 3).parquet(ordered)
    assert {r["position"]: r["id"] for r in read_parquet_in_written_order(spark, ordered).collect()} == {
        i: i for i in range(50)
    }


def test_half_written_snapshots_are_not_read(spark, scratch):
    path = new_folder(scratch)
    upsert(spark, path, spark.range(10), ["id"])
    spark.range(1).coalesce(1).write.parquet(f"{path}/version=2-abcdef")
    assert read_keyed_table(spark, path, spark.range(1).schema).count() == 10
    assert upsert(spark, path, spark.range(12), ["id"]) == 2
    assert read_keyed_table(spark, path, spark.range(1).schema).count() == 12


@pytest.mark.parametrize(
    "line, valid",
    [
        ('{"Event":"Custom"}\t\r', True),
        ('{"Event":"Custom","Timestamp":"2026-01-01"}', True),
        ("{'Event':'Custom'}", False),
        ('{"Event":NaN}', False),
        ('{"Event":"Cus', False),
        ('{"Event":"A"} {"Event":"B"}', False),
        ('{"Event":"A"},{"Event":"B"}', False),
        ('{"Event":"A"}}', False),
        ('{"Event":"A"}]}', False),
        ('{"Event":"A","Properties":{"a":"}] {"}}', True),
        ("", False),
    ],
)
def test_event_lines_are_valid_exactly_if_they_are_one_json_object(spark, line, valid):
    lines = spark.createDataFrame([("/eventlog_v2_a/events_1", 1, line)], SCHEMAS["event_log_lines"])
    assert parse_events(lines).first()["valid"] is valid


def test_a_line_break_does_not_end_a_number(spark):
    for bad in ("1,2,3\r", "1,2,3\n"):
        with pytest.raises(Exception, match="malformed workload line"):
            parse_fields(spark.createDataFrame([(bad,)], "line string"), {"a": 0, "b": 2}).collect()
    with pytest.raises(Exception, match="not a pair"):
        parse_pairs(spark.createDataFrame([("1,2\n",)], "line string")).collect()


def test_odd_applications_do_not_fail_the_listing(spark, scratch):
    names = [("a", "Bench-hash-sort-8m\n"), ("b", "Bench-a-b-99999999999m"), ("c", 'Bench-"x"-sort\n-8m')]
    apps = spark.createDataFrame([(i, n, []) for i, n in names], SCHEMAS["apps"])
    assert {r["app_id"]: r["attempts"] for r in applications(apps).collect()} == {"a": 0, "b": 0, "c": 0}
    base = new_folder(scratch)
    apps.write.parquet(f"{base}/apps.parquet")
    labels = {r["app_id"]: (r["size"], r["size_num"]) for r in run_listing.app_runs(spark, base).join(
        run_listing.parse_app_names(spark, base).select("app_id", "size", "size_num"), "app_id").collect()}
    assert labels == {"a": (None, None), "b": ("99999999999m", None), "c": (None, None)}
    assert spark.range(1).select(size_num(F.lit("8m\n"))).first()[0] is None
    write_results(apps.select("app_id", "name"), f"{base}/report")
    assert sorted(map(tuple, read_results(spark, f"{base}/report", apps.select("app_id", "name").schema).collect())) == names
    assert os.path.isdir(base)
