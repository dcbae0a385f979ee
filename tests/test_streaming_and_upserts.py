"""Upserted results tables and the streaming jobs: arrival order, batch size and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from skewkit.operators import eventlog as ev_ops
from skewkit.plans import event_logs, run_listing, stage_metrics
from skewkit.sources import eventlog
from skewkit.sources.keyed_table import read_keyed_table
from skewkit.sources.tables import read_table
from skewkit.streaming import eventlog_ingest, task_spill
from tests.conftest import assert_frames_match, to_pandas


def _split(table_file: str, parts: int, seed: int, into: str) -> list[str]:
    """Write the rows of a Parquet file, shuffled, as `parts` files in a new folder."""
    table = pq.read_table(table_file)
    order = table.to_pandas().sample(frac=1.0, random_state=seed).index.to_list()
    shuffled = table.take(order)
    os.makedirs(into)
    size = -(-len(order) // parts)
    names = []
    for i in range(parts):
        name = os.path.join(into, f"part-{i:03d}.parquet")
        pq.write_table(shuffled.slice(i * size, size), name)
        names.append(name)
    return names


def _staged(scratch: str, label: str, table_file: str, parts: int, seed: int):
    """Split the table into a hidden folder; return (source folder, list of part files)."""
    root = tempfile.mkdtemp(prefix=f"{label}-", dir=scratch)
    parts_dir = os.path.join(root, "all")
    files = _split(table_file, parts, seed, parts_dir)
    source = os.path.join(root, "source")
    os.makedirs(source)
    return root, source, files


def _arrive(files: list[str], source: str) -> None:
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))


def test_results_merge_in_pieces_and_reruns(spark, sf001, scratch):
    apps = read_table(spark, sf001, "apps")
    expected = to_pandas(run_listing.runtime_table(apps))
    path = tempfile.mkdtemp(prefix="merge-", dir=scratch)
    pieces = apps.randomSplit([1.0, 1.0, 1.0], seed=7)
    for piece in reversed(pieces):
        run_listing.merge_runtime_results(spark, piece, path)
    run_listing.merge_runtime_results(spark, apps, path)
    run_listing.merge_runtime_results(spark, apps, path)
    got = to_pandas(read_keyed_table(spark, path, run_listing.RUNTIME_REPORT_SCHEMA))
    assert_frames_match(got, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_task_stream_matches_batch_across_restart(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    root, source, files = _staged(scratch, "tasks", os.path.join(base, "stage_tasks.parquet"), 6, 3)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    _arrive(files[:3], source)
    task_spill.run_task_spill_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    _arrive(files[3:], source)
    task_spill.run_task_spill_stream(spark, source, table, ckpt, max_files_per_trigger=2)
    task_spill.run_task_spill_stream(spark, source, table, ckpt)
    got = to_pandas(read_keyed_table(spark, table, task_spill.TOTALS_SCHEMA))
    expected = to_pandas(stage_metrics.task_spill_totals(spark, base))
    assert_frames_match(got, expected)


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_eventlog_ingest_matches_batch_across_restart(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    root, source, files = _staged(scratch, "events", os.path.join(base, "event_log_lines.parquet"), 5, 11)
    report, quarantine, ckpt = (os.path.join(root, n) for n in ("report", "quarantine", "ckpt"))
    _arrive(files[:2], source)
    eventlog_ingest.run_eventlog_ingest(spark, source, report, quarantine, ckpt, max_files_per_trigger=1)
    mid = to_pandas(read_keyed_table(spark, report, event_logs.RUN_REPORT_SCHEMA))
    _arrive(files[2:], source)
    eventlog_ingest.run_eventlog_ingest(spark, source, report, quarantine, ckpt, max_files_per_trigger=1)
    eventlog_ingest.run_eventlog_ingest(spark, source, report, quarantine, ckpt)
    got = to_pandas(read_keyed_table(spark, report, event_logs.RUN_REPORT_SCHEMA))
    lines = read_table(spark, base, "event_log_lines")
    expected = to_pandas(ev_ops.run_report(eventlog.parse_events(lines)))
    assert_frames_match(got, expected)
    assert len(mid) <= len(got)
    bad = to_pandas(eventlog_ingest.read_quarantine(spark, quarantine))
    assert_frames_match(bad, to_pandas(ev_ops.quarantined(eventlog.parse_events(lines))))


def test_upsert_recovers_from_a_half_written_version(spark, scratch):
    from skewkit.sources.keyed_table import latest_version, upsert

    path = tempfile.mkdtemp(prefix="halfway-", dir=scratch)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert upsert(spark, path, rows, ["k"]) == 1
    # A write of version 2 that died before commit leaves only its temporary folder.
    os.makedirs(os.path.join(path, "version=2-0123456789ab", "_temporary", "0"))
    assert latest_version(spark, path) == 1
    assert upsert(spark, path, spark.createDataFrame([("b", 3)], "k string, v int"), ["k"]) == 2
    got = sorted(tuple(r) for r in read_keyed_table(spark, path, rows.schema).collect())
    assert got == [("a", 1), ("b", 3)]
    assert os.path.isdir(os.path.join(path, "version=2-0123456789ab"))
