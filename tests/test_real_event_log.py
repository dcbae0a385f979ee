"""Event logs written by a real Spark application, read back by the event-log jobs."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

from skewkit.operators import eventlog as ev_ops
from skewkit.plans import event_logs
from skewkit.sources import eventlog

_APP = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession, functions as F
    log_dir = sys.argv[1]
    spark = (
        SparkSession.builder.master("local[2]")
        .appName("Bench-sort-sort-skew-2m")
        .config("spark.ui.enabled", "false")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", log_dir)
        .config("spark.eventLog.rolling.enabled", "true")
        .config("spark.shuffle.spill.numElementsForceSpillThreshold", "20000")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "false")
        .getOrCreate()
    )
    rows = spark.range(0, 300000, 1, 4).select((F.col("id") % 7).alias("k"), "id")
    rows.orderBy("k").write.format("noop").mode("overwrite").save()
    spark.stop()
    """
)


def test_report_from_a_real_event_log(spark, scratch):
    log_dir = tempfile.mkdtemp(prefix="eventlog-", dir=scratch)
    script = os.path.join(log_dir, "app.py")
    with open(script, "w") as handle:
        handle.write(_APP)
    subprocess.run([sys.executable, script, log_dir], check=True, timeout=600, capture_output=True)
    folders = [d for d in os.listdir(log_dir) if d.startswith("eventlog_v2_")]
    assert len(folders) == 1

    lines = eventlog.read_event_log_files(spark, os.path.join(log_dir, folders[0]))
    events = eventlog.parse_events(lines)
    report = ev_ops.run_report(events).collect()
    assert len(report) == 1
    row = report[0]
    assert row["app_id"] == folders[0][len("eventlog_v2_"):]
    assert (row["manager"], row["workload"], row["size"]) == ("sort", "sort-skew", "2m")
    assert row["runtime_sec"] > 0 and row["has_tasks"]
    assert row["shuffle_write_mb"] > 0 and row["shuffle_read_mb"] > 0
    assert row["spill_memory_mb"] > 0
    assert ev_ops.quarantined(events).count() == 0
    io = ev_ops.stage_io(events).collect()
    assert sum(r["shuffle_write_bytes"] for r in io) == sum(r["shuffle_read_bytes"] for r in io)

    written = event_logs.run_event_log_folder_report(
        spark, log_dir, os.path.join(log_dir, "report"), os.path.join(log_dir, "quarantine")
    ).collect()
    assert [(r["app_id"], r["workload"], r["has_tasks"]) for r in written] == [
        (row["app_id"], "sort-skew", True)
    ]
    assert spark.read.parquet(os.path.join(log_dir, "quarantine")).count() == 0


def test_line_numbers_of_split_files(spark, scratch):
    """A plain log file read in several chunks is still numbered 1..n in file order."""
    folder = os.path.join(tempfile.mkdtemp(prefix="plainlog-", dir=scratch), "eventlog_v2_app-9")
    os.makedirs(folder)
    # Made-up event lines for the test.
    lines = [f'{{"Event":"SparkListenerLogStart","N":{i},"Pad":"{"x" * 200}"}}' for i in range(3000)]
    with open(os.path.join(folder, "events_1_app-9"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = eventlog.read_event_log_files(spark, folder)
        assert rows.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["line"]) for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(lines, start=1))
