"""Jobs over raw Spark event-log lines (``event_log_lines``: file, line_no, line).

They rebuild the run metrics straight from the logs, without a history
server: the application table, shuffle volume per stage attempt, spill per
task, stage timelines, and the whole per-run report. Lines that are not
valid JSON (logs cut off by a crash) are set aside in their own table.

Each ``*_SQL`` constant states the result in plain SQL over the stored
tables, as an executable specification for tests.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.operators import eventlog as ev_ops
from skewkit.session import new_output_dir
from skewkit.sources import eventlog
from skewkit.sources.results import read_results, write_results
from skewkit.sources.snapshots import write_snapshot
from skewkit.sources.tables import read_table

# SQL building block: valid events as JSON with their application id.
_EVENTS = """WITH ev AS (
  SELECT file, line_no, line, regexp_extract(file, 'eventlog_v2_([^/]+)', 1) AS app_id,
         json_valid(line) AND starts_with(trim(line), '{') AS valid
  FROM event_log_lines),
j AS (SELECT app_id, CAST(line AS JSON) AS j, j->>'Event' AS event FROM ev WHERE valid)
"""

_TASK_ROWS = """, t AS (
  SELECT app_id, CAST(j->>'$."Stage ID"' AS INTEGER) AS stage_id,
         CAST(j->>'$."Stage Attempt ID"' AS INTEGER) AS attempt_id,
         CAST(j->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id,
         CAST(j->>'$."Task Info"."Failed"' AS BOOLEAN) AS failed,
         j->>'$."Task Info"."Executor ID"' AS executor_id,
         j->>'$."Task Info"."Host"' AS host,
         CAST(j->>'$."Task Info"."Finish Time"' AS BIGINT) - CAST(j->>'$."Task Info"."Launch Time"' AS BIGINT) AS duration_ms,
         coalesce(CAST(j->>'$."Task Metrics"."Executor Run Time"' AS BIGINT), 0) AS run_ms,
         coalesce(CAST(j->>'$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"' AS BIGINT), 0)
           + coalesce(CAST(j->>'$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"' AS BIGINT), 0) AS rd,
         coalesce(CAST(j->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"' AS BIGINT), 0) AS wr,
         coalesce(CAST(j->>'$."Task Metrics"."Memory Bytes Spilled"' AS BIGINT), 0) AS mem,
         coalesce(CAST(j->>'$."Task Metrics"."Disk Bytes Spilled"' AS BIGINT), 0) AS disk
  FROM j WHERE event = 'SparkListenerTaskEnd')
"""

_APP_TIMES = """, a AS (
  SELECT app_id,
         arg_max(j->>'$."App Name"', CAST(j->>'$.Timestamp' AS BIGINT)) FILTER (WHERE event = 'SparkListenerApplicationStart') AS name,
         max(CAST(j->>'$.Timestamp' AS BIGINT)) FILTER (WHERE event = 'SparkListenerApplicationStart') AS s,
         max(CAST(j->>'$.Timestamp' AS BIGINT)) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS e
  FROM j GROUP BY app_id HAVING s IS NOT NULL)
"""


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return eventlog.parse_events(read_table(spark, base_dir, "event_log_lines"))


EVENTLOG_RUN_TABLE_SQL = (
    _EVENTS
    + _APP_TIMES
    + """SELECT app_id, name, epoch_ms(s) AS start_ts, epoch_ms(e) AS end_ts, (e - s) / 1000.0 AS runtime_sec FROM a"""
)


def eventlog_run_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every application with a start event: name, start, end and runtime."""
    return ev_ops.application_times(_events(spark, base_dir))


EVENTLOG_STAGE_IO_SQL = (
    _EVENTS
    + _TASK_ROWS
    + """SELECT app_id, stage_id, attempt_id, count(*) AS tasks, CAST(sum(rd) AS BIGINT) AS shuffle_read_bytes,
       CAST(sum(wr) AS BIGINT) AS shuffle_write_bytes
FROM t GROUP BY ALL"""
)


def eventlog_stage_io(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle bytes read and written per stage attempt, from task-end events."""
    return ev_ops.stage_io(_events(spark, base_dir))


EVENTLOG_TASK_SPILL_SQL = (
    _EVENTS
    + _TASK_ROWS
    + """SELECT app_id, stage_id, attempt_id, task_id, mem AS memory_spill_bytes, disk AS disk_spill_bytes, failed FROM t"""
)


def eventlog_task_spill(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per task-end event with its memory and disk spill bytes."""
    rows = ev_ops.task_end_rows(_events(spark, base_dir))
    return rows.select(
        "app_id", "stage_id", "attempt_id", "task_id", "memory_spill_bytes", "disk_spill_bytes", "failed"
    )


EVENTLOG_STAGE_DURATIONS_SQL = (
    _EVENTS
    + """, s AS (
  SELECT app_id, CAST(j->>'$."Stage Info"."Stage ID"' AS INTEGER) AS stage_id,
         CAST(j->>'$."Stage Info"."Stage Attempt ID"' AS INTEGER) AS attempt_id,
         max(CAST(j->>'$."Stage Info"."Submission Time"' AS BIGINT)) AS sub,
         max(CAST(j->>'$."Stage Info"."Completion Time"' AS BIGINT)) FILTER (WHERE event = 'SparkListenerStageCompleted') AS comp,
         max(CAST(j->>'$."Stage Info"."Number of Tasks"' AS INTEGER)) AS num_tasks
  FROM j WHERE event IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted') GROUP BY ALL)
SELECT app_id, stage_id, attempt_id, epoch_ms(sub) AS submitted_ts, epoch_ms(comp) AS completed_ts,
       (comp - sub) / 1000.0 AS duration_sec, num_tasks FROM s"""
)


def eventlog_stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission, completion, duration and task count of every stage attempt."""
    return ev_ops.stage_timeline(_events(spark, base_dir))


EVENTLOG_RUN_REPORT_SQL = (
    _EVENTS
    + _TASK_ROWS
    + _APP_TIMES
    + """, tt AS (SELECT app_id, sum(rd) AS rd, sum(wr) AS wr, sum(mem) AS mem, sum(disk) AS disk FROM t GROUP BY app_id)
SELECT app_id, name,
       CASE WHEN regexp_matches(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$') THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 2) END AS manager,
       CASE WHEN regexp_matches(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$') THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 3) END AS workload,
       CASE WHEN regexp_matches(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$') THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 4) END AS size,
       (e - s) / 1000.0 AS runtime_sec,
       coalesce(round_even(rd / 1048576.0, 3), 0) AS shuffle_read_mb,
       coalesce(round_even(wr / 1048576.0, 3), 0) AS shuffle_write_mb,
       coalesce(mem / 1048576.0, 0) AS spill_memory_mb,
       coalesce(disk / 1048576.0, 0) AS spill_disk_mb,
       tt.app_id IS NOT NULL AS has_tasks
FROM a LEFT JOIN tt USING (app_id)"""
)

RUN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("workload", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("runtime_sec", T.DoubleType()),
        T.StructField("shuffle_read_mb", T.DoubleType()),
        T.StructField("shuffle_write_mb", T.DoubleType()),
        T.StructField("spill_memory_mb", T.DoubleType()),
        T.StructField("spill_disk_mb", T.DoubleType()),
        T.StructField("has_tasks", T.BooleanType()),
    ]
)


def run_event_log_report(
    spark: SparkSession, lines: DataFrame, report_path: str, quarantine_path: str
) -> None:
    """The whole metrics job over event-log lines (file, line_no, line).

    Writes the per-application report as a headered CSV table (replacing
    earlier output) and the lines that are not valid JSON as a Parquet table
    at ``quarantine_path`` (also replaced; both are snapshot tables, so earlier
    output is superseded, not deleted). The lines are parsed once: the
    parsed columns the two outputs need are kept on the executors while both
    are written, with the raw text kept only for the invalid lines.
    """
    parsed = eventlog.parse_events(lines)
    slim = parsed.select(
        "file", "line_no", "app_id", "valid", "event", F.when(~F.col("valid"), F.col("line")).alias("line")
    )
    events = slim.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_snapshot(ev_ops.quarantined(events), quarantine_path, "parquet")
        write_results(ev_ops.run_report(events), report_path)
    finally:
        events.unpersist()


def run_event_log_folder_report(
    spark: SparkSession, log_root: str, report_path: str, quarantine_path: str
) -> DataFrame:
    """The metrics job over the application log folders (``eventlog_v2_<app>/``) in ``log_root``.

    Only files inside those folders are read; compressed logs are decoded by
    the file reader. Returns the report read back from ``report_path``.
    """
    lines = eventlog.read_event_log_files(spark, f"{log_root.rstrip('/')}/eventlog_v2_*")
    run_event_log_report(spark, lines, report_path, quarantine_path)
    return read_results(spark, report_path, RUN_REPORT_SCHEMA)


def eventlog_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the event-log metrics job on the stored lines and read back the report it wrote."""
    out = new_output_dir(spark, "eventlog_run_report")
    lines = read_table(spark, base_dir, "event_log_lines")
    run_event_log_report(spark, lines, f"{out}/report", f"{out}/quarantine")
    return read_results(spark, f"{out}/report", RUN_REPORT_SCHEMA)


EVENTLOG_QUARANTINE_SQL = (
    _EVENTS + "SELECT file, line_no, app_id, line FROM ev WHERE NOT valid"
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def eventlog_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines that are not valid JSON objects to their own table and read it back."""
    out = new_output_dir(spark, "eventlog_quarantine")
    ev_ops.quarantined(_events(spark, base_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


EVENTLOG_EXECUTOR_LOAD_SQL = (
    _EVENTS
    + _TASK_ROWS
    + """SELECT app_id, executor_id, host, count(*) AS tasks, CAST(sum(run_ms) AS BIGINT) AS run_time_ms,
       CAST(sum(mem) AS BIGINT) AS memory_spill_bytes, CAST(sum(disk) AS BIGINT) AS disk_spill_bytes
FROM t GROUP BY ALL"""
)


def eventlog_executor_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks, run time and spill per executor of each application, from its event log."""
    return ev_ops.executor_load(_events(spark, base_dir))


EVENTLOG_TASK_SKEW_SQL = (
    _EVENTS
    + _TASK_ROWS
    + """, g AS (SELECT app_id, stage_id, attempt_id, count(*) AS tasks, max(duration_ms) AS max_duration_ms,
                  avg(duration_ms) AS mean_duration_ms, CAST(sum(mem) AS BIGINT) AS stage_spill_bytes,
                  max(mem) AS max_mem
           FROM t WHERE NOT coalesce(failed, false) AND duration_ms IS NOT NULL GROUP BY ALL)
SELECT app_id, stage_id, attempt_id, tasks, max_duration_ms, mean_duration_ms,
       CASE WHEN mean_duration_ms <> 0 THEN max_duration_ms / mean_duration_ms END AS skew_ratio,
       stage_spill_bytes,
       CASE WHEN stage_spill_bytes <> 0 THEN max_mem / stage_spill_bytes END AS max_spill_share
FROM g"""
)


def eventlog_task_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage attempt, the slowest task against the mean and the largest spill share, from logs."""
    return ev_ops.task_skew(_events(spark, base_dir))
