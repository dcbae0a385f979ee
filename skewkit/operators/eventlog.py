"""Run, stage and task metrics from parsed event logs.

Input is the output of ``sources.eventlog.parse_events``. Only valid lines
count. Task-end events that arrive after their stage completed still count:
nothing here depends on event order, every metric is an aggregation keyed by
application, stage attempt or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewkit.functions.labels import parse_run_name
from skewkit.functions.times import duration_sec
from skewkit.functions.units import bytes_to_mib
from skewkit.sources import eventlog as ev


def _is(event_type: str) -> Column:
    return F.col("event.Event") == event_type


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def task_end_rows(events: DataFrame) -> DataFrame:
    """One row per task-end event with its shuffle and spill counters (absent = 0).

    Columns: app_id, stage_id, attempt_id, task_id, failed, executor_id, host,
    duration_ms (finish - launch, null if either is absent), run_time_ms,
    shuffle_read_bytes, shuffle_write_bytes, memory_spill_bytes, disk_spill_bytes.
    """
    metrics = F.col("event.Task Metrics")
    read = metrics["Shuffle Read Metrics"]
    info = F.col("event.Task Info")
    return events.where(F.col("valid") & _is(ev.TASK_END)).select(
        "app_id",
        F.col("event.Stage ID").alias("stage_id"),
        F.col("event.Stage Attempt ID").alias("attempt_id"),
        info["Task ID"].alias("task_id"),
        info["Failed"].alias("failed"),
        info["Executor ID"].alias("executor_id"),
        info["Host"].alias("host"),
        (info["Finish Time"] - info["Launch Time"]).alias("duration_ms"),
        _zero_if_null(metrics["Executor Run Time"]).alias("run_time_ms"),
        (_zero_if_null(read["Remote Bytes Read"]) + _zero_if_null(read["Local Bytes Read"])).alias(
            "shuffle_read_bytes"
        ),
        _zero_if_null(metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]).alias("shuffle_write_bytes"),
        _zero_if_null(metrics["Memory Bytes Spilled"]).alias("memory_spill_bytes"),
        _zero_if_null(metrics["Disk Bytes Spilled"]).alias("disk_spill_bytes"),
    )


def _start_event() -> Column:
    """Aggregate: (t, n) = time and app name of the application start event."""
    start = F.struct(F.col("event.Timestamp").alias("t"), F.col("event.App Name").alias("n"))
    return F.max(F.when(_is(ev.APPLICATION_START), start))


def _end_ms() -> Column:
    """Aggregate: time of the application end event."""
    return F.max(F.when(_is(ev.APPLICATION_END), F.col("event.Timestamp")))


def _starts(valid: DataFrame) -> DataFrame:
    """(app_id, __start) from start events only: about one row per application.

    The name is text, so this aggregation is sort-based; restricting it to the
    start events keeps every other event out of that sort.
    """
    return valid.where(_is(ev.APPLICATION_START)).groupBy("app_id").agg(_start_event().alias("__start"))


def application_times(events: DataFrame) -> DataFrame:
    """Per application with a start event: name, start_ts, end_ts, runtime_sec."""
    valid = events.where(F.col("valid"))
    ends = valid.groupBy("app_id").agg(_end_ms().alias("__end_ms"))
    started = _starts(valid).join(ends, "app_id", "left")
    start_ts = F.timestamp_millis(F.col("__start.t"))
    end_ts = F.timestamp_millis(F.col("__end_ms"))
    return started.select(
        "app_id",
        F.col("__start.n").alias("name"),
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
        duration_sec(start_ts, end_ts).alias("runtime_sec"),
    )


def stage_io(events: DataFrame) -> DataFrame:
    """Per stage attempt with task-end events: tasks, shuffle bytes read and written."""
    return task_end_rows(events).groupBy("app_id", "stage_id", "attempt_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
    )


def stage_timeline(events: DataFrame) -> DataFrame:
    """Per stage attempt seen submitted or completed: times, duration and task count."""
    info = F.col("event.Stage Info")
    stage_events = events.where(F.col("valid") & (_is(ev.STAGE_SUBMITTED) | _is(ev.STAGE_COMPLETED)))
    per_stage = stage_events.groupBy(
        "app_id",
        info["Stage ID"].alias("stage_id"),
        info["Stage Attempt ID"].alias("attempt_id"),
    ).agg(
        F.max(info["Submission Time"]).alias("__submitted"),
        F.max(F.when(_is(ev.STAGE_COMPLETED), info["Completion Time"])).alias("__completed"),
        F.max(info["Number of Tasks"]).alias("num_tasks"),
    )
    submitted = F.timestamp_millis(F.col("__submitted"))
    completed = F.timestamp_millis(F.col("__completed"))
    return per_stage.select(
        "app_id",
        "stage_id",
        "attempt_id",
        submitted.alias("submitted_ts"),
        completed.alias("completed_ts"),
        duration_sec(submitted, completed).alias("duration_sec"),
        "num_tasks",
    )


def _counters() -> list[Column]:
    """Aggregates of the end time and the byte totals over task-end events (null without any)."""
    metrics = F.col("event.Task Metrics")
    read = metrics["Shuffle Read Metrics"]
    is_task = _is(ev.TASK_END)

    def task_sum(c: Column) -> Column:
        return F.sum(F.when(is_task, _zero_if_null(c)))

    return [
        _end_ms().alias("__end_ms"),
        task_sum(read["Remote Bytes Read"]).alias("__remote"),
        task_sum(read["Local Bytes Read"]).alias("__local"),
        task_sum(metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]).alias("__write"),
        task_sum(metrics["Memory Bytes Spilled"]).alias("__mem"),
        task_sum(metrics["Disk Bytes Spilled"]).alias("__disk"),
    ]


def app_totals(events: DataFrame) -> DataFrame:
    """Everything the run report needs, one row per application with a start event.

    Columns: app_id, __start (struct of start time and name), __end_ms, and the
    byte totals __remote, __local, __write, __mem, __disk over task-end events
    (null when the app has none). The counters are a hash aggregation over all
    events; only start events go through the aggregation that carries the name.
    """
    valid = events.where(F.col("valid"))
    counters = valid.groupBy("app_id").agg(*_counters())
    return _starts(valid).join(counters, "app_id", "left")


def app_totals_state(events: DataFrame) -> DataFrame:
    """The columns of :func:`app_totals` as one aggregation, for a streaming query.

    A stream keeps this aggregation as its state; each micro-batch is bounded,
    so carrying the name through it costs little. Rows of apps whose start
    event has not arrived yet have a null __start.
    """
    valid = events.where(F.col("valid"))
    return valid.groupBy("app_id").agg(_start_event().alias("__start"), *_counters())


def report_from_totals(totals: DataFrame) -> DataFrame:
    """Report rows for applications with a start event, from :func:`app_totals` rows."""
    started = totals.where(F.col("__start").isNotNull())
    start_ts = F.timestamp_millis(F.col("__start.t"))
    end_ts = F.timestamp_millis(F.col("__end_ms"))
    return report_rows(
        started.select(
            "app_id",
            F.col("__start.n").alias("name"),
            duration_sec(start_ts, end_ts).alias("runtime_sec"),
            (F.col("__remote") + F.col("__local")).alias("__read"),
            "__write",
            "__mem",
            "__disk",
        )
    )


def run_report(events: DataFrame) -> DataFrame:
    """Per application with a start event: labels, runtime, shuffle and spill in MiB, has_tasks."""
    return report_from_totals(app_totals(events))


def report_rows(joined: DataFrame) -> DataFrame:
    """Report columns from per-app name, runtime and byte totals (null totals: no tasks)."""
    labels = parse_run_name(F.col("name"))
    has_tasks = F.col("__read").isNotNull()
    return joined.select(
        "app_id",
        "name",
        labels["manager"].alias("manager"),
        labels["workload"].alias("workload"),
        labels["size"].alias("size"),
        "runtime_sec",
        F.coalesce(bytes_to_mib(F.col("__read"), 3), F.lit(0.0)).alias("shuffle_read_mb"),
        F.coalesce(bytes_to_mib(F.col("__write"), 3), F.lit(0.0)).alias("shuffle_write_mb"),
        F.coalesce(bytes_to_mib(F.col("__mem")), F.lit(0.0)).alias("spill_memory_mb"),
        F.coalesce(bytes_to_mib(F.col("__disk")), F.lit(0.0)).alias("spill_disk_mb"),
        has_tasks.alias("has_tasks"),
    )


def executor_load(events: DataFrame) -> DataFrame:
    """Per (app_id, executor_id, host) from task-end events: tasks, run time and spill."""
    return task_end_rows(events).groupBy("app_id", "executor_id", "host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("run_time_ms").alias("run_time_ms"),
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
    )


def task_skew(events: DataFrame) -> DataFrame:
    """Per stage attempt, over tasks that did not fail and have both times:
    tasks, max_duration_ms, mean_duration_ms, skew_ratio (max / mean),
    stage_spill_bytes and max_spill_share (largest task's share of the memory spill).
    """
    done = task_end_rows(events).where(
        ~F.coalesce(F.col("failed"), F.lit(False)) & F.col("duration_ms").isNotNull()
    )
    per_stage = done.groupBy("app_id", "stage_id", "attempt_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.avg("duration_ms").alias("mean_duration_ms"),
        F.sum("memory_spill_bytes").alias("stage_spill_bytes"),
        F.max("memory_spill_bytes").alias("__max_spill"),
    )
    mean, total = F.col("mean_duration_ms"), F.col("stage_spill_bytes")
    return per_stage.select(
        "app_id",
        "stage_id",
        "attempt_id",
        "tasks",
        "max_duration_ms",
        "mean_duration_ms",
        F.when(mean != 0, F.col("max_duration_ms") / mean).alias("skew_ratio"),
        "stage_spill_bytes",
        F.when(total != 0, F.col("__max_spill") / total).alias("max_spill_share"),
    )


def quarantined(events: DataFrame) -> DataFrame:
    """Lines that are not one valid JSON object: file, line_no, app_id, line."""
    return events.where(~F.col("valid")).select("file", "line_no", "app_id", "line")
