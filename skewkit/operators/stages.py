"""Stage and task metrics of applications: shuffle volume, spill, retries and skew.

Stage lists and task lists may hold repeated copies of a row; a stage attempt
is identified by (app_id, stage_id, attempt_id) and a task by (app_id,
task_id), and rows sharing those ids are identical copies. Copies are
removed after projecting just the flat columns a job needs, by grouping on
all of them: a hash aggregation with no buffer, instead of keeping nested or
text columns through a sort-based ``first()``. Absent counters count as 0.
All per-application and per-stage results are aggregations that combine
rows before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewkit.functions.times import duration_sec, parse_gmt_time

STAGE_KEY = ["app_id", "stage_id", "attempt_id"]
TASK_KEY = ["app_id", "task_id"]


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def unique_stages(stages: DataFrame, *columns: str) -> DataFrame:
    """One row per stage attempt, with the stage key and ``columns``."""
    return stages.select(*STAGE_KEY, *columns).distinct()


def task_spill_columns(tasks: DataFrame) -> DataFrame:
    """Tasks with their spill and run-time counters as plain columns, nulls as 0."""
    return tasks.select(
        "*",
        _zero_if_null(F.col("metrics.memory_bytes_spilled")).alias("memory_spill_bytes"),
        _zero_if_null(F.col("metrics.disk_bytes_spilled")).alias("disk_spill_bytes"),
        _zero_if_null(F.col("metrics.executor_run_time_ms")).alias("run_time_ms"),
    )


def unique_tasks(tasks: DataFrame, *columns: str) -> DataFrame:
    """One row per task, with the task key and ``columns`` (flat counters included)."""
    return task_spill_columns(tasks).select(*TASK_KEY, *columns).distinct()


def shuffle_totals(stages: DataFrame) -> DataFrame:
    """Per app_id: stage_attempts, read_bytes, write_bytes over its distinct stage attempts."""
    once = unique_stages(stages, "shuffle_read_bytes", "shuffle_write_bytes")
    return once.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("stage_attempts"),
        F.sum(_zero_if_null(F.col("shuffle_read_bytes"))).alias("read_bytes"),
        F.sum(_zero_if_null(F.col("shuffle_write_bytes"))).alias("write_bytes"),
    )


def spill_totals(tasks: DataFrame) -> DataFrame:
    """Per app_id: tasks, memory_spill_bytes, disk_spill_bytes over its distinct tasks."""
    once = unique_tasks(tasks, "memory_spill_bytes", "disk_spill_bytes")
    return once.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
    )


def listed_task_spill(stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per app_id with a stage list: spill summed over tasks of its listed stage attempts.

    Applications without stage rows are absent (their stage list could not be
    read). Applications with stages but no matching tasks get 0 and 0.
    Columns: app_id, memory_spill_bytes, disk_spill_bytes.
    """
    listed = stages.select(*STAGE_KEY).distinct()
    once = unique_tasks(tasks, "stage_id", "attempt_id", "memory_spill_bytes", "disk_spill_bytes")
    # Sum per stage attempt first, so only one row per stage meets the stage list.
    per_stage = once.groupBy(*STAGE_KEY).agg(
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
    )
    matching = per_stage.join(listed, STAGE_KEY, "left_semi")
    per_app = matching.groupBy("app_id").agg(
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
    )
    apps = listed.select("app_id").distinct()
    return apps.join(per_app, "app_id", "left").select(
        "app_id",
        _zero_if_null(F.col("memory_spill_bytes")).alias("memory_spill_bytes"),
        _zero_if_null(F.col("disk_spill_bytes")).alias("disk_spill_bytes"),
    )


def task_skew(tasks: DataFrame) -> DataFrame:
    """Per stage attempt: slowest task against the mean, and the largest task's spill share.

    Only successful tasks with a duration count.
    """
    once = unique_tasks(tasks, "stage_id", "attempt_id", "status", "duration_ms", "memory_spill_bytes")
    done = once.where(
        (F.col("status") == "SUCCESS") & F.col("duration_ms").isNotNull()
    )
    per_stage = done.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.avg("duration_ms").alias("mean_duration_ms"),
        F.sum("memory_spill_bytes").alias("stage_spill_bytes"),
        F.max("memory_spill_bytes").alias("__max_spill"),
    )
    return per_stage.select(
        *STAGE_KEY,
        "tasks",
        "max_duration_ms",
        "mean_duration_ms",
        F.when(F.col("mean_duration_ms") != 0, F.col("max_duration_ms") / F.col("mean_duration_ms")).alias(
            "skew_ratio"
        ),
        "stage_spill_bytes",
        F.when(F.col("stage_spill_bytes") != 0, F.col("__max_spill") / F.col("stage_spill_bytes")).alias(
            "max_spill_share"
        ),
    )


def executor_load(tasks: DataFrame) -> DataFrame:
    """Per (app_id, executor_id, host): tasks, run_time_ms, memory and disk spill bytes."""
    once = unique_tasks(
        tasks, "executor_id", "host", "run_time_ms", "memory_spill_bytes", "disk_spill_bytes"
    )
    return once.groupBy("app_id", "executor_id", "host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("run_time_ms").alias("run_time_ms"),
        F.sum("memory_spill_bytes").alias("memory_spill_bytes"),
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"),
    )


def task_outcomes(tasks: DataFrame) -> DataFrame:
    """Per stage attempt with any task not 'SUCCESS': task counts by outcome."""
    status = F.col("status")

    def count_where(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    known = status.isin("SUCCESS", "FAILED", "KILLED", "RUNNING")
    once = unique_tasks(tasks, "stage_id", "attempt_id", "status", "speculative")
    per_stage = once.groupBy(*STAGE_KEY).agg(
        count_where(status == "SUCCESS").alias("succeeded"),
        count_where(status == "FAILED").alias("failed"),
        count_where(status == "KILLED").alias("killed"),
        count_where(status == "RUNNING").alias("running"),
        count_where(status.isNull() | ~known).alias("other"),
        count_where(F.col("speculative")).alias("speculative"),
        count_where(status.isNull() | (status != "SUCCESS")).alias("__unsuccessful"),
    )
    return per_stage.where(F.col("__unsuccessful") > 0).drop("__unsuccessful")


def partition_skew(tasks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stage attempt: how much more input its largest partition read than the median one.

    Over distinct successful tasks with a records_read count: tasks,
    max_records_read, median_records_read (the lower median, from a
    bounded-memory quantile sketch that is exact up to ``accuracy`` tasks),
    skew_ratio (max / median, null when the median is 0) and hot_partition
    (partition_index of the largest task; ties go to the smaller index).
    """
    records = F.col("metrics.records_read")
    flat = tasks.select("*", records.alias("records_read"))
    once = flat.select(
        *TASK_KEY, "stage_id", "attempt_id", "partition_index", "status", "records_read"
    ).distinct()
    done = once.where((F.col("status") == "SUCCESS") & F.col("records_read").isNotNull())
    largest = F.struct(F.col("records_read"), (-F.col("partition_index")).alias("neg_index"))
    per_stage = done.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.max("records_read").alias("max_records_read"),
        F.percentile_approx("records_read", 0.5, accuracy).alias("median_records_read"),
        F.max(largest).alias("__largest"),
    )
    median = F.col("median_records_read")
    return per_stage.select(
        *STAGE_KEY,
        "tasks",
        "max_records_read",
        "median_records_read",
        F.when(median != 0, F.col("max_records_read") / median).alias("skew_ratio"),
        (-F.col("__largest.neg_index")).cast("int").alias("hot_partition"),
    )


def retries(stages: DataFrame) -> DataFrame:
    """Per app_id: stages, stage_attempts, retried_stages, failed_attempts."""
    per_stage = unique_stages(stages, "status").groupBy("app_id", "stage_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
    )
    return per_stage.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("stages"),
        F.sum("attempts").alias("stage_attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried_stages"),
        F.sum("failed").alias("failed_attempts"),
    )


def stage_durations(stages: DataFrame) -> DataFrame:
    """Every stage attempt with its wall-clock duration and its share of the app's total."""
    once = unique_stages(stages, "status", "submission_time", "completion_time")
    timed = once.select(
        *STAGE_KEY,
        "status",
        parse_gmt_time(F.col("submission_time")).alias("submitted_ts"),
        parse_gmt_time(F.col("completion_time")).alias("completed_ts"),
    )
    timed = timed.withColumn("duration_sec", duration_sec(F.col("submitted_ts"), F.col("completed_ts")))
    per_app = timed.groupBy("app_id").agg(F.sum("duration_sec").alias("__app_sec"))
    return timed.join(per_app, "app_id").withColumn(
        "share_of_app",
        F.when(F.col("__app_sec") != 0, F.col("duration_sec") / F.col("__app_sec")),
    ).drop("__app_sec")


def core_scaling(tasks: DataFrame, cores: Sequence[int]) -> DataFrame:
    """(app_id, cores, least_sec, one_task_sec, speedup): the least time each application's stages need on more cores.

    Stage attempts run one after another. None is faster than its longest task, nor than its
    tasks' total time spread evenly over the cores. ``one_task_sec`` is the time of those that
    their longest task holds up. Only successful tasks with a duration above 0 count.
    """
    once = unique_tasks(tasks, "stage_id", "attempt_id", "status", "duration_ms")
    done = once.where("status = 'SUCCESS' AND duration_ms > 0")
    attempts = done.groupBy(*STAGE_KEY).agg(
        F.max("duration_ms").alias("longest"), F.sum("duration_ms").alias("total")
    )
    spread = attempts.withColumn("cores", F.explode(F.array(*(F.lit(c).cast("int") for c in cores))))
    held_up = F.col("longest") * F.col("cores") >= F.col("total")
    least = F.when(held_up, F.col("longest")).otherwise(F.col("total") / F.col("cores"))
    sums = spread.groupBy("app_id", "cores").agg(
        (F.sum(least) / 1000).alias("least_sec"),
        (F.sum(F.when(held_up, F.col("longest")).otherwise(0)) / 1000).alias("one_task_sec"),
        (F.sum("total") / 1000).alias("__total"),
    )
    return sums.withColumn("speedup", F.col("__total") / F.col("least_sec")).drop("__total")
