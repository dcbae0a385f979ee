"""Readers of JSON saved from a cluster history service's REST listing.

The history service lists applications, the stage attempts of an
application and the tasks of a stage attempt as JSON. Saved to files (one
folder per application, ``app_id=<id>/``), they are read here with explicit
schemas into the same columns as the stored ``apps``, ``stage_attempts`` and
``stage_tasks`` tables, so every job runs on either. Absent counters stay
null and count as 0 in the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


APPLICATION_JSON = _struct(
    ("id", T.StringType()),
    ("name", T.StringType()),
    (
        "attempts",
        T.ArrayType(
            _struct(
                ("attemptId", T.StringType()),
                ("startTime", T.StringType()),
                ("endTime", T.StringType()),
                ("lastUpdated", T.StringType()),
                ("duration", T.LongType()),
                ("sparkUser", T.StringType()),
                ("completed", T.BooleanType()),
            )
        ),
    ),
)

STAGE_JSON = _struct(
    ("stageId", T.IntegerType()),
    ("attemptId", T.IntegerType()),
    ("status", T.StringType()),
    ("name", T.StringType()),
    ("numTasks", T.IntegerType()),
    ("submissionTime", T.StringType()),
    ("completionTime", T.StringType()),
    ("shuffleReadBytes", T.LongType()),
    ("shuffleWriteBytes", T.LongType()),
)

TASK_JSON = _struct(
    ("taskId", T.LongType()),
    ("index", T.IntegerType()),
    ("attempt", T.IntegerType()),
    ("launchTime", T.StringType()),
    ("duration", T.LongType()),
    ("executorId", T.StringType()),
    ("host", T.StringType()),
    ("status", T.StringType()),
    ("speculative", T.BooleanType()),
    (
        "taskMetrics",
        _struct(
            ("executorRunTime", T.LongType()),
            ("memoryBytesSpilled", T.LongType()),
            ("diskBytesSpilled", T.LongType()),
            ("peakExecutionMemory", T.LongType()),
            ("inputMetrics", _struct(("recordsRead", T.LongType()))),
        ),
    ),
)

STAGE_TASKS_JSON = _struct(
    ("stageId", T.IntegerType()),
    ("attemptId", T.IntegerType()),
    ("tasks", T.MapType(T.StringType(), TASK_JSON)),
)


def _json(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_application_listing(spark: SparkSession, path: str) -> DataFrame:
    """Saved application listing JSON -> (app_id, name, attempts) as in ``apps``."""
    def attempt(a: Column) -> Column:
        return F.struct(
            a["attemptId"].alias("attempt_id"),
            a["startTime"].alias("start_time"),
            a["endTime"].alias("end_time"),
            a["lastUpdated"].alias("last_updated"),
            a["duration"].alias("duration_ms"),
            a["sparkUser"].alias("spark_user"),
            a["completed"].alias("completed"),
        )

    apps = _json(spark, APPLICATION_JSON, path)
    return apps.select(
        F.col("id").alias("app_id"), "name", F.transform("attempts", attempt).alias("attempts")
    )


def read_stage_lists(spark: SparkSession, path: str) -> DataFrame:
    """Saved stage lists under ``app_id=<id>/`` folders -> columns of ``stage_attempts``."""
    stages = _json(spark, STAGE_JSON, path)
    return stages.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"app_id=([^/]+)", 1).alias("app_id"),
        F.col("stageId").alias("stage_id"),
        F.col("attemptId").alias("attempt_id"),
        "status",
        "name",
        F.col("numTasks").alias("num_tasks"),
        F.col("submissionTime").alias("submission_time"),
        F.col("completionTime").alias("completion_time"),
        F.col("shuffleReadBytes").alias("shuffle_read_bytes"),
        F.col("shuffleWriteBytes").alias("shuffle_write_bytes"),
    )


def read_stage_task_maps(spark: SparkSession, path: str) -> DataFrame:
    """Saved stage-attempt details with a task map -> columns of ``stage_tasks``.

    A missing task map or metrics object gives no rows or null counters.
    """
    details = _json(spark, STAGE_TASKS_JSON, path).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"app_id=([^/]+)", 1).alias("app_id"),
        F.col("stageId").alias("stage_id"),
        F.col("attemptId").alias("attempt_id"),
        F.explode("tasks").alias("task_key", "task"),
    )
    metrics = F.col("task.taskMetrics")
    return details.select(
        "app_id",
        "stage_id",
        "attempt_id",
        F.col("task.taskId").alias("task_id"),
        F.col("task.index").alias("partition_index"),
        F.col("task.attempt").alias("task_attempt"),
        F.col("task.executorId").alias("executor_id"),
        F.col("task.host").alias("host"),
        F.col("task.launchTime").alias("launch_time"),
        F.col("task.duration").alias("duration_ms"),
        F.col("task.status").alias("status"),
        F.col("task.speculative").alias("speculative"),
        F.when(
            metrics.isNotNull(),
            F.struct(
                metrics["executorRunTime"].alias("executor_run_time_ms"),
                metrics["memoryBytesSpilled"].alias("memory_bytes_spilled"),
                metrics["diskBytesSpilled"].alias("disk_bytes_spilled"),
                metrics["inputMetrics"]["recordsRead"].alias("records_read"),
                metrics["peakExecutionMemory"].alias("peak_execution_memory"),
            ),
        ).alias("metrics"),
    )
