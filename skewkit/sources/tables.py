"""Typed readers for the stored input tables.

Every table is read with an explicit schema, so a job never infers types from
the data and a missing column fails at once. Only the columns a job uses are
read: Parquet scans prune columns and take pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ATTEMPT = T.StructType(
    [
        T.StructField("attempt_id", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("spark_user", T.StringType()),
        T.StructField("completed", T.BooleanType()),
    ]
)

_TASK_METRICS = T.StructType(
    [
        T.StructField("executor_run_time_ms", T.LongType()),
        T.StructField("memory_bytes_spilled", T.LongType()),
        T.StructField("disk_bytes_spilled", T.LongType()),
        T.StructField("records_read", T.LongType()),
        T.StructField("peak_execution_memory", T.LongType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # typed workload rows
    "records": _schema(("id", T.LongType()), ("value", T.LongType()), ("skew_key", T.LongType())),
    # raw workload text, one CSV line per row
    "record_lines": _schema(("line", T.StringType())),
    # raw 'k,v' text of the pair job
    "pair_lines": _schema(("line", T.StringType())),
    # saved application listing of the history service
    "apps": _schema(
        ("app_id", T.StringType()),
        ("name", T.StringType()),
        ("attempts", T.ArrayType(_ATTEMPT)),
    ),
    # stage list per application
    "stage_attempts": _schema(
        ("app_id", T.StringType()),
        ("stage_id", T.IntegerType()),
        ("attempt_id", T.IntegerType()),
        ("status", T.StringType()),
        ("name", T.StringType()),
        ("num_tasks", T.IntegerType()),
        ("submission_time", T.StringType()),
        ("completion_time", T.StringType()),
        ("shuffle_read_bytes", T.LongType()),
        ("shuffle_write_bytes", T.LongType()),
    ),
    # task list per stage attempt
    "stage_tasks": _schema(
        ("app_id", T.StringType()),
        ("stage_id", T.IntegerType()),
        ("attempt_id", T.IntegerType()),
        ("task_id", T.LongType()),
        ("partition_index", T.IntegerType()),
        ("task_attempt", T.IntegerType()),
        ("executor_id", T.StringType()),
        ("host", T.StringType()),
        ("launch_time", T.StringType()),
        ("duration_ms", T.LongType()),
        ("status", T.StringType()),
        ("speculative", T.BooleanType()),
        ("metrics", _TASK_METRICS),
    ),
    # raw event-log lines, one JSON event per row
    "event_log_lines": _schema(
        ("file", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType())
    ),
    # raw event-log lines of the applications in the listing
    "run_event_lines": _schema(
        ("file", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType())
    ),
    # historical result rows of benchmark studies
    "bench_results": _schema(
        ("study", T.StringType()),
        ("app_id", T.StringType()),
        ("name", T.StringType()),
        ("manager", T.StringType()),
        ("workload", T.StringType()),
        ("size", T.StringType()),
        ("start_time", T.StringType()),
        ("end_time", T.StringType()),
        ("runtime_sec", T.DoubleType()),
        ("shuffle_read_mb", T.DoubleType()),
        ("shuffle_write_mb", T.DoubleType()),
        ("spill_memory_mb", T.DoubleType()),
        ("spill_disk_mb", T.DoubleType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def parquet_row_id() -> Column:
    """A reproducible 64-bit id of each row of a Parquet scan: a hash of its file and row index.

    Valid on a frame read from Parquet files, and on projections and filters of
    it. Unlike ``monotonically_increasing_id`` it is a deterministic
    expression, so a shuffle keyed on it is recomputed identically after an
    executor is lost, and its values are spread uniformly, so range bounds and
    salts built from it split a hot key evenly.
    """
    return F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
