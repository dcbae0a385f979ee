"""Streaming per-application spill totals over task records.

Task records arrive in any order, late (speculative copies come last) and
sometimes twice, possibly in different micro-batches. The stream drops
repeated (app_id, task_id) records with Spark's streaming de-duplication,
whose state remembers every task seen, so a copy is dropped however late it
comes; no record is dropped for lateness. Totals per application are a
streaming aggregation; each micro-batch upserts the changed applications'
rows into the results table.

Progress (offsets and state) is saved under the checkpoint folder, so a
stopped job restarts where it left off and counts no record twice. The
upsert is idempotent, so a replayed micro-batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skewkit.operators.stages import TASK_KEY
from skewkit.session import new_output_dir
from skewkit.sources.keyed_table import read_keyed_table, upsert
from skewkit.sources.tables import SCHEMAS
from skewkit.streaming.sources import stream_parquet, table_pattern

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("tasks", T.LongType()),
        T.StructField("memory_spill_bytes", T.LongType()),
        T.StructField("disk_spill_bytes", T.LongType()),
    ]
)


def spill_totals_stream(tasks: DataFrame) -> DataFrame:
    """Streaming (app_id, tasks, memory_spill_bytes, disk_spill_bytes) over distinct tasks."""
    distinct = tasks.dropDuplicates(TASK_KEY)
    zero = F.lit(0).cast("long")
    return distinct.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(F.coalesce(F.col("metrics.memory_bytes_spilled"), zero)).alias("memory_spill_bytes"),
        F.sum(F.coalesce(F.col("metrics.disk_bytes_spilled"), zero)).alias("disk_spill_bytes"),
    )


def run_task_spill_stream(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint_path: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Process the task files of ``source_folder`` into the totals table at ``table_path``.

    With ``available_now`` the job processes what is there and returns when it
    has stopped; otherwise it keeps running and the returned query is used to
    watch or stop it.
    """
    tasks = stream_parquet(
        spark, source_folder, SCHEMAS["stage_tasks"], file_pattern, max_files_per_trigger
    )

    def write_batch(batch: DataFrame, _epoch: int) -> None:
        upsert(spark, table_path, batch.select(*TOTALS_SCHEMA.fieldNames()), ["app_id"])

    writer = (
        spill_totals_stream(tasks)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def task_stream_spill_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored task table through the totals job and return the resulting table."""
    out = new_output_dir(spark, "task_stream_spill_totals")
    run_task_spill_stream(spark, table_pattern(base_dir, "stage_tasks"), f"{out}/table", f"{out}/checkpoint")
    return read_keyed_table(spark, f"{out}/table", TOTALS_SCHEMA)
