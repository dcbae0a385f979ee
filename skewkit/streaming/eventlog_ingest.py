"""Streaming ingest of event-log lines into the per-application run report.

Lines arrive in any order and in batches of any size; every metric of the
report is an aggregation keyed by application (see
``operators.eventlog.app_totals_state``), so the report is the same whatever the
order. Two streaming queries read the same files:

* the report query keeps the per-application totals as streaming state and,
  in each micro-batch, upserts the changed applications' report rows into
  the results table. An application appears once its start event has
  arrived; its runtime stays null until its end event arrives.
* the quarantine query appends lines that are not valid JSON to their own
  table through Spark's file sink, which writes each batch once.

Both save progress under the checkpoint folder, so a restart resumes without
counting a line twice, and replaying a micro-batch changes neither table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skewkit.operators import eventlog as ev_ops
from skewkit.plans.event_logs import QUARANTINE_SCHEMA, RUN_REPORT_SCHEMA
from skewkit.session import new_output_dir
from skewkit.sources import eventlog
from skewkit.sources.keyed_table import read_keyed_table, upsert
from skewkit.sources.tables import SCHEMAS
from skewkit.streaming.sources import stream_parquet, table_pattern


def run_eventlog_ingest(
    spark: SparkSession,
    source_folder: str,
    report_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Ingest the event-log line files of ``source_folder`` into the report and quarantine tables.

    With ``available_now`` both queries process what is there and have stopped
    on return; otherwise they keep running and the returned queries are used
    to watch or stop them.
    """
    lines = stream_parquet(
        spark, source_folder, SCHEMAS["event_log_lines"], file_pattern, max_files_per_trigger
    )
    events = eventlog.parse_events(lines)

    def write_report(batch: DataFrame, _epoch: int) -> None:
        rows = ev_ops.report_from_totals(batch)
        upsert(spark, report_path, rows.select(*RUN_REPORT_SCHEMA.fieldNames()), ["app_id"])

    report = (
        ev_ops.app_totals_state(events)
        .writeStream.outputMode("update")
        .foreachBatch(write_report)
        .option("checkpointLocation", f"{checkpoint_path}/report")
    )
    quarantine = (
        ev_ops.quarantined(events)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
    )
    if available_now:
        report = report.trigger(availableNow=True)
        quarantine = quarantine.trigger(availableNow=True)
    queries = [report.start(), quarantine.start()]
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def eventlog_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored event-log lines through the ingest and return the report table."""
    out = new_output_dir(spark, "eventlog_incremental_ingest")
    run_eventlog_ingest(
        spark,
        table_pattern(base_dir, "event_log_lines"),
        f"{out}/report",
        f"{out}/quarantine",
        f"{out}/checkpoint",
    )
    return read_keyed_table(spark, f"{out}/report", RUN_REPORT_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined lines stored by :func:`run_eventlog_ingest`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
