"""Jobs that bring the saved listing and the event logs of the same runs together.

The listing's metrics were collected while the history service was up; where that
failed, a run has no runtime, no spill or a shuffle volume of 0. The raw event logs
still hold the values. One job compares the two sources metric by metric, the other
keeps a table of all runs and fills its gaps from the logs.

Each ``*_SQL`` constant states the result in plain SQL over the stored
tables, as an executable specification for tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.functions.units import bytes_to_mib
from skewkit.operators import eventlog as ev_ops
from skewkit.operators import runs as run_ops
from skewkit.operators import stages as stage_ops
from skewkit.plans.event_logs import EVENTLOG_RUN_REPORT_SQL, RUN_REPORT_SCHEMA, run_event_log_report
from skewkit.plans.run_listing import RUNTIME_REPORT_SQL
from skewkit.plans.stage_metrics import SHUFFLE_IO_REPORT_SQL, SPILL_REPORT_SQL
from skewkit.session import new_output_dir
from skewkit.sources.eventlog import parse_events
from skewkit.sources.keyed_table import merge, read_keyed_table, upsert
from skewkit.sources.results import read_results
from skewkit.sources.tables import read_table

_SHUFFLE = ["shuffle_read_mb", "shuffle_write_mb"]
_SPILL = ["spill_memory_mb", "spill_disk_mb"]
METRICS = ["runtime_sec", *_SHUFFLE, *_SPILL]
_LABELS = ["app_id", "name", "manager", "workload", "size"]


def listing_metrics(apps: DataFrame, stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every benchmark run of the listing with its labels, the five metrics and has_metrics.

    Runs without a stage list have a shuffle volume of 0, null spill and has_metrics false.
    """
    runs = run_ops.benchmark_runs(apps).select(*_LABELS, "runtime_sec")
    shuffle = stage_ops.shuffle_totals(stages)
    spill = stage_ops.listed_task_spill(stages, tasks)
    return runs.join(shuffle, "app_id", "left").join(spill, "app_id", "left").select(
        *_LABELS,
        "runtime_sec",
        F.coalesce(bytes_to_mib(F.col("read_bytes"), 3), F.lit(0.0)).alias("shuffle_read_mb"),
        F.coalesce(bytes_to_mib(F.col("write_bytes"), 3), F.lit(0.0)).alias("shuffle_write_mb"),
        bytes_to_mib(F.col("memory_spill_bytes")).alias("spill_memory_mb"),
        bytes_to_mib(F.col("disk_spill_bytes")).alias("spill_disk_mb"),
        F.col("stage_attempts").isNotNull().alias("has_metrics"),
    )


def _listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_metrics(*(read_table(spark, base_dir, t) for t in ("apps", "stage_attempts", "stage_tasks")))


def _benchmarks(report: DataFrame) -> DataFrame:
    return report.where(F.col("name").startswith(run_ops.BENCH_PREFIX))


_SOURCES_SQL = f"""WITH runtimes AS ({RUNTIME_REPORT_SQL}), io AS ({SHUFFLE_IO_REPORT_SQL}), spill AS ({SPILL_REPORT_SQL}),
listing AS (
  SELECT r.app_id, r.name, r.manager, r.workload, r.size, r.runtime_sec, io.shuffle_read_mb, io.shuffle_write_mb,
         spill.spill_memory_mb, spill.spill_disk_mb, io.has_metrics
  FROM runtimes r JOIN io USING (app_id) LEFT JOIN spill USING (app_id)),
logs AS (SELECT * FROM ({EVENTLOG_RUN_REPORT_SQL.replace("event_log_lines", "run_event_lines")})
         WHERE starts_with(name, 'Bench'))
"""

LISTING_LOG_COMPARISON_SQL = (
    _SOURCES_SQL
    + """, both_sides AS (
  SELECT coalesce(a.app_id, b.app_id) AS app_id, unnest([
    {'metric': 'runtime_sec', 'l': a.runtime_sec, 'g': b.runtime_sec},
    {'metric': 'shuffle_read_mb', 'l': CASE WHEN has_metrics THEN a.shuffle_read_mb END,
                                  'g': CASE WHEN has_tasks THEN b.shuffle_read_mb END},
    {'metric': 'shuffle_write_mb', 'l': CASE WHEN has_metrics THEN a.shuffle_write_mb END,
                                   'g': CASE WHEN has_tasks THEN b.shuffle_write_mb END},
    {'metric': 'spill_memory_mb', 'l': a.spill_memory_mb, 'g': CASE WHEN has_tasks THEN b.spill_memory_mb END},
    {'metric': 'spill_disk_mb', 'l': a.spill_disk_mb, 'g': CASE WHEN has_tasks THEN b.spill_disk_mb END}]) AS m
  FROM listing a FULL JOIN logs b ON a.app_id = b.app_id)
SELECT app_id, m.metric AS metric, m.l AS listing_value, m.g AS log_value,
       CASE WHEN m.l = m.g THEN 'same' WHEN m.l <> m.g THEN 'differs' WHEN m.l IS NOT NULL THEN 'listing only'
            WHEN m.g IS NOT NULL THEN 'log only' ELSE 'neither' END AS status
FROM both_sides"""
)


def compare_metrics(listing: DataFrame, logs: DataFrame) -> DataFrame:
    """Five rows for each run of either source: metric, listing_value, log_value and status.

    ``listing`` has the columns of :func:`listing_metrics` and ``logs`` those of the event-log
    report. A value that was never collected (no stage list, no task events) counts as null.
    ``status`` is 'same', 'differs', 'listing only', 'log only' or 'neither'.
    """

    def known(metric: str, side: str) -> Column:
        value = F.col(f"{side}.{metric}")
        if side == "log" and metric != "runtime_sec":
            return F.when(F.col("log.has_tasks"), value)
        return F.when(F.col("listing.has_metrics"), value) if metric in _SHUFFLE and side == "listing" else value

    joined = listing.alias("listing").join(logs.alias("log"), F.col("listing.app_id") == F.col("log.app_id"), "full")
    each = [
        F.struct(F.lit(m).alias("metric"), known(m, "listing").alias("listing_value"), known(m, "log").alias("log_value"))
        for m in METRICS
    ]
    rows = joined.select(F.coalesce("listing.app_id", "log.app_id").alias("app_id"), F.inline(F.array(*each)))
    ours, theirs = F.col("listing_value"), F.col("log_value")
    status = (
        F.when(ours == theirs, "same")
        .when(ours != theirs, "differs")
        .when(ours.isNotNull(), "listing only")
        .when(theirs.isNotNull(), "log only")
        .otherwise("neither")
    )
    return rows.withColumn("status", status)


def listing_log_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """What collection lost: each run's metrics from the listing beside those from its event log."""
    events = parse_events(read_table(spark, base_dir, "run_event_lines"))
    return compare_metrics(_listing(spark, base_dir), _benchmarks(ev_ops.run_report(events)))


RUN_METRICS_BACKFILL_SQL = (
    _SOURCES_SQL
    + """, filled AS (
  SELECT a.*, coalesce(a.runtime_sec, b.runtime_sec) AS runtime_new,
         CASE WHEN has_tasks AND a.shuffle_read_mb = 0 THEN b.shuffle_read_mb ELSE a.shuffle_read_mb END AS read_new,
         CASE WHEN has_tasks AND a.shuffle_write_mb = 0 THEN b.shuffle_write_mb ELSE a.shuffle_write_mb END AS write_new,
         CASE WHEN has_tasks AND a.spill_memory_mb IS NULL THEN b.spill_memory_mb ELSE a.spill_memory_mb END AS memory_new,
         CASE WHEN has_tasks AND a.spill_disk_mb IS NULL THEN b.spill_disk_mb ELSE a.spill_disk_mb END AS disk_new
  FROM listing a LEFT JOIN logs b ON a.app_id = b.app_id)
SELECT app_id, name, manager, workload, size, runtime_new AS runtime_sec, read_new AS shuffle_read_mb,
       write_new AS shuffle_write_mb, memory_new AS spill_memory_mb, disk_new AS spill_disk_mb,
       CASE WHEN (runtime_sec, shuffle_read_mb, shuffle_write_mb, spill_memory_mb, spill_disk_mb)
                 IS DISTINCT FROM (runtime_new, read_new, write_new, memory_new, disk_new)
            THEN 'filled' ELSE 'listing' END AS origin
FROM filled
UNION ALL
SELECT app_id, name, manager, workload, size, runtime_sec, shuffle_read_mb, shuffle_write_mb, spill_memory_mb,
       spill_disk_mb, 'log' FROM logs WHERE app_id NOT IN (SELECT app_id FROM listing)"""
)


def fill_from_logs(spark: SparkSession, logs: DataFrame, table_path: str) -> int:
    """Merge event-log report rows into the stored metrics table; returns the version written.

    Unknown runs are inserted with origin 'log'. In a stored run only gaps take the log's
    value: runtime and spill where null, shuffle volumes where 0; a log without task events
    can give nothing but the runtime. A run of the listing that gained a value becomes 'filled'.
    """
    has_tasks = F.col("new.has_tasks")
    gaps = {"runtime_sec": F.col("stored.runtime_sec").isNull()}
    gaps |= {m: has_tasks & (F.col(f"stored.{m}") == 0) for m in _SHUFFLE}
    gaps |= {m: has_tasks & F.col(f"stored.{m}").isNull() for m in _SPILL}
    values = {m: F.when(gap, F.col(f"new.{m}")).otherwise(F.col(f"stored.{m}")) for m, gap in gaps.items()}
    changed = F.array_contains(F.array(*(~v.eqNullSafe(F.col(f"stored.{m}")) for m, v in values.items())), True)
    origin = F.when(changed & (F.col("stored.origin") == "listing"), "filled").otherwise(F.col("stored.origin"))
    return merge(spark, table_path, logs.withColumn("origin", F.lit("log")), ["app_id"], values | {"origin": origin})


def backfill_run_metrics(
    spark: SparkSession, listing: DataFrame, lines: DataFrame, table_path: str, report_path: str, quarantine_path: str
) -> DataFrame:
    """Store the listing's runs in the table at ``table_path``, fill their gaps from event-log ``lines``, return the table.

    Lines that are not valid JSON go to ``quarantine_path`` and the logs' own report to
    ``report_path``. Runs that only earlier calls knew stay, and the same input again
    leaves the table as it is.
    """
    rows = listing.select(*_LABELS, *METRICS, F.lit("listing").alias("origin"))
    upsert(spark, table_path, rows, ["app_id"])
    run_event_log_report(spark, lines, report_path, quarantine_path)
    fill_from_logs(spark, _benchmarks(read_results(spark, report_path, RUN_REPORT_SCHEMA)), table_path)
    return read_keyed_table(spark, table_path, rows.schema)


def run_metrics_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """One metrics table of all benchmark runs, with what collection lost filled in from their event logs."""
    out = new_output_dir(spark, "run_metrics_backfill")
    lines = read_table(spark, base_dir, "run_event_lines")
    return backfill_run_metrics(
        spark, _listing(spark, base_dir), lines, f"{out}/runs", f"{out}/log-report", f"{out}/quarantine"
    )
