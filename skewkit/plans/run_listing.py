"""Jobs over the saved application listing (``apps``).

They turn the listing into the runtime table of benchmark runs and the checks around
it: which grid cells ran, which runs are unfinished, which overlapped in
time, and how runtimes compare across repeated runs of a cell.

Each ``*_SQL`` constant states the result in plain SQL over the stored
tables, as an executable specification for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.operators import runs as run_ops
from skewkit.operators.medians import medians
from skewkit.session import new_output_dir
from skewkit.sources.keyed_table import read_keyed_table, upsert
from skewkit.sources.results import read_results, write_results
from skewkit.sources.tables import read_table

# The benchmark grid: six sizes (millions of rows), two shuffle managers, three workloads.
GRID_SIZES = ["2m", "4m", "8m", "16m", "32m", "64m"]
GRID_MANAGERS = ["hash", "sort"]
GRID_WORKLOADS = ["reduce", "sort", "sort-skew"]

# SQL building blocks: the listing with one row per app, and benchmark runs from it.
_APP_TIMES = """
apps_once AS (SELECT DISTINCT ON (app_id) * FROM apps),
app_times AS (
  SELECT app_id, name,
         strptime(replace(attempts[1].start_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') AS start_ts,
         CASE WHEN attempts[1].end_time <> '1969-12-31T23:59:59.999GMT'
              THEN strptime(replace(attempts[1].end_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') END AS end_ts,
         strptime(replace(attempts[1].last_updated, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') AS last_updated_ts,
         attempts[1].completed AS completed,
         CAST(len(attempts) AS INTEGER) AS attempts
  FROM apps_once)"""

_RUNS = (
    "WITH"
    + _APP_TIMES
    + """,
runs AS (
  SELECT app_id, name,
         CASE WHEN regexp_matches(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$')
              THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 2) END AS manager,
         CASE WHEN regexp_matches(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$')
              THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 3) END AS workload,
         CASE WHEN regexp_matches(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$')
              THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 4) END AS size,
         start_ts, end_ts, last_updated_ts, completed,
         (epoch_ms(end_ts) - epoch_ms(start_ts)) / 1000.0 AS runtime_sec
  FROM app_times WHERE starts_with(name, 'Bench'))
"""
)


def _apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "apps")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.benchmark_runs(_apps(spark, base_dir))


APP_RUNS_SQL = (
    "WITH"
    + _APP_TIMES
    + "\nSELECT app_id, name, start_ts, end_ts, completed, attempts FROM app_times"
)


def app_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing flattened: one row per application with its latest attempt's times."""
    return run_ops.applications(_apps(spark, base_dir)).select(
        "app_id", "name", "start_ts", "end_ts", "completed", "attempts"
    )


PARSE_APP_NAMES_SQL = """
WITH apps_once AS (SELECT DISTINCT ON (app_id) app_id, name FROM apps),
m AS (SELECT app_id, name, regexp_matches(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$') AS ok
      FROM apps_once)
SELECT app_id, name,
       CASE WHEN ok THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 1) END AS prefix,
       CASE WHEN ok THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 2) END AS manager,
       CASE WHEN ok THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 3) END AS workload,
       CASE WHEN ok THEN regexp_extract(name, '^([^-]+)-([^-]+)-(.+)-([0-9]+m)$', 4) END AS size,
       CASE WHEN ok THEN CAST(regexp_extract(name, '^.*-([0-9]+)m$', 1) AS INTEGER) END AS size_num
FROM m
"""


def parse_app_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every application name split into prefix, manager, workload, size and size_num."""
    apps = _apps(spark, base_dir).select("app_id", "name").distinct()
    return apps.select("app_id", "name", *run_ops.name_labels(F.col("name")))


APP_ATTEMPT_TIMES_SQL = """
WITH apps_once AS (SELECT DISTINCT ON (app_id) * FROM apps),
a AS (SELECT app_id, CAST(generate_subscripts(attempts, 1) AS INTEGER) AS attempt_no,
             unnest(attempts) AS t FROM apps_once),
b AS (SELECT app_id, attempt_no, t.attempt_id AS attempt_id,
             strptime(replace(t.start_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') AS start_ts,
             CASE WHEN t.end_time <> '1969-12-31T23:59:59.999GMT'
                  THEN strptime(replace(t.end_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') END AS end_ts,
             t.completed AS completed FROM a)
SELECT app_id, attempt_no, attempt_id, start_ts, end_ts,
       (epoch_ms(end_ts) - epoch_ms(start_ts)) / 1000.0 AS duration_sec, completed
FROM b
"""


def app_attempt_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attempt of every application with parsed times and duration."""
    return run_ops.attempt_times(_apps(spark, base_dir))


RUNTIME_REPORT_SQL = (
    _RUNS + "SELECT app_id, name, manager, workload, size, start_ts, end_ts, runtime_sec FROM runs"
)

RUNTIME_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("workload", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("runtime_sec", T.DoubleType()),
    ]
)


def runtime_table(apps: DataFrame) -> DataFrame:
    """The runtime table: labels, start, end and runtime of every benchmark run."""
    return run_ops.benchmark_runs(apps).select(*RUNTIME_REPORT_SCHEMA.fieldNames())


def runtime_report(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the runtime table as a headered CSV (replacing earlier output) and read it back."""
    path = output_path or new_output_dir(spark, "runtime_report")
    write_results(runtime_table(_apps(spark, base_dir)), path)
    return read_results(spark, path, RUNTIME_REPORT_SCHEMA)


LATEST_RUNS_SQL = (
    _RUNS
    + """SELECT CAST(row_number() OVER (ORDER BY start_ts DESC NULLS LAST, app_id) AS INTEGER) AS rank,
       app_id, name, manager, workload, size, start_ts, end_ts, runtime_sec
FROM runs ORDER BY start_ts DESC NULLS LAST, app_id LIMIT 36"""
)


def latest_runs(spark: SparkSession, base_dir: str, n: int = 36) -> DataFrame:
    """The newest ``n`` benchmark runs by start time, with their runtime labels."""
    top = run_ops.newest_runs(_runs(spark, base_dir), n)
    return top.select(
        "rank", "app_id", "name", "manager", "workload", "size", "start_ts", "end_ts", "runtime_sec"
    )


UNFINISHED_RUNS_SQL = (
    _RUNS + "SELECT app_id, name, start_ts, last_updated_ts FROM runs WHERE NOT completed"
)


def unfinished_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark runs whose latest attempt never completed."""
    runs = _runs(spark, base_dir)
    return runs.where(~F.col("completed")).select("app_id", "name", "start_ts", "last_updated_ts")


RUN_COVERAGE_SQL = (
    _RUNS
    + """, grid AS (
  SELECT * FROM (VALUES ('2m'), ('4m'), ('8m'), ('16m'), ('32m'), ('64m')) s(size),
                (VALUES ('hash'), ('sort')) m(manager),
                (VALUES ('reduce'), ('sort'), ('sort-skew')) w(workload)),
c AS (SELECT size, manager, workload, count(DISTINCT app_id) AS n, bool_or(coalesce(completed, false)) AS fin
      FROM runs GROUP BY ALL)
SELECT size, manager, workload, coalesce(n, 0) AS runs,
       CASE WHEN fin THEN 'finished' WHEN coalesce(n, 0) > 0 THEN 'unfinished' ELSE 'missing' END AS status
FROM grid LEFT JOIN c USING (size, manager, workload)"""
)


def run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell of the 6 sizes x 2 managers x 3 workloads grid: finished, unfinished or missing."""
    return run_ops.grid_coverage(_runs(spark, base_dir), GRID_SIZES, GRID_MANAGERS, GRID_WORKLOADS)


CELL_LATEST_RUN_SQL = (
    _RUNS
    + """, used AS (SELECT * FROM runs WHERE manager IS NOT NULL AND completed)
SELECT manager, workload, size, arg_max(app_id, (start_ts, app_id)) AS app_id,
       max(start_ts) AS start_ts, arg_max(runtime_sec, (start_ts, app_id)) AS runtime_sec,
       count(*) AS runs
FROM used GROUP BY ALL"""
)


def _labelled(runs: DataFrame) -> DataFrame:
    return runs.where(
        F.col("manager").isNotNull() & F.col("workload").isNotNull() & F.col("size").isNotNull()
    )


def cell_latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per manager, workload and size: the latest finished run, to be the one reported."""
    used = _labelled(_runs(spark, base_dir)).where(F.col("completed"))
    return run_ops.latest_per_cell(used)


CELL_RUNTIME_STATS_SQL = (
    _RUNS
    + """SELECT manager, workload, size, count(*) AS runs, min(runtime_sec) AS min_sec,
       max(runtime_sec) AS max_sec, avg(runtime_sec) AS mean_sec, median(runtime_sec) AS median_sec
FROM runs WHERE manager IS NOT NULL AND runtime_sec IS NOT NULL GROUP BY ALL"""
)


def cell_runtime_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean and exact median runtime per benchmark cell."""
    used = _labelled(_runs(spark, base_dir)).where(F.col("runtime_sec").isNotNull())
    cell = ["manager", "workload", "size"]
    totals = used.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("runtime_sec").alias("min_sec"),
        F.max("runtime_sec").alias("max_sec"),
        F.avg("runtime_sec").alias("mean_sec"),
    )
    return totals.join(medians(used, cell, "runtime_sec", "median_sec"), cell)


RUNTIME_CHANGE_VS_PREVIOUS_SQL = (
    _RUNS
    + """, used AS (SELECT * FROM runs WHERE manager IS NOT NULL AND runtime_sec IS NOT NULL),
w AS (SELECT app_id, manager, workload, size, runtime_sec,
             lag(app_id) OVER (PARTITION BY manager, workload, size ORDER BY start_ts, app_id) AS prev_app_id,
             lag(runtime_sec) OVER (PARTITION BY manager, workload, size ORDER BY start_ts, app_id) AS prev_runtime_sec
      FROM used)
SELECT *, CASE WHEN prev_runtime_sec <> 0 THEN runtime_sec / prev_runtime_sec - 1 END AS change FROM w"""
)


def runtime_change_vs_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's runtime against the previous run of the same cell, to spot regressions."""
    used = _labelled(_runs(spark, base_dir)).where(F.col("runtime_sec").isNotNull())
    cell = Window.partitionBy("manager", "workload", "size").orderBy("start_ts", "app_id")
    prev_runtime = F.lag("runtime_sec").over(cell)
    return used.select(
        "app_id",
        "manager",
        "workload",
        "size",
        "runtime_sec",
        F.lag("app_id").over(cell).alias("prev_app_id"),
        prev_runtime.alias("prev_runtime_sec"),
    ).withColumn(
        "change",
        F.when(
            F.col("prev_runtime_sec") != 0, F.col("runtime_sec") / F.col("prev_runtime_sec") - 1
        ),
    )


ROWS_PER_SECOND_SQL = (
    _RUNS
    + """SELECT app_id, workload, CAST(regexp_extract(size, '^([0-9]+)m$', 1) AS INTEGER) AS size_num,
       runtime_sec, CAST(regexp_extract(size, '^([0-9]+)m$', 1) AS INTEGER) * 1000000 / runtime_sec AS rows_per_sec
FROM runs WHERE size IS NOT NULL AND runtime_sec > 0"""
)


def rows_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input rows processed per second of runtime, for every finished run with a size."""
    runs = _runs(spark, base_dir).where(F.col("size").isNotNull() & (F.col("runtime_sec") > 0))
    return runs.select(
        "app_id",
        "workload",
        "size_num",
        "runtime_sec",
        (F.col("size_num") * F.lit(1_000_000.0) / F.col("runtime_sec")).alias("rows_per_sec"),
    )


OVERLAPPING_RUNS_SQL = (
    _RUNS
    + """, fin AS (SELECT app_id, start_ts, end_ts FROM runs WHERE completed)
SELECT a.app_id AS app_id_a, b.app_id AS app_id_b,
       (least(epoch_ms(a.end_ts), epoch_ms(b.end_ts)) - greatest(epoch_ms(a.start_ts), epoch_ms(b.start_ts))) / 1000.0 AS overlap_sec
FROM fin a JOIN fin b ON a.app_id < b.app_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts"""
)


def overlapping_runs(
    spark: SparkSession, base_dir: str, bucket_sec: float | None = None
) -> DataFrame:
    """Pairs of finished runs that overlapped in time, with the overlap in seconds."""
    finished = _runs(spark, base_dir).where(F.col("completed"))
    return run_ops.overlapping_pairs(finished, bucket_sec)


RESULTS_TABLE_MERGE_SQL = RUNTIME_REPORT_SQL


def merge_runtime_results(spark: SparkSession, apps: DataFrame, table_path: str) -> int:
    """Upsert the runtime rows of ``apps`` into the results table at ``table_path`` by app_id.

    New app_ids are inserted, existing ones replaced, all others kept. Returns
    the table version written.
    """
    return upsert(spark, table_path, runtime_table(apps), ["app_id"])


def results_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the listing's runtime rows into a fresh results table and return the stored table."""
    path = new_output_dir(spark, "results_table_merge")
    merge_runtime_results(spark, _apps(spark, base_dir), path)
    return read_keyed_table(spark, path, RUNTIME_REPORT_SCHEMA)


SWEEP_REPORT_SQL = (
    _RUNS
    + f""", r AS (SELECT *, greatest(start_ts, end_ts) AS until FROM runs WHERE start_ts IS NOT NULL),
m AS (SELECT *, max(until) OVER (ORDER BY start_ts, app_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM r),
n AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR epoch_ms(start_ts) - epoch_ms(reached) > 1800000)
                OVER (ORDER BY start_ts, app_id ROWS UNBOUNDED PRECEDING) AS sweep FROM m),
g AS (SELECT first(app_id ORDER BY start_ts, app_id) AS first_app_id, min(start_ts) AS start_ts, max(until) AS end_ts,
             count(*) AS runs, count(DISTINCT concat_ws('-', manager, workload, size)) FILTER (
               WHERE end_ts IS NOT NULL AND size IN {tuple(GRID_SIZES)} AND manager IN {tuple(GRID_MANAGERS)}
               AND workload IN {tuple(GRID_WORKLOADS)}) AS finished_cells
      FROM n GROUP BY sweep)
SELECT *, finished_cells = 36 AS complete FROM g"""
)


def sweep_report(spark: SparkSession, base_dir: str, gap_sec: float = 1800) -> DataFrame:
    """The sweeps that launched the listed benchmark runs, and whether each one covers the whole grid.

    A complete sweep is safer to report than the latest runs, which may stem from several sweeps.
    """
    grid = {"size": GRID_SIZES, "manager": GRID_MANAGERS, "workload": GRID_WORKLOADS}
    return run_ops.sweeps(_runs(spark, base_dir), grid, gap_sec)
