"""Jobs over the stage and task lists of applications (``stage_attempts``, ``stage_tasks``).

They total shuffle volume and spill per application, attach those totals to
the benchmark runs of the listing, and look inside stages for retries, failed
tasks, slow tasks and executors that carry the hot partition.

Each ``*_SQL`` constant states the result in plain SQL over the stored
tables, as an executable specification for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.functions.times import parse_gmt_time
from skewkit.functions.units import bytes_to_mib
from skewkit.operators import intervals
from skewkit.operators import runs as run_ops
from skewkit.operators import stages as stage_ops
from skewkit.plans.run_listing import _RUNS
from skewkit.session import new_output_dir
from skewkit.sources.results import read_results, write_results
from skewkit.sources.tables import read_table


def _stages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stage_attempts")


def _tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stage_tasks")


_STAGES_ONCE = "stages_once AS (SELECT DISTINCT ON (app_id, stage_id, attempt_id) * FROM stage_attempts)"
_TASKS_ONCE = (
    "tasks_once AS (SELECT app_id, stage_id, attempt_id, task_id, executor_id, host, duration_ms, status, "
    "speculative, coalesce(metrics.memory_bytes_spilled, 0) AS mem, "
    "coalesce(metrics.disk_bytes_spilled, 0) AS disk, coalesce(metrics.executor_run_time_ms, 0) AS run_ms "
    "FROM (SELECT DISTINCT ON (app_id, task_id) * FROM stage_tasks))"
)

STAGE_SHUFFLE_TOTALS_SQL = f"""
WITH {_STAGES_ONCE}
SELECT app_id, count(*) AS stage_attempts,
       CAST(sum(coalesce(shuffle_read_bytes, 0)) AS BIGINT) AS read_bytes,
       CAST(sum(coalesce(shuffle_write_bytes, 0)) AS BIGINT) AS write_bytes
FROM stages_once GROUP BY app_id
"""


def stage_shuffle_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle bytes read and written per application over its distinct stage attempts."""
    return stage_ops.shuffle_totals(_stages(spark, base_dir))


TASK_SPILL_TOTALS_SQL = f"""
WITH {_TASKS_ONCE}
SELECT app_id, count(*) AS tasks, CAST(sum(mem) AS BIGINT) AS memory_spill_bytes,
       CAST(sum(disk) AS BIGINT) AS disk_spill_bytes
FROM tasks_once GROUP BY app_id
"""


def task_spill_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory and disk spill bytes per application over its distinct tasks."""
    return stage_ops.spill_totals(_tasks(spark, base_dir))


SHUFFLE_IO_REPORT_SQL = (
    _RUNS.replace("WITH", f"WITH {_STAGES_ONCE},", 1)
    + """, t AS (SELECT app_id, sum(coalesce(shuffle_read_bytes, 0)) AS r,
                  sum(coalesce(shuffle_write_bytes, 0)) AS w FROM stages_once GROUP BY app_id)
SELECT app_id, name, manager, workload, size,
       coalesce(round_even(r / 1048576.0, 3), 0) AS shuffle_read_mb,
       coalesce(round_even(w / 1048576.0, 3), 0) AS shuffle_write_mb,
       t.app_id IS NOT NULL AS has_metrics
FROM runs LEFT JOIN t USING (app_id)"""
)

SHUFFLE_IO_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("workload", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("shuffle_read_mb", T.DoubleType()),
        T.StructField("shuffle_write_mb", T.DoubleType()),
        T.StructField("has_metrics", T.BooleanType()),
    ]
)


def shuffle_io_table(apps: DataFrame, stages: DataFrame) -> DataFrame:
    """Benchmark runs with total shuffle MiB read and written; runs without stages get 0, 0."""
    runs = run_ops.benchmark_runs(apps)
    totals = stage_ops.shuffle_totals(stages).withColumn("__has", F.lit(True))
    joined = runs.join(totals, "app_id", "left")
    return joined.select(
        "app_id",
        "name",
        "manager",
        "workload",
        "size",
        F.coalesce(bytes_to_mib(F.col("read_bytes"), 3), F.lit(0.0)).alias("shuffle_read_mb"),
        F.coalesce(bytes_to_mib(F.col("write_bytes"), 3), F.lit(0.0)).alias("shuffle_write_mb"),
        F.coalesce(F.col("__has"), F.lit(False)).alias("has_metrics"),
    )


def shuffle_io_report(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the shuffle I/O table of benchmark runs as headered CSV and read it back."""
    path = output_path or new_output_dir(spark, "shuffle_io_report")
    table = shuffle_io_table(read_table(spark, base_dir, "apps"), _stages(spark, base_dir))
    write_results(table, path)
    return read_results(spark, path, SHUFFLE_IO_REPORT_SCHEMA)


SPILL_REPORT_SQL = (
    _RUNS.replace("WITH", f"WITH {_TASKS_ONCE},", 1)
    + """, listed AS (SELECT DISTINCT app_id, stage_id, attempt_id FROM stage_attempts),
s AS (SELECT t.app_id, sum(mem) AS mem, sum(disk) AS disk FROM tasks_once t
      JOIN listed USING (app_id, stage_id, attempt_id) GROUP BY t.app_id)
SELECT app_id, name, manager, workload, size,
       coalesce(mem, 0) / 1048576.0 AS spill_memory_mb, coalesce(disk, 0) / 1048576.0 AS spill_disk_mb
FROM runs LEFT JOIN s USING (app_id)
WHERE app_id IN (SELECT app_id FROM listed)"""
)

SPILL_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("workload", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("spill_memory_mb", T.DoubleType()),
        T.StructField("spill_disk_mb", T.DoubleType()),
    ]
)


def spill_table(apps: DataFrame, stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Benchmark runs with a stage list, with total spill MiB over tasks of listed stages."""
    runs = run_ops.benchmark_runs(apps)
    spill = stage_ops.listed_task_spill(stages, tasks)
    return runs.join(spill, "app_id", "inner").select(
        "app_id",
        "name",
        "manager",
        "workload",
        "size",
        bytes_to_mib(F.col("memory_spill_bytes")).alias("spill_memory_mb"),
        bytes_to_mib(F.col("disk_spill_bytes")).alias("spill_disk_mb"),
    )


def spill_report(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the spill table of benchmark runs as headered CSV and read it back."""
    path = output_path or new_output_dir(spark, "spill_report")
    table = spill_table(
        read_table(spark, base_dir, "apps"), _stages(spark, base_dir), _tasks(spark, base_dir)
    )
    write_results(table, path)
    return read_results(spark, path, SPILL_REPORT_SCHEMA)


STAGE_TASK_SKEW_SQL = f"""
WITH {_TASKS_ONCE},
d AS (SELECT * FROM tasks_once WHERE status = 'SUCCESS' AND duration_ms IS NOT NULL),
g AS (SELECT app_id, stage_id, attempt_id, count(*) AS tasks, max(duration_ms) AS max_duration_ms,
             avg(duration_ms) AS mean_duration_ms, CAST(sum(mem) AS BIGINT) AS stage_spill_bytes,
             max(mem) AS max_mem
      FROM d GROUP BY ALL)
SELECT app_id, stage_id, attempt_id, tasks, max_duration_ms, mean_duration_ms,
       CASE WHEN mean_duration_ms <> 0 THEN max_duration_ms / mean_duration_ms END AS skew_ratio,
       stage_spill_bytes,
       CASE WHEN stage_spill_bytes <> 0 THEN max_mem / stage_spill_bytes END AS max_spill_share
FROM g
"""


def stage_task_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage attempt: slowest task against the mean, and the largest task's spill share."""
    return stage_ops.task_skew(_tasks(spark, base_dir))


EXECUTOR_SPILL_LOAD_SQL = f"""
WITH {_TASKS_ONCE}
SELECT app_id, executor_id, host, count(*) AS tasks, CAST(sum(run_ms) AS BIGINT) AS run_time_ms,
       CAST(sum(mem) AS BIGINT) AS memory_spill_bytes, CAST(sum(disk) AS BIGINT) AS disk_spill_bytes
FROM tasks_once GROUP BY ALL
"""


def executor_spill_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work and spill per executor of each application."""
    return stage_ops.executor_load(_tasks(spark, base_dir))


FAILED_TASK_REPORT_SQL = f"""
WITH {_TASKS_ONCE}
SELECT app_id, stage_id, attempt_id,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'KILLED') AS killed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED', 'KILLED', 'RUNNING')) AS other,
       count(*) FILTER (WHERE speculative) AS speculative
FROM tasks_once GROUP BY ALL
HAVING count(*) FILTER (WHERE status IS NULL OR status <> 'SUCCESS') > 0
"""


def failed_task_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task counts by outcome for every stage attempt with an unsuccessful task."""
    return stage_ops.task_outcomes(_tasks(spark, base_dir))


STAGE_RETRY_REPORT_SQL = f"""
WITH {_STAGES_ONCE},
s AS (SELECT app_id, stage_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed
      FROM stages_once GROUP BY ALL)
SELECT app_id, count(*) AS stages, CAST(sum(attempts) AS BIGINT) AS stage_attempts,
       count(*) FILTER (WHERE attempts > 1) AS retried_stages, CAST(sum(failed) AS BIGINT) AS failed_attempts
FROM s GROUP BY app_id
"""


def stage_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application: stages run more than once and stage attempts that failed."""
    return stage_ops.retries(_stages(spark, base_dir))


STAGE_DURATIONS_SQL = f"""
WITH {_STAGES_ONCE},
t AS (SELECT app_id, stage_id, attempt_id, status,
             strptime(replace(submission_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') AS submitted_ts,
             strptime(replace(completion_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') AS completed_ts
      FROM stages_once),
d AS (SELECT *, (epoch_ms(completed_ts) - epoch_ms(submitted_ts)) / 1000.0 AS duration_sec FROM t)
SELECT *, CASE WHEN sum(duration_sec) OVER (PARTITION BY app_id) <> 0
               THEN duration_sec / sum(duration_sec) OVER (PARTITION BY app_id) END AS share_of_app
FROM d
"""


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wall-clock duration of every stage attempt and its share of the application's total."""
    return stage_ops.stage_durations(_stages(spark, base_dir))


STAGE_PARTITION_SKEW_SQL = """
WITH once AS (SELECT DISTINCT app_id, task_id, stage_id, attempt_id, partition_index, status,
                     metrics.records_read AS records_read FROM stage_tasks),
d AS (SELECT * FROM once WHERE status = 'SUCCESS' AND records_read IS NOT NULL)
SELECT app_id, stage_id, attempt_id, count(*) AS tasks, max(records_read) AS max_records_read,
       quantile_disc(records_read, 0.5) AS median_records_read,
       CASE WHEN quantile_disc(records_read, 0.5) <> 0
            THEN max(records_read) / quantile_disc(records_read, 0.5) END AS skew_ratio,
       CAST(arg_max(partition_index, (records_read, -partition_index)) AS INTEGER) AS hot_partition
FROM d GROUP BY ALL
"""


def stage_partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage attempt, the largest partition's input against the median, and which one it is."""
    return stage_ops.partition_skew(_tasks(spark, base_dir))


RUNTIME_BREAKDOWN_SQL = (
    _RUNS
    + """, spans AS (
  SELECT DISTINCT app_id, greatest(epoch_ms(s), epoch_ms(start_ts)) AS a, least(epoch_ms(e), epoch_ms(end_ts)) AS b
  FROM (SELECT app_id, strptime(replace(submission_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') AS s,
               strptime(replace(completion_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g') AS e FROM stage_attempts)
  JOIN runs USING (app_id) WHERE s IS NOT NULL AND e IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL),
used AS (SELECT * FROM spans WHERE a < b),
-- Stage work lasts between two neighbouring marks if an attempt spans both.
marks AS (SELECT app_id, t, lead(t) OVER (PARTITION BY app_id ORDER BY t) AS next
          FROM (SELECT app_id, a AS t FROM used UNION SELECT app_id, b FROM used)),
busy AS (SELECT app_id, sum(next - t) AS ms FROM marks
         WHERE EXISTS (SELECT 1 FROM used u WHERE u.app_id = marks.app_id AND u.a <= t AND u.b >= next) GROUP BY app_id),
ends AS (SELECT app_id, min(a) AS first, max(b) AS last FROM used GROUP BY app_id)
SELECT app_id, manager, workload, size, runtime_sec, (first - epoch_ms(start_ts)) / 1000.0 AS startup_sec,
       ms / 1000.0 AS stage_sec, (last - first - ms) / 1000.0 AS idle_sec,
       (epoch_ms(end_ts) - last) / 1000.0 AS closing_sec
FROM runs JOIN ends USING (app_id) JOIN busy USING (app_id)"""
)


def split_runtime(runs: DataFrame, stages: DataFrame) -> DataFrame:
    """Finished runs with their time split into start-up, stage work, idle gaps and closing, in seconds.

    A stage attempt counts from submission to completion, cut to the run's own time; without
    both times, or any time left, it is ignored. Runs without an attempt left are dropped.
    """
    times = [parse_gmt_time(F.col(c)).alias(c) for c in ("submission_time", "completion_time")]
    attempts = stages.select("app_id", *times).where("submission_time IS NOT NULL AND completion_time IS NOT NULL")
    finished = runs.where("start_ts IS NOT NULL AND end_ts IS NOT NULL").select(
        "app_id", F.unix_millis("start_ts").alias("start"), F.unix_millis("end_ts").alias("end"),
        "manager", "workload", "size", "runtime_sec",
    )
    within = attempts.join(finished.select("app_id", "start", "end"), "app_id").select(
        "app_id",
        F.greatest(F.unix_millis("submission_time"), "start").alias("from"),
        F.least(F.unix_millis("completion_time"), "end").alias("to"),
    )
    busy = intervals.covered(within.where("from < to").distinct(), ["app_id"], "from", "to")
    parts = {
        "startup_sec": F.col("first_start") - F.col("start"),
        "stage_sec": F.col("covered"),
        "idle_sec": F.col("last_end") - F.col("first_start") - F.col("covered"),
        "closing_sec": F.col("end") - F.col("last_end"),
    }
    return finished.join(busy, "app_id").select(
        "app_id", "manager", "workload", "size", "runtime_sec", *((ms / 1000).alias(name) for name, ms in parts.items())
    )


def runtime_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each finished benchmark run started up, ran stages, idled and closed.

    Small runs spend most of their time starting up, so their runtimes say little about the workload.
    """
    runs = run_ops.benchmark_runs(read_table(spark, base_dir, "apps"))
    return split_runtime(runs, read_table(spark, base_dir, "stage_attempts"))


CORE_SCALING_ESTIMATE_SQL = f"""
WITH {_TASKS_ONCE},
a AS (SELECT app_id, max(duration_ms) AS longest, sum(duration_ms) AS total FROM tasks_once
      WHERE status = 'SUCCESS' AND duration_ms > 0 GROUP BY app_id, stage_id, attempt_id),
c AS (SELECT *, greatest(longest, total / cores) AS least FROM a, (SELECT unnest([4, 8, 16, 32, 64]) AS cores))
SELECT app_id, cores, sum(least) / 1000 AS least_sec,
       coalesce(sum(least) FILTER (WHERE longest >= total / cores), 0) / 1000 AS one_task_sec, sum(total) / sum(least) AS speedup
FROM c GROUP BY app_id, cores
"""


def core_scaling_estimate(
    spark: SparkSession, base_dir: str, cores: tuple[int, ...] = (4, 8, 16, 32, 64)
) -> DataFrame:
    """How fast each application could run its stages on more cores, judged by its tasks.

    Where one skewed task holds a stage up, more cores no longer help.
    """
    return stage_ops.core_scaling(_tasks(spark, base_dir), cores)


RUN_DISTURBANCE_REPORT_SQL = (
    _RUNS
    + """, t AS (SELECT app_id AS task_app, a, a + duration_ms AS b
      FROM (SELECT DISTINCT ON (app_id, task_id) app_id, duration_ms,
                   epoch_ms(strptime(replace(launch_time, 'GMT', ''), '%Y-%m-%dT%H:%M:%S.%g')) AS a FROM stage_tasks)
      WHERE duration_ms > 0),
r AS (SELECT *, epoch_ms(start_ts) AS s, epoch_ms(end_ts) AS e FROM runs WHERE end_ts > start_ts),
w AS (SELECT r.app_id, manager, workload, size, runtime_sec,
             coalesce(sum(least(b, e) - greatest(a, s)) FILTER (WHERE task_app = r.app_id), 0) AS own,
             coalesce(sum(least(b, e) - greatest(a, s)) FILTER (WHERE task_app <> r.app_id), 0) AS other
      FROM r LEFT JOIN t ON a < e AND b > s GROUP BY ALL)
SELECT app_id, manager, workload, size, runtime_sec, own / 1000 AS own_task_sec, other / 1000 AS foreign_task_sec,
       CASE WHEN own + other > 0 THEN other / (own + other) END AS foreign_share FROM w"""
)


def disturbance(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Finished runs with the task time that their own and other applications spent while they ran.

    Tasks count whatever their outcome, each with the part inside the run's time. What others
    spent is the time of all tasks less the run's own, so runs and tasks are never paired.
    """
    times = {"start": F.unix_millis("start_ts"), "end": F.unix_millis("end_ts")}
    finished = runs.withColumns(times).where("start < end")
    once = stage_ops.unique_tasks(tasks, "launch_time", "duration_ms").where("duration_ms > 0")
    launched = once.withColumn("start", F.unix_millis(parse_gmt_time(F.col("launch_time")))).where("start IS NOT NULL")
    spans = launched.select("app_id", "start", (F.col("start") + F.col("duration_ms")).alias("end"))
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.col("end").alias("at"), F.lit(1).alias("sign")),
    )
    spent = intervals.time_spent(spans, finished.select("app_id", F.inline(ends)))
    everything = spent.groupBy("app_id").agg(F.sum(F.col("sign") * F.col("spent")).alias("everything"))
    within = finished.select("app_id", F.col("start").alias("from"), F.col("end").alias("to"))
    shared = F.least("end", "to") - F.greatest("start", "from")
    own = spans.join(within, "app_id").groupBy("app_id").agg(F.sum(F.greatest(shared, F.lit(0))).alias("own"))
    both = finished.join(everything, "app_id").join(own, "app_id", "left").fillna(0, ["own"])
    foreign = F.col("everything") - F.col("own")
    return both.select(
        "app_id", "manager", "workload", "size", "runtime_sec",
        (F.col("own") / 1000).alias("own_task_sec"),
        (foreign / 1000).alias("foreign_task_sec"),
        F.when(F.col("everything") > 0, foreign / F.col("everything")).alias("foreign_share"),
    )


def run_disturbance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much other applications worked on the cluster during each finished benchmark run.

    The timings of runs with a high share were disturbed and should not be compared with others.
    """
    runs = run_ops.benchmark_runs(read_table(spark, base_dir, "apps"))
    return disturbance(runs, _tasks(spark, base_dir))
