"""Benchmark runs from the saved application listing.

The listing has one row per application with a list of attempts, the latest
first. An application may be listed twice (identical copies). A benchmark run
is an application whose name starts with a prefix (``Bench`` by default); its
labels come from the name, and its times from the latest attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewkit.functions.labels import parse_run_name, size_num
from skewkit.functions.times import duration_sec, parse_end_time, parse_gmt_time
from skewkit.operators.intervals import running_max

BENCH_PREFIX = "Bench"


def applications(apps: DataFrame) -> DataFrame:
    """One row per app_id with its latest attempt's times and state.

    Columns: app_id, name, start_ts, end_ts, completed, attempts (list size),
    last_updated_ts.
    """
    latest = F.try_element_at("attempts", F.lit(1))
    # Copies of an app are identical, so grouping on all projected columns keeps one.
    flat = apps.select(
        "app_id",
        "name",
        latest["start_time"].alias("__start"),
        latest["end_time"].alias("__end"),
        latest["last_updated"].alias("__updated"),
        latest["completed"].alias("completed"),
        F.size("attempts").cast("int").alias("attempts"),
    ).distinct()
    return flat.select(
        "app_id",
        "name",
        parse_gmt_time(F.col("__start")).alias("start_ts"),
        parse_end_time(F.col("__end")).alias("end_ts"),
        "completed",
        "attempts",
        parse_gmt_time(F.col("__updated")).alias("last_updated_ts"),
    )


def name_labels(name: Column) -> list[Column]:
    """prefix, manager, workload, size and size_num parsed from a run name."""
    parts = parse_run_name(name)
    return [
        parts["prefix"].alias("prefix"),
        parts["manager"].alias("manager"),
        parts["workload"].alias("workload"),
        parts["size"].alias("size"),
        size_num(parts["size"]).alias("size_num"),
    ]


def benchmark_runs(apps: DataFrame, prefix: str = BENCH_PREFIX) -> DataFrame:
    """Benchmark runs: name starts with ``prefix`` (case-sensitive), one row per app_id.

    Columns: app_id, name, manager, workload, size, size_num, start_ts, end_ts,
    runtime_sec, completed, last_updated_ts. Labels are null for names of
    another shape; runtime_sec is null without an end.
    """
    apps_once = applications(apps).where(F.col("name").startswith(prefix))
    labels = parse_run_name(F.col("name"))
    return apps_once.select(
        "app_id",
        "name",
        labels["manager"].alias("manager"),
        labels["workload"].alias("workload"),
        labels["size"].alias("size"),
        size_num(labels["size"]).alias("size_num"),
        "start_ts",
        "end_ts",
        duration_sec(F.col("start_ts"), F.col("end_ts")).alias("runtime_sec"),
        "completed",
        "last_updated_ts",
    )


def attempt_times(apps: DataFrame) -> DataFrame:
    """Every attempt of every application, numbered from 1 (the latest).

    Columns: app_id, attempt_no, attempt_id, start_ts, end_ts, duration_sec, completed.
    """
    exploded = apps.select("app_id", F.posexplode("attempts").alias("pos", "attempt"))
    # Copies of an app are identical, so their attempts collapse to one row each.
    flat = exploded.select(
        "app_id",
        (F.col("pos") + 1).cast("int").alias("attempt_no"),
        F.col("attempt.attempt_id").alias("attempt_id"),
        F.col("attempt.start_time").alias("__start"),
        F.col("attempt.end_time").alias("__end"),
        F.col("attempt.completed").alias("completed"),
    ).distinct()
    start = parse_gmt_time(F.col("__start"))
    end = parse_end_time(F.col("__end"))
    return flat.select(
        "app_id",
        "attempt_no",
        "attempt_id",
        start.alias("start_ts"),
        end.alias("end_ts"),
        duration_sec(start, end).alias("duration_sec"),
        "completed",
    )


def newest_runs(runs: DataFrame, n: int = 36) -> DataFrame:
    """The ``n`` runs with the latest start, ties by app_id ascending, with a 1-based rank."""
    order = [F.col("start_ts").desc_nulls_last(), F.col("app_id").asc()]
    top = runs.orderBy(*order).limit(n)
    # At most n rows remain, so the unpartitioned window is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def grid_coverage(
    runs: DataFrame, sizes: list[str], managers: list[str], workloads: list[str]
) -> DataFrame:
    """Each cell of the sizes x managers x workloads grid as finished, unfinished or missing.

    Columns: size, manager, workload, runs (distinct app_ids in the cell), status.
    """
    grid = F.array(
        *[
            F.struct(F.lit(s).alias("size"), F.lit(m).alias("manager"), F.lit(w).alias("workload"))
            for s in sizes
            for m in managers
            for w in workloads
        ]
    )
    cells = runs.sparkSession.range(1).select(F.inline(grid))
    per_cell = runs.groupBy("size", "manager", "workload").agg(
        F.count_distinct("app_id").alias("runs"),
        F.max(F.coalesce(F.col("completed"), F.lit(False))).alias("__any_finished"),
    )
    # The grid is a fixed, small table; per_cell is cut to it by the join.
    joined = cells.join(per_cell, ["size", "manager", "workload"], "left")
    runs_col = F.coalesce(F.col("runs"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("__any_finished"), "finished").when(runs_col > 0, "unfinished").otherwise("missing")
    )
    return joined.select("size", "manager", "workload", runs_col.alias("runs"), status.alias("status"))


def latest_per_cell(runs: DataFrame) -> DataFrame:
    """Per (manager, workload, size): the run with the latest start (ties: larger app_id).

    Aggregates with ``max`` over a (start_ts, app_id, ...) struct, so a cell with
    very many runs is combined before the exchange. Columns: manager, workload,
    size, app_id, start_ts, runtime_sec, runs.
    """
    best = F.max(F.struct("start_ts", "app_id", "runtime_sec")).alias("__best")
    per_cell = runs.groupBy("manager", "workload", "size").agg(
        best, F.count(F.lit(1)).alias("runs")
    )
    return per_cell.select(
        "manager",
        "workload",
        "size",
        F.col("__best.app_id").alias("app_id"),
        F.col("__best.start_ts").alias("start_ts"),
        F.col("__best.runtime_sec").alias("runtime_sec"),
        "runs",
    )


def overlapping_pairs(runs: DataFrame, bucket_sec: float | None = None) -> DataFrame:
    """Pairs of runs whose [start, end) intervals overlap, each pair once (a < b).

    A range join over time buckets whose widths are ``bucket_sec`` (one second by default)
    times the powers of two. A run is held in the two or three buckets it touches at the
    width next above its own length, so a long run is not copied along its whole course. It
    looks for partners there and at every larger width that some run is held at. A pair is
    kept only in the bucket holding the later of the two starts, so it is reported once.
    Columns: app_id_a, app_id_b, overlap_sec.
    """
    unit = max(int((bucket_sec or 1.0) * 1000), 1)
    level = F.ceil(F.log2(F.greatest((F.col("e") - F.col("s")) / unit, F.lit(1.0)))).cast("int")
    timed = (
        runs.select("app_id", F.unix_millis("start_ts").alias("s"), F.unix_millis("end_ts").alias("e"))
        .where(F.col("s").isNotNull() & F.col("e").isNotNull())
        .withColumn("level", level)
    )
    # One number for each power of two between the shortest and the longest run.
    levels = sorted(r["level"] for r in timed.select("level").distinct().collect()) or [0]
    wider = F.filter(F.array(*map(F.lit, levels)), lambda at: at >= F.col("level"))
    seeking = timed.withColumn("at", F.explode(wider)).withColumn("width", F.expr(f"shiftleft({unit}L, at)"))
    first, last = F.expr("floor(s / width)"), F.expr("floor(greatest(e - 1, s) / width)")
    seeking = seeking.withColumn("bucket", F.explode(F.sequence(first, last)))
    a, b = seeking.alias("a"), seeking.where(F.col("at") == F.col("level")).alias("b")
    later_start = F.greatest(F.col("a.s"), F.col("b.s"))
    pairs = a.join(
        b,
        (F.col("a.at") == F.col("b.at"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & ((F.col("a.level") < F.col("b.level")) | (F.col("a.app_id") < F.col("b.app_id")))
        & (F.col("a.s") < F.col("b.e"))
        & (F.col("b.s") < F.col("a.e"))
        & (F.floor(later_start / F.col("a.width")) == F.col("a.bucket")),
    )
    return pairs.select(
        F.least("a.app_id", "b.app_id").alias("app_id_a"),
        F.greatest("a.app_id", "b.app_id").alias("app_id_b"),
        ((F.least(F.col("a.e"), F.col("b.e")) - later_start) / F.lit(1000.0)).alias("overlap_sec"),
    )


def sweeps(runs: DataFrame, grid: dict[str, list[str]], gap_sec: float) -> DataFrame:
    """Runs grouped into sweeps: a run that starts over ``gap_sec`` after all earlier ones ended begins a new one.

    ``grid`` gives the wanted values of each label. A run without an end, or with one before its
    start, ends at its start; runs without a start are left out. Columns: first_app_id,
    start_ts, end_ts, runs, finished_cells (grid cells with a run that has an end), complete.
    """
    timed = runs.where("start_ts IS NOT NULL").withColumn("until", F.greatest("start_ts", "end_ts"))
    timed = timed.withColumns({"s": F.unix_millis("start_ts"), "e": F.unix_millis("until")})
    order = ["s", "app_id"]
    reached = running_max(timed, order, "e", "reached", inclusive=False)
    begins = F.col("reached").isNull() | (F.col("s") - F.col("reached") > gap_sec * 1000)
    # Starts only grow, so the latest beginning up to a run is that of its own sweep.
    placed = running_max(reached.withColumn("begin", F.when(begins, F.col("s"))), order, "begin", "sweep")
    finished = F.col("end_ts").isNotNull()
    cells = 1
    for label, values in grid.items():
        finished &= F.col(label).isin(values)
        cells *= len(values)
    grouped = placed.groupBy("sweep").agg(
        F.min(F.struct("start_ts", "app_id")).alias("first"),
        F.max("until").alias("end_ts"),
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct(F.when(finished, F.struct(*grid))).alias("finished_cells"),
    )
    return grouped.select(
        F.col("first.app_id").alias("first_app_id"),
        F.col("first.start_ts").alias("start_ts"),
        "end_ts",
        "runs",
        "finished_cells",
        (F.col("finished_cells") == cells).alias("complete"),
    )
