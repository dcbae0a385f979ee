"""Jobs over historical benchmark result rows (``bench_results``).

They repair mislabelled rows, then reshape the results into what a benchmark
study's charts and conclusions need: runtime and spill curves per series, a size by
workload pivot, gap-filled shuffle-write and shuffle-read curves, manager
and skew ratios, and least-squares scaling fits.

Each ``*_SQL`` constant states the result in plain SQL over the stored
tables, as an executable specification for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.operators import series
from skewkit.operators.medians import medians
from skewkit.sources.tables import read_table

# SQL building block: result rows with repaired labels and a numeric size.
_REPAIRED = """WITH repaired AS (
  SELECT study, app_id, name, manager,
         CASE WHEN size = 'skew' THEN 'sort-skew' ELSE workload END AS workload,
         CASE WHEN size = 'skew' THEN regexp_extract(name, '[^-]*$') ELSE size END AS size,
         start_time, end_time, runtime_sec, shuffle_read_mb, shuffle_write_mb, spill_memory_mb, spill_disk_mb
  FROM bench_results),
r AS (SELECT *, CAST(regexp_extract(size, '^([0-9]+)m$', 1) AS INTEGER) AS size_num FROM repaired)
"""


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result rows with repaired labels and size_num."""
    return series.with_size_num(series.repair_labels(read_table(spark, base_dir, "bench_results")))


REPAIR_RESULT_LABELS_SQL = _REPAIRED + "SELECT * FROM repaired"


def repair_result_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every result row, with size 'skew' rows relabelled as workload sort-skew and their true size."""
    return series.repair_labels(read_table(spark, base_dir, "bench_results"))


RUNTIME_SERIES_SQL = (
    _REPAIRED
    + """, p AS (SELECT study, manager, workload, size_num, avg(runtime_sec) AS runtime_sec FROM r GROUP BY ALL)
SELECT study, manager, workload, size_num,
       CAST(row_number() OVER (PARTITION BY study, manager, workload ORDER BY size_num) AS INTEGER) AS point_index,
       runtime_sec
FROM p"""
)


def runtime_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean runtime per size of every (study, manager, workload) curve, in size order."""
    pts = series.points(_results(spark, base_dir), series.SERIES, {"runtime_sec": F.avg("runtime_sec")})
    return series.with_point_index(pts, series.SERIES).select(
        *series.SERIES, "size_num", "point_index", "runtime_sec"
    )


RUNTIME_PIVOT_SQL = (
    _REPAIRED
    + """SELECT study, size_num,
       avg(runtime_sec) FILTER (WHERE workload = 'reduce') AS "reduce",
       avg(runtime_sec) FILTER (WHERE workload = 'sort') AS "sort",
       avg(runtime_sec) FILTER (WHERE workload = 'sort-skew') AS sort_skew
FROM r GROUP BY study, size_num"""
)


def runtime_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size by workload table of mean runtime over both managers, per study."""
    pivoted = (
        _results(spark, base_dir)
        .groupBy("study", "size_num")
        .pivot("workload", ["reduce", "sort", "sort-skew"])
        .avg("runtime_sec")
    )
    return pivoted.withColumnRenamed("sort-skew", "sort_skew")


def _gap_fill_sql(metric: str) -> str:
    """SQL of the gap fill of ``metric``: nearest positive neighbours found by subqueries."""
    return (
        _REPAIRED
        + f""", p AS (SELECT study, manager, workload, size_num, avg({metric}) AS y FROM r GROUP BY ALL),
a AS (SELECT *,
        (SELECT max(size_num) FROM p q WHERE q.study = p.study AND q.manager = p.manager
           AND q.workload = p.workload AND q.size_num < p.size_num AND q.y > 0) AS x0,
        (SELECT min(size_num) FROM p q WHERE q.study = p.study AND q.manager = p.manager
           AND q.workload = p.workload AND q.size_num > p.size_num AND q.y > 0) AS x1
      FROM p),
b AS (SELECT a.*, l.y AS y0, h.y AS y1 FROM a
      LEFT JOIN p l ON l.study = a.study AND l.manager = a.manager AND l.workload = a.workload AND l.size_num = a.x0
      LEFT JOIN p h ON h.study = a.study AND h.manager = a.manager AND h.workload = a.workload AND h.size_num = a.x1)
SELECT study, manager, workload, size_num, y AS {metric},
       CASE WHEN y = 0 AND x0 IS NOT NULL AND x1 IS NOT NULL
            THEN y0 + (y1 - y0) * (size_num - x0) / (x1 - x0) ELSE y END AS filled_mb,
       coalesce(y = 0 AND x0 IS NOT NULL AND x1 IS NOT NULL, false) AS was_filled
FROM b"""
    )


SHUFFLE_WRITE_GAP_FILL_SQL = _gap_fill_sql("shuffle_write_mb")


def _gap_filled(spark: SparkSession, base_dir: str, metric: str) -> DataFrame:
    pts = series.points(_results(spark, base_dir), series.SERIES, {metric: F.avg(metric)})
    filled = series.fill_zero_gaps(pts, series.SERIES, "size_num", metric)
    return filled.select(
        *series.SERIES, "size_num", metric, F.col("filled").alias("filled_mb"), "was_filled"
    )


def shuffle_write_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle-write curves with failed (zero) collections filled by linear interpolation."""
    return _gap_filled(spark, base_dir, "shuffle_write_mb")


SHUFFLE_READ_GAP_FILL_SQL = _gap_fill_sql("shuffle_read_mb")


def shuffle_read_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle-read curves with failed (zero) collections filled by linear interpolation."""
    return _gap_filled(spark, base_dir, "shuffle_read_mb")


SPILL_SERIES_SQL = (
    _REPAIRED
    + """, p AS (SELECT study, manager, workload, size_num, avg(spill_memory_mb) AS spill_memory_mb,
                  avg(spill_disk_mb) AS spill_disk_mb
           FROM r WHERE size_num IS DISTINCT FROM 64 AND spill_memory_mb IS NOT NULL AND spill_disk_mb IS NOT NULL
           GROUP BY ALL)
SELECT study, manager, workload, size_num,
       CAST(row_number() OVER (PARTITION BY study, manager, workload ORDER BY size_num) AS INTEGER) AS point_index,
       spill_memory_mb, spill_disk_mb
FROM p"""
)


def spill_series(spark: SparkSession, base_dir: str, excluded_sizes: tuple[int, ...] = (64,)) -> DataFrame:
    """Mean memory and disk spill per size of every curve, without the excluded sizes.

    A spill of 0 is a real value and is kept as is.
    """
    rows = series.exclude_sizes(_results(spark, base_dir), excluded_sizes).where(
        F.col("spill_memory_mb").isNotNull() & F.col("spill_disk_mb").isNotNull()
    )
    pts = series.points(
        rows,
        series.SERIES,
        {"spill_memory_mb": F.avg("spill_memory_mb"), "spill_disk_mb": F.avg("spill_disk_mb")},
    )
    return series.with_point_index(pts, series.SERIES).select(
        *series.SERIES, "size_num", "point_index", "spill_memory_mb", "spill_disk_mb"
    )


DISTINCT_SIZES_SQL = _REPAIRED + "SELECT DISTINCT size_num, size FROM r"


def distinct_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct data sizes in the results, as number and tag."""
    return _results(spark, base_dir).select("size_num", "size").distinct()


MANAGER_RUNTIME_RATIO_SQL = (
    _REPAIRED
    + """, m AS (SELECT study, workload, size_num,
                  avg(runtime_sec) FILTER (WHERE manager = 'hash') AS hash_sec,
                  avg(runtime_sec) FILTER (WHERE manager = 'sort') AS sort_sec
           FROM r GROUP BY ALL)
SELECT *, CASE WHEN hash_sec <> 0 THEN sort_sec / hash_sec END AS ratio FROM m"""
)


def manager_runtime_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean runtime under the sort manager divided by that under the hash manager."""
    compared = series.compare_variants(
        _results(spark, base_dir), ["study", "workload", "size_num"], "manager", "hash", "sort", "runtime_sec"
    )
    return compared.select(
        "study", "workload", "size_num", F.col("base").alias("hash_sec"), F.col("other").alias("sort_sec"), "ratio"
    )


SKEW_PENALTY_SQL = (
    _REPAIRED
    + """, m AS (SELECT study, manager, size_num,
                  avg(runtime_sec) FILTER (WHERE workload = 'sort-skew') AS skewed_sec,
                  avg(runtime_sec) FILTER (WHERE workload = 'sort') AS uniform_sec
           FROM r WHERE workload IN ('sort', 'sort-skew') GROUP BY ALL)
SELECT *, CASE WHEN uniform_sec <> 0 THEN skewed_sec / uniform_sec END AS penalty FROM m"""
)


def skew_penalty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sort-skew runtime divided by mean sort runtime, per study, manager and size."""
    rows = _results(spark, base_dir).where(F.col("workload").isin("sort", "sort-skew"))
    compared = series.compare_variants(
        rows, ["study", "manager", "size_num"], "workload", "sort", "sort-skew", "runtime_sec"
    )
    return compared.select(
        "study",
        "manager",
        "size_num",
        F.col("other").alias("skewed_sec"),
        F.col("base").alias("uniform_sec"),
        F.col("ratio").alias("penalty"),
    )


READ_WRITE_BALANCE_SQL = (
    _REPAIRED
    + """SELECT app_id, study, manager, workload, size_num, shuffle_read_mb AS read_mb,
       shuffle_write_mb AS write_mb,
       CASE WHEN shuffle_read_mb <> 0 THEN shuffle_write_mb / shuffle_read_mb END AS ratio,
       NOT (shuffle_read_mb = 0 AND shuffle_write_mb = 0) AS collected
FROM r"""
)


def read_write_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffle bytes written against read per result row; rows where both are 0 failed collection."""
    rows = _results(spark, base_dir)
    read, write = F.col("shuffle_read_mb"), F.col("shuffle_write_mb")
    return rows.select(
        "app_id",
        "study",
        "manager",
        "workload",
        "size_num",
        read.alias("read_mb"),
        write.alias("write_mb"),
        series.ratio(write, read).alias("ratio"),
        (~((read == 0) & (write == 0))).alias("collected"),
    )


_RUNTIME_POINTS = (
    _REPAIRED
    + """, p AS (SELECT study, manager, workload, size_num, avg(runtime_sec) AS y FROM r GROUP BY ALL)
"""
)

SCALING_PROFILE_SQL = (
    _RUNTIME_POINTS
    + """SELECT study, manager, workload, count(*) AS points, min(y) AS min_sec, max(y) AS max_sec,
       regr_slope(y, size_num) AS slope, regr_intercept(y, size_num) AS intercept,
       regr_r2(y, size_num) AS r2
FROM p GROUP BY ALL"""
)


def _runtime_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = series.points(_results(spark, base_dir), series.SERIES, {"runtime_sec": F.avg("runtime_sec")})
    return series.linear_fit(pts, series.SERIES, "size_num", "runtime_sec")


def scaling_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and least-squares line of runtime over size for every curve."""
    return _runtime_fit(spark, base_dir)


RUNTIME_EXTRAPOLATION_SQL = (
    _RUNTIME_POINTS
    + """SELECT study, manager, workload, 128 AS target_size_num,
       regr_intercept(y, size_num) + regr_slope(y, size_num) * 128 AS predicted_sec
FROM p GROUP BY ALL HAVING count(DISTINCT size_num) >= 2"""
)


def runtime_extrapolation(spark: SparkSession, base_dir: str, target_size_num: int = 128) -> DataFrame:
    """Each curve's runtime predicted at a larger size from its least-squares line."""
    fit = _runtime_fit(spark, base_dir).where(F.col("slope").isNotNull())
    return fit.select(
        *series.SERIES,
        F.lit(target_size_num).cast("int").alias("target_size_num"),
        (F.col("intercept") + F.col("slope") * F.lit(float(target_size_num))).alias("predicted_sec"),
    )


SPILL_ONSET_SIZE_SQL = (
    _REPAIRED
    + """SELECT study, manager, workload,
       min(size_num) FILTER (WHERE spill_memory_mb > 0) AS onset_size_num,
       count(DISTINCT size_num) AS sizes_seen
FROM r WHERE spill_memory_mb IS NOT NULL GROUP BY ALL"""
)


def spill_onset_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest size at which memory spill appears, per curve."""
    rows = _results(spark, base_dir).where(F.col("spill_memory_mb").isNotNull())
    return rows.groupBy(*series.SERIES).agg(
        F.min(F.when(F.col("spill_memory_mb") > 0, F.col("size_num"))).alias("onset_size_num"),
        F.count_distinct("size_num").alias("sizes_seen"),
    )


SPILL_GROWTH_PROFILE_SQL = (
    _REPAIRED
    + """, p AS (SELECT study, manager, workload, size_num, avg(spill_memory_mb) AS mem,
                  avg(spill_disk_mb) AS disk
           FROM r WHERE spill_memory_mb IS NOT NULL AND spill_disk_mb IS NOT NULL GROUP BY ALL),
q AS (SELECT * FROM p WHERE mem > 0)
SELECT study, manager, workload, count(*) AS points, min(size_num) AS onset_size_num,
       regr_slope(mem, size_num) AS memory_mb_per_m, regr_r2(mem, size_num) AS memory_r2,
       regr_slope(disk, size_num) AS disk_mb_per_m, regr_r2(disk, size_num) AS disk_r2
FROM q GROUP BY ALL"""
)


def spill_growth_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How spill grows with size once it appears: least-squares lines of mean memory and disk
    spill over size, per curve, over the sizes with positive memory spill."""
    rows = _results(spark, base_dir).where(
        F.col("spill_memory_mb").isNotNull() & F.col("spill_disk_mb").isNotNull()
    )
    pts = series.points(
        rows, series.SERIES, {"mem": F.avg("spill_memory_mb"), "disk": F.avg("spill_disk_mb")}
    ).where(F.col("mem") > 0)
    return pts.groupBy(*series.SERIES).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("size_num").alias("onset_size_num"),
        F.regr_slope("mem", "size_num").alias("memory_mb_per_m"),
        F.regr_r2("mem", "size_num").alias("memory_r2"),
        F.regr_slope("disk", "size_num").alias("disk_mb_per_m"),
        F.regr_r2("disk", "size_num").alias("disk_r2"),
    )


STUDY_SPEED_PROFILE_SQL = (
    _REPAIRED
    + """, v AS (SELECT study, manager, workload, size, avg(runtime_sec) AS sec FROM r GROUP BY ALL),
n AS (SELECT manager, workload, size, median(sec) AS norm FROM v GROUP BY ALL),
x AS (SELECT study, sec / norm AS ratio FROM v JOIN n
      ON v.manager IS NOT DISTINCT FROM n.manager AND v.workload IS NOT DISTINCT FROM n.workload
         AND v.size IS NOT DISTINCT FROM n.size WHERE norm <> 0)
SELECT study, count(*) AS cells, median(ratio) AS median_ratio, max(ratio) AS max_ratio FROM x GROUP BY study"""
)


def study_speeds(results: DataFrame) -> DataFrame:
    """(study, cells, median_ratio, max_ratio): each study's mean runtimes against the median study, cell by cell.

    ``results`` have repaired labels. A cell is a manager, workload and size. Cells whose
    median is 0 are left out.
    """
    cell = ["manager", "workload", "size"]
    values = results.groupBy("study", *cell).agg(F.avg("runtime_sec").alias("sec"))
    norms = medians(values, cell, "sec", "norm").where("norm <> 0").select(*(F.col(c).alias(f"__{c}") for c in cell), "norm")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in cell]
    ratios = values.join(norms, same).select("study", (F.col("sec") / F.col("norm")).alias("ratio"))
    totals = ratios.groupBy("study").agg(F.count("ratio").alias("cells"), F.max("ratio").alias("max_ratio"))
    return totals.join(medians(ratios, ["study"], "ratio", "median_ratio"), "study").select(
        "study", "cells", "median_ratio", "max_ratio"
    )


def study_speed_profile(
    spark: SparkSession, base_dir: str, workload: str | None = None, manager: str | None = None
) -> DataFrame:
    """Which studies ran slower or faster than the others, cell by cell; optionally of one workload or manager.

    A study far from 1 ran on a disturbed or different cluster, and its runtimes should not be mixed with others.
    """
    return study_speeds(series.select_runs(repair_result_labels(spark, base_dir), workload, manager))
