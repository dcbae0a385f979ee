"""Jobs that test a benchmark study's conclusions on historical result rows (``bench_results``)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.operators.series import ratio
from skewkit.plans.result_series import _REPAIRED, repair_result_labels

STUDY_CLAIMS_CHECK_SQL = (
    _REPAIRED
    + """, c AS (SELECT study, manager, workload, size, avg(runtime_sec) AS sec FROM r GROUP BY ALL),
x AS (SELECT h.study, h.workload, h.sec / s.sec AS ratio FROM c h JOIN c s USING (study, workload, size)
      WHERE h.manager = 'hash' AND s.manager = 'sort' AND s.sec <> 0),
m AS (SELECT study, avg(sec) FILTER (WHERE workload = 'sort-skew') AS skewed,
             avg(sec) FILTER (WHERE workload = 'sort') AS even FROM c WHERE size = '64m' GROUP BY study),
p AS (SELECT study, manager, workload, unnest([spill_memory_mb, spill_disk_mb]) AS mb FROM r),
v AS (SELECT study, 'hash_faster_on_reduce' AS claim, max(ratio) AS value FROM x WHERE workload = 'reduce' GROUP BY study
      UNION ALL SELECT study, 'managers_close_on_sort', median(abs(ratio - 1)) FROM x WHERE workload = 'sort' GROUP BY study
      UNION ALL SELECT study, 'skew_costs_60_percent', skewed / even FROM m WHERE even <> 0
      UNION ALL SELECT study, 'reduce_never_spills', max(mb) FROM p WHERE workload = 'reduce' GROUP BY study
      UNION ALL SELECT study, 'sort_manager_never_spills', max(mb) FROM p
                WHERE workload = 'sort' AND manager = 'sort' GROUP BY study)
SELECT study, claim, value,
       CASE claim WHEN 'hash_faster_on_reduce' THEN value < 1 WHEN 'managers_close_on_sort' THEN value < 0.05
                  WHEN 'skew_costs_60_percent' THEN value >= 1.6 ELSE value = 0 END AS holds
FROM (SELECT DISTINCT study FROM r) CROSS JOIN (SELECT unnest(['hash_faster_on_reduce', 'managers_close_on_sort',
       'skew_costs_60_percent', 'reduce_never_spills', 'sort_manager_never_spills']) AS claim) LEFT JOIN v USING (study, claim)"""
)


def check_claims(results: DataFrame) -> DataFrame:
    """(study, claim, value, holds): five findings tested on each study of ``results`` with repaired labels.

    The hash manager is faster on reduce at every size; both managers take about as long on
    sort; the skewed key costs 60% more time at 64m; reduce never spills; neither does sort
    under the sort manager. Repeated runs of a cell count as their mean. ``value`` and
    ``holds`` are null where a study lacks the runs to judge by.
    """
    spill = F.greatest("spill_memory_mb", "spill_disk_mb")
    cells = results.groupBy("study", "workload", "size", "manager").agg(
        F.avg("runtime_sec").alias("sec"), F.max(spill).alias("spill")
    )
    hash_sec, sort_sec = (F.max(F.when(F.col("manager") == m, F.col("sec"))) for m in ("hash", "sort"))
    sizes = cells.groupBy("study", "workload", "size").agg(
        ratio(hash_sec, sort_sec).alias("ratio"),
        F.avg("sec").alias("sec"),
        F.max("spill").alias("spill"),
        F.max(F.when(F.col("manager") == "sort", F.col("spill"))).alias("sort_spill"),
    )

    def of(workload: str, column: str):
        return F.when(F.col("workload") == workload, F.col(column))

    largest = F.col("size") == "64m"
    studies = sizes.groupBy("study").agg(
        F.max(of("reduce", "ratio")).alias("reduce_ratio"),
        F.median(F.abs(of("sort", "ratio") - 1)).alias("sort_distance"),
        ratio(F.max(F.when(largest, of("sort-skew", "sec"))), F.max(F.when(largest, of("sort", "sec")))).alias("penalty"),
        F.max(of("reduce", "spill")).alias("reduce_spill"),
        F.max(of("sort", "sort_spill")).alias("sort_spill"),
    )
    claims = {
        "hash_faster_on_reduce": ("reduce_ratio", F.col("reduce_ratio") < 1),
        "managers_close_on_sort": ("sort_distance", F.col("sort_distance") < 0.05),
        "skew_costs_60_percent": ("penalty", F.col("penalty") >= 1.6),
        "reduce_never_spills": ("reduce_spill", F.col("reduce_spill") == 0),
        "sort_manager_never_spills": ("sort_spill", F.col("sort_spill") == 0),
    }
    rows = [
        F.struct(F.lit(claim).alias("claim"), F.col(value).alias("value"), holds.alias("holds"))
        for claim, (value, holds) in claims.items()
    ]
    return studies.select("study", F.inline(F.array(*rows)))


def study_claims_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the benchmark's published findings hold in which study."""
    return check_claims(repair_result_labels(spark, base_dir))


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum over groups of the products of their column totals, divided by their number of rows (the first column)."""
    total = 0.0
    for batch in batches:
        rows = batch.to_numpy(float)
        total = total + (rows / rows[:, :1]).T @ rows
    if np.ndim(total):
        yield pd.DataFrame({"place": np.arange(total.size), "part": total.ravel()})


def _unexplained(products: np.ndarray, columns: list[int]) -> float:
    """Least sum of squared errors when column 1 is predicted from ``columns``."""
    own, with_y = products[np.ix_(columns, columns)], products[columns, 1]
    return max(float(products[1, 1] - with_y @ np.linalg.pinv(own, rcond=1e-10, hermitian=True) @ with_y), 0.0)


def factor_shares(observed: DataFrame, value: str, group: str, factors: Sequence[str]) -> DataFrame:
    """(factor, levels, r2, share): how much of the variation of ``value`` each factor explains beyond the others.

    A least-squares fit with one effect for each value of ``group`` and of every factor. There
    may be any number of groups: their effects are taken out by centring within each group on
    the executors. The driver holds a row for each combination of the other factors' values and a
    square table of those values, so they should be few. r2 and share are null if ``value`` does not vary.
    """
    y = F.col(value)
    sums = [F.count(F.lit(1)), F.sum(y), F.sum(y * y), F.min(y), F.max(y)]
    combinations = [tuple(r) for r in observed.groupBy(*factors).agg(*sums).collect()]
    levels = [(i, v) for i in range(len(factors)) for v in dict.fromkeys(c[i] for c in combinations)]
    size = 2 + len(levels)
    raw = np.zeros((size, size))
    for *values, n, total, squares, _, _ in combinations:
        held = np.array([1.0, 0.0] + [float(values[i] == v) for i, v in levels])
        raw += n * np.outer(held, held)
        raw[1] += total * held
        raw[:, 1] += total * held
        raw[1, 1] += squares
    counts = [F.count_if(F.col(factors[i]).eqNullSafe(F.lit(v))).alias(f"n{at}") for at, (i, v) in enumerate(levels)]
    groups = observed.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), *counts)
    parts = groups.drop(group).mapInPandas(_products, "place long, part double").groupBy("place").agg(F.sum("part"))
    between = np.zeros(size * size)
    for place, part in parts.collect():
        between[place] = part
    centred = raw - between.reshape(size, size)

    everything = range(2, size)
    varies = bool(combinations) and min(c[-2] for c in combinations) < max(c[-1] for c in combinations)
    spread = float(raw[1, 1] - raw[0, 1] ** 2 / raw[0, 0]) if varies else None
    left = _unexplained(centred, list(everything))
    without = {group: _unexplained(raw, [0, *everything])}
    number = {group: observed.select(group).distinct().count()}
    for i, factor in enumerate(factors):
        without[factor] = _unexplained(centred, [at for at in everything if levels[at - 2][0] != i])
        number[factor] = sum(level[0] == i for level in levels)
    rows = [
        (f, number[f], 1 - left / spread, max(without[f] - left, 0.0) / spread) if varies else (f, number[f], None, None)
        for f in without
    ]
    return observed.sparkSession.createDataFrame(rows, "factor string, levels long, r2 double, share double")


def runtime_factor_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of all runtime variation the study, manager, workload and size each explain.

    Runtimes are compared as logarithms, so that effects multiply. Tests whether the workload
    matters more than the shuffle manager.
    """
    runs = repair_result_labels(spark, base_dir).where("runtime_sec > 0")
    return factor_shares(runs.withColumn("y", F.log("runtime_sec")), "y", "study", ["manager", "workload", "size"])
