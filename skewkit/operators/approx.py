"""One-pass, bounded-memory estimates over a key column.

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use KLL sketches, merged in two levels: those of neighbouring input
  partitions first, then one per group of partitions, so no task meets them all;
* heavy hitters use a Misra-Gries summary per input partition. Each Arrow
  batch is counted exactly, merged into the partition's summary, and the
  summary is cut back to ``counters`` entries by subtracting the
  ``(counters + 1)``-th largest count. Every count is then an undercount by
  at most ``rows / (counters + 1)``, and summing the partition summaries per
  key keeps that bound for the whole column. Only the summaries (at most
  ``counters`` rows per partition) are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.session import shared_dir

SKETCH_SIZE = 4096
_SKETCH_GROUPS = 512


def approx_distinct(df: DataFrame, columns: dict[str, str], rsd: float = 0.015) -> DataFrame:
    """One row with an estimated distinct count (double) per column; nulls ignored.

    ``columns`` maps output name -> input column. ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return df.agg(
        *[
            F.approx_count_distinct(src, rsd).cast("double").alias(out)
            for out, src in columns.items()
        ]
    )


def quantile_sketches(df: DataFrame, columns: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """One row with a KLL sketch of each of the integer ``columns``; nulls are ignored.

    With the default size the rank error is about 0.1% of the non-null count. Columns of
    up to ``size`` values are kept whole. Sketches drop values at random, so repeated runs
    may differ within that error.
    """
    grouped = df.select(*columns, F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)).alias("__group"))
    first = grouped.groupBy("__group").agg(*(F.kll_sketch_agg_bigint(c, size).alias(c) for c in columns))
    return first.agg(*(F.kll_merge_agg_bigint(c, size).alias(c) for c in columns))


def sketched_quantiles(sketch: str, probabilities: Sequence[float]) -> Column:
    """The quantiles held by a sketch column, as an array; null if the sketch saw no value."""
    at = F.array(*(F.lit(float(p)) for p in probabilities))
    return F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.kll_sketch_get_quantile_bigint(sketch, at))


def approx_quantiles(
    df: DataFrame, columns: dict[str, str], probabilities: Sequence[float], size: int = SKETCH_SIZE
) -> DataFrame:
    """One row per probability ``p`` with an approximate quantile of each integer column.

    Every quantile is a value of its column (null if it has none); see :func:`quantile_sketches`
    for the error. ``columns`` maps output name -> input column.
    """
    sketches = quantile_sketches(df.select(*(F.col(src).alias(out) for out, src in columns.items())), list(columns), size)
    quantiles = sketches.select(*(sketched_quantiles(out, probabilities).alias(out) for out in columns))
    each = [
        F.struct(F.lit(float(p)).alias("p"), *(F.get(out, F.lit(i)).alias(out) for out in columns))
        for i, p in enumerate(probabilities)
    ]
    return quantiles.select(F.inline(F.array(*each)))


def _misra_gries(counters: int, key: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch[key].dropna()
            rows += len(keys)
            if keys.empty:
                continue
            summary = summary.add(keys.astype("int64").value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = np.partition(summary.to_numpy(), len(summary) - counters - 1)[
                    len(summary) - counters - 1
                ]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {
                "key": summary.index.to_numpy(dtype="int64"),
                "count": summary.to_numpy(dtype="int64"),
                "is_total": False,
            }
        )
        yield pd.DataFrame({"key": [None], "count": [rows], "is_total": [True]}).astype(
            {"key": "Int64", "count": "int64"}
        )

    return summarize


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def heavy_hitters(
    df: DataFrame, key: str, threshold: float = 0.01, counters: int = 2000
) -> DataFrame:
    """Keys holding at least ``threshold`` of the non-null rows, with estimated shares.

    The error of every estimated share is at most ``1 / (counters + 1)``. The
    result holds every key whose true share reaches ``threshold`` and no key
    whose true share is below ``threshold - 1 / (counters + 1)``.
    Columns: key (bigint), est_share.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    slack = 1.0 / (counters + 1)
    summaries = df.select(F.col(key).cast("long").alias(key)).mapInPandas(
        _misra_gries(counters, key), _SUMMARY_SCHEMA
    )
    # At most `counters` + 1 rows per input partition; saved once (in the
    # session's shared checkpoint folder) so the total and the candidates come
    # from the same pass over the input.
    shared_dir(df.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    total_row = summaries.where("is_total").agg(F.sum("count").alias("n")).first()
    n = int(total_row["n"] or 0) if total_row is not None else 0
    merged = summaries.where(~F.col("is_total")).groupBy("key").agg(F.sum("count").alias("count"))
    if n == 0:
        return merged.where(F.lit(False)).select(
            F.col("key").alias(key), F.lit(0.0).alias("est_share")
        )
    est = F.col("count") / F.lit(float(n))
    return merged.where(est >= F.lit(threshold - slack)).select(
        F.col("key").alias(key), est.alias("est_share")
    )
