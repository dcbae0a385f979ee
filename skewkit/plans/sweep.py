"""The benchmark sweep: every workload at every ladder size under each shuffle configuration.

A benchmark study runs the three main-job workloads at several data sizes
under each shuffle configuration and compares runtimes. Current Spark has no
choice of shuffle manager, so the configurations swept here are the shuffle
choices a user controls: adaptive execution on or off (which decides whether
small shuffle partitions are merged and skewed ones split at run time), and
whether the sorts split ties on a hot key (without it, every line of the hot
key meets in one range partition). Each run is named ``Bench-<config>-<workload>-<size>``, like the
runs in the application listing, set as the Spark job description so its
stages can be found in the event log, and timed from submission to
committed output.

Ladder sizes are whole copies of the input lines (1x, 2x, 4x, ...), so every
run reads all of the input and the work grows with it. Every run writes all of
its lines, compressed, since a sweep keeps the outputs of all its runs.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.plans.text_jobs import KEYED_WORKLOADS, keyed_job_frame
from skewkit.session import new_output_dir
from skewkit.sources import text
from skewkit.sources.results import read_results, write_results
from skewkit.sources.tables import table_path

# Each swept shuffle configuration: session settings, and whether sorts split ties.
SHUFFLE_CONFIGS: dict[str, tuple[dict[str, str], bool]] = {
    "adaptive": ({"spark.sql.adaptive.enabled": "true"}, True),
    "static": ({"spark.sql.adaptive.enabled": "false"}, True),
    "unsplit": ({"spark.sql.adaptive.enabled": "true"}, False),
}

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("config", T.StringType()),
        T.StructField("workload", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("copies", T.IntegerType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("runtime_sec", T.DoubleType()),
    ]
)


#: 2 ** 12 neighbouring input lines share a tie-break. It rarely changes from line to line, so it compresses well.
_BLOCK_BITS = 12


def replicate(lines: DataFrame, copies: int) -> DataFrame:
    """Every line ``copies`` times, without a join; other columns are repeated with it."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    if copies == 1:
        return lines
    others = [c for c in lines.columns if c != "line"]
    return lines.select(*others, F.explode(F.array_repeat(F.col("line"), copies)).alias("line"))


def _with_settings(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str | None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return previous


def _restore(spark: SparkSession, previous: Mapping[str, str | None]) -> None:
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def run_sweep(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    copies: Sequence[int] = (1, 2, 4),
    workloads: Sequence[str] = KEYED_WORKLOADS,
    configs: Mapping[str, tuple[Mapping[str, str], bool]] = SHUFFLE_CONFIGS,
) -> DataFrame:
    """Run the grid and return one row per run with its runtime in seconds."""
    block = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    lines = lines.select("line", block.alias("block"))
    records = []
    for factor in copies:
        size = f"{factor}x"
        for config, (settings, split_ties) in configs.items():
            for workload in workloads:
                name = f"Bench-{config}-{workload}-{size}"
                out = f"{output_root.rstrip('/')}/{name}"
                previous = _with_settings(spark, settings)
                spark.sparkContext.setJobDescription(name)
                try:
                    started = time.perf_counter()
                    result = keyed_job_frame(
                        replicate(lines, factor), workload, row_id=F.col("block"), split_ties=split_ties, move_key=False
                    )
                    if workload == "reduce":
                        text.write_pairs(result, "key", "count", out, compression="gzip")
                    else:
                        text.write_lines(result, out, compression="gzip")
                    elapsed = time.perf_counter() - started
                finally:
                    spark.sparkContext.setJobDescription(None)
                    _restore(spark, previous)
                records.append((name, config, workload, size, factor, out, elapsed))
    return spark.createDataFrame(records, RUN_SCHEMA)


def benchmark_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sweep the stored workload lines at 1x, 2x and 4x under each configuration.

    The run records are also written as a headered CSV results table
    (``runs`` beside the run outputs) and read back from it.
    """
    lines = text.read_lines(spark, table_path(base_dir, "record_lines"), "parquet")
    root = new_output_dir(spark, "benchmark_sweep")
    write_results(run_sweep(spark, lines, f"{root}/outputs"), f"{root}/runs")
    return read_results(spark, f"{root}/runs", RUN_SCHEMA)
