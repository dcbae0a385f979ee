"""Checks of files that jobs wrote: workload output, and generated workload data.

A job that returned may still have left a folder that a later copy, clean-up or rerun
damaged. These jobs read the files themselves and compare them with what they must hold.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewkit.functions.parsing import integer_field
from skewkit.operators import generate, ordering, series
from skewkit.plans import text_jobs
from skewkit.session import new_output_dir
from skewkit.sources import text
from skewkit.sources.tables import read_table, table_path

#: Lines whose order one task checks.
_CHUNK_LINES = 1 << 17


def _committed(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds the marker that a job leaves after its last file."""
    try:
        # Planning a read fails if the path is missing; the marker itself is empty.
        spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def line_differences(expected: DataFrame, written: DataFrame) -> DataFrame:
    """One row: expected_lines, written_lines, missing_lines and extra_lines of two frames of a column ``line``.

    Lines are compared as exact text, and repeats count.
    """
    sides = expected.select("line", F.lit(1).alias("side")).unionByName(written.select("line", F.lit(0).alias("side")))
    counts = sides.groupBy("line").agg(F.sum("side").alias("due"), F.sum(1 - F.col("side")).alias("found"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return counts.agg(
        total(F.col("due")).alias("expected_lines"),
        total(F.col("found")).alias("written_lines"),
        total(F.greatest(F.col("due") - F.col("found"), F.lit(0))).alias("missing_lines"),
        total(F.greatest(F.col("found") - F.col("due"), F.lit(0))).alias("extra_lines"),
    )


def misplaced(keyed: DataFrame) -> DataFrame:
    """One row: how many rows (position, key) have a key below that of the row before; null keys are passed over.

    Chunks of neighbouring rows are ordered on their own. Only each chunk's last key, one small
    row each, is carried over to the next.
    """
    chunk = F.floor(F.col("position") / _CHUNK_LINES)
    rows = keyed.where("key IS NOT NULL").withColumn("chunk", chunk)
    ends = rows.groupBy("chunk").agg(F.max_by("key", "position").alias("last"))
    before = ends.select(F.col("chunk").alias("__chunk"), F.lag("last").over(Window.orderBy("chunk")).alias("carried"))
    previous = F.lag("key").over(Window.partitionBy("chunk").orderBy("position"))
    placed = rows.withColumn("previous", previous).join(before, F.col("chunk") == F.col("__chunk"))
    return placed.agg(F.count_if(F.col("key") < F.coalesce("previous", "carried")).alias("misplaced_lines"))


def check_output(spark: SparkSession, lines: DataFrame, workload: str, folder: str) -> DataFrame:
    """One row on the text files in ``folder``: are they the whole output of ``workload`` for ``lines``, in order?"""
    result = text_jobs.keyed_job_frame(lines, workload)
    if workload == "reduce":
        written = text.read_lines(spark, folder)
        expected = result.select(F.format_string("(%d,%d)", "key", "count").alias("line"))
        order = spark.range(1).select(F.lit(0).cast("long").alias("misplaced_lines"))
    else:
        written = ordering.read_text_in_written_order(spark, folder)
        expected = lines
        key = integer_field(F.col("line"), text_jobs.SORT_FIELD[workload])
        order = misplaced(written.select("position", key.alias("key")))
    committed = F.lit(_committed(spark, folder))
    wrong = F.col("missing_lines") + F.col("extra_lines") + F.col("misplaced_lines")
    # Both sides have one row.
    return line_differences(expected, written).join(order, F.lit(True)).select(
        F.lit(workload).alias("workload"),
        committed.alias("committed"),
        "expected_lines",
        "written_lines",
        "missing_lines",
        "extra_lines",
        "misplaced_lines",
        (committed & (wrong == 0)).alias("valid"),
    )


WORKLOAD_OUTPUT_CHECK_SQL = """
WITH n AS (SELECT 'reduce' AS workload, count(DISTINCT CAST(split_part(line, ',', 2) AS BIGINT)) AS lines FROM record_lines
           UNION ALL SELECT unnest(['sort', 'sort-skew']), (SELECT count(*) FROM record_lines))
SELECT workload, true AS committed, lines AS expected_lines, lines AS written_lines, 0 AS missing_lines,
       0 AS extra_lines, 0 AS misplaced_lines, true AS valid FROM n
"""


def workload_output_check(spark: SparkSession, base_dir: str, folders: dict[str, str] | None = None) -> DataFrame:
    """Check the written output of the three main workloads for the stored lines, one row each.

    ``folders`` names the output folder of each workload to check; without it the workloads run first.
    """
    path = table_path(base_dir, "record_lines")
    if folders is None:
        folders = {w: new_output_dir(spark, f"checked-{w}") for w in text_jobs.KEYED_WORKLOADS}
        for workload, folder in folders.items():
            text_jobs.run_keyed_job(spark, path, folder, workload, "parquet")
    lines = text.read_lines(spark, path, "parquet")
    checks = [check_output(spark, lines, workload, folder) for workload, folder in folders.items()]
    whole = checks[0]
    for check in checks[1:]:
        whole = whole.unionByName(check)
    return whole


def check_ladder(spark: SparkSession, folder: str, rows: dict[int, int]) -> DataFrame:
    """(size_num, rows, hot_share, is_prefix) of the datasets that ``generate.write_ladder`` wrote to ``folder``.

    ``rows`` gives each size's number of rows. A dataset is the beginning of the next larger one
    if both have as many rows at its ids, with the same checksums. Those do not hang on the
    order of the rows, so every file is read once and nothing is sorted.
    """
    sizes = sorted(rows)
    known = F.create_map(*(F.lit(x) for s in sizes for x in (generate.size_label(rows[s]), s)))
    smaller = F.create_map(*(F.lit(x) for low, s in zip([0, *sizes], sizes) for x in (s, rows.get(low, 0))))
    fields = "id long, value long, skew_key long, size_tag string"
    written = spark.read.schema(fields).csv(folder).withColumn("size_num", known[F.col("size_tag")])
    code = F.xxhash64("id", "value", "skew_key")
    # Sums of halves stay within a long up to four billion rows.
    halves = {"low": code.bitwiseAND(F.lit((1 << 31) - 1)), "high": F.shiftrightunsigned(code, 33)}
    inside = F.col("id") < smaller[F.col("size_num")]
    sums = [F.sum(half).alias(name) for name, half in halves.items()]
    shared = [F.coalesce(F.sum(F.when(inside, half)), F.lit(0)).alias(f"shared_{name}") for name, half in halves.items()]
    totals = written.groupBy("size_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("skew_key") == 1).cast("int")).alias("hot_share"),
        F.count_if(inside).alias("shared_rows"),
        *sums,
        *shared,
    )
    # One row for each size.
    following = Window.orderBy("size_num")
    same = [F.col(c) == F.lead(f"shared_{c}").over(following) for c in ("rows", "low", "high")]
    return totals.select(F.col("size_num").cast("int"), "rows", "hot_share", (same[0] & same[1] & same[2]).alias("is_prefix"))


def generated_ladder_check(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Generate workload data at every size found in the stored results, and check what was written.

    A size ``Nm`` is N million rows; each goes to a folder of its own as ``id,value,skew_key``
    lines, the text input of a keyed job. Every run writes to a new place. Shows per size the
    share of the hot key and whether the next larger dataset begins with the same rows.
    """
    results = series.with_size_num(series.repair_labels(read_table(spark, base_dir, "bench_results")))
    sizes = [r["size_num"] for r in results.where("size_num > 0").select("size_num").distinct().collect()]
    if not sizes:
        return spark.createDataFrame([], "size_num int, rows long, hot_share double, is_prefix boolean")
    rows = {n: n * 1_000_000 for n in sizes}
    folder = new_output_dir(spark, "ladder")
    generate.write_ladder(generate.generate_ladder(spark, list(rows.values()), seed), folder)
    return check_ladder(spark, folder, rows)
