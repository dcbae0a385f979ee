"""The keyed text jobs: read workload lines, shuffle by key, write text.

Main job, ``run_keyed_job(input, output, workload)``:

* ``reduce``    count lines per integer in field 1, write ``(key,count)`` lines;
* ``sort``      order lines by the integer in field 0, write them unchanged;
* ``sort-skew`` order lines by the heavily skewed integer in field 2.

Pair job, ``run_pair_job(input, output, op)`` over ``k,v`` lines:

* ``reduce`` sum v per k with combining before the exchange;
* ``group``  move every value across the exchange first, then sum.

Join job, ``run_join_job(records, pairs, output)``: attach to every workload line the number
and total of the pair lines with its skewed key.

They fail on an unknown workload name, fail the whole job on one bad line,
and refuse to write into an existing folder. Sorted output is one part file
per range partition, so reading the part files in name order gives the
global order; ties are split by input position, so a hot key is spread over
many part files instead of one.

The ``(spark, folder)`` functions at the end run these jobs on the stored
line tables, write into a fresh folder under the session's shared folder,
and return what was written.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.operators import keyed, lines, ordering, skew
from skewkit.session import new_output_dir
from skewkit.sources import text
from skewkit.sources.tables import parquet_row_id, table_path

KEYED_WORKLOADS = ("reduce", "sort", "sort-skew")
PAIR_OPS = ("reduce", "group")

# Field (0-based) each workload of the main job keys on.
SORT_FIELD = {"sort": 0, "sort-skew": 2}
_REDUCE_FIELD = 1


def _row_id(input_format: str) -> Column | None:
    """A deterministic row id where the input format has row positions (Parquet)."""
    return parquet_row_id() if input_format == "parquet" else None


def keyed_job_frame(
    line_df: DataFrame, workload: str, row_id: Column | None = None, split_ties: bool = True, move_key: bool = True
) -> DataFrame:
    """The lazy result of a main-job workload over a frame of lines.

    ``reduce`` gives (key, count); the sorts give (sort_key, line) in order,
    with ties split by ``row_id`` as in ``ordering.spread_sort``. With
    ``split_ties=False`` the sorts order by the key alone, so all lines of a
    hot key meet in one range partition (kept to measure that cost).
    """
    if workload == "reduce":
        keys = line_df.select(lines.required_field(F.col("line"), _REDUCE_FIELD).alias("key"))
        return keyed.count_by_key(keys, "key")
    if workload in SORT_FIELD and not move_key:
        # The key is a part of the line, so it is read again after the exchange instead of moved beside it.
        key = lines.required_field(F.col("line"), SORT_FIELD[workload])
        ties = []
        if split_ties:
            line_df = line_df.withColumn("__row", row_id if row_id is not None else F.monotonically_increasing_id())
            ties = ["__row"]
        moved = line_df.select("line", *ties).repartitionByRange(key.asc_nulls_first(), *ties)
        ordered = moved.select(key.alias("sort_key"), "line", *ties).sortWithinPartitions("sort_key", *ties)
        return ordered.select("sort_key", "line")
    if workload in SORT_FIELD and not split_ties:
        keyed_lines = line_df.select(
            lines.required_field(F.col("line"), SORT_FIELD[workload]).alias("sort_key"), "line"
        )
        return keyed_lines.orderBy(F.col("sort_key").asc_nulls_first())
    if workload in SORT_FIELD:
        tie = row_id if row_id is not None else F.monotonically_increasing_id()
        keyed_lines = line_df.select(
            lines.required_field(F.col("line"), SORT_FIELD[workload]).alias("sort_key"),
            "line",
            tie.alias("__row"),
        )
        return ordering.spread_sort(keyed_lines, ["sort_key"], row_id=F.col("__row")).drop("__row")
    raise ValueError(f"unknown workload {workload!r}; use one of {', '.join(KEYED_WORKLOADS)}")


def run_keyed_job(
    spark: SparkSession, input_path: str, output_path: str, workload: str, input_format: str = "text"
) -> None:
    """Run one main-job workload from ``input_path`` to a new folder ``output_path``."""
    lines_df = text.read_lines(spark, input_path, input_format)
    result = keyed_job_frame(lines_df, workload, _row_id(input_format))
    if workload == "reduce":
        text.write_pairs(result, "key", "count", output_path)
    else:
        text.write_lines(result, output_path)


def pair_job_frame(
    line_df: DataFrame, op: str, spread: int | None = None, row_id: Column | None = None
) -> DataFrame:
    """The lazy (k, total) result of a pair-job operation over a frame of lines."""
    pairs = lines.parse_pairs(line_df)
    if op == "reduce":
        return keyed.sum_by_key(pairs, "k", "v").select("k", "total")
    if op == "group":
        return keyed.group_then_sum(pairs, "k", "v", spread, row_id).select("k", "total")
    raise ValueError(f"unknown pair operation {op!r}; use one of {', '.join(PAIR_OPS)}")


def run_pair_job(
    spark: SparkSession, input_path: str, output_path: str, op: str, input_format: str = "text"
) -> None:
    """Run one pair-job operation from ``input_path`` to a new folder ``output_path``."""
    lines_df = text.read_lines(spark, input_path, input_format)
    result = pair_job_frame(lines_df, op, row_id=_row_id(input_format))
    text.write_pairs(result, "k", "total", output_path)


def run_join_job(
    spark: SparkSession, records_path: str, pairs_path: str, output_path: str, input_format: str = "text"
) -> None:
    """Write ``id,value,skew_key,pairs,total`` for every workload line, in no order, to a new folder.

    The pair lines are added up per key and stored first. That checks all of them before
    anything is written, and it leaves the join two plain inputs: Spark sends small totals
    to every task, and otherwise splits the partitions of hot keys, which it cannot do below
    an aggregation on the same key.
    """
    pairs = lines.parse_pairs(text.read_lines(spark, pairs_path, input_format))
    totals = pairs.groupBy("k").agg(F.count(F.lit(1)).alias("pairs"), F.sum("v").alias("total"))
    stored = new_output_dir(spark, "pair_totals")
    totals.write.parquet(stored)
    totals = spark.read.schema(totals.schema).parquet(stored)
    records = lines.parse_fields(
        text.read_lines(spark, records_path, input_format), {"id": 0, "value": 1, "skew_key": 2}
    )
    joined = records.join(totals, F.col("skew_key") == F.col("k"), "left")
    zero = [F.coalesce(c, F.lit(0)) for c in ("pairs", "total")]
    text.write_lines(joined.select(F.concat_ws(",", "id", "value", "skew_key", *zero).alias("line")), output_path)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``keyed|pair <input> <output> <workload> [text|parquet]``."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) not in (4, 5) or args[0] not in ("keyed", "pair"):
        print("usage: keyed|pair <input> <output> <workload> [text|parquet]", file=sys.stderr)
        return 2
    job, input_path, output_path, workload = args[:4]
    fmt = args[4] if len(args) == 5 else "text"
    spark = SparkSession.builder.appName(f"skewkit-{job}-{workload}").getOrCreate()
    runner = run_keyed_job if job == "keyed" else run_pair_job
    runner(spark, input_path, output_path, workload, fmt)
    return 0


# --- jobs over the stored line tables -------------------------------------------------


def _record_lines_path(base_dir: str) -> str:
    return table_path(base_dir, "record_lines")


def _pair_lines_path(base_dir: str) -> str:
    return table_path(base_dir, "pair_lines")


REDUCE_WORKLOAD_SQL = """
SELECT CAST(split_part(line, ',', 2) AS BIGINT) AS "key", count(*) AS "count"
FROM record_lines GROUP BY 1
"""


def reduce_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main job 'reduce' over the stored workload lines; returns the written (key, count)."""
    out = new_output_dir(spark, "reduce_workload")
    run_keyed_job(spark, _record_lines_path(base_dir), out, "reduce", "parquet")
    return text.read_pairs(spark, out, "key", "count")


def _sorted_lines(spark: SparkSession, base_dir: str, workload: str, job: str) -> DataFrame:
    out = new_output_dir(spark, job)
    run_keyed_job(spark, _record_lines_path(base_dir), out, workload, "parquet")
    written = ordering.read_text_in_written_order(spark, out)
    key = lines.required_field(F.col("line"), SORT_FIELD[workload])
    return written.select("position", key.alias("sort_key"), "line")


SORT_WORKLOAD_SQL = """
SELECT row_number() OVER (ORDER BY CAST(split_part(line, ',', 1) AS BIGINT)) - 1 AS position,
       CAST(split_part(line, ',', 1) AS BIGINT) AS sort_key
FROM record_lines
"""


def sort_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main job 'sort' over the stored workload lines; returns (position, sort_key, line)."""
    return _sorted_lines(spark, base_dir, "sort", "sort_workload")


SORT_SKEW_WORKLOAD_SQL = """
SELECT row_number() OVER (ORDER BY CAST(split_part(line, ',', 3) AS BIGINT)) - 1 AS position,
       CAST(split_part(line, ',', 3) AS BIGINT) AS sort_key
FROM record_lines
"""


def sort_skew_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main job 'sort-skew' over the stored workload lines; returns (position, sort_key, line)."""
    return _sorted_lines(spark, base_dir, "sort-skew", "sort_skew_workload")


PAIR_TOTALS_SQL = """
SELECT CAST(split_part(rtrim(line, ','), ',', 1) AS BIGINT) AS k,
       CAST(sum(CAST(split_part(rtrim(line, ','), ',', 2) AS BIGINT)) AS BIGINT) AS total
FROM pair_lines GROUP BY 1
"""


def pair_reduce_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair job 'reduce' over the stored pair lines; returns the written (k, total)."""
    out = new_output_dir(spark, "pair_reduce_job")
    run_pair_job(spark, _pair_lines_path(base_dir), out, "reduce", "parquet")
    return text.read_pairs(spark, out, "k", "total")


def pair_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair job 'group' over the stored pair lines; returns the written (k, total)."""
    out = new_output_dir(spark, "pair_group_job")
    run_pair_job(spark, _pair_lines_path(base_dir), out, "group", "parquet")
    return text.read_pairs(spark, out, "k", "total")


PARSE_RECORD_LINES_SQL = """
SELECT CAST(split_part(line, ',', 1) AS BIGINT) AS id,
       CAST(split_part(line, ',', 2) AS BIGINT) AS "value",
       CAST(split_part(line, ',', 3) AS BIGINT) AS skew_key
FROM record_lines
"""


def parse_record_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed (id, value, skew_key) rows from the workload lines; one bad line fails."""
    line_df = text.read_lines(spark, _record_lines_path(base_dir), "parquet")
    return lines.parse_fields(line_df, {"id": 0, "value": 1, "skew_key": 2})


PARSE_PAIR_LINES_SQL = """
SELECT CAST(split_part(rtrim(line, ','), ',', 1) AS BIGINT) AS k,
       CAST(split_part(rtrim(line, ','), ',', 2) AS BIGINT) AS v
FROM pair_lines
"""


def parse_pair_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed (k, v) pairs from the pair lines; one bad line fails."""
    return lines.parse_pairs(text.read_lines(spark, _pair_lines_path(base_dir), "parquet"))


PAIR_KEY_SKEW_PROFILE_SQL = """
WITH p AS (SELECT CAST(split_part(rtrim(line, ','), ',', 1) AS BIGINT) AS k FROM pair_lines)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, k) AS INTEGER) AS rank, k,
       count(*) AS lines, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY k ORDER BY lines DESC, k LIMIT 20
"""


def pair_key_skew_profile(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` hottest keys of the pair job's input, by line count, with shares."""
    pairs = parse_pair_lines(spark, base_dir)
    return skew.top_keys(pairs.select("k"), "k", top, "lines")


JOIN_WORKLOAD_SQL = """
WITH r AS (SELECT CAST(split_part(line, ',', 1) AS BIGINT) AS id, CAST(split_part(line, ',', 2) AS BIGINT) AS "value",
                  CAST(split_part(line, ',', 3) AS BIGINT) AS skew_key FROM record_lines),
t AS (SELECT CAST(split_part(line, ',', 1) AS BIGINT) AS k, count(*) AS pairs,
             CAST(sum(CAST(split_part(line, ',', 2) AS BIGINT)) AS BIGINT) AS total FROM pair_lines GROUP BY 1)
SELECT id, "value", skew_key, coalesce(pairs, 0) AS pairs, coalesce(total, 0) AS total
FROM r LEFT JOIN t ON k = skew_key
"""


def join_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join job over the stored lines; returns the written rows (id, value, skew_key, pairs, total)."""
    out = new_output_dir(spark, "join_workload")
    run_join_job(spark, _record_lines_path(base_dir), _pair_lines_path(base_dir), out, "parquet")
    return spark.read.schema("id long, value long, skew_key long, pairs long, total long").csv(out)


if __name__ == "__main__":
    sys.exit(main())
