"""Jobs over the typed workload records (``records``: id, value, skew_key).

Each job takes a Spark session and the folder holding the tables, and returns
a DataFrame. ``skew_key`` is heavily skewed: one key holds a large share of
all rows, so every job here either combines rows before an exchange, salts
the hot key, or splits it with a tie-break. Jobs that must leave a table
behind write it under the session's shared folder and return what they wrote.

Each ``*_SQL`` constant states the same result in plain SQL over the stored
tables, as an executable specification for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewkit.operators import approx, generate, keyed, ordering, records, skew
from skewkit.session import new_output_dir
from skewkit.sources.tables import SCHEMAS, parquet_row_id, read_table
from skewkit.sources.text import write_lines


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "records")


COUNT_BY_VALUE_SQL = 'SELECT value, count(*) AS "count" FROM records GROUP BY value'


def count_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of the uniform column: the 'reduce' workload on typed data."""
    return keyed.count_by_key(_records(spark, base_dir).select("value"), "value")


COUNT_BY_SKEW_KEY_SQL = 'SELECT skew_key, count(*) AS "count" FROM records GROUP BY skew_key'


def count_by_skew_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per skew_key. The hot key is combined inside each map task."""
    return keyed.count_by_key(_records(spark, base_dir).select("skew_key"), "skew_key")


SUM_VALUE_BY_SKEW_KEY_SQL = """
SELECT skew_key, count(*) AS "rows", CAST(sum(value) AS BIGINT) AS total
FROM records GROUP BY skew_key
"""


def sum_value_by_skew_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and 64-bit sum of value per skew_key, combined before the exchange."""
    return keyed.sum_by_key(_records(spark, base_dir), "skew_key", "value")


def group_then_sum_by_skew_key(
    spark: SparkSession, base_dir: str, spread: int | None = None
) -> DataFrame:
    """The heavy-shuffle variant: every row crosses the exchange before summing.

    Same rows as :func:`sum_value_by_skew_key`; see ``keyed.group_then_sum``
    for how the hot key is kept off a single reducer.
    """
    return keyed.group_then_sum(
        _records(spark, base_dir), "skew_key", "value", spread, parquet_row_id()
    )


def salted_sum_by_skew_key(spark: SparkSession, base_dir: str, salts: int = 16) -> DataFrame:
    """Two-step sum per skew_key over ``salts`` partial groups; equals the plain sum."""
    return keyed.salted_sum(_records(spark, base_dir), "skew_key", "value", salts, parquet_row_id())


def salted_count_by_skew_key(spark: SparkSession, base_dir: str, salts: int = 16) -> DataFrame:
    """Two-step row count per skew_key over ``salts`` partial groups; equals the plain count."""
    return keyed.salted_count(_records(spark, base_dir), "skew_key", salts, parquet_row_id())


def _sorted_records(
    spark: SparkSession, base_dir: str, keys: list[str], job: str, partitions: int | None
) -> DataFrame:
    rows = _records(spark, base_dir)
    out = new_output_dir(spark, job)
    ordered = ordering.spread_sort(rows, keys, partitions, parquet_row_id())
    ordering.write_sorted_parquet(ordered, out)
    return ordering.read_parquet_in_written_order(spark, out, SCHEMAS["records"])


SORT_RECORDS_BY_ID_SQL = """
SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, value, skew_key FROM records
"""


def sort_records_by_id(
    spark: SparkSession, base_dir: str, partitions: int | None = None
) -> DataFrame:
    """Globally sort records by id, write ordered part files, return rows with positions.

    Without ``partitions`` the number of ordered part files is left to
    adaptive execution, which sizes them from the data.
    """
    df = _sorted_records(spark, base_dir, ["id"], "sort_records_by_id", partitions)
    return df.select("position", "id", "value", "skew_key")


SORT_RECORDS_BY_SKEW_KEY_SQL = """
SELECT row_number() OVER (ORDER BY skew_key NULLS FIRST) - 1 AS position, skew_key
FROM records
"""


def sort_records_by_skew_key(
    spark: SparkSession, base_dir: str, partitions: int | None = None
) -> DataFrame:
    """Globally sort records by skew_key (nulls first) and write ordered part files.

    Ties come in any order, so the hot key is split over several part files by
    the row's input position instead of landing in one.
    """
    df = _sorted_records(spark, base_dir, ["skew_key"], "sort_records_by_skew_key", partitions)
    return df.select("position", "skew_key", "id", "value")


BALANCED_SKEW_SORT_SQL = """
SELECT row_number() OVER (ORDER BY skew_key NULLS FIRST, id) - 1 AS position, skew_key, id, value
FROM records
"""


def balanced_skew_sort(spark: SparkSession, base_dir: str, parts: int = 200) -> DataFrame:
    """Sort by (skew_key, id) into ``parts`` evenly sized, globally ordered part files.

    Each part is sorted by one task, so choose ``parts`` from the input size
    (around one part per gigabyte keeps every task's sort in memory).
    """
    df = _sorted_records(spark, base_dir, ["skew_key", "id"], "balanced_skew_sort", parts)
    return df.select("position", "skew_key", "id", "value")


HASH_PARTITION_LOAD_SQL = """
WITH placed AS (
  SELECT CAST(((skew_key % 200) + 200) % 200 AS INTEGER) AS p, skew_key FROM records
  WHERE skew_key IS NOT NULL),
agg AS (SELECT p, count(*) AS r, count(DISTINCT skew_key) AS k FROM placed GROUP BY p),
spine AS (SELECT CAST(range AS INTEGER) AS p FROM range(200))
SELECT spine.p AS "partition", coalesce(r, 0) AS "rows", coalesce(k, 0) AS keys,
       coalesce(r, 0) / (SELECT count(*) FROM placed) AS share
FROM spine LEFT JOIN agg USING (p)
"""


def hash_partition_load(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    """Load per bucket when rows are placed by skew_key mod n, empty buckets included."""
    return skew.hash_partition_load(_records(spark, base_dir).select("skew_key"), "skew_key", n)


def range_partition_load(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Load and key bounds per ordered range of skew_key, as a global sort places rows."""
    return skew.range_partition_load(_records(spark, base_dir).select("skew_key"), "skew_key", n)


KEY_SKEW_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skew_key) AS INTEGER) AS rank,
       skew_key, count(*) AS "rows", count(*) / (SELECT count(*) FROM records) AS share
FROM records WHERE skew_key IS NOT NULL GROUP BY skew_key
ORDER BY "rows" DESC, skew_key LIMIT 20
"""


def key_skew_profile(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` hottest skew_key values with their share of all rows."""
    return skew.top_keys(_records(spark, base_dir).select("skew_key"), "skew_key", top, "rows")


SKEW_BAND_SHARES_SQL = """
WITH b AS (
  SELECT CASE WHEN skew_key IS NULL THEN 'null' WHEN skew_key = 1 THEN 'hot'
              WHEN skew_key BETWEEN 2 AND 10 THEN 'warm' ELSE 'tail' END AS band
  FROM records),
spine AS (SELECT * FROM (VALUES ('hot'), ('warm'), ('tail'), ('null')) t(band)),
c AS (SELECT band, count(*) AS n FROM b GROUP BY band)
SELECT band, coalesce(n, 0) AS "rows", coalesce(n, 0) / (SELECT count(*) FROM records) AS share
FROM spine LEFT JOIN c USING (band)
"""


def skew_band_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of the hot key, warm keys 2..10, the tail and null keys."""
    return skew.band_shares(_records(spark, base_dir).select("skew_key"), "skew_key")


KEY_FREQUENCY_DISTRIBUTION_SQL = """
SELECT c AS rows_per_key, count(*) AS keys
FROM (SELECT skew_key, count(*) AS c FROM records WHERE skew_key IS NOT NULL GROUP BY skew_key)
GROUP BY c
"""


def key_frequency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many skew_key values occur exactly c times, for every c."""
    return skew.frequency_distribution(_records(spark, base_dir).select("skew_key"), "skew_key")


DEDUPE_RECORDS_SQL = "SELECT DISTINCT id, value, skew_key FROM records"


def dedupe_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the records with repeated ingestion copies removed, one row per id."""
    out = new_output_dir(spark, "dedupe_records")
    records.dedupe_by_key(_records(spark, base_dir), "id").write.mode("errorifexists").parquet(out)
    return spark.read.schema(SCHEMAS["records"]).parquet(out)


RECORDS_QUALITY_REPORT_SQL = """
SELECT count(*) AS "rows", count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS extra_copies,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE skew_key IS NULL) AS null_skew_key,
       min(skew_key) AS min_key, max(skew_key) AS max_key
FROM records
"""


def records_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality summary: rows, distinct ids, extra copies, nulls, key range."""
    return records.quality_report(_records(spark, base_dir), "id", "value", "skew_key")


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct skew_key and value counts."""
    return approx.approx_distinct(
        _records(spark, base_dir),
        {"est_distinct_keys": "skew_key", "est_distinct_values": "value"},
    )


def approx_key_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles 0.1..0.9 of skew_key and value, as range bounds for a sort."""
    probabilities = [round(i / 10, 1) for i in range(1, 10)]
    return approx.approx_quantiles(
        _records(spark, base_dir), {"key_q": "skew_key", "value_q": "value"}, probabilities
    )


def approx_heavy_hitters(
    spark: SparkSession, base_dir: str, threshold: float = 0.01
) -> DataFrame:
    """Every skew_key holding at least ``threshold`` of the keyed rows, found in one pass."""
    return approx.heavy_hitters(_records(spark, base_dir).select("skew_key"), "skew_key", threshold)


VALUE_PROFILE_BY_SKEW_KEY_SQL = """
WITH c AS (SELECT skew_key, value, count(value) AS n FROM records GROUP BY ALL),
t AS (SELECT skew_key, CAST(sum(n) AS BIGINT) AS value_count, count(value) AS distinct_values,
             arg_max(value, (n, -value)) FILTER (WHERE value IS NOT NULL) AS top_value, max(n) AS top_count
      FROM c GROUP BY skew_key),
m AS (SELECT skew_key, median(value) AS median_value FROM records GROUP BY skew_key)
SELECT t.skew_key, value_count, distinct_values, median_value, top_value, top_count
FROM t JOIN m ON t.skew_key IS NOT DISTINCT FROM m.skew_key
"""


def value_profile_by_skew_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median, distinct count and most frequent value per skew_key, with the hot key's values spread over tasks."""
    return skew.value_profile(_records(spark, base_dir).select("skew_key", "value"), "skew_key", "value")


SKEW_STAND_IN_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC) AS skew_key, n
FROM (SELECT count(*) AS n FROM records WHERE skew_key IS NOT NULL GROUP BY skew_key)
"""


def skew_stand_in_data(spark: SparkSession, base_dir: str, factor: int = 1, seed: int = 42) -> DataFrame:
    """Workload data that is as skewed as the stored records but gives none of their keys or values away.

    Written as ``id,value,skew_key`` text lines to a new folder, the input of a keyed job, and
    read back from there. Serves to reproduce a skew problem elsewhere, at any multiple of its size.
    """
    folder = new_output_dir(spark, "stand-in")
    rows = generate.generate_stand_in(read_table(spark, base_dir, "records"), "skew_key", factor, seed)
    write_lines(generate.as_lines(rows), folder)
    return spark.read.schema(rows.schema).csv(folder)
