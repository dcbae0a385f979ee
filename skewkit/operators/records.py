"""Ingestion clean-up and quality checks for typed workload records.

Records may arrive more than once: copies share an id and are identical, so
one row per id is the clean table. De-duplication combines copies inside each
map task before the exchange, so even a hot group of copies reaches its
reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key``; any copy is kept."""
    return df.dropDuplicates([key])


def quality_report(df: DataFrame, id_col: str, value_col: str, key_col: str) -> DataFrame:
    """One row: rows, distinct_ids, extra_copies, null_value, null_skew_key, min_key, max_key."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(id_col).alias("distinct_ids"),
        F.count_if(F.col(value_col).isNull()).alias("null_value"),
        F.count_if(F.col(key_col).isNull()).alias("null_skew_key"),
        F.min(key_col).alias("min_key"),
        F.max(key_col).alias("max_key"),
    )
    return stats.select(
        "rows",
        "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).alias("extra_copies"),
        "null_value",
        "null_skew_key",
        "min_key",
        "max_key",
    )
