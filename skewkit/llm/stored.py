"""Intermediate tables kept in the session's shared work folder.

A result that several later steps read is written once and read back, which
cuts its lineage: a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skewkit.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return it read back from there."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
