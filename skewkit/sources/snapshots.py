"""Tables kept as a series of immutable snapshot folders.

A table at ``<path>`` is written as ``<path>/version=<n>-<id>/``, one folder per
write, numbered upward; ``<id>`` is fresh for every attempt. After a write has
returned, one small commit record names its folder, and readers take the newest
recorded snapshot. A write that dies half way, even while its files are being
moved into place, is therefore never read, and the next attempt neither collides
with it nor needs to clean it up. Earlier snapshots stay as history.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# The underscore keeps the records out of what other readers of the folder see.
_COMMITS = "_commits"


def snapshots(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(version, folder path) of every recorded snapshot of the table at ``path``, oldest first."""
    root = path.rstrip("/")
    try:
        records = spark.read.schema("version long, folder string").json(f"{root}/{_COMMITS}")
    except AnalysisException:
        return []
    return [(r["version"], f"{root}/{r['folder']}") for r in records.orderBy("version", "folder").collect()]


def latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The newest recorded snapshot (version, folder path), or None if there is none."""
    found = snapshots(spark, path)
    return found[-1] if found else None


def write_snapshot(
    df: DataFrame, path: str, file_format: str, latest: tuple[int, str] | None = None, **options: str | bool
) -> tuple[int, str]:
    """Write ``df`` as the new contents of the table at ``path``; returns (version, folder path).

    Pass ``latest`` when the caller has just looked it up, to read the records once.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    latest = latest or latest_snapshot(spark, root)
    version = 1 if latest is None else latest[0] + 1
    folder = f"version={version}-{uuid.uuid4().hex[:12]}"
    writer: DataFrameWriter = df.write.mode("errorifexists").format(file_format)
    writer.options(**options).save(f"{root}/{folder}")
    record = spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1)
    record.write.mode("append").json(f"{root}/{_COMMITS}")
    return version, f"{root}/{folder}"
