"""Streaming reads of stored tables.

New Parquet files dropped into a folder arrive as micro-batches. A stored table
may be one file or a folder of part files; :func:`table_pattern` names either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skewkit.sources.tables import table_path


def table_pattern(base_dir: str, name: str) -> str:
    """A path pattern that matches stored table ``name`` alone.

    A file stream takes a plain path for a folder, but the matches of a pattern may
    be files or folders.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming frame over the Parquet files in ``folder`` whose names match ``file_pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
