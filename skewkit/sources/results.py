"""Result tables: headered CSV files that other tools (and people) read.

``write_results`` replaces earlier output at the same path, as a results table
that is regenerated on every run should: each write is a new snapshot folder
(see ``sources.snapshots``) and ``read_results`` reads the newest one, so
nothing written before is removed. Timestamps are written in ISO form with
milliseconds and the zone offset, so reading back with the same schema gives
the same instants. Blanks around text are kept, as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skewkit.sources.snapshots import latest_snapshot, write_snapshot

# Quotes inside a field are doubled, as other CSV readers expect.
_FORMAT = {
    "header": True,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}


def write_results(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new contents of the headered CSV table at ``path``.

    Returns the snapshot folder holding the CSV files.
    """
    return write_snapshot(df, path, "csv", **_FORMAT)[1]


def read_results(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current contents of a headered CSV table; with no schema, types are inferred.

    ``path`` may also be a plain folder of CSV files written by another tool.
    """
    latest = latest_snapshot(spark, path)
    source = latest[1] if latest else path
    reader = spark.read.options(**_FORMAT, multiLine=True)
    if schema is None:
        return reader.option("inferSchema", True).csv(source)
    return reader.schema(schema).option("enforceSchema", False).csv(source)
