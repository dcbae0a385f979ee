"""Text lines in, text lines out.

The keyed jobs read headerless comma-separated lines and write either the
lines themselves (sorts) or one ``(key,value)`` line per key (aggregates).
Lines may be stored as text files or as a Parquet table with a ``line``
column; both give the same one-column frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_FORMATS = ("text", "parquet")


def read_lines(spark: SparkSession, path: str, fmt: str = "text", column: str = "line") -> DataFrame:
    """One row per line, in a single string column named ``line``.

    ``fmt='text'`` splits text files on line breaks; ``fmt='parquet'`` reads the
    string column ``column`` of a Parquet table.
    """
    if fmt == "text":
        return spark.read.text(path).select(F.col("value").alias("line"))
    if fmt == "parquet":
        return spark.read.schema(f"`{column}` string").parquet(path).select(F.col(column).alias("line"))
    raise ValueError(f"unknown line format {fmt!r}; use one of {LINE_FORMATS}")


def write_lines(df: DataFrame, path: str, column: str = "line", compression: str = "none") -> None:
    """Write ``column`` as text, one part file per partition; fails if ``path`` exists."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path, compression=compression)


def write_pairs(df: DataFrame, key: str, value: str, path: str, compression: str = "none") -> None:
    """Write one ``(key,value)`` line per row, no spaces; fails if ``path`` exists."""
    line = F.format_string("(%d,%d)", F.col(key), F.col(value))
    df.select(line.alias("value")).write.mode("errorifexists").text(path, compression=compression)


_PAIR_LINE = r"^\(([+-]?[0-9]+),([+-]?[0-9]+)\)$"


def read_pairs(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read ``(key,value)`` lines written by :func:`write_pairs` back as two bigint columns."""
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", _PAIR_LINE, 1).cast("long").alias(key),
        F.regexp_extract("value", _PAIR_LINE, 2).cast("long").alias(value),
    )
