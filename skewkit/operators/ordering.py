"""Global sorts that survive a hot key, and reading sorted output back in order.

A range-partitioned sort never splits equal keys, so a key that holds a third
of the rows would make one task sort a third of the data. When ties may come
in any order, :func:`spread_sort` adds a tie-break after the sort keys: a row
id (by default the row's position in its input split; for Parquet inputs,
pass ``tables.parquet_row_id()``, which is deterministic). That keeps the
order valid for the requested keys while letting range bounds fall inside a
hot key, even one made of identical copies.

Sorted output is written with one part file per range partition, so the part
files in order of their numbers hold the global order. The ``read_*_in_written_order`` readers read
such a folder back and numbers every row with its 0-based global position:
per-file row counts are turned into file offsets (one row per file chunk, a
small table) and joined back, so no data passes through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIE = "__tie"


def spread_sort(
    df: DataFrame,
    keys: Sequence[Column | str],
    partitions: int | None = None,
    row_id: Column | None = None,
) -> DataFrame:
    """Order ``df`` by ``keys`` ascending, nulls first, splitting runs of equal keys.

    With ``partitions`` the rows are range-partitioned into exactly that many
    ordered partitions, sorted within each (the layout a writer needs for
    ordered part files). Without it a plain global ``orderBy`` is planned and
    adaptive execution may merge small partitions.
    """
    sort_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    tie = row_id if row_id is not None else F.monotonically_increasing_id()
    with_tie = df.withColumn(_TIE, tie)
    order = [c.asc_nulls_first() for c in sort_cols] + [F.col(_TIE).asc()]
    if partitions is None:
        ordered = with_tie.orderBy(*order)
    else:
        ordered = with_tie.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return ordered.drop(_TIE)


def write_sorted_parquet(df: DataFrame, path: str) -> None:
    """Write an already ordered frame as Parquet part files in global order.

    The write fails if ``path`` exists.
    """
    df.write.mode("errorifexists").parquet(path)



def _file_number(name: str) -> list[Column]:
    """The numbers in a part file's name, task and piece, in whose order the files were written."""
    file = F.col(name)
    return [
        F.regexp_extract(file, r"^part-([0-9]+)", 1).try_cast("long").alias("__part"),
        F.coalesce(F.regexp_extract(file, r"-c([0-9]+)\.", 1).try_cast("long"), F.lit(0)).alias("__piece"),
    ]


def _number_rows(
    indexed: DataFrame,
    chunk_cols: Sequence[str],
    index_col: str,
    index_is_global: bool,
) -> DataFrame:
    """Give each row ``offset of its chunk + index inside the chunk``, chunks in the order of ``chunk_cols``.

    ``index_col`` is the row's index inside its chunk, or, when
    ``index_is_global``, a row id that is consecutive inside a chunk.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    if index_is_global:
        aggs.append(F.min(index_col).alias("__first"))
    chunks = indexed.groupBy(*chunk_cols).agg(*aggs)
    before = Window.orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    offsets = offsets.drop("__n")
    # A few numbers for each part-file chunk: some 30 MB for 100 TB in 128 MB chunks.
    joined = indexed.join(F.broadcast(offsets), list(chunk_cols))
    inside = F.col(index_col) - F.col("__first") if index_is_global else F.col(index_col)
    return joined.withColumn("position", (F.col("__offset") + inside).cast("long"))


def read_parquet_in_written_order(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ordered Parquet part files back, adding the 0-based global ``position``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    raw = reader.parquet(path)
    cols = raw.columns
    indexed = raw.select(
        *cols,
        *_file_number("_metadata.file_name"),
        F.col("_metadata.row_index").alias("__row"),
    )
    numbered = _number_rows(indexed, ["__part", "__piece"], "__row", index_is_global=False)
    return numbered.select("position", *cols)


def read_text_in_written_order(spark: SparkSession, path: str) -> DataFrame:
    """Read ordered text part files back as (position, line).

    A file chunk is read by one task in file order, so row ids inside a chunk
    are consecutive and the smallest one marks the chunk's first line.
    """
    indexed = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        *_file_number("_metadata.file_name"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id"),
    )
    numbered = _number_rows(
        indexed, ["__part", "__piece", "__start"], "__id", index_is_global=True
    )
    return numbered.select("position", "line")
