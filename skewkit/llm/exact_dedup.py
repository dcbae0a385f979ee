"""Exact duplicates through an extendible-hash index kept on shared files.

The index is addressed by a 64-bit hash of each text. Its directory maps the
leading bits of a hash to a bucket; it doubles until no bucket holds more than
``BUCKET_BYTES`` of distinct text, and neighbouring slots that fit into one bucket
share it. Every bucket, a range of hashes, has one owner task. The owner reads its
rows in hash order, chains texts whose hashes collide, and compares them byte by
byte, so two texts are one entry only if they are the same.

A hot text never reaches its owner row by row: each map task first folds the
copies of every batch into one row with a count. The owner keeps one batch and
the current chain in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.llm.stored import stored

BUCKET_BYTES = 64 << 20
#: The directory has at most 2 ** MAX_DEPTH slots (32 MB when broadcast), enough for 128 TB of distinct text.
MAX_DEPTH = 21
_DOUBLINGS = 6
#: What an index entry holds beside the row it keeps.
_ENTRY = [
    T.StructField("text_sha256", T.StringType()),
    T.StructField("address", T.LongType()),
    T.StructField("copies", T.LongType()),
]


def _normalised(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8 with A-Z in lower case; null counts as empty."""
    return [t.lower() for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]


def _digests(texts: list[bytes], hash_bits: int) -> tuple[pa.Array, pa.Array]:
    """(SHA-256 in hex, address) of every text; the address is the digest's first ``hash_bits`` bits."""
    digests = [hashlib.sha256(t).digest() for t in texts]
    mask = (1 << 64) - (1 << (64 - hash_bits))
    unsigned = [int.from_bytes(d[:8], "big") & mask for d in digests]
    addresses = [a - (1 << 64) if a >> 63 else a for a in unsigned]
    return pa.array([d.hex() for d in digests], pa.string()), pa.array(addresses, pa.int64())


def _addressed(hash_bits: int):
    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _normalised(batch.column(1))
            digests, addresses = _digests(texts, hash_bits)
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), digests, addresses, sizes], names=["id", "text_sha256", "address", "n_bytes"]
            )

    return address


def _fold(table: pa.Table, id_at: int, text_at: int) -> pa.Table:
    """One row for each distinct text: that of the greatest id, with the copies counted.

    The last two columns are the text's address and its number of copies. Texts of
    one address form a chain that is searched by comparing bytes.
    """
    texts = _normalised(table.column(text_at).combine_chunks())
    ids = table.column(id_at).to_pylist()
    addresses, copies = table.column(-2).to_pylist(), table.column(-1).to_pylist()
    chains: dict[int, list[list[int]]] = {}
    for row, address in enumerate(addresses):
        chain = chains.setdefault(address, [])
        for entry in chain:
            if texts[entry[0]] == texts[row]:
                entry[1] += copies[row]
                if ids[row] is not None and (ids[entry[0]] is None or ids[row] > ids[entry[0]]):
                    entry[0] = row
                break
        else:
            chain.append([row, copies[row]])
    entries = [entry for chain in chains.values() for entry in chain]
    kept = table.take(pa.array([row for row, _ in entries], pa.int64()))
    return kept.set_column(kept.num_columns - 1, "copies", pa.array([n for _, n in entries], pa.int64()))


def _fold_batches(id_at: int, text_at: int, hash_bits: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            digests, addresses = _digests(_normalised(batch.column(text_at)), hash_bits)
            table = table.append_column("text_sha256", digests).append_column("address", addresses)
            table = table.append_column("copies", pa.array([1] * table.num_rows, pa.int64()))
            yield from _fold(table, id_at, text_at).combine_chunks().to_batches()

    return fold


def _own_buckets(id_at: int, text_at: int):
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of address; the last address of a batch may go on in the next one."""
        open_chain: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if open_chain is not None:
                table = pa.concat_tables([open_chain, table])
            table = _fold(table, id_at, text_at)
            last = pc.equal(table.column(-2), batch.column(batch.num_columns - 2)[-1])
            open_chain = table.filter(last).combine_chunks()
            yield from table.filter(pc.invert(last)).combine_chunks().to_batches()
        if open_chain is not None:
            yield from open_chain.to_batches()

    return own


def split_buckets(loads: dict[int, int], depth: int, capacity: int) -> list[int]:
    """The bucket number of each of the directory's ``2 ** depth`` slots.

    Splitting starts from one bucket over all slots and halves every bucket that
    holds more than ``capacity`` and more than one slot.
    """
    totals = [0]
    for slot in range(1 << depth):
        totals.append(totals[-1] + loads.get(slot, 0))
    slots, pending, number = [0] * (1 << depth), [(0, 1 << depth)], 0
    while pending:
        low, high = pending.pop()
        if totals[high] - totals[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            pending += [(middle, high), (low, middle)]
        else:
            slots[low:high] = [number] * (high - low)
            number += 1
    return slots


def _slot(address: str, depth: int) -> Column:
    return F.shiftrightunsigned(F.col(address), 64 - depth).cast("long")


def _directory(addresses: DataFrame, capacity: int) -> tuple[int, list[int]]:
    """(depth, bucket of each slot), doubled until no slot is overfull with distinct text."""
    texts = addresses.groupBy("address").agg(F.max("n_bytes").alias("n_bytes"))
    depth = 0
    while True:
        depth = min(depth + _DOUBLINGS, MAX_DEPTH)
        loads = {r[0]: r[1] for r in texts.groupBy(_slot("address", depth)).agg(F.sum("n_bytes")).collect()}
        if depth == MAX_DEPTH or max(loads.values(), default=0) <= capacity:
            return depth, split_buckets(loads, depth, capacity)


def _addresses(docs: DataFrame, id_col: str, text_col: str, hash_bits: int) -> DataFrame:
    """(id, text_sha256, address, n_bytes) of every row, stored."""
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("text_sha256", T.StringType()),
            T.StructField("address", T.LongType()),
            T.StructField("n_bytes", T.LongType()),
        ]
    )
    return stored(docs.select(id_col, text_col).mapInArrow(_addressed(hash_bits), schema), "text-addresses")


def _index(
    docs: DataFrame, addresses: DataFrame, id_col: str, text_col: str, capacity: int, hash_bits: int
) -> DataFrame:
    """One row of ``docs`` for each distinct text: its columns by position (c0, c1, ...), then ``_ENTRY``."""
    depth, slots = _directory(addresses, capacity)
    directory = docs.sparkSession.createDataFrame(list(enumerate(slots)), "slot long, bucket int")
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    schema = T.StructType([*plain.schema.fields, *_ENTRY])
    owned = (
        plain.mapInArrow(_fold_batches(id_at, text_at, hash_bits), schema)
        .withColumn("slot", _slot("address", depth))
        .join(F.broadcast(directory), "slot")
        .repartitionById(slots[-1] + 1, "bucket")
        .sortWithinPartitions("address")
        .select(*schema.names)
    )
    return owned.mapInArrow(_own_buckets(id_at, text_at), schema)


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = BUCKET_BYTES,
    hash_bits: int = 64,
) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the greatest id.

    Texts are the same when they are identical after lower-casing A-Z; a null text
    is an empty one. Rows that repeat an id and a text leave one row. A row without
    an id stays only if no copy has one. All columns pass through.
    """
    addresses = _addresses(docs, id_col, text_col, hash_bits)
    return _index(docs, addresses, id_col, text_col, capacity, hash_bits).drop(*(f.name for f in _ENTRY)).toDF(
        *docs.columns
    )


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = BUCKET_BYTES,
    hash_bits: int = 64,
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row, under the rules of :func:`drop_copies`.

    Rows that repeat an id and a text all report the same verdict.
    """
    slim = docs.select(F.col(id_col), F.col(text_col))
    addresses = _addresses(slim, id_col, text_col, hash_bits)
    index = stored(_index(slim, addresses, id_col, text_col, capacity, hash_bits), "text-index")
    named = index.select("text_sha256", F.col("c0").alias("keep_id"), F.col("copies").alias("group_size"))
    return addresses.join(named, "text_sha256").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table: which document stands for each one."""
    groups = copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumnRenamed("id", "doc_id")


#: Exact copies of the ``documents`` table, by plain grouping.
DOCUMENT_COPIES_SQL = """
WITH keyed AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(low) AS text_sha256
FROM keyed
WINDOW same AS (PARTITION BY low)
"""
