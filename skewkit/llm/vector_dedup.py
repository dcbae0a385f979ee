"""Near-duplicate vectors, found by binary codes of randomly rotated vectors.

Every distinct direction is rotated at random and keeps the signs of its coordinates as a
code, and the code's inner product with the rotated vector as a correction factor. With
it, a code gives an unbiased estimate of the vector's inner product with any other vector,
and a bound of its error. Beside them a vector travels with its entries in one byte each.

* Runs of code bits are bucket keys. The numbers of bits and of keys follow from the
  number of vectors, so that buckets hold about 32 unrelated ones at every size, and a
  pair at the threshold meets in no bucket with a probability of at most 0.001.
* In a bucket, codes are compared. Pairs are skipped that met in an earlier bucket, or whose estimate
  lies five standard deviations below the threshold. Only members left with an open pair
  fetch their full vectors, and their open pairs are computed exactly.
* A bucket of many members is cut into parts, and pairs of parts are compared in separate
  groups. So no task holds more than ``2 * PART_ROWS`` members at once. Pairs are never
  emitted: a group returns each member's number of links and a spanning tree.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.components import components
from skewkit.llm.stored import stored

THRESHOLD = 0.95
PART_ROWS = 256
BUCKET_ROWS = 32
MISSED = 0.001
DEVIATIONS = 5.0
_LEAST_BITS = 192
#: A bucket key is the vector length, the number of the run of bits, and those bits.
_BAND_BITS, _KEY_BITS = 12, 32
_ROWS = 2048


def banding(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """(bits of a bucket key, keys of a vector) for so many distinct vectors."""
    bits = min(max(math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS)), 4), _KEY_BITS)
    met = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, min(math.ceil(math.log(MISSED) / math.log(1 - met)), (1 << _BAND_BITS) - 1)


@lru_cache
def _rotation(length: int, bits: int) -> np.ndarray:
    """Random rotations stacked until they have ``bits`` rows; the columns are orthonormal."""
    rng = np.random.default_rng(length)
    turns = [np.linalg.qr(rng.standard_normal((length, length)))[0] for _ in range(-(-bits // length))]
    return (np.concatenate(turns) / math.sqrt(len(turns))).astype(np.float32)


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, direction, unit): a digest and the bytes of each vector at length one; null if it has no direction."""
    for batch in batches:
        digests, units = [], []
        for vector in batch.column(1):
            entries = np.array(vector.as_py() or [], np.float64)
            largest = np.abs(entries).max(initial=0.0)
            if not np.isfinite(largest) or largest == 0.0:
                digests.append(None)
                units.append(None)
                continue
            scaled = entries / largest
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            units.append((scaled / np.linalg.norm(scaled) + 0.0).tobytes())
            digests.append(hashlib.blake2b(units[-1], digest_size=16).digest())
        columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(units, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "direction", "unit"])


def _coded(bits: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds a sketch and bucket keys to rows (node, unit).

    A sketch holds the correction factor, the scale of the entries, the code and the entries.
    """
    weights = 1 << np.arange(bits, dtype=np.int64)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                sketches, keys = [], []
                for packed in batch.column(1):
                    unit = np.frombuffer(packed.as_buffer()).astype(np.float32)
                    turned = _rotation(len(unit), max(_LEAST_BITS, bits * bands)) @ unit
                    signs = turned > 0
                    factor = np.abs(turned).sum() / math.sqrt(len(turned))
                    scale = np.abs(unit).max() / 127
                    entries = np.rint(unit / scale).astype(np.int8)
                    head = np.array([factor, scale], np.float32).tobytes()
                    sketches.append(head + np.packbits(signs).tobytes() + entries.tobytes())
                    runs = signs[: bits * bands].reshape(bands, bits) @ weights
                    number = (len(unit) << _BAND_BITS) + np.arange(bands)
                    keys.append((number << _KEY_BITS) + runs)
                columns = [batch.column(0), pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "sketch", "keys"])

    return code


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of rows with equal first two columns as one batch."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        rows = pa.concat_batches(kept)
        marks = [rows.column(i).to_numpy() for i in (0, 1)]
        cuts = np.flatnonzero((marks[0][1:] != marks[0][:-1]) | (marks[1][1:] != marks[1][:-1])) + 1
        for low, high in zip([0, *cuts[:-1]], cuts):
            yield rows.slice(low, high - low)
        kept = [rows.slice(cuts[-1] if len(cuts) else 0)]
    yield from kept


def _open_pairs(group: pa.RecordBatch, bits: int, threshold: float) -> np.ndarray:
    """Which pairs of a group (bucket, pair, side, node, sketch) must be computed exactly, as a symmetric table."""
    key = group.column(0)[0].as_py() >> _KEY_BITS
    length, band = key >> _BAND_BITS, key & ((1 << _BAND_BITS) - 1)
    raw = np.frombuffer(b"".join(group.column(4).to_pylist()), np.uint8).reshape(group.num_rows, -1)
    factors, scales = np.ascontiguousarray(raw[:, :8]).view(np.float32).T
    signs = np.unpackbits(raw[:, 8:-length], axis=1)
    turn = _rotation(length, signs.shape[1] // length * length)
    signs = signs[:, : len(turn)]
    entries = raw[:, -length:].view(np.int8).astype(np.float32) * scales[:, None]
    codes = (signs * np.float32(2) - 1) / np.float32(math.sqrt(len(turn)))
    estimates = (codes @ turn) @ entries.T / factors[:, None]
    spread = np.sqrt(np.maximum(1 - factors**2, 0) * (1 - threshold**2) / (len(turn) - 1)) / factors
    near = estimates >= (threshold - DEVIATIONS * spread - 0.01)[:, None]
    near &= near.T
    sides = group.column(2).to_numpy()
    near &= (sides[:, None] != sides) if sides.any() else ~np.eye(len(near), dtype=bool)
    if near.any():
        for earlier in range(band):
            run = np.packbits(signs[:, earlier * bits : (earlier + 1) * bits], axis=1)
            near &= (run[:, None] != run).any(axis=2)
    return near


def _open_members(bits: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if group.num_rows > 1:
                yield group.filter(pa.array(_open_pairs(group, bits, threshold).any(axis=1)))

    return search


def _trees(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """(root, other) for every other member of each connected part of a table of links."""
    left = linked.any(axis=1)
    while left.any():
        root = int(left.argmax())
        left[root], edge = False, np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[edge] = False
            yield from ((root, int(other)) for other in edge)


def _exact_links(bits: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (a, null, number of vectors linked with a), and links (a, b, null) that connect all linked members."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            nodes, copies = group.column(3).to_pylist(), group.column(6).to_numpy()
            units = np.frombuffer(b"".join(group.column(5).to_pylist())).reshape(len(nodes), -1)
            linked = _open_pairs(group, bits, threshold) & (units @ units.T >= threshold)
            tree = list(_trees(linked))
            left = nodes + [nodes[a] for a, _ in tree]
            right = [None] * len(nodes) + [nodes[b] for _, b in tree]
            counts = [*(linked @ copies).tolist(), *[None] * len(tree)]
            columns = [pa.array(x, pa.int64()) for x in (left, right, counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "links"])

    return compute


def _paired_parts(members: DataFrame) -> DataFrame:
    """``members`` of buckets with the number ``pair`` of the group they meet in, and their ``side`` of it.

    Members of a bucket of several parts are sent once for each part, so that every two meet in one group.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    large = stored(sizes.filter("parts > 1"), "large-buckets")
    cut = members.join(large, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    each = cut.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side: Column = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    pair = F.least("part", "other") * F.col("parts") + F.greatest("part", "other")
    return each.select("bucket", pair.alias("pair"), side.alias("side"), "node", "sketch")


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors are linked when their cosine is at least ``threshold``, which must be positive.
    ``n_links`` counts the rows linked with a row directly, ``component_id`` is the least id
    that can be reached over links, and ``kept`` marks the row that has it. Links reported
    are exact; a pair at the threshold is missed with a probability of at most 0.001.

    A vector that is null, empty, zero, or has a null, infinite or NaN entry is linked with
    nothing, and so are vectors of different lengths. Rows that repeat an id count each,
    and those without an id are left alone. Other columns are ignored.
    """
    plain = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = stored(plain.mapInArrow(_unit_rows, "id long, direction binary, unit binary"), "directions")
    same = rows.filter("id is not null and direction is not null").groupBy("direction")
    nodes = stored(
        same.agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")), "nodes"
    )
    bits, bands = banding(nodes.count(), threshold)
    code = _coded(bits, bands)
    coded = stored(nodes.select("node", "unit").mapInArrow(code, "node long, sketch binary, keys array<long>"), "codes")
    members = _paired_parts(coded.select("node", "sketch", F.explode("keys").alias("bucket")))
    grouped = members.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    found = stored(grouped.mapInArrow(_open_members(bits, threshold), members.schema), "open-members")
    full = found.join(nodes.select("node", "unit", "copies"), "node").select(*found.columns, "unit", "copies")
    grouped = full.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    links = stored(grouped.mapInArrow(_exact_links(bits, threshold), "a long, b long, links long"), "links")
    counts = links.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    groups = components(links.filter("b is not null").select("a", "b"))
    known = nodes.select("direction", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    known = stored(
        known.select(
            "direction",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "node-groups",
    )
    linked = rows.withColumn("direction", F.when(F.col("id").isNotNull(), F.col("direction")))
    alone = linked.filter("direction is null").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    out = linked.filter("direction is not null").join(known, "direction").select("id", "n_links", "component_id")
    return out.unionByName(alone).withColumn("kept", F.col("component_id").eqNullSafe(F.col("id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table, one row for each vector."""
    groups = near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return groups.withColumnRenamed("id", "vec_id")
