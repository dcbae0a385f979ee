"""Near-duplicate documents by min-max hashing, with every link confirmed on full sets.

A document is the set of its distinct word shingles. Each of 144 random
permutations gives two signature values, the least and the greatest shingle
under it, so 288 values cost 144 hash evaluations per shingle; each value agrees
between two documents with a probability equal to their Jaccard similarity.
Bands of six values find candidates: at a similarity of 0.75 a pair misses all
48 bands with a probability below 0.0001, and sooner at higher similarities.

How groups of any size are linked without comparing all their pairs:

* Documents with the same set are one node from the start, so copies cost nothing.
* In each band bucket all members are first compared with one pivot, and linked
  documents are contracted into components.
* Where a bucket still holds several components, every member outside its largest
  component is a seeker. Seekers that share buckets are put into blocks of about a
  million shingles. A block's shingles are indexed in a task, and all members of the
  block's buckets stream past the index once, each compared with all its seekers together.
  So every pair across components is compared, while a member is sent once for each block,
  not for each pair.
* A pivot pair is read in full only if one bit of each signature value does not already
  rule it out (five standard deviations below the threshold).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.components import components
from skewkit.llm.stored import stored
from skewkit.llm.words import mix, shingle_hashes

SHINGLE_WORDS = 5
PERMUTATIONS = 144
BAND_VALUES = 6
SIGNATURE_LONGS = math.ceil(2 * PERMUTATIONS / 64)
#: Shingles that are indexed together, and members that stream past one copy of the index.
BLOCK_SHINGLES = 1 << 20
STREAMED_MEMBERS = 1024

_SEEDS = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64))
_FACTORS = _SEEDS[:PERMUTATIONS].astype(np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS[PERMUTATIONS:].astype(np.uint32)
_BLOCK = 8192

_SIGNED = "id long, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>"


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The least, then the greatest value of the 64-bit ``shingles`` under each permutation."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(codes), _BLOCK):
        placed = codes[start : start + _BLOCK, None] * _FACTORS + _SHIFTS
        np.minimum(low, placed.min(axis=0), out=low)
        np.maximum(high, placed.max(axis=0), out=high)
    return np.concatenate([low, high])


def _signed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_bands = 2 * PERMUTATIONS // BAND_VALUES
    band_keys = mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    weights = mix(np.arange(101, 101 + BAND_VALUES, dtype=np.uint64))
    for batch in batches:
        runs, bounds = shingle_hashes(batch.column(1), SHINGLE_WORDS)
        n = batch.num_rows
        sizes, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
        signatures = np.zeros((n, 2 * PERMUTATIONS), np.uint32)
        for i in range(n):
            own = np.unique(runs[bounds[i] : bounds[i + 1]])
            sizes[i] = len(own)
            if len(own):
                digests[i] = own.sum(dtype=np.uint64), mix(own * weights[0]).sum(dtype=np.uint64)
                signatures[i] = min_max_signature(own)
        scrambled = mix(signatures.astype(np.uint64) + np.uint64(1))
        bits = np.zeros((n, 64 * SIGNATURE_LONGS), np.uint8)
        bits[:, : 2 * PERMUTATIONS] = scrambled & np.uint64(1)
        packed = np.packbits(bits, axis=1).view(np.int64)
        banded = scrambled.reshape(n, n_bands, BAND_VALUES) * weights
        bands = mix(banded.sum(axis=2, dtype=np.uint64) + band_keys).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes),
                pa.array(digests[:, 0].view(np.int64)),
                pa.array(digests[:, 1].view(np.int64)),
                _rows(packed),
                _rows(bands),
            ],
            names=["id", "n_shingles", "set_a", "set_b", "bits", "bands"],
        )


def _rows(table: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel()))


def _confirmed(threshold: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, left_at = shingle_hashes(batch.column(2), SHINGLE_WORDS)
            right, right_at = shingle_hashes(batch.column(3), SHINGLE_WORDS)
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a = np.unique(left[left_at[i] : left_at[i + 1]])
                b = np.unique(right[right_at[i] : right_at[i + 1]])
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = common > 0 and 100 * common >= threshold * (len(a) + len(b) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
                pa.array(linked)
            )

    return confirm


def _differing_bits_bound(threshold: int) -> int:
    """Signature bits that may differ, five standard deviations above the mean at the threshold."""
    n, p = 2 * PERMUTATIONS, (1 - threshold / 100) / 2
    return math.ceil(n * p + 5 * math.sqrt(n * p * (1 - p)))


def _buckets(filled: DataFrame, nodes: DataFrame) -> DataFrame:
    """(bucket, id, n_shingles, bits) of every band bucket that holds more than one node.

    Which buckets those are is counted on all ``filled`` documents, so that the
    nodes, one for each distinct set, are gathered only once.
    """
    placed = nodes.select("id", "n_shingles", "bits", F.explode("bands").alias("bucket"))
    sets = filled.select("set_a", "set_b", F.explode("bands").alias("bucket")).groupBy("bucket")
    ends = sets.agg(*[end(c).alias(f"{end.__name__}_{c}") for c in ("set_a", "set_b") for end in (F.min, F.max)])
    shared = ends.filter("min_set_a < max_set_a or min_set_b < max_set_b").select("bucket")
    return placed.join(shared, "bucket")


def _pivot_pairs(buckets: DataFrame, threshold: int) -> DataFrame:
    """Pairs of each bucket's least id and its other members that size and signature bits allow to be linked."""
    pivots = buckets.groupBy("bucket").agg(F.min("id").alias("a"))
    pivots = pivots.join(
        buckets.select("bucket", F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("bits").alias("bits_a")),
        ["bucket", "a"],
    ).withColumnRenamed("bucket", "bucket_a")
    differing = sum(
        (F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_a")[i])) for i in range(SIGNATURE_LONGS)), F.lit(0)
    )
    near = (
        (F.col("id") != F.col("a"))
        & (F.least("n_shingles", "n_a") * 100 >= F.greatest("n_shingles", "n_a") * threshold)
        & (differing <= _differing_bits_bound(threshold))
    )
    pairs = buckets.join(pivots, (F.col("bucket") == F.col("bucket_a")) & near)
    return pairs.select("a", F.col("id").alias("b")).distinct()


class _Index:
    """The shingle sets of a block of seekers, searched all at once."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        self.shingles: np.ndarray | None = None

    def linked(self, own: np.ndarray, threshold: int) -> list[int]:
        """Ids of seekers linked with the document whose distinct shingles are ``own``.

        The document joins its seekers to one group, and one seeker stands for each group
        from before. So all links together are no more than the documents and seekers.
        """
        if self.shingles is None:
            flat = np.concatenate(self.sets)
            owner = np.repeat(np.arange(len(self.sets)), [len(s) for s in self.sets])
            order = np.argsort(flat, kind="stable")
            self.shingles, self.owner = flat[order], owner[order]
            self.sizes = np.array([len(s) for s in self.sets])
            self.group = np.arange(len(self.sets))
        low, high = np.searchsorted(self.shingles, own), np.searchsorted(self.shingles, own, side="right")
        found = high > low
        sizes = (high - low)[found]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low[found] - ends + sizes, sizes)
        common = np.bincount(self.owner[at], minlength=len(self.sets))
        hits = np.flatnonzero((common > 0) & (100 * common >= threshold * (self.sizes + len(own) - common)))
        groups, first = np.unique(self.group[hits], return_index=True)
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]
        return [self.ids[i] for i in hits[first]]


def _searched(threshold: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (block, part, member, id, text) in order, so a block's seekers come before its members."""
        current, index = None, _Index()
        for batch in batches:
            runs, at = shingle_hashes(batch.column(4), SHINGLE_WORDS)
            left, right = [], []
            for i, row in enumerate(zip(*(c.to_pylist() for c in batch.columns[:4]))):
                own = np.unique(runs[at[i] : at[i + 1]])
                if row[:2] != current:
                    current, index = row[:2], _Index()
                if not row[2]:
                    index.ids.append(row[3])
                    index.sets.append(own)
                else:
                    others = [x for x in index.linked(own, threshold) if x != row[3]]
                    left += [row[3]] * len(others)
                    right += others
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return search


def _seeker_links(members: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Links between members (bucket, id, n_shingles, component) of one bucket that are in different components."""
    counts = members.groupBy("bucket", "component").count()
    largest = counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"), F.sum("count").alias("n")
    )
    seekers = members.join(largest, "bucket").filter("component != largest").select("bucket", "id", "n_shingles", "n")
    # Stored, as later steps read them many times and Spark would plan each reading anew.
    seekers = stored(seekers, "open-seekers")
    # Seekers of one group meet in the largest bucket that any of their buckets' seekers is in.
    own = seekers.groupBy("id").agg(F.max(F.struct("n", "bucket")).alias("home"))
    near = seekers.join(own, "id").groupBy("bucket").agg(F.max("home").alias("home"))
    homes = seekers.join(near, "bucket").groupBy("id", "n_shingles").agg(F.max("home")["bucket"].alias("home"))
    homes = stored(homes, "homes")
    parts = homes.groupBy("home").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("id"), F.col("parts")))
    blocks = stored(homes.join(parts, "home").select("id", block.alias("block")), "seekers")
    visited = seekers.join(blocks, "id").select("bucket", "block").distinct()
    visits = stored(members.select("bucket", "id").join(visited, "bucket").select("id", "block").distinct(), "visits")
    copies = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / STREAMED_MEMBERS).alias("copies"))
    streamed = visits.join(copies, "block").select(
        "block", F.pmod(F.xxhash64("id"), F.col("copies")).alias("part"), F.lit(True).alias("member"), "id"
    )
    indexed = blocks.join(copies, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("part"), F.lit(False).alias("member"), "id"
    )
    rows = streamed.unionByName(indexed).join(texts, "id").select("block", "part", "member", "id", "text")
    rows = rows.repartition("block", "part").sortWithinPartitions("block", "part", "member")
    return rows.mapInArrow(_searched(threshold), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 75
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when ``100 * intersection >= threshold * union`` of
    their sets of five-word shingles; ``component_id`` is the least id that can be
    reached over links, and ``kept`` marks the document that has it.

    A null or blank text has an empty set and is linked with nothing. Fewer than
    five words form one shingle. Rows that repeat an id are one document, linked
    with whatever any of them is linked with. A row without an id gets no
    component and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signed_rows, _SIGNED), "signatures")
    filled = signed.filter("n_shingles > 0 and id is not null")
    classes = filled.groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("bits").alias("bits"),
        F.first("bands").alias("bands"),
    )
    buckets = stored(_buckets(filled, classes), "buckets")
    same_set = filled.select("id", "set_a", "set_b").join(
        classes.select("set_a", "set_b", F.col("id").alias("node")), ["set_a", "set_b"]
    )
    links = same_set.filter("id != node").select(F.col("node").alias("a"), F.col("id").alias("b"))
    wanted = stored(texts.join(buckets.select("id").distinct(), "id", "left_semi"), "candidate-texts")
    both = (
        _pivot_pairs(buckets, threshold)
        .join(wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    found = stored(both.mapInArrow(_confirmed(threshold), "a long, b long"), "pivot-links")
    groups = components(found).withColumnRenamed("node", "id")
    members = buckets.select("bucket", "id", "n_shingles").join(groups, "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")
    )
    # In a bucket of two the pivot has met the only other member.
    mixed = mixed.filter("low < high and n > 2").select("bucket")
    members = stored(members.join(mixed, "bucket"), "open-buckets")
    found = found.unionByName(_seeker_links(members, wanted, threshold))
    reached = components(found.unionByName(links)).select(
        F.col("node").alias("id"), F.col("component").alias("component_id")
    )
    return (
        signed.select("id", "n_shingles")
        .join(reached, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("id")))
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 75
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the least id."""
    verdicts = near_duplicate_groups(docs, id_col, text_col, threshold)
    dropped = verdicts.filter("not kept").select(F.col("id").alias("__dropped")).distinct()
    return docs.join(dropped, docs[id_col] == F.col("__dropped"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, one row per document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumnRenamed("id", "doc_id")
