"""The trie of all conversations' beginnings, with totals for each node.

Conversations that share their first turns share a path from the root. A node holds how
many conversations begin with its turns, and what caching the shared beginnings would save.

Turns are told apart by digests. Conversations are ordered by theirs and dealt out in ranges
of that order, so a range is a shard of neighbouring prefixes, however many conversations
share one. In each shard the distinct turns get dense numbers, and the trie is packed into a
double array: the child of node s by turn c is node ``base[s] + c``, and ``check`` of that
place names s, so children of different nodes interleave. Conversations walk through the
arrays to collect the nodes' totals.

Only nodes on the first or last path of a shard can occur in other shards, too. These few
are merged over all shards, together with what hangs below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewkit.llm.stored import stored

#: Turns whose paths are packed together.
SHARD_TURNS = 1 << 18
#: Ids of equal conversations that are joined into one text at once.
CELL_IDS = 1 << 14
_DIGEST = 16

_NODES = (
    "shard binary, side int, node binary, parent binary, parent_id long, id long, depth long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long, last_bytes long, ends_sha256 string"
)
_NAMES = [column.split()[0] for column in _NODES.split(", ")]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def pack(parents: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, places) of a trie whose node ``i + 1`` is the child of node ``parents[i]`` by ``codes[i]``.

    Node 0 is the root, at place 0. Parents come before their children, and children of one
    node stand together.
    """
    count = len(parents) + 1
    firsts = np.flatnonzero(np.diff(parents, prepend=-1))
    sizes = np.diff(firsts, append=len(parents))
    places, bases = np.zeros(count, np.int64), np.zeros(count, np.int64)
    taken = np.zeros(2 * count + int(codes.max(initial=0)) + 2, bool)
    taken[0] = True
    start = 1
    for family in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")]:
        first = firsts[family]
        own = codes[first : first + sizes[family]]
        spread = own - own.min()
        while taken[start]:
            start += 1
        at, tried = start, 64
        while True:
            if at + tried + spread.max() >= len(taken):
                taken = np.append(taken, np.zeros(len(taken) + tried + int(spread.max()), bool))
            free = at + np.flatnonzero(~taken[at : at + tried])
            fitting = free[~taken[free[:, None] + spread].any(axis=1)] if len(free) * len(spread) < 1 << 22 else free[:0]
            if len(fitting):
                break
            at += tried
            tried = min(2 * tried, max(64, (1 << 21) // len(spread)))
        places[first + 1 : first + 1 + sizes[family]] = fitting[0] + spread
        taken[fitting[0] + spread] = True
        bases[parents[first]] = fitting[0] - own.min()
    # Only children fit anywhere, so they fill the gaps.
    alone = firsts[sizes == 1]
    free = np.flatnonzero(~taken)[: len(alone)]
    free = np.append(free, len(taken) + np.arange(len(alone) - len(free)))
    places[alone + 1] = free
    bases[parents[alone]] = free - codes[alone]
    base, check = (np.full(int(places.max()) + 1, -1, np.int64) for _ in range(2))
    base[places] = bases
    check[places[1:]] = places[parents]
    return base, check, places


def edges(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(parents, codes) of the nodes after the root, for sequences ordered so that equal beginnings are neighbours."""
    at, nodes = np.zeros(len(lengths), np.int64), 1
    parents, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    going = np.flatnonzero(lengths > 0)
    depth = 0
    while len(going):
        code, parent = codes[starts[going] + depth], at[going]
        new = np.ones(len(going), bool)
        new[1:] = (code[1:] != code[:-1]) | (parent[1:] != parent[:-1])
        at[going] = nodes - 1 + np.cumsum(new)
        nodes += int(new.sum())
        parents.append(parent[new])
        labels.append(code[new])
        depth += 1
        going = going[lengths[going] > depth]
    return np.concatenate(parents), np.concatenate(labels)


@dataclass
class _Shard:
    """Distinct conversations in order: digests of their turns, sizes of the last texts, members and ends."""

    paths: list[bytes] = field(default_factory=list)
    sizes: list[np.ndarray] = field(default_factory=list)
    members: list[int] = field(default_factory=list)
    least: list[int] = field(default_factory=list)
    ends: list = field(default_factory=list)
    turns: int = 0

    def add(self, path: bytes, sizes: np.ndarray, members: int, least: int, ids: str) -> None:
        if self.paths and self.paths[-1] == path:
            self.members[-1] += members
            self.least[-1] = min(self.least[-1], least)
            self.ends[-1].update(b"," + ids.encode())
            return
        self.paths.append(path)
        self.sizes.append(sizes)
        self.members.append(members)
        self.least.append(least)
        self.ends.append(hashlib.sha256(ids.encode()))
        self.turns += len(sizes) + 1

    def nodes(self) -> pa.RecordBatch:
        lengths = np.array([len(s) for s in self.sizes])
        starts = np.cumsum(lengths) - lengths
        halves = np.frombuffer(b"".join(self.paths), np.uint64).reshape(-1, 2)
        order = np.lexsort(halves.T)
        changed = (halves[order][1:] != halves[order][:-1]).any(axis=1)
        codes = np.zeros(len(halves), np.int64)
        codes[order] = np.cumsum(np.concatenate([[1], changed]))[: len(halves)]
        base, check, _ = pack(*edges(codes, starts, lengths))

        # Every conversation walks from the root to its end.
        states = len(base)
        members, least = np.zeros(states, np.int64), np.full(states, np.iinfo(np.int64).max)
        size, depth_of = np.zeros(states, np.int64), np.zeros(states, np.int64)
        text_sizes, own, first = np.concatenate(self.sizes), np.array(self.members), np.array(self.least)
        at, levels = np.zeros(len(lengths), np.int64), []
        going, depth = np.arange(len(lengths)), 0
        border = {0: [0], len(lengths) - 1: [0]}
        while len(going):
            here = at[going]
            np.add.at(members, here, own[going])
            np.minimum.at(least, here, first[going])
            depth_of[here] = depth
            levels.append(here[np.flatnonzero(np.diff(here, prepend=-1))])
            going = going[lengths[going] > depth]
            turn = starts[going] + depth
            at[going] = base[at[going]] + codes[turn]
            size[at[going]] = text_sizes[turn]
            depth += 1
            for row in border:
                if lengths[row] >= depth:
                    border[row].append(int(at[row]))

        # Nodes on the first and the last path are left for the merge, with all that hangs below them.
        sides = np.full(states, -1)
        sides[border[len(lengths) - 1]] = 2
        sides[border[0]] = np.where(sides[border[0]] == 2, 0, 1)
        inner = sides < 0
        children, leaves = np.zeros(states, np.int64), np.zeros(states, np.int64)
        saved = np.where(inner, (members - 1) * size, 0)
        for level in levels[:0:-1]:
            level = level[inner[level]]
            leaves[level] += children[level] == 0
            for total, value in ((children, 1), (leaves, leaves[level]), (saved, saved[level])):
                np.add.at(total, check[level], value)

        ends = np.full(states, None, object)
        ends[at] = [e.hexdigest() for e in self.ends]
        digests = np.full(states, None, object)
        for row, path in border.items():
            digest = hashlib.blake2b(digest_size=_DIGEST)
            for depth, state in enumerate(path):
                digest.update(self.paths[row][(depth - 1) * _DIGEST : depth * _DIGEST] if depth else b"")
                digests[state] = digest.digest()
        found = np.concatenate(levels)
        above = check[found]
        columns = {
            "shard": np.where(inner[found], None, digests[at[0]]),
            "side": np.where(inner[found], None, sides[found]),
            "node": digests[found],
            "parent": np.where(above < 0, None, digests[above]),
            "parent_id": np.where((above < 0) | ~inner[above], None, least[above]),
            "id": least[found],
            "depth": depth_of[found],
            "n_convs": members[found],
            "n_children": children[found],
            "n_leaves": leaves[found],
            "saved_bytes": saved[found],
            "last_bytes": size[found],
            "ends_sha256": ends[found],
        }
        kinds = [pa.binary(), pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns.values(), kinds)], names=_NAMES)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        paths, cells, sizes, *rest = batch.columns
        bounds, flat = sizes.offsets.to_numpy(), sizes.values.to_numpy()
        for i, row in enumerate(zip(*(c.to_pylist() for c in (paths, *rest)))):
            if shard.turns >= SHARD_TURNS and row[0] != shard.paths[-1]:
                yield shard.nodes()
                shard = _Shard()
            shard.add(row[0], flat[bounds[i] : bounds[i + 1]], *row[1:])
    if shard.paths:
        yield shard.nodes()


def _merged(shared: DataFrame) -> DataFrame:
    """The nodes that lie on the borders of shards, each once, with totals over all shards.

    What a node adds to those above it is counted in one of its shards only. Paths are chains,
    so running totals from their ends sum it up.
    """
    once = shared.groupBy("node").agg(
        F.min("shard").alias("owner"),
        F.min("id").alias("id"),
        F.first("parent").alias("parent"),
        F.first("last_bytes").alias("last_bytes"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("inner_children"),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    once = stored(once, "shared-nodes")
    below = once.filter("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("shared_children"))
    once = once.join(below.withColumnRenamed("parent", "node"), "node", "left").withColumn(
        "n_children", F.col("inner_children") + F.coalesce("shared_children", F.lit(0))
    )
    parents = once.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"))
    once = stored(once.join(parents, "parent", "left"), "merged-nodes")
    placed = shared.select("shard", "side", "node", "depth", "n_leaves", "saved_bytes").join(once, "node")
    mine = F.col("shard") == F.col("owner")
    leaf = F.when(mine & (F.col("n_children") == 0), 1).otherwise(0)
    saving = F.when(mine, (F.col("n_convs") - 1) * F.col("last_bytes")).otherwise(0)
    upwards = Window.partitionBy("shard").orderBy(F.desc("depth"))
    along = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))

    def total(value: Column) -> Column:
        # Side 0 is the part that the first and the last path share.
        return F.when(F.col("side") == 0, F.sum(value).over(upwards)).otherwise(F.sum(value).over(along))

    summed = placed.select(
        "node", total(F.col("n_leaves") + leaf).alias("leaves"), total(F.col("saved_bytes") + saving).alias("saved")
    )
    totals = summed.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    depths = shared.groupBy("node").agg(F.first("depth").alias("depth"))
    return once.join(totals, "node").join(depths, "node")


def prefix_nodes(chats: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct beginning of the conversations ``chats``, from the root without turns on.

    ``turns_col`` is an array of structs with the fields ``role`` and ``text``; a null role or
    text counts as empty, and a null array as a conversation without turns. A node is named by
    the least id among its conversations: ``id``, with its ``depth`` in turns and its parent's
    ``parent_id``. ``n_convs`` counts the conversations, ``n_children`` the nodes one turn
    longer, ``n_leaves`` the childless nodes from this one on. ``saved_bytes`` sums up, over
    the same nodes, the UTF-8 bytes of the last text for every conversation but the first.
    ``ends_sha256`` digests the ids of the conversations that end here, in ascending order
    with commas between.

    Rows that repeat an id count as conversations each; those without an id are ignored, and
    so are other columns. No conversations have no nodes.
    """
    turns = F.coalesce(F.col(turns_col), F.array().cast(chats.schema[turns_col].dataType))

    def digest(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))

    paths = chats.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes"),
    )
    ids = F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",")
    cells = paths.groupBy("path", F.floor(F.col("id") / CELL_IDS).alias("cell")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("members"), F.min("id").alias("least"), ids.alias("ids")
    )
    ordered = stored(cells, "conversation-paths").repartitionByRange("path").sortWithinPartitions("path", "cell")
    nodes = stored(ordered.mapInArrow(_shard_nodes, _NODES), "trie-nodes")
    merged = stored(_merged(nodes.filter("side is not null")), "border-nodes")
    columns = ["id", "depth", "parent_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    inner = nodes.filter("side is null")
    known = merged.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"))
    under = inner.filter("parent is not null").drop("parent_id").join(known, "parent")
    whole = inner.filter("parent is null").select(*columns).unionByName(under.select(*columns))
    return whole.unionByName(merged.select(*columns)).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
