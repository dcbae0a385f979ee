"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's documents are laid end to end in a shuffled order and cut into blocks.
The mix is a series of output shards of equal size: how many of a shard's slots go to
each source is a multinomial draw, and the slots of a source, counted over all
shards, are mapped through a pseudorandom permutation of its blocks. A source that gives
more than all its blocks starts a second pass under another permutation. The slots are
then joined with the blocks by index.

Draws are made without replacement from each source's share, so the totals meet the
targets to within half a block, and no block is taken more often than allowed. A range of
shards is split in two again and again, each split with a seed of its own, so every task
draws its own shards and the driver holds no more than a row for each source. Equal
inputs and seeds give equal mixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.positions import running_start
from skewkit.llm.stored import stored
from skewkit.llm.words import mix as scramble

BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 16
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_PASSES = 2
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take of each source: ``share`` of all words by weight, but at most ``most`` times its size.

    What a capped source leaves over is shared among the others by weight.
    """
    out, open_sources = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0]
    left = share * sum(sizes)
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_sources:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = float(most * sizes[i])
        left -= sum(out[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return out


def draw_shards(
    slots: np.ndarray, shard_slots: int, seed: int, first: int = 0, last: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, before, counts) for the shards from ``first`` up to ``last``: how many of its slots go to each source.

    Counts are multinomial draws, and over all shards they add up to ``slots``; ``before`` is
    their total over earlier shards. Every shard but the last has ``shard_slots`` slots. A
    shard's counts do not depend on which others are asked for.
    """
    shards = -(-int(slots.sum()) // shard_slots)
    last = shards if last is None else min(last, shards)
    open_ranges = [(0, shards, np.zeros(len(slots), np.int64), slots.astype(np.int64))]
    while open_ranges:
        low, high, before, counts = open_ranges.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, before, counts
            continue
        middle = (low + high) // 2
        rng, size, taken = np.random.default_rng([seed, low, high]), (middle - low) * shard_slots, np.zeros_like(counts)
        while size:
            left = counts - taken
            got = np.minimum(rng.multinomial(size, left / left.sum()), left)
            taken, size = taken + got, size - int(got.sum())
        open_ranges += [(middle, high, before + taken, counts - taken), (low, middle, before, taken)]


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """``index`` under a pseudorandom permutation of ``0 .. size - 1`` that ``key`` chooses.

    A four-round Feistel network permutes the next power of four; values that
    land beyond ``size`` go through it again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (scramble(right + salt) & mask)
        out[outside] = left << half | right
        outside = out >= size
    return out.astype(np.int64)


_SLOT_NAMES = ["shard", "slot", "source_number", "pass", "block"]


def _slot_table(spark: SparkSession, slots: np.ndarray, blocks: np.ndarray, seed: int) -> DataFrame:
    """Every slot of the mix with the block it takes; ``slots`` and ``blocks`` have a number for each source."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shards = batch.column(0).to_numpy()
            for shard, before, counts in draw_shards(slots, SHARD_SLOTS, seed, int(shards[0]), int(shards[-1]) + 1):
                source = np.repeat(np.arange(len(counts)), counts)
                slot = np.arange(len(source))
                number = slot + np.repeat(before - (np.cumsum(counts) - counts), counts)
                turn, block = np.divmod(number, blocks[source])
                starts = np.flatnonzero(np.diff(source, prepend=-1) | np.diff(turn, prepend=-1))
                for start, end in zip(starts, [*starts[1:], len(source)]):
                    key = int(source[start]) * 1000 + int(turn[start])
                    block[start:end] = permute(block[start:end], int(blocks[source[start]]), key)
                columns = [np.full(len(source), shard), slot, source, turn, block]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_SLOT_NAMES)

    # The numbers of a batch follow each other, so each task splits its way down to its own shards only.
    shards = spark.range(-(-int(slots.sum()) // SHARD_SLOTS))
    return shards.mapInArrow(rows, ", ".join(f"{n} long" for n in _SLOT_NAMES))


@dataclass
class Mix:
    """A drawn mix: ``rows`` is the input with a row number, ``sources`` a row for each source."""

    rows: DataFrame
    sources: DataFrame
    #: Which words of which row each slot holds: row, pass, shard, slot, first_word, n_words.
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    block_words: int = BLOCK_WORDS,
    keep: list[str] | None = None,
    seed: int = 17,
) -> Mix:
    """Draw a mix of ``share`` times all words of ``docs``.

    Sources in code-point order, null last, take ``weights`` in turn. A null or
    blank text has no words and gives nothing. Every row counts as a document of its
    own, whatever its other columns hold. ``keep`` names the columns to carry
    along (all by default).
    """
    spark = docs.sparkSession
    kept = docs.select(*(F.col(c) for c in (docs.columns if keep is None else keep)))
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    # Maps have no hash. The order must not hang on how the input is split, as row numbers do.
    hashed = [docs[f.name] for f in kept.schema if "map<" not in f.dataType.simpleString()]
    named = docs.select(
        F.struct(*(docs[c] for c in kept.columns)).alias("document"),
        docs[source_col].alias("source"),
        size.alias("size"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(docs[text_col], *hashed).alias("order"),
    )
    rows = stored(named, "mix-documents")
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share, MAX_PASSES)
    blocks = np.array([-(-n // block_words) for n in sizes], np.int64)
    slots = np.array([round(t / n * b) if n else 0 for t, n, b in zip(wanted, sizes, blocks.tolist())], np.int64)
    sources = spark.createDataFrame(
        [(r["source"], i, n, float(t)) for i, (r, n, t) in enumerate(zip(found, sizes, wanted))],
        "source string, source_number long, source_size long, target double",
    )
    taken = _slot_table(spark, slots, blocks, seed)
    numbered = rows.select("row", "order", "source", "size").filter("size > 0")
    numbered = numbered.join(
        sources.select(F.col("source").alias("__source"), "source_number"),
        F.col("source").eqNullSafe(F.col("__source")),
    ).select("row", "order", "source_number", "size")
    placed = running_start(numbered, "source_number", "order", "size", across_groups=False, start="start", row="row")
    end = F.col("start") + F.col("size")
    parts = placed.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    ).select(
        "row",
        "source_number",
        "block",
        (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first_word"),
        (F.least(end, (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)).alias(
            "n_words"
        ),
    )
    # Each of the few shard numbers becomes many slots, which Spark cannot foresee; it would broadcast them.
    pieces = parts.join(taken.hint("merge"), ["source_number", "block"]).drop("source_number", "block")
    return Mix(rows, sources, pieces)


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text from the first to the last word of each span (first word, number of words), joined by line feeds."""
    joined: list[list[int]] = []
    for first, count in sorted(spans):
        if joined and joined[-1][1] == first:
            joined[-1][1] += count
        else:
            joined.append([first, first + count])
    at = [m.span() for m in regex.finditer(WORD, text)]
    return "\n".join(text[at[low][0] : at[high - 1][1]] for low, high in joined)


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as documents: for each pass over a document, one row with the words taken in it.

    Columns other than the text are repeated. ``options`` are those of :func:`mix_sources`.
    """
    mixed = mix_sources(docs, text_col, source_col, **options)
    spans = mixed.pieces.groupBy("row", "pass").agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    joined = mixed.rows.join(spans, "row")
    whole = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["n_words"]) == F.col("size")
    at = docs.columns.index(text_col)
    text = F.col("document")[docs.columns[at]]
    flat = joined.select(text.alias("text"), F.when(~whole, F.col("spans")).alias("spans"), "document")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                t if s is None else _cut(t, [(x["first_word"], x["n_words"]) for x in s])
                for t, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[2:]], names=names)

    others = [F.col("document")[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if i != at]
    slim = flat.select("text", "spans", *others)
    schema = slim.drop("spans").schema
    names = schema.names
    order = [f"c{i}" if i != at else "text" for i in range(len(docs.columns))]
    return slim.mapInArrow(cut, schema).select(*order).toDF(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the whole ``documents`` table takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, keep=["doc_id"])
    taken = mixed.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    sources = mixed.sources.withColumnRenamed("source", "__source")
    return (
        mixed.rows.join(taken, "row", "left")
        .join(sources, F.col("source").eqNullSafe(F.col("__source")))
        .select(
            F.col("document.doc_id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )
    )
