"""Byte-level BPE encoding by speculation and verification, and decoding.

BPE applies merges in the order they were learnt, which is slow word by word.
Instead, a greedy longest match proposes the tokens of every new word, and a
vectorised check tests all adjacent pairs of proposed tokens at once: a sequence is
the word's BPE encoding exactly when no merge could ever cross the border of any
of its neighbouring tokens. Only words with a failing pair are merged step by step.

The vocabulary file is read once on the driver and sent to the tasks (a few MB).
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE splits text into words, and the white space of that pattern.
WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for texts of Latin-1 characters without ``UNUSUAL`` ones, in the faster standard module.
LATIN_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
#: Separators that only one module counts as white space, numbers that are not digits, and other scripts.
UNUSUAL = "[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0100-\U0010ffff]"
#: Words a task remembers; the memory is emptied when it is full.
MEMORY_WORDS = 1_000_000
_NEVER = 1 << 40
_LONG_WORD = 64


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary with its merges and special tokens."""

    def __init__(self, content: str) -> None:
        """``content`` is the text of a ``tokenizer.json`` file."""
        config = json.loads(content)
        byte_of = _byte_symbols()
        spell = {s: bytes(byte_of[c] for c in s) for s in config["model"]["vocab"]}
        self.ids = {spell[s]: i for s, i in config["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.spelling = [b""] * size
        for spelled, i in self.ids.items():
            self.spelling[i] = spelled
        for text, i in self.special.items():
            self.spelling[i] = text.encode()
        self.longest = max(map(len, self.ids))
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        # made_at: when a token is first made by a merge; left, right: the tokens it is made of.
        self.made_at = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, merge in enumerate(config["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, made = self.ids[spell[a]], self.ids[spell[b]], self.ids[spell[a] + spell[b]]
            self.rank.setdefault((x, y), (rank, made))
            if self.made_at[made] < 0:
                self.made_at[made], self.left[made], self.right[made] = rank, x, y
        keys = sorted((x << 32 | y, rank) for (x, y), (rank, _) in self.rank.items())
        self._pair_keys = np.array([k for k, _ in keys] or [-1], np.int64)
        self._pair_ranks = np.array([r for _, r in keys] or [0], np.int64)
        split = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._special = regex.compile(f"({split})") if split else None
        self._words, self._latin_words, self._unusual = regex.compile(WORD), re.compile(LATIN_WORD), re.compile(UNUSUAL)
        self._known: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self._known.clear()
        self._tokens, self._ends, self._used = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0

    def words(self, text: str) -> list[str]:
        """The text cut into words and special tokens."""
        find = (self._words if self._unusual.search(text) else self._latin_words).findall
        if self._special is None or not self._special.search(text):
            return find(text)
        out: list[str] = []
        for part in self._special.split(text):
            out += [part] if part in self.special else find(part)
        return out

    def greedy(self, word: bytes) -> list[int]:
        """Tokens of ``word`` by taking the longest one that fits, again and again."""
        out, at, ids = [], 0, self.ids
        while at < len(word):
            end = min(len(word), at + self.longest)
            while word[at:end] not in ids:
                end -= 1
            out.append(ids[word[at:end]])
            at = end
        return out

    def merge(self, word: bytes) -> list[int]:
        """Tokens of ``word`` by applying the merges one by one, the earliest learnt and then leftmost first."""
        parts = [self.ids[word[i : i + 1]] for i in range(len(word))]
        if len(parts) > _LONG_WORD:
            return self._merge_long(parts)
        rank, none = self.rank, (_NEVER, 0)
        ranks = [rank.get(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best is none:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank.get((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank.get((parts[i], parts[i + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a heap of possible merges, for words of any length."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(*self.rank[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.rank]
        heap = [(rank, i, made, a, b) for rank, made, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, made, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = made, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (pair := (parts[left], parts[right])) in self.rank:
                    heapq.heappush(heap, (self.rank[pair][0], left, self.rank[pair][1], *pair))
        return [t for t in parts if t >= 0]

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == key, self._pair_ranks[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each token of ``a`` can stand before that of ``b`` in a BPE encoding.

        The two are taken apart in the reverse order of their merges. If at some
        moment the parts at the border could merge earlier than both sides' next
        merges, BPE would have joined them across the border.
        """
        a, b = a.copy(), b.copy()
        fine, open_pairs = np.ones(len(a), bool), np.arange(len(a))
        before_a, before_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(open_pairs):
            x, y = a[open_pairs], b[open_pairs]
            rank = self._merge_rank(x, y)
            # On a tie BPE merges from the left, so the left token's own merge comes first.
            crossed = (rank < before_a[open_pairs]) & (rank <= before_b[open_pairs]) & (rank < _NEVER)
            fine[open_pairs[crossed]] = False
            made_x, made_y = self.made_at[x], self.made_at[y]
            going = ~crossed & ((made_x >= 0) | (made_y >= 0))
            open_pairs, x, y = open_pairs[going], x[going], y[going]
            made_x, made_y = made_x[going], made_y[going]
            from_left = made_x > made_y
            left, right = open_pairs[from_left], open_pairs[~from_left]
            before_a[left], a[left] = made_x[from_left], self.right[x[from_left]]
            before_b[right], b[right] = made_y[~from_left], self.left[y[~from_left]]
        return fine

    def _learn(self, words: list[str]) -> None:
        """Encode and remember words not seen before."""
        spelled = [w.encode() for w in words]
        proposed = [[self.special[w]] if w in self.special else self.greedy(s) for w, s in zip(words, spelled)]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        fine = self.compatible(flat[inside], flat[inside + 1])
        for i in np.unique(owner[inside[~fine]]).tolist():
            proposed[i] = self.merge(spelled[i])
        flat = np.fromiter(chain.from_iterable(proposed), np.int32)
        ends = self._used + np.cumsum(np.fromiter(map(len, proposed), np.int64, len(proposed)))
        number = len(self._known)
        while self._used + len(flat) > len(self._tokens):
            self._tokens = np.concatenate([self._tokens, np.zeros_like(self._tokens)])
        while number + len(ends) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._tokens[self._used : self._used + len(flat)] = flat
        self._ends[number + 1 : number + 1 + len(ends)] = ends
        self._used += len(flat)
        self._known.update(zip(words, range(number, number + len(words))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        if len(self._known) > MEMORY_WORDS:
            self._forget()
        split = [self.words(t) for t in texts]
        fresh = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self._known]
        if fresh:
            self._learn(fresh)
        out = []
        for words in split:
            number = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
            begin = self._ends[number]
            sizes = self._ends[number + 1] - begin
            ends = np.cumsum(sizes)
            shift = np.repeat(begin - ends + sizes, sizes)
            out.append(self._tokens[shift + np.arange(len(shift))])
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a token sequence; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", errors="replace")


_LOADED: dict[str, ByteBpe] = {}


def _bpe(content: str) -> ByteBpe:
    """The vocabulary, parsed once in each Python process."""
    if content not in _LOADED:
        _LOADED[content] = ByteBpe(content)
    return _LOADED[content]


#: Texts encoded together: bounds the memory for words and tokens.
_TOGETHER = 256


def read_vocabulary(path: str) -> str:
    """The text of a ``tokenizer.json`` file of a byte-level BPE tokenizer."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as ``array<int>`` in a new last column.

    ``vocabulary`` is what :func:`read_vocabulary` returns. A null or empty text
    has no tokens. Special tokens that stand in a text get their own id; none is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    at = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, _TOGETHER):
                batch = whole.slice(start, _TOGETHER)
                ids = bpe.encode([t or "" for t in batch.column(at).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*schema.names])

    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    schema = plain.withColumn("ids", F.array(F.lit(0))).schema
    return plain.mapInArrow(encode, schema).toDF(*docs.columns, ids_col)


def decode_column(docs: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each token sequence in a new last column; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    at = docs.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, _TOGETHER):
                batch = whole.slice(start, _TOGETHER)
                texts = [bpe.decode(ids or []) for ids in batch.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*schema.names])

    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    schema = plain.withColumn("text", F.lit("")).schema
    return plain.mapInArrow(decode, schema).toDF(*docs.columns, text_col)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the text decoded from them."""
    encoded = encode_column(docs.select("doc_id", "text"), vocabulary).drop("text")
    return decode_column(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token digests of the whole ``documents`` table.

    Without ``vocabulary_path`` the vocabulary is ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(path))
