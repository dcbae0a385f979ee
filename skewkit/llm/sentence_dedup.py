"""Removing passages that occur in several documents, by sliding spans of sentences.

Every text is cut into sentences, and those of more than ``LONG_SENTENCE`` words into
pieces where their words decide. A span is the shortest run of at least two sentences and ``SPAN_WORDS`` words that
starts or ends at a sentence, so a shared passage is covered up to both its ends. Spans are hashed and joined over the whole corpus. The first
occurrence of a span, that in the document with the least id, stays; sentences covered by
any other occurrence are removed.

Copies of a span inside one document are found where the text is read, so a document sends
each span once. Spans are dealt out in ranges of (span, document), so one that very many
documents share lies across several ranges. In order, every occurrence but a span's first
follows another one; only the first span of a range needs a look at the range before.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.stored import stored

SPAN_WORDS = 20
LONG_SENTENCE = 12
WINDOW = 8
#: Bytes of a span's hash: few enough to shuffle, and different spans of 100 TB of text still have different ones.
HASH_BYTES = 12
#: Scripts written without blanks, by how many characters make a word on average.
_CHARACTERS = {
    2: "぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff",
    4: "฀-໿က-႟ក-៿",
}
_UNSPACED = "".join(_CHARACTERS.values())
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_SPACED_WORD = re.compile(rf"[^\s{_UNSPACED}]+")
_SHARES = [(1 / n, re.compile(f"[{characters}]")) for n, characters in _CHARACTERS.items()]
_WORD = re.compile(r"\S+\s*")
_WORD_OR_CHARACTER = re.compile(rf"(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)\s*")
#: Marks before white space, a line's end, and marks that need no blank after them.
_MARKS, _FULL_MARKS = ".!?…։؟۔।॥።፧፨", "。！？｡။។៕"
_END = re.compile(
    rf"[{_MARKS}{_FULL_MARKS}\n](?:(?<=[{_MARKS}])\s+|(?<=\n)\s*"
    rf"|(?<=[{_FULL_MARKS}])[{_FULL_MARKS}」』”’）]*\s*)"
)


def _size(part: str) -> float:
    """The number of words, those of scripts without blanks estimated from their characters."""
    if part.isascii() or not _ANY_UNSPACED.search(part):
        return len(part.split())
    return len(_SPACED_WORD.findall(part)) + sum(share * len(found.findall(part)) for share, found in _SHARES)


def _pieces(sentence: str) -> list[str]:
    """A long sentence cut after every word whose hash is the least of some ``WINDOW`` words in a row.

    Of equal ones the last counts. Only the words around a cut decide on it, so a passage is
    cut alike wherever it stands, but for its ends.
    """
    if sentence.isascii() or not _ANY_UNSPACED.search(sentence):
        units, words = _WORD.findall(sentence), sentence.lower().split()
    else:
        units = _WORD_OR_CHARACTER.findall(sentence)
        words = [u.strip().lower() for u in units]
    ends = list(accumulate(map(len, units), initial=len(sentence) - len(sentence.lstrip())))
    marks = list(map(zlib.crc32, map(str.encode, words)))
    out, start, least, mark = [], 0, -1, 0
    for last in range(WINDOW - 1, len(marks)):
        if least > last - WINDOW:
            if marks[last] > mark:
                continue
            least, mark = last, marks[last]
        else:
            near = marks[last - WINDOW + 1 : last + 1]
            mark = min(near)
            least = last - near[::-1].index(mark)
        out.append(sentence[start : ends[least + 1]])
        start = ends[least + 1]
    return [*out, sentence[start:]] if start < len(sentence) else out


def sentences(text: str) -> list[str]:
    """The text's sentences, long ones in pieces; joined together they are the text."""
    out, start = [], 0
    for end in [*(m.end() for m in _END.finditer(text, len(text) - len(text.lstrip()))), len(text)]:
        if start < end:
            sentence = text[start:end]
            out += _pieces(sentence) if _size(sentence) > LONG_SENTENCE else [sentence]
            start = end
    return out


def _runs(sizes: list[float]) -> list[tuple[int, int]]:
    """(start, end) of the shortest long enough run from each sentence on and up to each sentence."""
    found, end, size = set(), 0, 0
    for start in range(len(sizes)):
        while end < len(sizes) and (size < SPAN_WORDS or end < start + 2):
            size += sizes[end]
            end += 1
        if size < SPAN_WORDS or end < start + 2:
            break
        found.add((start, end))
        size -= sizes[start]
    start, size = 0, 0
    for end, own in enumerate(sizes, 1):
        size += own
        while size - sizes[start] >= SPAN_WORDS and end - start > 2:
            size -= sizes[start]
            start += 1
        if size >= SPAN_WORDS and end - start >= 2:
            found.add((start, end))
    return sorted(found)


def spans(parts: list[str]) -> list[tuple[bytes, int, int]]:
    """(hash, start, end) of every span of the sentences, in order."""
    words = [part.lower().split() for part in parts]
    joined = [" ".join(w).encode() for w in words]
    plain = not _ANY_UNSPACED.search("".join(parts))
    runs = _runs([len(w) for w in words] if plain else [_size(part) for part in parts])
    whole, at = b" ".join(joined), [0, *accumulate(len(j) + 1 for j in joined)]
    digest = xxhash.xxh3_128_digest
    return [(digest(whole[at[start] : at[end] - 1])[:HASH_BYTES], start, end) for start, end in runs]


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, spans, sentences): the distinct hashes of each text, one after the other, and its number of sentences.

    The number is null if the text repeats a span of its own.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            own, counts = [], []
            for text in batch.column(1).to_pylist():
                parts = sentences(text or "")
                found = spans(parts)
                distinct = {h for h, _, _ in found}
                own.append(b"".join(distinct))
                counts.append(len(parts) if len(distinct) == len(found) else None)
            columns = [batch.column(0), pa.array(own, pa.binary()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "spans", "sentences"])


def _later_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ordered rows (span, id), those that follow a lower id with the same span.

    The first rows of the first and of the last span are returned as well, marked as
    ``border``: their span may have begun in, or go on to, another range.
    """

    def rows(own: pa.Array, ids: np.ndarray, border: bool) -> pa.RecordBatch:
        marks = pa.array(np.full(len(ids), border))
        return pa.RecordBatch.from_arrays([own, pa.array(ids, pa.int64()), marks], names=["span", "id", "border"])

    current: tuple[bytes, int] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        own, ids = batch.column(0), batch.column(1).to_numpy()
        flat = np.frombuffer(b"".join(own.to_pylist()), np.uint32).reshape(len(ids), -1)
        new = np.ones(len(ids), bool)
        new[1:] = (flat[1:] != flat[:-1]).any(axis=1)
        if current is None:
            yield rows(own.slice(0, 1), ids[:1], True)
        elif current[0] == own[0].as_py():
            new[0] = False
        firsts = np.concatenate([[current[1] if current else 0], ids[new]])[np.cumsum(new)]
        later = ids != firsts
        yield rows(own.filter(pa.array(later)), ids[later], False)
        current = own[-1].as_py(), int(firsts[-1])
    if current is not None:
        yield rows(pa.array([current[0]], pa.binary()), np.array([current[1]]), True)


def _text_spans(texts: DataFrame) -> DataFrame:
    """(id, spans, sentences) of texts (id, text), stored."""
    return stored(texts.mapInArrow(_span_rows, "id long, spans binary, sentences long"), "spans")


def _repeated_spans(found: DataFrame) -> DataFrame:
    """(document, repeated): for the result of :func:`_text_spans`, what each document shares with one of a lower id."""
    each = found.filter("length(spans) > 0").select("id", "spans", F.explode(F.expr(f"sequence(0, length(spans) div {HASH_BYTES} - 1)")).alias("at"))
    one = F.expr(f"substring(spans, at * {HASH_BYTES} + 1, {HASH_BYTES})")
    ordered = each.select(one.alias("span"), "id").repartitionByRange("span", "id")
    later = ordered.sortWithinPartitions("span", "id").mapInArrow(_later_rows, "span binary, id long, border boolean")
    later = stored(later, "repeated-spans")
    borders = later.filter("border").select("span", "id")
    firsts = borders.groupBy("span").agg(F.min("id").alias("first"))
    across = borders.join(firsts, "span").filter("id > first").select("span", "id")
    both = later.filter("not border").select("span", "id").unionByName(across)
    return both.groupBy(F.col("id").alias("document")).agg(F.collect_set("span").alias("repeated"))


def _without(text: str, repeated: set[bytes]) -> tuple[str, int, int]:
    """(what stays of the text, its sentences, those removed)."""
    parts, seen, covered = sentences(text), {}, 0
    kept = [True] * len(parts)
    for span, start, end in spans(parts):
        if span in repeated or span in seen:
            # A copy that overlaps the first occurrence takes nothing from it.
            for i in range(max(start, covered, seen.get(span, 0)), end):
                kept[i] = False
            covered = max(covered, end)
        seen.setdefault(span, end)
    gone = kept.count(False)
    return ("".join(p for p, k in zip(parts, kept) if k) if gone else text), len(parts), gone


def drop_repeated_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and the columns ``sentences`` and ``removed`` added.

    A null text counts as empty and stays null. A document that repeats another wholly
    keeps its row with an empty text. Rows that repeat an id are one document, treated
    alike. A row without an id loses only what it repeats itself, and no other row loses
    anything to it.
    """
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    texts = plain.select(F.col(f"c{id_at}").cast("long").alias("id"), F.col(f"c{text_at}").alias("text"))
    found = _text_spans(texts.filter("id is not null"))
    # A document that repeats nothing, of its own or of others, stays whole and is not taken apart again.
    # Rows that share an id may have different texts.
    known = F.when(F.count(F.lit(1)) == 1, F.max("sentences")).alias("known")
    facts = found.groupBy(F.col("id").alias("document")).agg(known).join(_repeated_spans(found), "document", "left")
    joined = plain.join(facts, F.col(f"c{id_at}") == F.col("document"), "left").drop("document")
    schema = plain.withColumns({"sentences": F.lit(0).cast("long"), "removed": F.lit(0).cast("long")}).schema
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, known, repeated = batch.columns
            texts, known = batch.column(text_at).to_pylist(), known.to_pylist()
            left = [
                (t, known[i], 0)
                if known[i] is not None and not repeated[i].is_valid
                else _without(t or "", set(repeated[i].as_py() or ()))
                for i, t in enumerate(texts)
            ]
            columns[text_at] = pa.array([None if t is None else x[0] for t, x in zip(texts, left)], pa.string())
            counts = [pa.array([x[i] for x in left], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names=names)

    return joined.mapInArrow(cut, schema).toDF(*docs.columns, "sentences", "removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of the ``documents`` table without the passages that an earlier document has."""
    return drop_repeated_sentences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
