"""Document fingerprints by consistent weighted sampling, in DataFrame expressions alone.

A text is a set of weighted terms: every word with the two after it, weighted by how often
they occur. In scripts without blanks, every character begins a term of up to three
characters. So an edit changes the terms it touches and no others.

For each of ``SAMPLES`` samples, every term draws two gamma
variates and a uniform one from a hash of the term and the sample's number, so all
documents draw the same ones. They place the term's weight on a grid and give the term a
rank; the term of least rank, with its grid point, is the sample. Two documents agree in
a sample with a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 24
#: Samples drawn by one row. More make the generated method too long for the JVM to compile.
_TOGETHER = 8
_DIGITS = 8
#: Characters of scripts without blanks between words.
_UNSPACED = (
    r"฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\x{20000}-\x{3FFFF}"
)
_BLANK = r"\x20\x09-\x0D"
_SPACED_WORD = rf"[^{_BLANK}{_UNSPACED}]+"
_RUN_OR_CHARACTERS = (
    rf"(?=([{_UNSPACED}]{{1,3}}|{_SPACED_WORD}(?:[{_BLANK}]+{_SPACED_WORD}){{0,2}}))(?:[{_UNSPACED}]|{_SPACED_WORD})"
)


def _with_terms(texts: DataFrame) -> DataFrame:
    """One row for each term of the column ``text``, in place of it, with the term's hash; blank texts have one term."""
    # The words are a column of their own, since a lambda would split the text anew for each of them.
    words = F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), f"[{_BLANK}]+")
    runs = F.when(F.col("text").rlike(f"[{_UNSPACED}]"), F.regexp_extract_all("text", F.lit(_RUN_OR_CHARACTERS), F.lit(1)))
    split = texts.withColumns({"words": words, "runs": runs}).drop("text")
    spaced = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    terms = F.coalesce(F.transform("runs", lambda run: F.xxhash64(run)), spaced)
    return split.withColumn("term", F.explode(terms)).drop("words", "runs")


def _samples(terms: DataFrame, by: list[str]) -> DataFrame:
    """Samples ``s0``, ``s1``, ... of number ``turn`` of the weighted terms (term, log_weight) of each group.

    Each is the least rank (upper half of a long) with a digest of its term and grid
    point (lower half). Every step is a projection of its own, so no value is computed
    twice.
    """

    def uniform(i: int, shift: int, width: int) -> Column:
        bits = F.shiftrightunsigned(F.col(f"h{i}"), shift).bitwiseAND(F.lit((1 << width) - 1))
        return (bits + 0.5) * (2.0**-width)

    each = range(_TOGETHER)
    hashed = terms.select("*", *(F.xxhash64("term", "turn", F.lit(i)).alias(f"h{i}") for i in each))
    scaled = hashed.select("*", *((-F.log(uniform(i, 51, 13) * uniform(i, 38, 13))).alias(f"r{i}") for i in each))
    placed = scaled.select(
        "*", *(F.floor(F.col("log_weight") / F.col(f"r{i}") + uniform(i, 26, 12)).alias(f"t{i}") for i in each)
    )
    least = []
    for i in each:
        second = F.log(-F.log(uniform(i, 13, 13) * uniform(i, 0, 13)))
        rank = second - F.col(f"r{i}") * (F.col(f"t{i}") - uniform(i, 26, 12) + 1.0)
        # Ranks lie above -1024; 20 fractional bits keep ties out.
        ordered = F.shiftleft(((rank + 1024.0) * 1048576.0).cast("long"), 32)
        digest = F.xxhash64("term", f"t{i}").bitwiseAND(F.lit(0xFFFFFFFF))
        least.append(F.min(ordered.bitwiseOR(digest)).alias(f"s{i}"))
    return placed.groupBy(*by).agg(*least)


def fingerprints(docs: DataFrame, key: str, texts: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """One row for each value of ``key``, with the fingerprint of each text column under its new name.

    ``texts`` maps text columns to fingerprint columns. A fingerprint is a string of
    ``samples`` codes (a multiple of eight) of eight hexadecimal digits. Equal texts have equal fingerprints; null,
    empty and blank texts share one. ``key`` should be unique: the texts of rows that
    repeat it are fingerprinted together. Input partitioned by ``key`` is not shuffled again.
    """
    columns = [F.struct(F.lit(i).alias("number"), F.col(c).alias("text")) for i, c in enumerate(texts)]
    each = docs.select(F.col(key).alias("key"), F.explode(F.array(*columns)).alias("one"))
    split = _with_terms(each.select("key", "one.number", F.coalesce("one.text", F.lit("")).alias("text")))
    counted = split.groupBy("key", "number", "term").agg(F.count(F.lit(1)).alias("n"))
    # Texts of one row that hold a term equally often share what it draws.
    shared = counted.groupBy("key", "term", "n").agg(F.sum(F.expr("shiftleft(1, number)")).alias("texts"))
    weighted = shared.select("key", "texts", "term", F.log("n").alias("log_weight"))
    turns = range(samples // _TOGETHER)
    drawn = _samples(weighted.withColumn("turn", F.explode(F.array(*map(F.lit, turns)))), ["key", "texts", "turn"])
    numbers = F.filter(F.array(*map(F.lit, range(len(texts)))), lambda i: F.getbit("texts", i) == 1)
    least = [F.min(f"s{i}").alias(f"s{i}") for i in range(_TOGETHER)]
    drawn = drawn.withColumn("number", F.explode(numbers)).groupBy("key", "number", "turn").agg(*least)
    codes = [F.lpad(F.lower(F.hex(F.col(f"s{i}").bitwiseAND(F.lit(0xFFFFFFFF)))), _DIGITS, "0") for i in range(_TOGETHER)]
    coded = drawn.select("key", "number", "turn", F.concat(*codes).alias("code"))
    named = [
        F.concat(*(F.max(F.when((F.col("number") == i) & (F.col("turn") == t), F.col("code"))) for t in turns)).alias(name)
        for i, name in enumerate(texts.values())
    ]
    return coded.groupBy("key").agg(*named).withColumnRenamed("key", key)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of codes in which two fingerprints agree, an estimate of their texts' similarity."""
    same = [(F.substring(a, _DIGITS * i + 1, _DIGITS) == F.substring(b, _DIGITS * i + 1, _DIGITS)) for i in range(samples)]
    return sum((s.cast("int") for s in same), F.lit(0)) / float(samples)
