"""Fingerprints estimate the generalised Jaccard similarity of word-run counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skewkit.llm.fingerprints import SAMPLES, fingerprints, likeness


def runs(text: str) -> Counter:
    words = text.split()
    return Counter(" ".join(words[i : i + 3]) for i in range(len(words)))


def similarity(a: str, b: str) -> float:
    one, other = runs(a), runs(b)
    return (one & other).total() / (one | other).total()


@pytest.mark.parametrize("samples", [SAMPLES, 192])
def test_agreement_is_the_generalised_jaccard_similarity(spark, samples):
    # Every pair of texts has words of its own, so the pairs' estimates are independent.
    rng, rows = random.Random(2), []
    for i in range(300):
        own = [f"{i}-{n}" for n in range(12)]
        words = rng.choices(own, k=80)
        other = words[: rng.randint(0, 80)]
        rows.append((i, " ".join(words), " ".join(other + rng.choices(own, k=80 - len(other) + rng.randint(0, 60)))))
    docs = spark.createDataFrame(rows, "id long, a string, b string")
    marked = fingerprints(docs, "id", {"a": "x", "b": "y"}, samples)
    marked = marked.select("id", likeness(F.col("x"), F.col("y"), samples).alias("found"))
    found = {r["id"]: r["found"] for r in marked.collect()}
    expected = {i: similarity(a, b) for i, a, b in rows}
    errors = [found[i] - s for i, s in expected.items()]
    # The samples of a pair agree independently, each with the similarity as its probability.
    variance = sum(s * (1 - s) for s in expected.values()) / samples
    assert abs(sum(errors)) < 4 * variance**0.5
    assert 0.7 * variance < sum(e * e for e in errors) < 1.4 * variance


def test_one_inserted_word_changes_little_in_any_script(spark):
    # Made-up sentences.
    texts = [
        "THE OLD SHIP LEFT PORT WITH FORTY MEN ON BOARD BUT NOT ONE OF THEM KNEW HOW FAR IT WOULD GO",
        "Старый корабль вышел из порта рано утром и никто из команды не знал куда он идёт под этим ветром",
        "那艘旧船清晨离开港口船上有四十个人但是没有一个人知道它要开往哪里也不知道风向会不会改变",
    ]
    words = ["NOW ", "Вот ", "今"]
    docs = spark.createDataFrame([(i, t, w + t) for i, (t, w) in enumerate(zip(texts, words))], "id long, a string, b string")
    marked = fingerprints(docs, "id", {"a": "x", "b": "y"}, samples=96)
    found = [r[0] for r in marked.select(likeness(F.col("x"), F.col("y"), 96)).collect()]
    assert len(found) == 3 and min(found) > 0.75


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "One", "é é", "x " * 200_000, " x" * 200_000]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "key long, text string, number string")
    found = {r["key"]: r["code"] for r in fingerprints(docs, "key", {"text": "code"}).collect()}
    assert len(found) == 8 and {len(f) for f in found.values()} == {24 * 8}
    assert found[0] == found[1] == found[2] != found[3] != found[4] and found[6] == found[7]
    assert fingerprints(docs.limit(0), "key", {"text": "code"}).collect() == []
