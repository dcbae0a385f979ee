"""Passages shared by several documents are removed from all but the first."""

from __future__ import annotations

import random

import pytest

from skewkit.llm.sentence_dedup import LONG_SENTENCE, _repeated_spans, _text_spans, drop_repeated_sentences, sentences, spans


def made_up_text(rng: random.Random, words: int) -> str:
    out = [f"w{rng.randrange(10**6)}" + (". " if rng.random() < 0.1 else " ") for _ in range(words)]
    return "".join(out).strip() + ".\n"


def test_sentences_make_up_the_text():
    for text in ["", " ", "a b. c! d\n\n e", "\n a", "x " * 100, "no end", "é? ü!  "]:
        assert "".join(sentences(text)) == text
    pieces = sentences("x " * 100)
    assert len(pieces) >= 9 and all(len(p.split()) <= LONG_SENTENCE for p in pieces)
    assert spans(sentences("a b. c d.")) == []


@pytest.mark.parametrize("script", ["Latin", "Chinese"])
def test_passages_inside_one_sentence_are_found_at_any_offset(spark, script):
    # Made-up words and characters.
    rng = random.Random(8)

    def words(n: int) -> str:
        if script == "Chinese":
            return "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(2 * n))
        return "".join(f"w{rng.randrange(10**6)} " for _ in range(n))

    passage = words(60)
    rows = [(i, words(i) + passage + words(25)) for i in range(30)]
    left = {r[0]: r[1] for r in drop_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left[0] == rows[0][1]
    middle = passage[len(passage) // 3 : -len(passage) // 3]
    assert all(middle not in left[i] and len(left[i]) < len(t) - len(passage) / 2 for i, t in rows[1:])


def test_marks_of_other_scripts_end_sentences():
    assert sentences("你好。再见！「好。」走") == ["你好。", "再见！", "「好。」", "走"]
    assert sentences("क ख। ग घ। ") == ["क ख। ", "ग घ। "]


def test_a_stuttering_text_keeps_its_first_words(spark):
    docs = spark.createDataFrame([(1, "ha " * 200)], "doc_id long, text string")
    assert 20 <= len(drop_repeated_sentences(docs).first()[1].split()) < 60


def test_shared_passages_stay_once(spark):
    rng = random.Random(4)
    passage, rows = made_up_text(rng, 60), []
    for i in range(40):
        before, after = made_up_text(rng, 50), made_up_text(rng, 70)
        rows.append((i, before + passage + after if i % 3 == 1 else before + after, "s"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    found = drop_repeated_sentences(docs)
    assert found.columns == ["doc_id", "text", "removed", "sentences", "removed"]
    left = {r[0]: r[1] for r in found.collect()}
    assert left == {i: t if i % 3 != 1 or i == 1 else t.replace(passage, "") for i, t, _ in rows}


def test_odd_rows(spark):
    rng = random.Random(6)
    text, alone = made_up_text(rng, 80), made_up_text(rng, 30_000)
    rows = [(5, text), (5, text), (7, text), (None, text), (8, None), (9, ""), (10, "Short. Short. Short."), (11, alone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r[0], r[1], r[3] > 0) for r in drop_repeated_sentences(docs).collect()}
    same = {(5, text, False), (None, text, False), (8, None, False), (9, "", False), (11, alone, False)}
    assert found == same | {(7, "", True), (10, "Short. Short. Short.", False)}
    assert drop_repeated_sentences(docs.limit(0)).collect() == []


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_spans_equal_brute_force(spark, partitions):
    rng = random.Random(9)
    passages = [made_up_text(rng, 45) for _ in range(3)]
    rows = [(rng.randrange(150), made_up_text(rng, 30) + passages[0] + passages[i % 3]) for i in range(200)]
    first: dict[bytes, int] = {}
    own: dict[int, set[bytes]] = {}
    for i, text in rows:
        for span, _, _ in spans(sentences(text)):
            first[span] = min(i, first.get(span, i))
            own.setdefault(i, set()).add(span)
    expected = {i: {s for s in found if first[s] < i} for i, found in own.items()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = _repeated_spans(_text_spans(spark.createDataFrame(rows, "id long, text string"))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert {r[0]: set(map(bytes, r[1])) for r in found} == {i: s for i, s in expected.items() if s}
