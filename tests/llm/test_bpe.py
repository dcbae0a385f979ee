"""BPE encoding against the tokenizers library, and decoding back."""

from __future__ import annotations

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from skewkit.llm.bpe import ByteBpe, decode_column, encode_column, read_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe(read_vocabulary(PATH))


def test_stored_texts_encode_as_the_library_does(spark, sf0001, library, bpe):
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in bpe.encode(texts)] == expected
    assert [bpe.decode(ids) for ids in expected] == texts


def test_random_text_encodes_as_the_library_does(library, bpe):
    rng = random.Random(3)
    pools = [
        "ab cd\n\t  '.,!0123456789",
        "etaoin shrdlu'",
        "".join(map(chr, range(256))),
        "".join(map(chr, range(0x80, 0x2100))),
        "\x1c\x1d\x1e\x1f\x85\xa0 　 \x0b\x0cx",
        "日本語漢字かな🙂👩‍👩‍👧",
        "!?#$%&*=-_/\\",
    ]
    texts = ["".join(rng.choices(rng.choice(pools), k=rng.randint(1, 60))) for _ in range(20_000)]
    texts += ["".join(rng.choices("".join(pools), k=40)) for _ in range(2_000)]
    texts += ["", "a<|endoftext|>b", "<|endoftext|><|endoftext|> x", "<|endoftext|", "a" * 5000, " " * 3000, "thonederea" * 900]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in bpe.encode(texts)] == expected
    assert [bpe.decode(ids) for ids in expected] == texts


def test_every_assigned_character_splits_as_the_library_does(library, bpe):
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and chr(c).isprintable()]
    texts = [f"a{chr(c)}b 1{chr(c)}!" for c in points[:60_000]]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    differing = [t for t, a, b in zip(texts, bpe.encode(texts), expected) if a.tolist() != b]
    assert differing == []


def test_greedy_proposals_that_are_wrong_are_caught(bpe):
    words = [b" " + w for w in (b"thonederea", b"ingsh", b"ereding", b"tionally", b"unhappiness", b"aaaaaaaaaa")]
    wrong = [w for w in words if bpe.greedy(w) != bpe.merge(w)]
    assert wrong
    assert [ids.tolist() for ids in bpe.encode([w.decode() for w in words])] == [bpe.merge(w) for w in words]


def test_columns_pass_through(spark, bpe):
    rows = [(1, None, "x"), (None, "", None), (2, "Ab c" * 30_000, "y"), (2, "é", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = read_vocabulary(PATH)
    out = decode_column(encode_column(docs, vocabulary), vocabulary)
    assert out.columns == ["doc_id", "text", "ids", "token_ids", "decoded"]
    found = out.collect()
    assert [tuple(r)[:3] for r in found] == rows
    assert [r["decoded"] for r in found] == [t or "" for _, t, _ in rows]
    assert encode_column(docs.limit(0), vocabulary).collect() == []
