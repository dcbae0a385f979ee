"""Quality and toxicity classifiers: held-out accuracy on stored labels, and odd inputs."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pytest

from skewkit.llm.quality import all_features, descend, document_quality, features, fit, fit_labelled, keep_good, score_quality
from skewkit.llm.toxicity import (
    _candidates,
    _text_counts,
    document_toxicity,
    fit_toxicity,
    score_toxicity,
    train,
)


def held_out(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    good = np.array([r["score"] for r in rows if r[label]])
    bad = np.array([r["score"] for r in rows if not r[label]])
    area = (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean()
    return area, np.mean([r["predicted"] == r[label] for r in rows])


@pytest.mark.parametrize("job, label", [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_held_out_documents(spark, sf01, job, label):
    scored = job(spark, sf01).cache()
    area, accuracy = held_out(spark, sf01, scored, label)
    assert area > 0.97 and accuracy > 0.95, (area, accuracy)
    assert scored.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert scored.filter("score < 0 or score > 1 or predicted != cast(score >= 0.3 as int)").isEmpty()


def test_coordinate_descent_separates_separable_rows():
    rows = [np.array([0, 2]), np.array([0]), np.array([1, 2]), np.array([1])]
    values = [np.ones(len(r)) for r in rows]
    weights = descend(rows, values, np.array([1.0, 1.0, -1.0, -1.0]), 3, 10.0, 200)
    assert weights[0] > 0.9 and weights[1] < -0.9 and abs(weights[2]) < 0.2


def test_a_model_is_sent_small_and_arrives_whole():
    # Texts made up for the test.
    rows = all_features(pa.array([f"{word} number {i}" for i in range(40) for word in ("fine", "poor")]))
    model = fit(rows, np.arange(80) % 2 == 0)
    sent = pickle.dumps(model)
    assert len(sent) < model.weights.nbytes / 10
    assert (pickle.loads(sent).scores(rows) == model.scores(rows)).all()


def test_unlabelled_text_may_hold_toxic_text():
    rng = np.random.default_rng(1)
    toxic = np.stack([np.ones(300, bool), rng.random(300) < 0.5], axis=1)
    unlabelled = np.stack([rng.random(3000) < 0.2, rng.random(3000) < 0.5], axis=1)
    rows = np.column_stack([unlabelled, np.ones(3000)])

    def summed(at):
        chance = 1 / (1 + np.exp(-rows @ at.T))
        return chance.mean(axis=0), (chance * (1 - chance)).T @ rows / len(rows)

    *weights, bias = train(toxic, summed, 0.2)[0]
    assert weights[0] + bias > 1 and bias + max(weights[1], 0) < -1


def test_every_unlabelled_text_counts(spark):
    # Made-up texts. One word of the toxic ones is just as common elsewhere.
    rows = [(i, "grim word" if i < 400 else f"grim tale{i}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, docs.filter("doc_id < 30").select("doc_id"), 0.02)
    scores = {r["text"]: r["score"] for r in score_toxicity(docs, model).filter("doc_id in (399, 400)").collect()}
    assert scores["grim word"] > 0.5 > 0.1 > scores["grim tale400"]
    counts = _text_counts(docs.select("text"), _candidates(docs.filter("doc_id < 30"))[0])
    assert sorted(set(counts.tolist())) == [400, 20_000]


def test_shapes_ignore_the_letters_but_see_repeats():
    a, b, c, d, e = features(pa.array(["Abc de, fg.", "Xy zzz, q.", "Abc Abc Abc", None, "ABC!! DE!!"]))
    assert a.tolist() == b.tolist() and a.tolist() != c.tolist() and len(d) == 0 and len(e)


def test_wording_alone_decides_between_texts_of_one_shape(spark):
    # Made-up sentences of equal shape; every second one is advertising.
    rng = np.random.default_rng(3)
    kinds = ["order cheap pills today save money click offer".split(), "river stone winter paper garden letter music table".split()]
    rows = [(i, " ".join(rng.choice(kinds[i % 2], 6, replace=False)) + ".", i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_labelled(docs, docs.filter("doc_id < 300").select("doc_id", "label"))
    found = score_quality(docs, model).filter("doc_id >= 300").collect()
    assert np.mean([(r["score"] > 0.5) == r["label"] for r in found]) > 0.95


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts, one group of them shouting.
    rows = [(i, "Some calm words here." if i % 2 else "LOUD!! WORDS!! HERE!!", i % 2) for i in range(40)]
    rows += [(None, None, None), (50, "", 1), (51, "x" * 300_000, 0), (51, "x" * 300_000, None), (7, "Calm.", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.select("doc_id", docs.score.alias("label"), docs.score.alias("quality"))
    scored = score_quality(docs, fit_labelled(docs, labels))
    assert scored.columns == ["doc_id", "text", "score", "score"] and scored.count() == len(rows)
    left = keep_good(docs, labels)
    assert left.columns == docs.columns and {1, 3} <= {r["doc_id"] for r in left.collect()}
    assert not {0, 2} & {r["doc_id"] for r in left.collect()}
    none = labels.limit(0)
    assert keep_good(docs, none).count() == len(rows) and keep_good(docs.limit(0), none).collect() == []
    loud = fit_toxicity(docs, labels.filter("label = 0").select("doc_id"), 0.5)
    assert score_toxicity(docs, loud).count() == len(rows)
    unknown = score_toxicity(docs, fit_toxicity(docs, none.select("doc_id"), 0.2)).toDF("a", "b", "c", "d")
    assert {round(r["d"], 6) for r in unknown.collect()} == {0.2}
