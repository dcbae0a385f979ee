"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic documents are used as labels; all other text is unlabelled and
may be toxic too. With a class prior ``p`` the risk of calling unlabelled text clean is
corrected by what toxic text contributes to it::

    p * loss(toxic, +) + max(0, loss(unlabelled, -) - p * loss(toxic, -))

A negative corrected part means over-fitting; the step then goes the other way. Several
linear classifiers, each trained in numpy on its own share of the unlabelled text, vote by
their mean score.

Features are whole words and word beginnings of four to six bytes, so a stem counts
with any ending. Those most over-represented in toxic texts are kept. Only the confirmed
toxic documents are a bounded sample. How common a feature usually is, and the unlabelled
part of the risk with its gradient in every step, are summed up over all unlabelled
documents where they lie; the driver sees the sums alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.labelled import drawn, fold, with_texts
from skewkit.llm.stored import stored
from skewkit.llm.words import NOT_LETTERS, mix, word_hashes

#: Confirmed toxic documents used, at most.
MAX_TOXIC = 4_000
CLASSIFIERS = 3
MAX_FEATURES = 1_000
#: Steps of the training; each reads the features of all unlabelled documents once.
STEPS = 30
THRESHOLD = 0.3
_PREFIXES = (None, 4, 5, 6)
_TABLE_BITS = np.uint64(44)
_SLICE = 256
#: Sums are exchanged as whole numbers of this unit, so their order cannot change them.
_UNIT = 2.0**-48


def _codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, offsets) of the texts' words, then of their beginnings of each length."""
    for number, prefix in enumerate(_PREFIXES):
        hashes, at = word_hashes(texts, NOT_LETTERS, prefix)
        yield mix(hashes + np.uint64(number)), at


def _found(wanted: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, number) once for each of the ``wanted`` codes, in ascending order, that a text contains."""
    pairs = [np.zeros(0, np.int64)]
    if len(wanted):
        likely = np.zeros(1 << 20, bool)
        likely[wanted >> _TABLE_BITS] = True
        for codes, at in _codes(texts):
            where = np.flatnonzero(likely[codes >> _TABLE_BITS])
            number = np.minimum(np.searchsorted(wanted, codes[where]), len(wanted) - 1)
            same = wanted[number] == codes[where]
            text = np.searchsorted(at, where[same], side="right") - 1
            pairs.append(text * len(wanted) + number[same])
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(wanted), 1))


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


@dataclass
class ToxicityModel:
    """The chosen features' codes in ascending order, and each classifier's weights and, last, bias."""

    codes: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The classifiers' mean probability that each text is toxic."""
        out = [np.zeros(0)]
        for start in range(0, len(texts), _SLICE):
            part = texts.slice(start, _SLICE)
            text, number = _found(self.codes, part)
            margins = [np.bincount(text, w[number], len(part)) + w[-1] for w in self.weights]
            out.append(_chance(np.array(margins)).mean(axis=0))
        return np.concatenate(out)


def train(
    toxic: np.ndarray,
    unlabelled: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    prior: float,
    classifiers: int = 1,
    steps: int = STEPS,
) -> np.ndarray:
    """Weights and, last, bias of each linear classifier, a row each, that minimise the non-negative risk, by Adam.

    ``toxic`` has a row for each toxic text and a column for each feature. For such weights
    ``unlabelled`` gives each classifier's mean chance over its unlabelled texts, and the
    gradient of that mean.
    """
    own = np.column_stack([toxic, np.ones(len(toxic))]).astype(float)
    at = np.zeros((classifiers, own.shape[1]))
    at[:, -1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        # The sigmoid loss of calling a text clean is its chance; of calling it toxic, one minus that.
        chance = _chance(own @ at.T)
        pull = (chance * (1 - chance)).T @ own / len(own)
        usual, gradient = unlabelled(at)
        negative = (usual < prior * chance.mean(axis=0))[:, None]
        gradient = np.where(negative, prior * pull - gradient, gradient - 2 * prior * pull)
        gradient[:, :-1] += 1e-5 * at[:, :-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        rate = 0.6 * (1 - (step - 1) / steps)
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def _candidates(toxic: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes that at least three of the toxic texts contain, in ascending order, and in how many."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes = np.unique(np.concatenate([codes for codes, _ in _codes(batch.column(0).slice(i, 1))]))
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], names=["code"])

    counts = toxic.select("text").mapInArrow(own, "code long").groupBy("code").count().filter("count >= 3").toArrow()
    codes, n = (counts.column(i).to_numpy() for i in range(2))
    order = np.argsort(codes.view(np.uint64))
    return codes.view(np.uint64)[order], n[order]


def _text_counts(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many of all ``texts`` each of the wanted codes occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                number = _found(shared.value, batch.column(0).slice(start, _SLICE))[1]
                total += np.bincount(number, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["number", "n"])

    sums = texts.mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(wanted), np.int64)
    out[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return out


def _feature_rows(texts: DataFrame, codes: np.ndarray) -> DataFrame:
    """(share, features) of every text: the classifier it serves, and the numbers of the chosen codes in it."""
    shared = texts.sparkSession.sparkContext.broadcast(codes)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                text, number = _found(shared.value, part.column(1))
                at = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(number.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["share", "features"])

    return texts.mapInArrow(rows, "share int, features array<int>")


def _unlabelled_part(rows: DataFrame, sizes: np.ndarray, width: int) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The function :func:`train` asks for, summed up over all stored feature rows."""

    def summed(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(at), width + 2))
            for batch in batches:
                lists = batch.column(1)
                share = batch.column(0).to_numpy()
                number, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
                text = np.repeat(np.arange(len(share)), lengths)
                chance = _chance(np.bincount(text, at[share[text], number], len(share)) + at[share, -1])
                slope = chance * (1 - chance)
                total[:, :width] += np.bincount(share[text] * width + number, slope[text], len(at) * width).reshape(-1, width)
                total[:, width] += np.bincount(share, slope, len(at))
                total[:, width + 1] += np.bincount(share, chance, len(at))
            units = np.rint(total / sizes[:, None] / _UNIT).astype(np.int64).ravel()
            where = np.flatnonzero(units)
            yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(units[where])], names=["place", "units"])

        table = rows.mapInArrow(sums, "place long, units long").groupBy("place").agg(F.sum("units").alias("units")).toArrow()
        out = np.zeros(len(at) * (width + 2))
        out[table.column(0).to_numpy()] = table.column(1).to_numpy() * _UNIT
        out = out.reshape(len(at), width + 2)
        return out[:, -1], out[:, :-1]

    return summed


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_toxic: int = MAX_TOXIC,
) -> ToxicityModel:
    """Learn from the documents named in ``toxic_ids`` (its first column) and from all of ``docs`` as unlabelled text.

    ``prior`` is the share of toxic documents among all. At most ``max_toxic`` confirmed
    documents are used. Without toxic ones every text scores ``prior``. A null text counts as empty.
    """
    prior = min(max(prior, 1e-3), 0.999)
    none = ToxicityModel(np.zeros(0, np.uint64), np.array([[np.log(prior / (1 - prior))]]))
    confirmed = toxic_ids.select(F.col(toxic_ids.columns[0]).alias("__key")).filter("__key is not null")
    toxic = stored(with_texts(drawn(confirmed, max_toxic, 21), docs, id_col, text_col).select("text"), "toxic-texts")
    share = F.pmod(F.xxhash64(F.lit(5), F.col(id_col)), F.lit(CLASSIFIERS)).cast("int").alias("share")
    texts = docs.select(share, F.col(text_col).alias("text"))
    n_toxic = toxic.count()
    if not n_toxic:
        return none
    codes, own = _candidates(toxic)
    others, total = _text_counts(texts.select("text"), codes), docs.count()
    usual = (others + 1) / (total + 2)
    excess = (own / n_toxic - usual) / np.sqrt(usual / n_toxic)
    best = np.lexsort([codes, -excess])[:MAX_FEATURES]
    codes = np.sort(codes[best[excess[best] > 3]])
    rows = stored(_feature_rows(texts, codes), "text-features")
    sizes = {r["share"]: r["count"] for r in rows.groupBy("share").count().collect()}
    known = _feature_rows(toxic.select(F.lit(0).alias("share"), "text"), codes).toArrow().column(1).to_pylist()
    present = np.zeros((len(known), len(codes)), bool)
    for row, numbers in zip(present, sorted(known)):
        row[numbers] = True
    per_share = np.array([max(sizes.get(i, 0), 1) for i in range(CLASSIFIERS)])
    weights = train(present, _unlabelled_part(rows, per_share, len(codes)), prior, CLASSIFIERS)
    # In a tiny corpus a share may be empty; its classifier has seen no clean text.
    return ToxicityModel(codes, weights[sorted(sizes)])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``docs`` with each whole text's probability of being toxic in a new last column; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    schema = plain.withColumn("score", F.lit(0.0)).schema
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    return plain.mapInArrow(score, schema).toDF(*docs.columns, score_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out quarter of the ``labels`` table.

    The class prior is the share of toxic documents among the labelled ones outside that quarter.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    learning = spark.read.parquet(f"{folder}/labels.parquet").filter(fold("doc_id", 4) != 2)
    prior = learning.agg(F.avg("toxic")).first()[0] or 0.0
    unlabelled = docs.filter(fold("doc_id", 4) != 2)
    model = fit_toxicity(unlabelled, learning.filter("toxic = 1").select("doc_id"), prior)
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
