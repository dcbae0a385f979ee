"""A quality classifier: a linear support vector machine on naive Bayes features.

The features are n-grams of words and of word shapes. Shapes, such as ``Aa aa. Aa`` or
``aa### aa***``, tell prose from shouting, mark-up debris, tables and stuttering in any
language; the words tell advertising or boilerplate from other prose. A word that repeats
the one before it has a shape of its own. Each n-gram
a text contains counts once, scaled by the log ratio of how often texts of either
class contain it. A hinge-loss model on top is fitted by dual coordinate descent,
and a logistic curve over its margins turns them into probabilities.

Fitting uses at most ``max_rows`` labelled documents and runs in one task, so the
driver only ever holds the weights; scoring reads every text.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skewkit.llm.labelled import drawn, fold, with_texts
from skewkit.llm.words import NOT_LETTERS, byte_word_hashes, mix, text_bytes, word_hashes

FEATURE_BITS = 21
MAX_ROWS = 20_000
THRESHOLD = 0.3
#: Texts whose features are held at once. Each takes about twenty times its size meanwhile.
_TOGETHER = 256

#: The shape class of each byte: runs of capitals, other letters and digits become one sign each.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("^")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[[0x20, *range(0x09, 0x0E)]] = 0x20
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def _shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(codes, offsets): one code for the shape of each word."""
    raw, bounds = text_bytes(texts)
    words, at = byte_word_hashes(raw, bounds)
    signs = _SHAPE[raw]
    kept = np.ones(len(raw), bool)
    kept[1:] = (signs[1:] != signs[:-1]) | (signs[1:] == 0x20)
    kept[bounds[:-1][bounds[:-1] < len(raw)]] = True
    new_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    shapes, _ = byte_word_hashes(signs[kept], new_bounds)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[at[:-1][at[:-1] < len(words)]] = False
    return np.where(again, _REPEATED, shapes), at


def _grams(words: np.ndarray, at: np.ndarray, most: int) -> list[np.ndarray]:
    """For each text, the sorted numbers of its n-grams of one to ``most`` words."""
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
    grams, joined = [words], words
    for n in range(1, most):
        joined = joined[:-1] * factors[n - 1] + words[n:]
        grams.append(mix(joined))
    codes = [(mix(g) >> np.uint64(65 - FEATURE_BITS)).astype(np.int32) for g in grams]
    return [
        np.unique(np.concatenate([c[low : max(low, high - n)] for n, c in enumerate(codes)]))
        for low, high in zip(at[:-1].tolist(), at[1:].tolist())
    ]


def features(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the sorted numbers of the shape n-grams (one to three words) it contains."""
    return _grams(*_shapes(texts), 3)


def all_features(texts: pa.Array) -> list[np.ndarray]:
    """:func:`features`, then the numbers of the n-grams of one or two words, in the upper half of the range."""
    wordings = _grams(*word_hashes(texts, NOT_LETTERS), 2)
    half = np.int32(1 << (FEATURE_BITS - 1))
    return [np.concatenate([shapes, words + half]) for shapes, words in zip(features(texts), wordings)]


@dataclass
class QualityModel:
    """Weight of each n-gram, the threshold and the logistic curve over margins."""

    weights: np.ndarray
    ratio_norms: np.ndarray
    bias: float
    slope: float
    shift: float

    def __reduce__(self):
        """Pickled compressed: most n-grams occur in no text, and the driver passes the model on to every task."""
        parts = (self.weights, self.ratio_norms, self.bias, self.slope, self.shift)
        return _unpacked, (zlib.compress(pickle.dumps(parts), 1),)

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        sums = [self.weights[r].sum() / max(np.sqrt(self.ratio_norms[r].sum()), 1e-9) for r in rows]
        return np.array(sums) + self.bias

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.shift, -30, 30)))


def _unpacked(packed: bytes) -> QualityModel:
    return QualityModel(*pickle.loads(zlib.decompress(packed)))


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: float, passes: int):
    """Weights (the last is the bias) of the L2-regularised hinge loss, by dual coordinate descent."""
    weights, duals = np.zeros(size + 1), np.zeros(len(rows))
    lengths = np.array([(v * v).sum() + 1 for v in values])
    rng = np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            row, value = rows[i], values[i]
            gradient = signs[i] * (weights[row] @ value + weights[-1]) - 1
            moved = min(max(duals[i] - gradient / lengths[i], 0.0), cost)
            if moved != duals[i]:
                step = (moved - duals[i]) * signs[i]
                weights[row] += step * value
                weights[-1] += step
                duals[i] = moved
    return weights


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, shift) of the logistic curve that fits labels to margins, with smoothed targets."""
    good, bad = labels.sum(), (~labels).sum()
    target = np.where(labels, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 10) -> QualityModel:
    """Fit the model; a fifth of the rows only shapes the logistic curve."""
    size = 1 << FEATURE_BITS
    labels = labels.astype(bool)
    if labels.all() or not labels.any():
        sure = 0.0 if not len(labels) else 4.0 if labels.all() else -4.0
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0, 1.0, sure)
    fitting = np.arange(len(rows)) % 5 != 0
    # The rows that shape the curve must not have shaped the features.
    counts = np.ones((2, size), np.float32)
    for i in np.flatnonzero(fitting):
        counts[int(labels[i]), rows[i]] += 1
    ratios = np.log(counts[1] / counts[0])
    ratios += np.float32(np.log(((~labels[fitting]).sum() + 2) / (labels[fitting].sum() + 2)))
    own = [rows[i] for i in np.flatnonzero(fitting)]
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in own]
    weights = descend(own, values, np.where(labels[fitting], 1.0, -1.0), size, cost, passes)
    model = QualityModel(
        (weights[:-1] * ratios).astype(np.float32), (ratios**2).astype(np.float32), float(weights[-1]), 1.0, 0.0
    )
    rest = [rows[i] for i in np.flatnonzero(~fitting)]
    model.slope, model.shift = _curve(model.margins(rest), labels[~fitting])
    return model


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TOGETHER):
            yield batch.slice(start, _TOGETHER)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        rows = all_features(batch.column(1))
        packed = pa.array([r.tobytes() for r in rows], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["label", "features"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled model of all rows (label, features), whatever order they come in."""
    labels, rows = [], []
    for batch in batches:
        labels += batch.column(0).to_pylist()
        rows += [np.frombuffer(f.as_buffer(), np.int32) for f in batch.column(1)]
    order = sorted(range(len(rows)), key=lambda i: xxh3_128_digest(rows[i]))
    model = fit([rows[i] for i in order], np.array([labels[i] for i in order], int))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def fit_labelled(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "label",
    max_rows: int = MAX_ROWS,
) -> QualityModel:
    """Fit on at most ``max_rows`` rows of ``labels`` (id, 0 or 1), drawn by a hash of the id.

    Labels without an id, a value or a document are ignored. Without labels of
    both classes every text gets the same score.
    """
    ids = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("__key"), F.col(label_col).cast("int").alias("label")
    )
    sample = with_texts(drawn(ids, max_rows, 11), docs, id_col, text_col).select("label", "text")
    rows = sample.mapInArrow(_feature_rows, "label int, features binary").repartition(1)
    found = rows.mapInArrow(_fitted, "model binary").first()
    return pickle.loads(found["model"]) if found else fit([], np.zeros(0, int))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of being good in a new last column; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    schema = plain.withColumn("score", F.lit(0.0)).schema
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            scores = shared.value.scores(all_features(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    return plain.mapInArrow(score, schema).toDF(*docs.columns, score_col)


def _learnt(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learnt from the labels outside the held-out fold."""
    learning = labels.select("doc_id", F.col("quality").alias("label")).filter(fold("doc_id", 5) != 0)
    return fit_labelled(docs, learning)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the ``labels`` table without its held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = _learnt(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier learnt from ``labels`` (doc_id, quality) does not reject."""
    model = _learnt(docs, labels)
    scored = score_quality(docs, model, score_col="__quality_score")
    return scored.filter(F.col("__quality_score") >= THRESHOLD).drop("__quality_score")
