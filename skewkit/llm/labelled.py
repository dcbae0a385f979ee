"""Bounded samples of documents for fitting classifiers.

Only ids are drawn at random and broadcast, at most ``rows`` of them; the texts are
then picked out of the corpus where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")), F.lit(0)) % folds


def drawn(ids: DataFrame, rows: int, seed: int) -> DataFrame:
    """At most ``rows`` rows of ``ids``, those whose first column hashes lowest under ``seed``."""
    order = F.xxhash64(F.lit(seed), F.col(ids.columns[0]))
    return ids.orderBy(order, *ids.columns).limit(rows)


def with_texts(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The drawn rows, whose first column is a document id, with each document's whole text added as ``text``."""
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    key = ids.columns[0]
    return texts.join(F.broadcast(ids), F.col("__id") == F.col(key)).select(*ids.columns, "text")
