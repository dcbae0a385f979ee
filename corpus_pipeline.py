"""From raw documents to tokens: the corpus pipeline in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``docs`` is what the stage
before it kept; ``folder`` holds the tables a stage needs besides. All stages but the last
return the columns of ``documents``. The vocabulary file of the last stage lies in the
folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.bpe import encode_column, read_vocabulary
from skewkit.llm.exact_dedup import drop_copies
from skewkit.llm.mixing import mixed_documents
from skewkit.llm.near_dedup import drop_near_duplicates
from skewkit.llm.quality import keep_good
from skewkit.llm.stored import stored

VOCABULARY = "byte_bpe_50k.json"
#: Rows sent to a Python worker at once. Whole documents are long, and a worker holds several copies of a batch.
BATCH_ROWS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_short_batches(stage: Stage) -> Stage:
    """``stage`` in a session that sends documents to Python workers in batches of ``BATCH_ROWS``."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, folder)

    return run_stage


@in_short_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


@in_short_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


@in_short_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


@in_short_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; a document taken twice has two rows."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


@in_short_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encode_column(docs, vocabulary)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs = stored(docs, f"stage-{number + 1}")
    return docs
