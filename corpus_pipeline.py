"""From raw documents to token files: the stages of a training corpus in order.

``run`` applies the stages of ``STAGES`` to the ``documents`` table of a
folder.  Each stage takes ``(spark, docs, folder)`` and returns a DataFrame,
which is written as Parquet and read again as the next stage's ``docs``.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from tessera.llm.queries import END_ID, TOXIC_SCORE, toxicity_model
from tessera.llm.storage import stored
from tessera.plans.tables import spread, table
from tessera.session import Scratch, work_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Hand texts to Python workers in batches of a few MB while a stage's function runs.

    Workers live on from stage to stage and keep the memory of their largest
    batch, so large batches would add up over the pipeline.  A stage has to
    finish its work on texts before it returns.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        usual = spark.conf.get(BATCH_BYTES)
        spark.conf.set(BATCH_BYTES, "4m")
        try:
            return stage(spark, docs, folder)
        finally:
            spark.conf.set(BATCH_BYTES, usual)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity tagger lets through."""
    score = toxicity.toxicity(toxicity_model(spark, folder), F.col("text"))["score"]
    return stored(spread(docs).where(score < TOXIC_SCORE), "clean-documents")


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(spread(docs))


@in_small_batches
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return decontamination.decontaminate(spread(docs), table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(spread(docs))


@in_small_batches
def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix in its random order, and where each document lies."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, tokenizer, work_folder(spark, "corpus-tokens"), END_ID, order_by=None)
    return token_files.read_token_files(manifest).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents; returns the last one's result."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        before, docs = docs, scratch.table(stage(spark, docs, folder))
        scratch.drop(before)  # the folder's own table is none of its tables
    return docs
