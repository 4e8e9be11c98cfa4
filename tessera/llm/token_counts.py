"""Token counts of documents, kept in a cache keyed by content and tokenizer.

A count depends only on the text and the tokenizer, so it is looked up by the
digests of both.  Only texts that the cache lacks are encoded, each distinct
one once, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import encoder, read_tokenizer, slices
from tessera.llm.storage import stored

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _cached(docs: DataFrame, cache: str, version: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs may have added the same text at the same time.
    return found.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` for every row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` file and ``cache`` a folder
    that runs share; it is created when missing.  Normalisation turns a null
    text into an empty one and changes nothing else, as the tokenizer sees
    every other difference.  Null and repeated keys keep their rows; other
    columns are ignored; an empty table gives no rows.
    """
    definition = read_tokenizer(tokenizer)
    version = hashlib.sha256(definition.encode()).hexdigest()
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            counts = [len(ids) // 4 for s in slices(texts) for ids in encoder(definition).encode(texts[s])]
            yield pd.DataFrame({"tokenizer": version, "digest": batch["digest"], "n_tokens": counts})

    rows = stored(docs.select(F.col(key).alias("key"), digest.alias("digest"), F.octet_length(content).cast("long").alias("n_bytes")), "digests")
    known = _cached(docs, cache, version)
    wanted = stored(rows.select("digest").distinct().join(known, "digest", "left_anti"), "missing-digests")
    # Copies meet before the shuffle, and with few digests wanted Spark drops the other texts there too.
    misses = docs.select(digest.alias("digest"), content.alias("text")).groupBy("digest").agg(F.min("text").alias("text")).join(wanted, "digest", "left_semi")
    misses.select("digest", "text").mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = stored(_cached(docs, cache, version), "token-counts")
    return rows.join(counts, "digest").select(F.col("key").alias(key), "n_bytes", "n_tokens")
