"""Token ids of documents in seekable zstandard files, written and read by Spark tasks."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import encoder, read_tokenizer, slices
from tessera.llm.seekable import Reader, write
from tessera.llm.storage import stored

MANIFEST_SCHEMA = "shard long, path string, n_documents long, n_tokens long"


def _located(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if "://" in path else path.replace("file:", "", 1))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, order_by: str | None = "doc_id", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write one file per partition.

    Returns the manifest ``shard, path, n_documents, n_tokens, start``, where
    ``start`` counts the ids of all files before.  Documents are sorted by
    ``order_by`` over all files, or stay as they come if it is None.  Every
    attempt of a task writes a file of its own name and only files of
    finished tasks are in the manifest, so lost executors leave no gap or
    repetition.  A null text has just the end id; null and repeated keys keep
    their documents; without documents there are no files.
    """
    definition = read_tokenizer(tokenizer)
    end = end_id.to_bytes(4, "little")
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), *([F.col(order_by).alias("place")] if order_by else []))
    if order_by:
        rows = rows.orderBy("place").select("key", "text")

    def encode(batches: Iterator[pd.DataFrame], totals: list[int]) -> Iterator[tuple[object, bytes]]:
        for batch in batches:
            keys = batch["key"].tolist()
            texts = batch["text"].tolist()
            for s in slices(texts):
                for k, ids in zip(keys[s], encoder(definition).encode(texts[s]), strict=True):
                    totals.append(len(ids) // 4 + 1)
                    yield k, ids + end

    def write_one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.zst"
        system, place = _located(path)
        system.create_dir(_located(folder)[1], recursive=True)
        totals: list[int] = []
        with system.open_output_stream(place, compression=None) as out:
            n = write(out, encode(batches, totals))
        yield pd.DataFrame({"shard": [shard], "path": [path], "n_documents": [n], "n_tokens": [sum(totals)]})

    manifest = stored(rows.mapInPandas(write_one, MANIFEST_SCHEMA), "token-manifest").where("n_documents > 0")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, key_type: str = "long") -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                system, place = _located(path)
                with system.open_input_file(place) as file:
                    reader = Reader(file)
                    found = pd.DataFrame({"key": pd.Series(reader.keys, dtype=object), "n_tokens": reader.sizes // 4})
                    found["start"] = start + found["n_tokens"].cumsum() - found["n_tokens"]
                    found["ids_crc32"] = [zlib.crc32(data) for _, data in reader]
                yield found[["key", "start", "n_tokens", "ids_crc32"]]

    files = manifest.select("path", "start").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4)
    found = files.mapInPandas(read, "key string, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("key", F.col("key").cast(key_type))
