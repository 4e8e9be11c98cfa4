"""Idempotent per-batch tables for streaming jobs.

A streaming job's ``foreachBatch`` writes each micro-batch's output under
``<table>/batch_id=<n>``, replacing that folder.  When a batch is replayed
after a failure or restart (Structured Streaming replays the last
uncommitted batch with the same data and id), the rewrite yields the same
folder, so nothing is lost or counted twice.  Readers combine the batches
with an aggregation that suits the table (latest, maximum, sum).

A job that reads its own history on every batch would otherwise open every
earlier batch folder each time.  ``write_snapshot`` folds the batches below
a batch id into one folder ``<table>_snapshots/upto=<n>``; ``read_history``
reads the newest complete snapshot plus the batches after it.  Snapshots
are rewritten identically on replay, and one is used only once its
``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def snapshot_path(table: str, upto: int) -> str:
    return f"{table.rstrip('/')}_snapshots/upto={upto}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or rewrite) one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbered(spark: SparkSession, folder: str, prefix: str, complete: bool = False) -> list[int]:
    """Numbers n of the sub-folders ``<prefix><n>`` (listing names only)."""
    jvm, root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if complete and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            found.append(int(name[len(prefix):]))
    return sorted(found)


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    return _numbered(spark, table, "batch_id=")


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All batches written so far (``batch_id`` included), or those below ``before``.

    An empty table reads as no rows of ``schema``.
    """
    if not batch_ids(spark, table):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    df = spark.read.schema(f"{schema}, batch_id bigint").option("basePath", table).parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def read_batch(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """The rows of one batch."""
    return spark.read.schema(schema).parquet(batch_path(table, batch_id))


def latest_batch_before(spark: SparkSession, table: str, before: int) -> int | None:
    """The largest batch id below ``before``, found from folder names alone."""
    ids = [b for b in batch_ids(spark, table) if b < before]
    return ids[-1] if ids else None


def read_history(spark: SparkSession, table: str, schema: str, before: int | None = None,
                 snapshots_below: int | None = None) -> DataFrame:
    """Rows of every batch below ``before`` (all batches when None), without ``batch_id``.

    Reads the newest complete snapshot at or below ``before`` (and below
    ``snapshots_below`` when given) and the batch folders from there on, so
    the work does not grow with the number of batches already folded into a
    snapshot.
    """
    snaps = [u for u in _numbered(spark, f"{table.rstrip('/')}_snapshots", "upto=", complete=True)
             if (before is None or u <= before) and (snapshots_below is None or u < snapshots_below)]
    start = snaps[-1] if snaps else 0
    ids = [b for b in batch_ids(spark, table) if b >= start and (before is None or b < before)]
    paths = [batch_path(table, b) for b in ids]
    if snaps:
        paths.append(snapshot_path(table, start))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_snapshot(spark: SparkSession, table: str, schema: str, upto: int, combine=None) -> None:
    """Fold every batch below ``upto`` into ``<table>_snapshots/upto=<upto>`` (rewritten on replay).

    ``combine``, when given, reduces the rows before they are written (for
    example the latest count per key); it must give the same answer when
    applied again to its own output plus later rows.
    """
    rows = read_history(spark, table, schema, upto, snapshots_below=upto)
    if combine is not None:
        rows = combine(rows)
    rows.write.mode("overwrite").parquet(snapshot_path(table, upto))
