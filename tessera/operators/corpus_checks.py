"""Corpus validation and version handling: file reports, quarantine, newest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import base_name, is_hidden, word_tokens
from tessera.session import Scratch

ROW_KEY = ["path", "line_no", "written_at"]


def corpus_file_report(lines: DataFrame) -> DataFrame:
    """One row per path of a corpus-lines table, hidden files included.

    ``path, doc, hidden, versions, rows, repeated_rows, empty_lines,
    shared_name``.  Copies of a row share path, line number and write time,
    so grouping on those three keys finds them without shuffling the text.
    Each level aggregates the one before, so no path's rows meet in one task.
    """
    empty = F.col("text").isNull() | (F.size(word_tokens("text")) == 0)
    copies = lines.groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("c"), F.max(empty.cast("int")).alias("empty")
    )
    per_version = copies.groupBy("path", "written_at").agg(
        F.sum("c").alias("rows"),
        F.sum(F.col("c") - 1).alias("repeated_rows"),
        F.sum(F.col("c") * F.col("empty")).alias("empty_lines"),
    )
    per_path = per_version.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("repeated_rows").cast("long").alias("repeated_rows"),
        F.sum("empty_lines").cast("long").alias("empty_lines"),
    ).withColumn("doc", base_name("path"))
    scratch = Scratch(lines.sparkSession, "file-report")
    per_path = scratch.table(per_path)
    names = scratch.table(per_path.groupBy("doc").agg(F.count(F.lit(1)).alias("_paths")))
    return per_path.join(names, "doc").select(
        "path",
        "doc",
        is_hidden("doc").alias("hidden"),
        "versions",
        "rows",
        "repeated_rows",
        "empty_lines",
        (F.col("_paths") > 1).alias("shared_name"),
    )


def corpus_quarantine(lines: DataFrame) -> DataFrame:
    """Rows that the index leaves out, with a reason: 'hidden' file or 'null_text'."""
    hidden = is_hidden(base_name("path"))
    reason = F.when(hidden, F.lit("hidden")).when(F.col("text").isNull(), F.lit("null_text"))
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


def visible_rows(lines: DataFrame) -> DataFrame:
    """Rows of non-hidden files, each copy group once.

    Copies are rows that agree on path, line number and write time (a
    double load), whatever else they carry.
    """
    return lines.where(~is_hidden(base_name("path"))).dropDuplicates(ROW_KEY)


def newest_versions(lines: DataFrame, appended_paths: tuple[str, ...] = (), deduplicated: bool = False) -> DataFrame:
    """Rows of each path's newest version, copies counted once.

    The newest version is the greatest ``written_at`` among the path's
    non-hidden rows.  Paths listed in ``appended_paths`` grow by appending,
    so all their rows stay.  The per-path maximum is a small aggregate
    written and joined back, which lets a large file's rows be split over
    many tasks (a window over the path would put them all in one).  Pass
    ``deduplicated`` when ``lines`` already comes from ``visible_rows``.
    """
    visible = lines if deduplicated else visible_rows(lines)
    latest = Scratch(lines.sparkSession, "newest").table(visible.groupBy("path").agg(F.max("written_at").alias("_latest")))
    keep = (F.col("written_at") == F.col("_latest")) | F.col("path").isin(list(appended_paths))
    return visible.join(latest, "path").where(keep).drop("_latest")


def oldest_versions(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Rows of each path's first version, copies counted once."""
    visible = lines if deduplicated else visible_rows(lines)
    first = Scratch(lines.sparkSession, "oldest").table(visible.groupBy("path").agg(F.min("written_at").alias("_first")))
    return visible.join(first, "path").where(F.col("written_at") == F.col("_first")).drop("_first")


def merge_document_index(stored_tf: DataFrame, fresh_tf: DataFrame, fresh_docs: DataFrame) -> DataFrame:
    """Upsert by document: replace every row of the documents in ``fresh_docs``.

    ``stored_tf`` and ``fresh_tf`` are ``term, doc, tf`` tables; ``fresh_docs``
    lists the rewritten documents (one ``doc`` column), including any whose
    new version has no tokens at all.
    """
    fresh = Scratch(stored_tf.sparkSession, "fresh-docs").table(fresh_docs.select("doc").distinct())
    kept = stored_tf.join(fresh, "doc", "left_anti")
    return kept.select("term", "doc", "tf").unionByName(fresh_tf.select("term", "doc", "tf"))
