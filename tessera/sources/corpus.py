"""Corpus sources: text files, or a table of file lines, as (doc, text) rows.

A document is named by its file's base name, so files with the same name in
different folders form one document.  Hidden files (names starting with '_'
or '.') are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import base_name, is_hidden


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder or glob).

    Returns ``path, doc, text``.  Spark's file listing already leaves out
    hidden files; the file name is URL-decoded so 'a b+c.txt' keeps its
    spaces and '+'.
    """
    lines = spark.read.text(path)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
        name.alias("doc"),
        F.col("value").alias("text"),
    ).where(~is_hidden("doc"))


def corpus_from_lines(lines: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """Corpus rows from a table holding one row per file line.

    Keeps every row (repeats and every file version count again) except
    those of hidden files, and adds ``doc``, the path's base name.
    """
    doc = base_name(F.col(path))
    return lines.withColumn("doc", doc).where(~is_hidden("doc"))


def read_corpus(lines: DataFrame) -> DataFrame:
    """``path, line_no, doc, text`` for every non-hidden row of a corpus-lines table."""
    return corpus_from_lines(lines).select("path", "line_no", "doc", "text")
