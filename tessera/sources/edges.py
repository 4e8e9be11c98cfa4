"""Edge sources: directed ``src, dst`` lines and undirected ``low<TAB>high`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import DIRECTED_SEPARATOR, UNDIRECTED_SEPARATOR, edge_ends


def parse_edge_lines(lines: DataFrame, separator: str = DIRECTED_SEPARATOR, line: str = "line") -> DataFrame:
    """Keep the lines that split into exactly two fields and add ``src, dst``.

    Ends are kept as written: ids are strings, never trimmed or parsed as
    numbers.  Other columns pass through; ``line`` is dropped.
    """
    n, src, dst = edge_ends(F.col(line), separator)
    return (
        lines.withColumn("_fields", n)
        .where(F.col("_fields") == 2)
        .withColumn("src", src)
        .withColumn("dst", dst)
        .drop("_fields", line)
    )


def check_edge_lines(lines: DataFrame, separator: str = DIRECTED_SEPARATOR, line: str = "line") -> DataFrame:
    """Every line with its field count and a rejection reason (null when usable).

    Reasons: 'empty' for an empty line, 'too_few' for one field and
    'too_many' for three or more.
    """
    n, _, _ = edge_ends(F.col(line), separator)
    reason = (
        F.when(F.col(line) == "", F.lit("empty"))
        .when(F.col("fields") < 2, F.lit("too_few"))
        .when(F.col("fields") > 2, F.lit("too_many"))
    )
    return lines.withColumn("fields", n.cast("int")).withColumn("reason", reason)


def read_edge_files(spark: SparkSession, path: str, separator: str = DIRECTED_SEPARATOR) -> DataFrame:
    """``src, dst`` rows from edge text files at ``path``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_edge_lines(lines, separator)


def read_directed_edges(edge_lines: DataFrame) -> DataFrame:
    """Directed edges of the files under 'edges/' of an edge-lines table."""
    rows = edge_lines.where(F.col("path").startswith("edges/"))
    return parse_edge_lines(rows, DIRECTED_SEPARATOR).select("path", "line_no", "src", "dst")


def read_undirected_edges(edge_lines: DataFrame) -> DataFrame:
    """Undirected tab edges of the files under 'mutual/', ends not reordered."""
    rows = edge_lines.where(F.col("path").startswith("mutual/"))
    return parse_edge_lines(rows, UNDIRECTED_SEPARATOR).select("path", "line_no", "src", "dst")


def edge_file_report(edge_lines: DataFrame) -> DataFrame:
    """Validation report per edge file of an edge-lines table.

    ``path, kind, lines, edges, rejected, self_loops, loaded_at``: files
    under 'edges/' are 'directed' (``src, dst``), those under 'mutual/'
    'undirected' (``low<TAB>high``); an edge is a line with exactly two
    fields.  Files are few, so partial aggregation leaves each task with
    one row per file whatever the file sizes.
    """
    directed = F.col("path").startswith("edges/")
    kind = F.when(directed, F.lit("directed")).when(F.col("path").startswith("mutual/"), F.lit("undirected"))
    d_n, d_src, d_dst = edge_ends(F.col("line"), DIRECTED_SEPARATOR)
    u_n, u_src, u_dst = edge_ends(F.col("line"), UNDIRECTED_SEPARATOR)
    rows = edge_lines.where(kind.isNotNull()).select(
        "path",
        kind.alias("kind"),
        "loaded_at",
        F.when(directed, d_n).otherwise(u_n).alias("_n"),
        F.when(directed, d_src == d_dst).otherwise(u_src == u_dst).alias("_loop"),
    )
    usable = F.col("_n") == 2
    return rows.groupBy("path", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(usable.cast("long")).alias("edges"),
        F.sum((~usable).cast("long")).alias("rejected"),
        F.sum((usable & F.col("_loop")).cast("long")).alias("self_loops"),
        F.max("loaded_at").alias("loaded_at"),
    )

