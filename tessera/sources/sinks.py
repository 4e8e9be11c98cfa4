"""Text sinks for the jobs' outputs.

Each writer produces plain text lines.  Index, edge and total outputs refuse
to overwrite an existing folder; centroid passes replace their own
``iteration-N`` folder so a rerun of a pass is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The label of the triangle total line, followed by a tab and the number.
TRIANGLE_LABEL = "a->b and b->a then a-b: TriangleSum = "

RUN_MARK = "_run-"


def write_index(index: DataFrame, path: str) -> None:
    """Index lines sorted by term (a range-partitioned global sort)."""
    index.select("term", "line").orderBy("term").select("line").write.mode("errorifexists").text(path)


def edge_line(src: F.Column, dst: F.Column, separator: str = "\t") -> F.Column:
    return F.concat(src, F.lit(separator), dst)


def write_edges(edges: DataFrame, path: str, separator: str = "\t") -> None:
    """``src<sep>dst`` lines, in no set order."""
    edges.select(edge_line(F.col("src"), F.col("dst"), separator).alias("line")).write.mode(
        "errorifexists"
    ).text(path)


def triangle_total_line(total: F.Column) -> F.Column:
    return F.concat(F.lit(TRIANGLE_LABEL), F.lit("\t"), total.cast("string"))


def write_triangle_total(total: DataFrame, path: str) -> None:
    """The one labelled line of a ``triangles`` total."""
    total.select(triangle_total_line(F.col("triangles")).alias("line")).coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def centroid_line(cluster: F.Column, centroid: F.Column) -> F.Column:
    """'cluster<TAB>x1,x2,...' with each coordinate printed as Spark prints a double."""
    coords = F.array_join(F.transform(centroid, lambda x: x.cast("string")), ",")
    return F.concat(cluster.cast("string"), F.lit("\t"), coords)


def iteration_path(path: str, iteration: int) -> str:
    return f"{path.rstrip('/')}/iteration-{iteration}"


def write_centroids(centroids: DataFrame, path: str, iteration: int, run: str = "") -> str:
    """Write one pass's k centroids in cluster order under ``iteration-N``, replacing it.

    An empty file beside them names the ``run`` that the pass belongs to.
    """
    out = iteration_path(path, iteration)
    (
        centroids.select("cluster", centroid_line(F.col("cluster"), F.col("centroid")).alias("line"))
        .coalesce(1)
        .sortWithinPartitions("cluster")
        .select("line")
        .write.mode("overwrite")
        .text(out)
    )
    spark = centroids.sparkSession
    mark = spark._jvm.org.apache.hadoop.fs.Path(out, f"{RUN_MARK}{run}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()
    return out


def read_centroid_pass(spark, folder: str) -> DataFrame:
    """Centroids written by ``write_centroids``, keeping the written cluster ids."""
    lines = spark.read.text(folder)
    parts = F.split("value", "\t", 2)
    return lines.where(F.col("value") != "").select(
        F.get(parts, 0).cast("long").alias("cluster"),
        F.split(F.get(parts, 1), ",", -1).cast("array<double>").alias("centroid"),
    )


def completed_iterations(spark, path: str) -> tuple[str, list[int]]:
    """The latest run in ``path`` and its completely written passes 0..n-1.

    A pass counts only with its ``_SUCCESS`` marker and the run mark of pass
    0, and only the unbroken sequence from 0 is returned, so a partly written
    pass is redone and passes left by an older run are not read.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def owner(iteration: int) -> str | None:
        folder = fs_path(iteration_path(path, iteration))
        names = {s.getPath().getName() for s in fs.listStatus(folder)} if fs.exists(folder) else set()
        marks = [n.removeprefix(RUN_MARK) for n in names if n.startswith(RUN_MARK)]
        return marks[0] if "_SUCCESS" in names and marks else None

    run, n = owner(0), 0
    while run is not None and owner(n) == run:
        n += 1
    return run or "", list(range(n))
