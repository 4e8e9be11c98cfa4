"""The three jobs over plain text files, input path to output path.

These run on plain text files (one document per text file;
``src, dst`` edge lines; ``id:x1,x2,...`` point lines) and write plain
text outputs:

* ``index_files``: corpus files to sorted ``word<TAB><TAB>mean,doc:n;...`` lines;
* ``mutual_graph_files``: directed edge files to ``low<TAB>high`` lines;
* ``triangle_count_files``: directed edge files to the labelled triangle total,
  optionally keeping the mutual graph as an intermediate output;
* ``transitive_triples_files``: tab edge files, such as a written mutual
  graph, to their triples and the labelled total;
* ``kmeans_files``: point files and a centroid file to ``iteration-N`` folders.

Paths may be files, folders or globs on any Hadoop file system.  Outputs
other than the centroid passes must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as km
from tessera.operators import graph, text
from tessera.plans.tables import spread
from tessera.session import reliable_checkpoint
from tessera.sources import sinks
from tessera.sources.corpus import read_corpus_files
from tessera.sources.edges import read_edge_files
from tessera.sources.points import collect_centroids, read_centroid_files, read_point_files


def _fail_if_exists(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileExistsError(f"output folder already exists: {path}")


def index_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Index the text files at ``input_path`` and write the sorted index lines to ``output``."""
    _fail_if_exists(spark, output)
    index = reliable_checkpoint(text.inverted_index(spread(read_corpus_files(spark, input_path))))
    sinks.write_index(index, output)
    return index


def mutual_graph_files(spark: SparkSession, input_path: str, output: str, keep_self_loops: bool = False) -> DataFrame:
    """Write each pair of the edge files linked both ways once, as ``low<TAB>high``.

    With ``keep_self_loops`` a looped node is also written, as ``a<TAB>a``.
    """
    _fail_if_exists(spark, output)
    pairs = reliable_checkpoint(graph.mutual_edges(read_edge_files(spark, input_path), keep_self_loops))
    sinks.write_edges(pairs, output)
    return pairs


def triangle_count_files(spark: SparkSession, input_path: str, output: str, intermediate: str | None = None,
                         keep_self_loops: bool = False) -> DataFrame:
    """Count the triangles of the edge files' mutual graph and write the labelled total.

    ``keep_self_loops`` gives the older total in which every self-loop adds
    one plus its node's mutual degree.
    """
    _fail_if_exists(spark, output)
    summary = reliable_checkpoint(graph.pairs_with_loops(read_edge_files(spark, input_path)))
    pairs, loops = graph.mutual_and_loops(summary)
    if intermediate:
        sinks.write_edges(pairs, intermediate)
    if keep_self_loops:
        counted = graph.count_triangles_with_loops(pairs, loops)
    else:
        counted = graph.count_triangles(pairs)
    total = reliable_checkpoint(counted)
    sinks.write_triangle_total(total, output)
    return total


def transitive_triples_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """List the transitive triples of tab edge files, such as a written mutual graph, and write their total.

    Edges are taken as written; on a mutual graph the triples are its triangles.
    """
    _fail_if_exists(spark, output)
    triples = reliable_checkpoint(graph.transitive_triples(read_edge_files(spark, input_path, "\t")))
    sinks.write_triangle_total(triples.agg(F.count(F.lit(1)).alias("triangles")), output)
    return triples


def transitive_triple_count_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write the total of ``transitive_triples_files`` without listing or storing the triples."""
    _fail_if_exists(spark, output)
    total = reliable_checkpoint(graph.count_transitive_triples(read_edge_files(spark, input_path, "\t")))
    sinks.write_triangle_total(total, output)
    return total


def kmeans_files(spark: SparkSession, points_path: str, centroids_path: str, output: str,
                 max_passes: int = km.MAX_PASSES) -> DataFrame:
    """Lloyd's k-means from the centroid file, writing every pass under ``output/iteration-N``.

    Returns ``cluster, size, centroid, passes, converged``.
    """
    seeds = collect_centroids(read_centroid_files(spark, centroids_path))
    run = km.kmeans(spread(read_point_files(spark, points_path)), seeds, max_passes, output)
    return km.result_frame(spark, run)
