"""Point and centroid sources: lines ``id:x1,x2,...`` or ``id<TAB>x1,...``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parse import parse_vector, point_fields, vector_text


def parse_point_lines(lines: DataFrame, line: str = "line", strict: bool = True) -> DataFrame:
    """Keep lines with at least two fields; add ``id`` and ``features``.

    The id is the first field as written; the second field is the vector and
    later fields are ignored.  A malformed number fails the query unless
    ``strict`` is off, in which case it becomes a null coordinate.
    """
    fields = point_fields(F.col(line))
    return (
        lines.withColumn("_f", fields)
        .where(F.size("_f") >= 2)
        .withColumn("id", F.get("_f", 0))
        .withColumn("features", parse_vector(vector_text(F.get("_f", 1)), strict))
        .drop("_f")
    )


def check_point_lines(lines: DataFrame, dimension: int, line: str = "line") -> DataFrame:
    """Every line with a rejection reason, null for a usable point.

    'no_vector': fewer than two fields; 'bad_number': a coordinate that is
    not a number; 'not_finite': a NaN or infinite coordinate; 'bad_length':
    a vector whose length differs from ``dimension``.
    """
    fields = point_fields(F.col(line))
    vec = parse_vector(vector_text(F.get(fields, 1)), strict=False)
    checked = lines.withColumn("_n", F.size(fields)).withColumn("_v", vec)
    reason = (
        F.when(F.col("_n") < 2, F.lit("no_vector"))
        .when(F.exists("_v", lambda x: x.isNull()), F.lit("bad_number"))
        .when(F.exists("_v", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))), F.lit("not_finite"))
        .when(F.size("_v") != dimension, F.lit("bad_length"))
    )
    return checked.withColumn("reason", reason).drop("_n", "_v")


def read_point_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, features`` rows from point text files at ``path``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_point_lines(lines).select("id", "features")


def read_points(point_lines: DataFrame) -> DataFrame:
    """``path, line_no, id, features`` for every accepted line of a point-lines table."""
    return parse_point_lines(point_lines).select("path", "line_no", "id", "features")


def read_centroids(seed_lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Seed centroids numbered 0..k-1 by position among the accepted lines.

    The id written in a line is ignored.  A centroid file holds k lines, so
    numbering them in one ordered window is cheap.
    """
    parsed = parse_point_lines(seed_lines)
    pos = F.row_number().over(Window.orderBy(order)) - 1
    return parsed.select(pos.cast("long").alias("cluster"), F.col("features").alias("centroid"))


def read_centroid_files(spark: SparkSession, path: str) -> DataFrame:
    """Seed centroids from a centroid text file, numbered by line position."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", r"\r?\n", -1)).alias("line_no", "line"))
    return read_centroids(lines)


CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.LongType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    ]
)


# Most centroids brought to the driver; a larger input is not a seed file.
MAX_CENTROIDS = 100_000


def collect_centroids(centroids: DataFrame) -> list[tuple[int, list[float]]]:
    """Bring the k centroids to the driver, checking that they are usable.

    No centroid, more than ``MAX_CENTROIDS``, or centroids of different
    lengths, is an error; at most ``MAX_CENTROIDS + 1`` rows are fetched.
    """
    fetched = centroids.limit(MAX_CENTROIDS + 1).collect()
    if len(fetched) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids")
    rows = sorted((int(r["cluster"]), list(r["centroid"])) for r in fetched)
    if not rows:
        raise ValueError("the centroid input holds no accepted line")
    lengths = {len(c) for _, c in rows}
    if len(lengths) != 1:
        raise ValueError(f"centroids have different lengths: {sorted(lengths)}")
    return rows


def centroids_frame(spark: SparkSession, centroids: list[tuple[int, list[float]]]) -> DataFrame:
    """A DataFrame of ``cluster, centroid`` from centroids held on the driver."""
    return spark.createDataFrame([(int(c), [float(x) for x in v]) for c, v in centroids], CENTROID_SCHEMA)
