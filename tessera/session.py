"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``.  Only a local session may use
    the context's checkpoint folder instead; on a cluster a missing setting is
    an error, as the executors might not see that folder.  The setting itself
    is never changed (Spark does not allow it on a running session).
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and _is_local(spark):
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, one per call."""
    return f"{shared_folder(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of executors.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Intermediate tables of one job, in a folder of their own under the shared folder.

    A written table survives lost executors, cuts the lineage and has a known
    size.  An aggregate that is written before it is joined also leaves the
    join free to split a hot key, which Spark does only where neither side's
    partitioning is needed by an aggregate below the join.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_folder(spark, name)
        self._tables: list[DataFrame] = []

    def table(self, df: DataFrame) -> DataFrame:
        """``df``, written and read back."""
        path = f"{self.folder}/{len(self._tables)}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append(kept)
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and nothing will read again."""
        for number in (i for i, t in enumerate(self._tables) if any(t is x for x in tables)):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A session for running the jobs on one machine, with a checkpoint folder of its own if none is set."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tessera")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return spark
