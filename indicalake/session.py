"""Session settings and the shared storage location of a lakehouse run."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the pipeline expects; callers on a cluster size shuffle partitions
# for their data volume (roughly input bytes / 128 MB).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "indicalake", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``, or the checkpoint directory set on the
    context.  In local mode, where one machine holds everything, a missing
    setting is filled with a new temporary folder; on a cluster it is an
    error, because executors could not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="indicalake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/indicalake/{name}-{uuid.uuid4().hex[:12]}"


_recorders: list[list[str]] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    This cuts the lineage, lets several branches read one computed copy and
    survives the loss of an executor.
    """
    path = new_workspace(df.sparkSession, "materialized")
    df.write.parquet(path)
    if _recorders:
        _recorders[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recorded_copies() -> Iterator[list[str]]:
    """A list that receives the folders which ``materialize`` writes meanwhile.

    What is left in it at the end goes to the recorder around this one too.
    """
    made: list[str] = []
    _recorders.append(made)
    try:
        yield made
    finally:
        _recorders.pop()
        if _recorders:
            _recorders[-1].extend(made)


def release(spark: SparkSession, copies: list[str]) -> None:
    """Delete recorded copies; no DataFrame that is still needed may read them."""
    while copies:
        path = spark._jvm.org.apache.hadoop.fs.Path(copies.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def number_rows(df: DataFrame) -> DataFrame:
    """``row, doc``: the rows of ``df``, each stored together with its number.

    Spark splits files by the cores at hand, so numbers made anew at a later read
    could name other rows.
    """
    return materialize(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
