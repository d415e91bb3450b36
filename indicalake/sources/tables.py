"""Access to the raw input tables of a lakehouse folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicalake.sources.schemas import RAW_SCHEMAS


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan over ``spark.indicalake.scanPartitions`` tasks if the session sets it.

    Only for inputs that are stored as one file with one row group, which
    Parquet cannot split.  Files of a normal size need no such shuffle.
    """
    tasks = df.sparkSession.conf.get("spark.indicalake.scanPartitions", None)
    return df.repartition(int(tasks)) if tasks else df


class RawTables:
    """Raw inputs stored as ``<root>/<name>.parquet``.

    Every table is read with its declared schema, so identifiers stay text
    and a missing optional table can be replaced by an empty frame.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def read_or_empty(self, name: str) -> DataFrame:
        try:
            return self.read(name)
        except Exception as exc:  # only a missing path means "absent"
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], RAW_SCHEMAS[name])
            raise

    @cached_property
    def uf(self) -> DataFrame:
        return self.read("uf")

    @cached_property
    def municipio(self) -> DataFrame:
        return self.read("municipio")

    @cached_property
    def meta_brasil(self) -> DataFrame:
        return self.read("meta_brasil")

    @cached_property
    def meta_uf(self) -> DataFrame:
        return self.read("meta_uf")

    @cached_property
    def meta_municipio(self) -> DataFrame:
        return self.read("meta_municipio")

    @cached_property
    def arquivos(self) -> DataFrame:
        return self.read("arquivos")

    @cached_property
    def avaliacao(self) -> DataFrame:
        return spread(self.read("avaliacao"))

    @cached_property
    def eventos(self) -> DataFrame:
        return spread(self.read_or_empty("eventos"))

    @cached_property
    def execucoes(self) -> DataFrame:
        return self.read("execucoes")


def received_before(arquivos: DataFrame, rows: DataFrame, events: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Assessment rows, raw or validated, of files received before ``cutoff`` (files missing
    from the manifest count as earlier) and events that arrived before it."""
    late_files = arquivos.filter(F.col("recebido_em") >= F.lit(cutoff).cast("timestamp"))
    early_rows = rows.join(late_files.select("arquivo"), "arquivo", "left_anti")
    early_events = events.filter(F.col("chegada") < F.lit(cutoff).cast("timestamp"))
    return early_rows, early_events
