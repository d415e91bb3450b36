"""Table writes on plain Parquet: overwrite, partition replace and append."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to ``schema``: columns in order, cast, missing ones as typed NULLs."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType)
                       .alias(f.name) for f in schema.fields])


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table's data and schema (a rerun replaces, never appends)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str, schema: T.StructType,
                partition_by: list[str] | None = None) -> None:
    """Append typed rows to a control table; with ``partition_by`` a rerun of
    the same partition (e.g. run and task) replaces it instead of growing."""
    rows = conform_to(df, schema)
    if partition_by:
        overwrite_partitions(rows, path, partition_by)
    else:
        rows.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path`` (resolving its schema only)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
