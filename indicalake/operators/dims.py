"""Dimension handling: membership lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_set(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-NULL keys of a dimension, with a marker column ``alias``."""
    return (df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
            .withColumn(f"{alias}_hit", F.lit(True)))
