"""Connected components of a link table, in rounds that each halve most paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicalake.session import materialize, recorded_copies, release


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the component is
    the smallest node reachable.

    Every round links each node to the smallest neighbour known and passes that on to
    the others (large-star and small-star steps), until nothing changes.  Both
    steps only need a minimum per node, so a hub with many links is aggregated
    before it is shuffled.
    """
    spark = links.sparkSession
    with recorded_copies() as made:
        edges = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .distinct())
        while True:
            both = edges.union(edges.select("b", "a"))
            lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
            large = (both.filter("b > a").join(lowest, "a")
                     .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
            lowest = large.groupBy("a").agg(F.min("b").alias("low"))
            small = (large.join(lowest, "a")
                     .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                             F.col("low").alias("b")).filter("a != b").distinct())
            after = materialize(small)
            change = (F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
            settled = after.agg(*change).first() == edges.agg(*change).first()
            release(spark, [made.pop(0)])
            edges = after
            if settled:
                return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                    edges.select(F.col("b"), F.col("b")).distinct())
