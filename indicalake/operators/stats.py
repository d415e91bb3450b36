"""Order statistics and running windows that scale with skewed groups and long histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicalake.session import materialize


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str,
                      probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact percentiles per group by linear interpolation at ``p * (n - 1)``.

    A mergeable sketch first finds two values that should enclose each wanted
    position, and a count of the smaller values checks that they do.  Only the
    values between the two are sorted: about ``8 / accuracy`` of a large group,
    and all of a group where the count disagrees.  That sort spans many tasks,
    so the rank of a value is the count of smaller values outside the sorted
    part, plus its group's rows in earlier partitions, plus its place in its own.

    ``df`` is read three times, so pass stored rows if they are costly.  Null
    values are ignored, and groups with a null key are left out.  Output: the
    group columns plus one column per entry of ``probs``.
    """
    g = list(group)
    vals = df.select(*g, F.col(value).cast("double").alias("_x")).dropna()
    margin, x = 4.0 / accuracy, F.col("_x")
    around = [min(max(p + side, 0.0), 1.0) for p in probs.values() for side in (-margin, margin)]
    sketched = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"),
                                    F.percentile_approx("_x", around, accuracy).alias("_s"))
    wanted = sketched.select(*g, F.inline(F.array(*[
        F.struct(F.lit(name).alias("_q"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("_pos"),
                 F.col("_s")[2 * i].alias("_from"), F.col("_s")[2 * i + 1].alias("_to"))
        for i, (name, p) in enumerate(probs.items())])))
    counted = vals.join(wanted, g).groupBy(*g, "_q", "_pos", "_from", "_to").agg(
        F.count_if(x < F.col("_from")).alias("_below"), F.count_if(x <= F.col("_to")).alias("_upto"))
    encloses = (F.col("_below") <= F.floor("_pos")) & (F.col("_upto") > F.ceil("_pos"))
    bounds = counted.select(*g, "_q", "_pos", *[F.when(encloses, F.col(c)).alias(c) for c in ("_from", "_to")],
                            F.when(encloses, F.col("_below")).otherwise(0).alias("_below"))
    near = vals.join(bounds, g).where(F.col("_from").isNull() | x.between(F.col("_from"), F.col("_to")))

    key = [*g, "_q"]
    placed = materialize(near.select(*key, "_pos", "_below", "_x")
                         .repartitionByRange(*key, "_x").sortWithinPartitions(*key, "_x")
                         .select("*", F.spark_partition_id().alias("_part"),
                                 F.monotonically_increasing_id().alias("_place")))
    parts = placed.groupBy("_part", *key).agg(F.count(F.lit(1)).alias("_c"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *key, (F.coalesce(F.sum("_c").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    rank = F.col("_below") + F.col("_shift") + F.col("_place")
    low, high = F.floor("_pos"), F.ceil("_pos")
    ends = placed.join(parts, ["_part", *key]).select(*key, "_pos", "_x", rank.alias("_rank")) \
        .where(F.col("_rank").isin(low, high)).groupBy(*key, "_pos") \
        .agg(F.min("_x").alias("_low"), F.max("_x").alias("_high"))
    between = F.col("_low") + (F.col("_high") - F.col("_low")) * (F.col("_pos") - low)
    exact = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(between)
    return ends.select(*g, "_q", exact.alias("_v")).groupBy(*g).pivot("_q", list(probs)).agg(F.first("_v"))


def time_slices(df: DataFrame, group: Sequence[str], time: str) -> DataFrame:
    """``df`` stored with ``_slice``, a number that rises with ``time`` within each group.

    Rows of one group and time share a slice.  Windows over (group, slice) then
    sort one slice at a time, however long a group's history is.
    """
    return materialize(df.repartitionByRange(*group, time).withColumn("_slice", F.spark_partition_id()))


def mean_of_previous(sliced: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                     history: int) -> DataFrame:
    """Add ``media_recente``, the mean ``value`` of up to ``history`` rows before each row.

    ``sliced`` comes from ``time_slices``, by the first column of ``order``.  Each
    slice also gets the last ``history`` rows before it, found among the last rows
    of the slices before.
    """
    g, row = list(group), F.struct(*order, value)
    backwards = Window.partitionBy(*g, "_slice").orderBy(*[F.col(c).desc() for c in order])
    last = (sliced.select(*g, "_slice", row.alias("_row"), F.row_number().over(backwards).alias("_back"))
            .where(F.col("_back") <= history)
            .groupBy(*g, "_slice").agg(F.sort_array(F.collect_list("_row")).alias("_rows")))
    before = F.flatten(F.collect_list("_rows").over(
        Window.partitionBy(*g).orderBy("_slice").rowsBetween(-history, -1)))
    carried = (last.select(*g, "_slice", before.alias("_rows"))
               .select(*g, "_slice", F.inline(F.slice("_rows", F.greatest(F.size("_rows") - history + 1, F.lit(1)), history))))
    both = sliced.withColumn("_own", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    recent = Window.partitionBy(*g, "_slice").orderBy(*order).rowsBetween(-history, -1)
    return both.withColumn("media_recente", F.avg(value).over(recent)).where("_own").drop("_own", "_slice")


def greatest_before(sliced: DataFrame, time: str, value: Column, name: str) -> DataFrame:
    """Add ``name``, the greatest ``value`` among rows of an earlier ``time``; ``sliced`` comes from ``time_slices``."""
    tops = sliced.groupBy("_slice").agg(F.max(value).alias("_top"))
    # one row per slice, so one task can hold them
    earlier = Window.partitionBy(F.lit(0)).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("_slice", F.max("_top").over(earlier).alias("_top"))
    inside = (Window.partitionBy("_slice").orderBy(F.unix_micros(time))
              .rangeBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn(name, F.max(value).over(inside)).join(tops, "_slice")
            .withColumn(name, F.greatest(name, "_top")).drop("_top", "_slice"))
