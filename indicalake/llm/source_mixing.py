"""Mix sources to target weights by weighted sampling without replacement.

A source whose target is above its size is read in complete epochs first.  For
what is left of its target, documents are put in a random order that favours
good ones: each gets an exponential random number divided by its quality, the
smallest come first, and words are summed along that order up to the budget.
To find where the budget ends, the order's keys are counted in fine bins; only
the documents of the one bin that the budget ends in are sorted.  No task sorts
a whole source, however large it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicalake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096  # for every factor e between keys: the fullest bin holds one document in 10,000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """``sources`` (``size, weight``) with ``target``: their part of ``budget`` by weight.

    No target is above ``most`` times the source's size; the excess goes to the
    others by weight until none is.  Null and negative weights count as 0.
    """
    cap = F.col("size") * float(most)
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    capped, n_before = F.lit(False), -1
    while True:
        used, weights, n_capped = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, weight)),
                                              F.count_if(capped)).first()
        level = (budget - (used or 0.0)) / weights if weights else math.inf
        by_weight = F.when(weight > 0, weight * F.lit(level)).otherwise(0.0)
        if n_capped == n_before:
            return sources.withColumn("target", F.least(cap, by_weight))
        capped, n_before = cap < by_weight, n_capped


def random_order(id_: Column, quality: Column, seed: int) -> Column:
    """An exponential random number, fixed by the id and ``seed``, over the quality."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_, F.lit(seed)), 12) + 0.5) / 2.0 ** 52
    quality = F.coalesce(F.nanvl(quality.cast("double"), F.lit(1.0)), F.lit(1.0))
    return -F.log(uniform) / F.least(F.greatest(quality, F.lit(1e-9)), F.lit(1e9))


def mix_sources(docs: DataFrame, weigh, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: DataFrame | None = None, share: float = 1.0, most: float = 3.0, seed: int = 0) -> DataFrame:
    """One row per document: ``id_col, source_col, size, source_size, target, copies, part``.

    The mix holds ``copies`` whole copies of the document and the first ``part``
    words of one more.  Sizes and targets count words.  All sources together
    get ``share`` of the corpus, none more than ``most`` times its size.
    ``weigh`` takes one row per source (``source, size``) and adds ``weight``.

    ``quality`` (``id_col, quality``) favours documents in proportion.  Missing ids,
    null and NaN count as 1, repeated ids with their mean, and documents of 0 or
    less come last.  Null and empty texts have no words and add
    none.  Null sources form one source.  Repeated rows and ids each get their
    row.  The same rows and seed give the same mix, however they are stored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       count_words(F.col(text_col)).alias("size"))
    if quality is None:
        rows = rows.withColumn("quality", F.lit(1.0))
    else:  # joined to the counts, so that no text is shuffled
        rows = rows.join(quality.groupBy(F.col(id_col).alias("id")).agg(F.avg("quality").alias("quality")), "id", "left")
    key = random_order(F.col("id"), F.col("quality"), seed)
    rows = materialize(rows.select("id", "source", "size", key.alias("key"),
                                   F.floor(F.log(key) * BINS).alias("bin")))
    bins = materialize(rows.groupBy("source", "bin").agg(F.sum("size").alias("size")))
    sources = materialize(weigh(bins.groupBy("source").agg(F.sum("size").alias("size"))))
    budget = share * (sources.agg(F.sum("size")).first()[0] or 0)

    epochs = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    plan = share_budget(sources, budget, most).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", epochs.alias("epochs"),
        F.round(F.col("target") - epochs * F.col("size")).cast("long").alias("rest"))
    in_order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bin = (bins.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
                .join(plan.select("of", "rest"), F.col("source").eqNullSafe(F.col("of")))
                .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
                .select(F.col("source").alias("ending"), F.col("bin").alias("last_bin"), "before"))
    plan = materialize(plan.join(last_bin, F.col("of").eqNullSafe(F.col("ending")), "left").drop("ending"))

    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    is_last = F.coalesce(F.col("bin") == F.col("last_bin"), F.lit(False))
    sorted_words = F.sum("size").over(Window.partitionBy("source").orderBy("key", "id", "size")
                                      .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    left = F.col("rest") - F.col("before") - sorted_words
    whole = F.when(F.col("bin") < F.col("last_bin"), F.col("size")).otherwise(0).cast("long")
    mixed = (planned.filter(~is_last).withColumn("part", whole)
             .unionByName(planned.filter(is_last).withColumn(
                 "part", F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long"))))
    complete = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    return mixed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.col("epochs") + complete.cast("long")).alias("copies"),
        F.when(complete, 0).otherwise(F.col("part")).cast("long").alias("part"))
