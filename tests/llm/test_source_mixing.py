"""Mixing sources: targets by hand, and every source's words against its target, on small made-up tables."""

import math

from pyspark.sql import functions as F

from indicalake.llm.source_mixing import mix_sources, share_budget


def shared(sizes, weights, budget, most):
    """Targets by resharing the excess step by step."""
    targets, open_ = [0.0] * len(sizes), {i for i in range(len(sizes)) if weights[i] > 0}
    left = budget
    while open_:
        part = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * part > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * part
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def test_targets_reshare_the_excess(spark):
    for sizes, weights in (([10, 1000, 1000], [5, 2, 1]), ([1, 2, 4, 5000], [5, 2, 1, 5]), ([0, 7], [1, 1]),
                           ([3, 4], [0, 1]), ([100, 100], [1, 1])):
        rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(sizes, weights))]
        sources = spark.createDataFrame(rows, "source int, size long, weight double")
        found = [r.target for r in share_budget(sources, float(sum(sizes)), 3.0).orderBy("source").collect()]
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(found, shared(sizes, weights, sum(sizes), 3.0)))


def mixed(docs, **more):
    def weigh(sources):
        return sources.withColumn("weight", F.when(F.col("source") == "big", 1.0).otherwise(2.0))
    return mix_sources(docs, weigh, **more)


def table(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), "big", i % 2) for i in range(3000)]
    rows += [(5000 + i, "a\tb\x0bc  d é", ["small", None][i % 2], 1) for i in range(60)]
    rows += [(9000, None, "empty", 1), (9001, " \n", "big", 1), (5, "w", "big", 1), (5, "w", "big", 1),
             (9002, "x " * 9000, "small", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, good int").withColumn(
        "target", F.lit("clashes")).withColumn("key", F.lit("clashes"))


def test_every_source_meets_its_target(spark):
    docs = table(spark)
    rows = mixed(docs).withColumn("taken", F.col("copies") * F.col("size") + F.col("part")).collect()
    assert len(rows) == docs.count()
    for source in ("big", "small", None, "empty"):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(r.taken <= 3 * r.size for r in own)
        epochs = own[0].target // own[0].source_size if own[0].source_size else 0
        assert all(r.copies in (epochs, epochs + 1) for r in own if r.size)
        assert sum(r.part > 0 for r in own) <= 1
    assert {r.source: r.target for r in rows}[None] == 3 * 150  # a small source stops at three epochs


def test_the_mix_does_not_depend_on_the_storage(spark):
    docs = table(spark)
    once, again = mixed(docs.repartition(7), seed=3), mixed(docs.orderBy(F.desc("doc_id")).coalesce(1), seed=3)
    assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))
    assert sorted(map(str, once.collect())) != sorted(map(str, mixed(docs, seed=4).collect()))


def test_good_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"),
                                    (F.col("id") % 2).alias("good"))
    rows = mixed(docs, share=0.25, quality=docs.selectExpr("doc_id", "1 + 3 * good AS quality")).filter("copies = 1").collect()
    good = sum(r.doc_id % 2 for r in rows)
    # of both halves the first 1 - t**4 and 1 - t are taken, where t solves t**4 + t = 1.5
    t = 0.8854
    assert abs(good / 2000 - (1 - t ** 4)) < 0.04 and abs((len(rows) - good) / 2000 - (1 - t)) < 0.04


def test_zero_quality_comes_last_and_empty_tables_work(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.lit("s").alias("source"))
    poor = docs.filter("doc_id < 60").selectExpr("doc_id", "IF(doc_id < 50, 0D, DOUBLE('NaN')) AS quality")
    assert {r.doc_id for r in mixed(docs, share=0.5, quality=poor).filter("copies = 1").collect()} == set(range(50, 100))
    assert mixed(docs.limit(0)).count() == 0
