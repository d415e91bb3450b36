"""Percentiles and running windows against plain Python, over several partitions and slices."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicalake.operators.stats import exact_percentiles, greatest_before, mean_of_previous, time_slices

START = dt.datetime(2025, 1, 1)


@pytest.fixture
def small_parts(spark):
    """Keep small partitions apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("accuracy", [10_000, 40, 4])
def test_percentiles_sort_only_what_lies_near(spark, small_parts, accuracy):
    rng = np.random.default_rng(3)
    groups = {"hot": rng.normal(size=4000), "ties": rng.integers(0, 3, 500) * 1.0, "same": np.full(90, 2.5),
              "two": np.array([1.0, 9.0]), "one": np.array([4.5])}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [("hot", None), ("empty", None), (None, 1.0)]
    rows += [("endless", x) for x in (1.0, np.inf, np.inf)]
    probs = {"low": 0.0, "mid": 0.5, "p95": 0.95, "top": 1.0}
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "x", probs, accuracy).collect()}
    assert got.keys() == {*groups, "endless"}
    for g, xs in groups.items():
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.percentile(xs, 100 * p), rel=1e-12), (g, name)
    assert tuple(got["endless"])[1:] == (1.0, np.inf, np.inf, np.inf)


def test_previous_rows_reach_across_slices(spark, small_parts):
    rng = np.random.default_rng(5)
    rows = [(task, START + dt.timedelta(hours=int(h)), f"r{i:04d}", int(rng.integers(1, 999)))
            for task, n in (("long", 300), ("short", 5)) for i, h in enumerate(rng.integers(0, n // 2, n))]
    df = spark.createDataFrame(rows, "task string, at timestamp, run string, n long")
    sliced = time_slices(df.repartition(5), ["task"], "at")
    assert sliced.where("task = 'long'").select("_slice").distinct().count() > 1
    got = {(r.task, r.run): r.media_recente for r in
           mean_of_previous(sliced, ["task"], ["at", "run"], "n", 7).collect()}
    assert len(got) == len(rows)
    for task in ("long", "short"):
        mine = sorted(r for r in rows if r[0] == task)
        for i, r in enumerate(mine):
            before = [b[3] for b in mine[max(i - 7, 0):i]]
            assert got[task, r[2]] == (pytest.approx(np.mean(before)) if before else None)


def test_greatest_before_ignores_rows_of_the_same_time(spark, small_parts):
    rng = np.random.default_rng(6)
    rows = [(i, START + dt.timedelta(hours=int(h)), None if v < 20 else int(v))
            for i, (h, v) in enumerate(zip(rng.integers(0, 60, 200), rng.integers(0, 100, 200)))]
    sliced = time_slices(spark.createDataFrame(rows, "id long, at timestamp, v long"), [], "at")
    assert sliced.select("_slice").distinct().count() > 1
    for r in greatest_before(sliced, "at", F.col("v"), "best").collect():
        assert r.best == max((v for _, at, v in rows if at < r["at"] and v is not None), default=None)
