"""Versioned tables: atomic publication, merges that touch few buckets, upkeep."""

import glob
import random

import pytest
from pyspark.sql import functions as F

from indicalake.session import materialize
from indicalake.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_publishing_the_same_again_adds_nothing(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id int, name string")
    assert store.read("t") is None
    assert store.publish({"t": df, "none": df.limit(0)}, "one") == {"t": 3, "none": 0}
    before = store.log().count(), store.files("t")
    stamped = df.withColumn("processed_at", F.current_timestamp())
    assert store.publish({"t": df.repartition(3)}, "two") == {"t": 3}
    assert (store.log().count(), store.files("t")) == before
    assert store.read("none").count() == 0 and store.read("none").columns == ["id", "name"]
    store.publish({"t": stamped}, "three")
    count = store.log().count()
    store.publish({"t": df.withColumn("processed_at", F.current_timestamp())}, "four")
    assert store.log().count() == count  # another time stamp alone is no change


def test_a_failed_write_leaves_the_old_tables(spark, store):
    df = spark.range(5)
    store.publish({"a": df, "b": df}, "one")
    broken = spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.publish({"a": spark.range(9), "b": broken}, "two")
    assert store.read("a").count() == store.read("b").count() == 5


def test_parts_are_replaced_alone(spark, store):
    df = spark.createDataFrame([(2020, 1), (2021, 2), (None, 3)], "year int, x int")
    store.publish({"t": df}, "one", part=F.col("year"))
    store.publish({"t": spark.createDataFrame([(2021, 9)], df.schema)}, "two", part=F.col("year"), keep_others=True)
    assert rows(store.read("t")) == sorted([(2020, 1), (2021, 9), (None, 3)], key=str)
    assert store.publish({"t": df.filter("x = 1")}, "three", part=F.col("year")) == {"t": 1}
    assert rows(store.read("t")) == [(2020, 1)]


def test_merging_in_any_order_keeps_the_greatest(spark, store):
    rng = random.Random(1)
    table = [(rng.randrange(200) or None, i, f"v{i}") for i in range(600)]
    wanted = {}
    for key, order, value in table:
        wanted[key] = max(wanted.get(key, (0, "")), (order, value))
    rng.shuffle(table)
    for i in range(0, 600, 200):
        store.merge("t", spark.createDataFrame(table[i:i + 200], "k int, o int, v string"), ["k"], "o", f"run{i}", 8)
    assert rows(store.read("t")) == sorted([(k, *x) for k, x in wanted.items()], key=str)

    before = store.parts("t")
    assert store.merge("t", spark.createDataFrame(table, "k int, o int, v string"), ["k"], "o", "again", 8) == 0
    assert store.parts("t") == before
    assert store.merge("t", spark.createDataFrame([(5, 999, "new")], "k int, o int, v string"), ["k"], "o", "one", 8) == 1
    changed = [p for p, part in store.parts("t").items() if part != before[p]]
    assert len(changed) == 1 and store.read("t").filter("v = 'new'").count() == 1


def test_merging_stores_only_new_rows_twice(spark, store, monkeypatch):
    copied = []
    monkeypatch.setattr("indicalake.sources.store.materialize", lambda df: copied.append(materialize(df)) or copied[-1])
    monkeypatch.setattr("indicalake.sources.store.release", lambda *args: None)
    df = spark.range(100).select("id", F.lit(1).alias("o"), F.hash("id").alias("h"))
    derived = {"h": F.hash("id")}
    assert store.merge("t", df, ["id"], "o", "one", 4, unique=True, derived=derived) == 100 and not copied
    late = df.filter("id < 3").withColumn("o", F.col("id").cast("int"))  # 0 loses, 1 is a tie, 2 wins
    assert store.merge("t", late, ["id"], "o", "two", 4, unique=True, derived=derived) == 1
    assert [c.count() for c in copied] == [3]
    assert rows(store.read("t")) == rows(df.withColumn("o", F.when(F.col("id") == 2, 2).otherwise(1)))
    versions = {f.rsplit("/_part=")[0] for f in store.files("t")}
    kept = [f for v in versions for f in glob.glob(f"{v.removeprefix('file://')}/_part=*")]
    assert len(versions) == 2 and len(kept) == len(store.parts("t")) + 1  # but for the part that was replaced


def test_upkeep_merges_files_and_removes_old_versions_after_their_time(spark, store):
    store.publish({"t": spark.range(100).repartition(9)}, "one")
    assert len(store.files("t")) == 9
    old = store.files("t")
    store.compact("t", "upkeep")
    assert len(store.files("t")) == 1 and store.read("t").count() == 100
    assert store.expire(3600) == 0 and spark.read.parquet(*old).count() == 100
    current = store.files("t")
    store.compact("t", "again")
    assert store.files("t") == current
    other = TableStore(spark, store.root)  # another run lists what it did not write and leaves it
    assert other.expire(0) == 0 and other.superseded(0).count() == 1
    assert store.expire(0) == 1 and store.read("t").count() == 100
    with pytest.raises(Exception):
        spark.read.parquet(*old).count()
