"""Large CSV files against Python's reader, cut into many splits."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from indicalake.sources import large_csv
from indicalake.sources.csv_files import CSV_COLUMNS
from indicalake.sources.large_csv import csv_lines, read_large_csv


@pytest.fixture
def small_splits(spark):
    for key, size in (("maxPartitionBytes", "500"), ("openCostInBytes", "0"), ("minPartitionNum", "20")):
        spark.conf.set(f"spark.sql.files.{key}", size)
    yield
    for key in ("maxPartitionBytes", "openCostInBytes", "minPartitionNum"):
        spark.conf.unset(f"spark.sql.files.{key}")


def field(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set('",\r\n') else text


@pytest.mark.parametrize("packed", [False, True])
def test_equals_a_reader_of_the_whole_file(spark, tmp_path, small_splits, packed):
    rng = random.Random(2)
    values = [None, "", " 007 ", "a,b", 'say "x"', "two\nlines", "\n\n\n", 'q"\n"', "é\r\nü", "x" * 400, "2023", "SP"]
    header = list(CSV_COLUMNS)
    rng.shuffle(header)
    rows, text, line, wanted = [], ",".join(header) + "\n", 2, {}
    for _ in range(150):
        row = [rng.choice(values) for _ in header]
        record = ",".join(map(field, row))
        wanted[line] = dict(zip(header, row))
        text, line = text + record + "\n", line + record.count("\n") + 1
        rows.append(record)
    path = tmp_path / ("national.csv" + ".gz" * packed)
    path.write_bytes(gzip.compress(text.encode()) if packed else text.encode())
    assert len(list(csv.reader(text.splitlines(True)))) == 151
    lines = spark.read.text(str(path))
    assert packed or lines.rdd.getNumPartitions() > 15
    found = {r.linha: {c: r[c] for c in CSV_COLUMNS} for r in read_large_csv(spark, str(path)).collect()}
    assert found == wanted


def test_broken_records_and_foreign_files(spark, tmp_path):
    head = ",".join(CSV_COLUMNS)
    (tmp_path / "a.csv").write_bytes(f'{head}\r\n1,2,3,4,5,6\r\n\r\n1,2\r\n1,2,3,4,5,x"y"\r\n'.encode())
    (tmp_path / "b.csv").write_text("other,names\n1,2\n")
    (tmp_path / "c.csv").write_text("")
    found = {r.linha: (r.corrupt, r._raw) for r in read_large_csv(spark, str(tmp_path)).collect()}
    assert found == {2: (False, "1,2,3,4,5,6"), 4: (True, "1,2"), 5: (True, '1,2,3,4,5,x"y"')}


def test_lines_of_one_split_are_shared_out(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_csv, "STRETCH", 10, raising=False)
    (tmp_path / "one.csv").write_text("".join(f"line {i}\n" for i in range(1, 401)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = csv_lines(spark, str(tmp_path)).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.linha, r.registro, r.texto) for r in rows) == [(i, i, f"line {i}") for i in range(1, 401)]
    assert len({r.task for r in rows}) > 1
