"""Revision history and the weight of files, on small made-up deliveries."""

import datetime as dt

import pytest

from indicalake.operators.revisions import DELIVERY_KEY, deliveries, file_impact, measurement_history
from indicalake.sources.store import TableStore

DAY = {n: dt.datetime(2024, 1, n) for n in range(1, 9)}
COLUMNS = ("arquivo string, valido boolean, ano int, sigla_uf string, id_municipio string, rede int, recebido_em timestamp, "
           "linha long, seq long, media_portugues double, taxa_alfabetizacao double")


def row(file, day, line, score, rate, city="1", valid=True):
    return (file, valid, 2023, "SP", city, 0, DAY.get(day), line, line, score, rate)


ROWS = [
    row("lost", None, 2, 700.0, 0.5), row("a", 1, 2, 700.0, 0.5), row("a", 1, 3, 710.0, 0.6),
    row("b", 2, 2, 710.0 + 1e-12, 0.6), row("c", 3, 2, 710.0, None), row("d", 4, 2, 710.0, None), row("e", 5, 2, None, None),
    row("e", 5, 9, 1.0, 1.0, valid=False), row("a", 1, 5, 650.0, 0.1, "2"), row("a", 1, 6, 650.0, 0.1, "3"),
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def history(df):
    return [(r.versao, r.media_portugues, r.taxa_alfabetizacao, r.valido_desde, r.valido_ate, r.atual)
            for r in measurement_history(df).filter("id_municipio = '1'").orderBy("versao").collect()]


def test_versions_follow_one_another(table):
    assert history(deliveries(table)) == [
        (1, 700.0, 0.5, None, DAY[1], False), (2, 710.0, 0.6, DAY[1], DAY[3], False),
        (3, 710.0, None, DAY[3], DAY[5], False), (4, None, None, DAY[5], None, True)]


def test_later_deliveries_close_versions_and_unchanged_ones_add_none(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    load = lambda df, run: store.merge("t", deliveries(df), DELIVERY_KEY, "_order", run, 4)
    load(table.filter("recebido_em < '2024-01-03' OR recebido_em IS NULL"), "first")
    assert [v[-1] for v in history(store.read("t"))] == [False, True]
    load(table.filter("recebido_em >= '2024-01-03'"), "second")
    assert history(store.read("t")) == history(deliveries(table))
    again = spark.createDataFrame([row("f", 8, 2, None, None)], COLUMNS)
    load(again, "third")
    assert history(store.read("t")) == history(deliveries(table))


def test_what_rests_on_each_file(spark, table):
    events = spark.createDataFrame([(2023, "SP", "3", 0)] * 2, "ano int, sigla_uf string, id_municipio string, rede int")
    files = spark.createDataFrame([("a",), ("empty",)], "arquivo string")
    found = {r[0]: tuple(r)[1:] for r in file_impact(table, events, files).collect()}
    assert found == {"lost": (1, 0, 0, 0, 0), "a": (4, 2, 0, 2, 1), "b": (1, 0, 0, 0, 0), "c": (1, 0, 0, 0, 0),
                     "d": (1, 0, 0, 0, 0), "e": (1, 1, 1, 0, 0), "empty": (0, 0, 0, 0, 0)}
