"""Every received row is traced to its fate, and the traces add up to the canonical table."""

import datetime as dt
import os

import pytest

from indicalake.operators.lineage import record_lineage
from indicalake.operators.quality import count_reconciliation
from indicalake.plans import jobs

DAY = [dt.datetime(2025, 1, d) for d in range(1, 9)]
KEY = "ano int, sigla_uf string, id_municipio string, rede int"


def test_fates_of_assessments_and_events(spark):
    one = (2023, "SP", "3500105", 0)
    batch = spark.createDataFrame(
        [(1, True, *one, 700.0, 0.5, DAY[0], 1), (2, True, *one, None, 0.6, DAY[1], 1),
         (3, True, *one, None, 0.6 + 1e-12, DAY[2], 1), (4, False, None, "SP", None, 0, 1.0, 0.5, DAY[3], 1)],
        f"seq long, valido boolean, {KEY}, media_portugues double, taxa_alfabetizacao double, recebido_em timestamp, linha long")
    events = spark.createDataFrame(
        [(1, True, "e", DAY[2], *one, DAY[0], "app", 0.5), (2, True, "e", DAY[1], *one, DAY[0], "app", 0.5),
         (3, True, "e", DAY[3], *one, DAY[0], "App", 0.5), (4, True, "f", DAY[3], *one, DAY[0], "app", None),
         (5, False, None, DAY[3], *one, None, "app", 0.5)],
        f"seq long, valido boolean, event_id string, chegada timestamp, {KEY}, event_time timestamp, source string, taxa_alfabetizacao double")
    found = record_lineage(batch, events).collect()
    assert {(r.origem, r.seq): (r.destino, r.seq_mantida) for r in found} == {
        ("batch", 1): ("preterida", 3), ("batch", 2): ("repetida", 3), ("batch", 3): ("gravada", 3), ("batch", 4): ("rejeitada", None),
        ("evento", 1): ("repetida", 2), ("evento", 2): ("gravada", 2), ("evento", 3): ("preterida", 2),
        ("evento", 4): ("gravada", 4), ("evento", 5): ("rejeitada", None)}
    assert len(found) == 9 and all((r.record_id is None) == (r.destino == "rejeitada") for r in found)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_traces_add_up_to_the_canonical_table(spark, data_dir, tables):
    _, lh = jobs.lakehouse(spark, os.path.join(data_dir, tables))
    traced = record_lineage(lh.batch_validated, lh.event_validation).persist()
    silver = lh.silver.select("record_id").persist()
    written = traced.filter("destino = 'gravada'").select("record_id")
    assert written.count() > 0 and written.exceptAll(silver).count() == silver.exceptAll(written).count() == 0
    assert traced.count() == traced.select("origem", "seq").distinct().count()
    fates = {(r.origem, r.destino): r["count"] for r in traced.groupBy("origem", "destino").count().collect()}
    for r in count_reconciliation(lh.batch_validation, lh.event_validation, lh.silver).collect():
        assert (r.gravadas, r.rejeitadas) == (fates[r.origem, "gravada"], fates.get((r.origem, "rejeitada"), 0))
        assert r.duplicadas == fates.get((r.origem, "repetida"), 0) + fates.get((r.origem, "preterida"), 0)
    traced.unpersist()
    silver.unpersist()
