"""Dedup rules, marts against brute force, order statistics and reconciliation."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

from indicalake.operators.canonical import first_deliveries, latest_assessments
from indicalake.operators.marts import municipality_indicators, state_summary
from indicalake.operators.quality import count_reconciliation
from indicalake.operators.runs import RUN_COST_SQL, VOLUME_CHECK_SQL, run_cost, volume_check
from indicalake.operators.stats import exact_percentiles
from indicalake.plans.lakehouse import Lakehouse
from indicalake.sources.tables import RawTables


def test_latest_file_wins_under_any_partitioning(spark):
    rows = [(2023, "SP", "3500105", 3, 700.0, 0.5, dt.datetime(2025, 1, 2), 9, 1),
            (2023, "SP", "3500105", 3, 710.0, 0.6, dt.datetime(2025, 1, 3), 2, 2),   # later file
            (2023, "SP", "3500105", 3, 720.0, 0.7, None, 50, 3),                     # no manifest
            (2023, "SP", "3500105", 3, 730.0, 0.8, dt.datetime(2025, 1, 3), 5, 4)]   # later line
    df = spark.createDataFrame(rows, "ano int, sigla_uf string, id_municipio string, rede int, "
                                     "media_portugues double, taxa_alfabetizacao double, "
                                     "recebido_em timestamp, linha long, seq long")
    for n in (1, 3, 7):
        got = latest_assessments(df.repartition(n)).collect()
        assert len(got) == 1 and got[0]["media_portugues"] == 730.0


def test_earliest_delivery_wins(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("e1", t0 + dt.timedelta(hours=2), 5, 0.9), ("e1", t0, 7, 0.1),
            ("e1", t0, 6, 0.2), ("e2", t0, 1, 0.3)]
    df = spark.createDataFrame(rows, "event_id string, chegada timestamp, seq long, taxa double")
    got = {r["event_id"]: r for r in first_deliveries(df.repartition(4)).collect()}
    assert got["e1"]["seq"] == 6 and got["e1"]["taxa"] == 0.2 and got["e2"]["seq"] == 1


def _silver_pdf(spark, data_dir):
    lh = Lakehouse.from_tables(RawTables(spark, os.path.join(data_dir, "sf0.001")))
    silver = lh.silver.persist()
    return silver, silver.toPandas()


def test_marts_match_brute_force(spark, data_dir):
    silver, pdf = _silver_pdf(spark, data_dir)
    got = municipality_indicators(silver).toPandas().set_index(
        ["ano", "sigla_uf", "id_municipio", "rede"]).sort_index()
    pdf["flag"] = pdf["alfabetizado"].map({True: 1.0, False: 0.0})
    exp = pdf.groupby(["ano", "sigla_uf", "id_municipio", "rede"]).agg(
        taxa=("taxa_alfabetizacao", "mean"), score=("media_portugues", "mean"),
        pct=("flag", "mean"), n=("record_id", "size")).sort_index()
    assert len(got) == len(exp)
    assert np.allclose(got["taxa_alfabetizacao_media"], exp["taxa"], equal_nan=True)
    assert np.allclose(got["media_portugues"], exp["score"], equal_nan=True)
    assert np.allclose(got["pct_registros_alfabetizados"], exp["pct"], equal_nan=True)
    assert (got["quantidade_registros"].values == exp["n"].values).all()
    st = state_summary(silver).toPandas().set_index(["ano", "sigla_uf", "rede"]).sort_index()
    exp_st = pdf.groupby(["ano", "sigla_uf", "rede"])["id_municipio"].nunique().sort_index()
    assert (st["municipios_cobertos"].values == exp_st.values).all()


def test_reconciliation_closes_on_odd_tables(spark, data_dir):
    lh = Lakehouse.from_tables(RawTables(spark, os.path.join(data_dir, "odd")))
    rows = count_reconciliation(lh.batch_validation, lh.event_validation, lh.silver).collect()
    assert len(rows) == 2 and all(r["fecha"] for r in rows)


def test_exact_percentiles_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    vals = [("hot", float(x)) for x in rng.normal(size=3000)]
    vals += [("cold", float(x)) for x in rng.normal(size=7)] + [("one", 4.5)]
    df = spark.createDataFrame(vals, "g string, x double").repartition(5)
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "x", {"p95": 0.95, "p50": 0.5}).collect()}
    pdf = pd.DataFrame(vals, columns=["g", "x"])
    for g, part in pdf.groupby("g"):
        assert np.isclose(got[g]["p95"], np.percentile(part["x"], 95))
        assert np.isclose(got[g]["p50"], np.percentile(part["x"], 50))


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    path = os.path.join(data_dir, "sf0.01", "execucoes.parquet")
    con.execute(f"CREATE VIEW execucoes AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def test_run_audit_reports_match_reference_sql(spark, data_dir):
    runs = RawTables(spark, os.path.join(data_dir, "sf0.01")).execucoes.distinct()
    got = run_cost(runs).toPandas().sort_values("run_id").reset_index(drop=True)
    exp = _duck(data_dir, RUN_COST_SQL).sort_values("run_id").reset_index(drop=True)
    assert list(got["run_id"]) == list(exp["run_id"])
    assert np.allclose(got["custo"], exp["custo"]) and (got["linhas"] == exp["linhas"]).all()
    got = volume_check(runs).toPandas().sort_values(["task_name", "run_id"]).reset_index(drop=True)
    exp = _duck(data_dir, VOLUME_CHECK_SQL).sort_values(["task_name", "run_id"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert np.allclose(got["variacao"].astype(float), exp["variacao"].astype(float), equal_nan=True)
    assert list(got["alerta"].fillna("")) == list(exp["alerta"].fillna(""))
