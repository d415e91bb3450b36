"""Marts, targets, quality checks and alerts on small inputs with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicalake.operators import marts, quality, targets
from indicalake.operators.runs import operational_alerts, slo_report
from indicalake.sources.schemas import SILVER_COLUMNS

CITY = "ano int, sigla_uf string, id_municipio string, rede int"
RATES = f"{CITY}, taxa_alfabetizacao_media double"
NOON = dt.datetime(2025, 3, 1, 12)


def rates(spark, *rows):
    return spark.createDataFrame([(year, "SP", city, 0, rate) for year, city, rate in rows], RATES)


def test_ranking_shares_places_and_leaves_out_missing_rates(spark):
    mart = rates(spark, (2023, "a", 0.9), (2023, "b", 0.8), (2023, "c", 0.8), (2023, "d", 0.7), (2023, "e", None), (2024, "d", 0.1))
    got = {(r.ano, r.id_municipio, r.posicao) for r in marts.rank_municipalities(mart, 3).collect()}
    assert got == {(2023, "a", 1), (2023, "b", 2), (2023, "c", 2), (2024, "d", 1)}


def test_evolution_and_trend_over_a_missing_year(spark):
    mart = rates(spark, (2020, "a", 0.5), (2021, "a", 0.6), (2023, "a", 0.8), (2024, "a", None), (2022, "b", 0.4))
    got = {(r.ano, r.id_municipio): (r.ano_anterior, r.variacao, r.year_gap) for r in marts.yearly_evolution(mart).collect()}
    assert got[2020, "a"] == got[2022, "b"] == (None, None, None)
    assert got[2023, "a"] == (2021, pytest.approx(0.2), 2) and got[2024, "a"] == (2023, None, 1)
    trend = {r.id_municipio: r for r in marts.rate_trend(mart).collect()}
    a, b = trend["a"], trend["b"]
    assert (a.anos, a.primeiro_ano, a.ultimo_ano, a.taxa_primeiro, a.taxa_ultimo) == (3, 2020, 2023, 0.5, 0.8)
    assert a.inclinacao == pytest.approx(0.1) and (b.anos, b.inclinacao) == (1, None)


def test_anomalies_need_history_and_spread(spark):
    mart = rates(spark, *[(2018 + i, "a", x) for i, x in enumerate([0.50, 0.51, 0.52, 0.51, 0.90])],
                 *[(2018 + i, "flat", x) for i, x in enumerate([0.5, 0.5, 0.5, 0.9])])
    got = {(r.ano, r.id_municipio): (r.historico, r.z, r.anomalia) for r in marts.rate_anomalies(mart).collect()}
    assert got == {(2021, "a"): (3, pytest.approx(0), False), (2022, "a"): (4, pytest.approx(47.765, abs=0.01), True),
                   (2021, "flat"): (3, None, False)}


def test_the_most_specific_target_counts(spark):
    mart = rates(spark, (2023, "a", 0.6), (2023, "b", 0.6), (2024, "a", 0.6), (2025, "a", 0.6))
    city = spark.createDataFrame([(2023, "a", 0.6), (2023, "a", 0.6)], "ano int, id_municipio string, meta double")
    state = spark.createDataFrame([(2023, "SP", 0.7)], "ano int, sigla_uf string, meta double")
    country = spark.createDataFrame([(2023, 0.8), (2024, 0.5)], "ano int, meta double")
    result = targets.target_vs_result(targets.attach_targets(mart, city, state, country))
    got = {(r.ano, r.id_municipio): (r.meta, r.nivel_meta, r.atingiu) for r in result.collect()}
    assert got == {(2023, "a"): (0.6, "municipio", True), (2023, "b"): (0.7, "uf", False),
                   (2024, "a"): (0.5, "brasil", True), (2025, "a"): (None, None, None)}
    reached = {r.ano: (r.municipios, r.com_meta, r.atingiram, r.fracao) for r in targets.state_target_attainment(result).collect()}
    assert reached == {2023: (2, 2, 1, 0.5), 2024: (1, 1, 1, 1.0), 2025: (1, 0, 0, None)}


def test_gap_trend_skips_unknown_years(spark):
    gaps = [(2019, -0.2), (2020, None), (2021, -0.1), (2022, 0.1), (2023, 0.2), (2024, 0.2 + 1e-12)]
    df = spark.createDataFrame([(y, "SP", "a", g) for y, g in gaps], "ano int, sigla_uf string, id_municipio string, gap double")
    got = {r.ano: (r.ano_anterior, r.variacao, r.fechando) for r in targets.gap_trend(df).collect()}
    assert got == {2019: (None, None, None), 2020: (2019, None, None), 2021: (2019, pytest.approx(0.1), True),
                   2022: (2021, pytest.approx(0.2), True), 2023: (2022, pytest.approx(0.1), False), 2024: (2023, 0.0, False)}


def test_agreement_needs_both_kinds_of_rate(spark):
    rows = [("a", None, 0.5), ("a", "e1", 0.7), ("a", "e2", 0.9), ("a", "e3", None), ("b", None, 0.5), ("b", "e4", None),
            ("c", "e5", 0.5), ("d", None, 0.3), ("d", "e6", 0.3)]
    silver = spark.createDataFrame([(2023, "SP", city, 0, e, x) for city, e, x in rows], f"{CITY}, event_id string, taxa_alfabetizacao double")
    got = {r.id_municipio: (r.taxa_batch, r.taxa_evento, r.eventos, r.diferenca) for r in marts.batch_event_agreement(silver).collect()}
    assert got == {"a": (0.5, pytest.approx(0.8), 2, pytest.approx(0.3)), "d": (0.3, 0.3, 1, 0.0)}


def test_mix_of_networks_and_origins(spark):
    rows = [("a", 2, None), ("a", 2, "e1"), ("a", 3, None), ("b", 2, None)]
    silver = spark.createDataFrame([(2023, "SP", city, rede, e) for city, rede, e in rows], f"{CITY}, event_id string")
    got = {tuple(r)[2:] for r in marts.network_mix(silver).collect()}
    assert got == {(2, "batch", 2, 2, 0.5, 1.0), (2, "evento", 1, 1, 0.25, 0.5), (3, "batch", 1, 1, 0.25, 0.5)}


GOOD = {"ano": 2023, "sigla_uf": "SP", "id_municipio": "3500105", "rede": 0, "taxa_alfabetizacao": 0.5, "record_id": "r1"}


@pytest.mark.parametrize("check, rows", [
    (None, [{}]),
    ("not_empty", []),
    ("not_null", [{}, {"ano": None, "record_id": "r2"}]),
    ("state_format", [{}, {"sigla_uf": "sp", "record_id": "r2"}]),
    ("state_domain", [{}, {"sigla_uf": "XX", "record_id": "r2"}]),
    ("municipality_format", [{}, {"id_municipio": "35001", "record_id": "r2"}]),
    ("orphans", [{}, {"id_municipio": "9999999", "record_id": "r2"}]),
    ("network_domain", [{}, {"rede": 4, "record_id": "r2"}]),
    ("rate_range", [{}, {"taxa_alfabetizacao": float("nan"), "record_id": "r2"}]),
    ("record_id_unique", [{}, {}]),
])
def test_each_check_sees_its_own_fault(spark, check, rows):
    schema = f"{CITY}, taxa_alfabetizacao double, record_id string"
    assert set(GOOD) <= set(SILVER_COLUMNS)
    silver = spark.createDataFrame([tuple((GOOD | r).values()) for r in rows], schema)
    uf = spark.createDataFrame([("SP",)], "sigla_uf string")
    city = spark.createDataFrame([("3500105",)], "id_municipio string")
    failed = {r.check_name: r.violations for r in quality.blocking_checks(silver, uf, city).collect() if not r.passed}
    # a malformed code is unknown too, and an empty table covers no municipality
    follows = {"state_format": "state_domain", "municipality_format": "orphans", "not_empty": "coverage"}.get(check)
    assert failed == {c: 1 for c in (check, follows) if c}


def test_profile_counts_identifiers_and_other_columns_alike(spark):
    rows = [("x", 1, 0.5), ("y", 1, None), ("y", 2, 1.5), (None, None, 0.5)]
    df = spark.createDataFrame(rows, "id string, n int, v double").withColumn("none", F.lit(None).cast("string"))
    for identifiers in ([], ["id"], ["id", "none"]):
        got = {tuple(r) for r in quality.profile(df, df.columns, ["v"], identifiers).collect()}
        assert got == {("id", 1, 2, "x", "y", None), ("n", 1, 2, "1", "2", None),
                       ("v", 1, 2, "0.5", "1.5", 2.5 / 3), ("none", 4, 0, None, None, None)}


def audit(spark, *rows):
    """Rows of a run history made up for the test, each a task that took ten minutes unless it says otherwise."""
    schema = ("run_id string, task_name string, status string, started_at timestamp, finished_at timestamp, "
              "rows_read long, rows_written long, rows_rejected long, max_event_time timestamp")
    full = []
    for run, task, hour, changes in rows:
        start = NOON + dt.timedelta(hours=hour)
        full.append(tuple(({"run_id": run, "task_name": task, "status": "SUCCESS", "started_at": start,
                            "finished_at": start + dt.timedelta(minutes=10), "rows_read": 100, "rows_written": 100,
                            "rows_rejected": 0, "max_event_time": start} | changes).values()))
    return spark.createDataFrame(full, schema)


def test_alerts_fire_once_and_stay_quiet_otherwise(spark):
    quiet = [(f"q{i}", task, 24 * i, {}) for i in range(3) for task in ("bronze_batch", "bronze_streaming", "silver", "gold")]
    assert operational_alerts(audit(spark, *quiet)).count() == 0
    loud = [("r1", "setup", 50, {"status": "FAILED"}),
            ("r2", "bronze_batch", 51, {}), ("r2", "silver", 51, {"rows_written": 0}),
            ("r3", "silver", 52, {"rows_rejected": 6}),
            ("r4", "bronze_batch", 53, {"rows_read": 60}),
            ("r5", "bronze_streaming", 54, {"max_event_time": NOON + dt.timedelta(hours=52)}),
            ("r6", "gold", 78, {"status": "FAILED"})]
    got = {(r.run_id, r.alerta): r.valor for r in operational_alerts(audit(spark, *quiet, *loud)).collect()}
    assert got == {("r1", "task_failure"): None, ("r6", "task_failure"): None, ("r2", "empty_silver"): 0,
                   ("r3", "rejection"): 0.06, ("r4", "volume_drop"): pytest.approx(-0.4),
                   ("r5", "event_lag"): pytest.approx(2 + 1 / 6), ("r6", "stale_gold"): pytest.approx(30 - 1 / 6)}


def test_service_levels_fail_on_any_missed_objective(spark):
    slow = {"finished_at": NOON + dt.timedelta(hours=1)}
    runs = audit(spark, ("r1", "good", 0, {}), ("r2", "good", 1, {}), ("r1", "slow", 0, slow), ("r1", "lossy", 0, {"rows_rejected": 9}),
                 ("r1", "broken", 0, {}), ("r2", "broken", 1, {"status": "FAILED"}), ("r1", "skipped", 0, {"status": "SKIPPED"}))
    got = {r.task_name: tuple(r)[1:] for r in slo_report(runs).collect()}
    assert got == {"good": (2, 1.0, 600.0, 0.0, True), "slow": (1, 1.0, 3600.0, 0.0, False), "lossy": (1, 1.0, 600.0, 0.09, False),
                   "broken": (2, 0.5, 600.0, 0.0, False), "skipped": (1, None, None, None, False)}
