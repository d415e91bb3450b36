"""Jobs over all events read and validate each of them only once."""

import datetime as dt
import json

import pytest

from indicalake.operators import validation
from indicalake.operators.replay import percent_rate_repairs
from indicalake.operators.validation import typed_events
from indicalake.plans import jobs, pipeline
from indicalake.plans.lakehouse import Lakehouse
from indicalake.session import materialize, new_workspace
from indicalake.sources.schemas import RAW_SCHEMAS
from indicalake.sources.tables import RawTables


@pytest.fixture
def folder(spark, tmp_path):
    """Events made up for the test: the second id was sent in percent, then validly, the third twice in percent."""
    def event(i, rate):
        return json.dumps({"event_id": f"0000000{i}-0000-0000-0000-000000000000", "event_time": "2025-01-01T00:00:00Z",
                           "schema_version": "1.0", "ano": 2025, "sigla_uf": "SP", "id_municipio": "3550308", "rede": 0,
                           "taxa_alfabetizacao": rate, "source": "test"})
    sent = [event(1, 0.5), event(2, 60), event(2, 0.6), event(3, 80), event(3, 70), event(4, "80"), event(5, 101), "{"]
    rows = {"eventos": [(i, "f", dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc), p) for i, p in enumerate(sent)],
            "uf": [("SP", 35, "São Paulo", "Sudeste")], "municipio": [("3550308", "São Paulo", "SP", 1, 1.0, 0.8)],
            "arquivos": [("a", "s", "fracao", dt.datetime(2025, 1, 1), 2, 9)],
            "avaliacao": [(1, "a", 2, "2025", "SP", "3550308", "0", "750", "0.5"), (2, "a", 3, "x", "SP", "3550308", "0", "750", "0.5")]}
    for name in ("uf", "municipio", "meta_brasil", "meta_uf", "meta_municipio", "arquivos", "avaliacao", "eventos"):
        spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def parsers(df):
    """How often the plan parses JSON."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")


def test_percent_rates_are_repaired_in_one_pass(spark, folder):
    repairs = percent_rate_repairs(Lakehouse.from_tables(RawTables(spark, folder)).events_validated)
    assert parsers(repairs) == 1
    assert [(r.seq, r.taxa_alfabetizacao) for r in repairs.collect()] == [(3, 0.8)]
    assert [r.seq for r in jobs.quarantine_replay(spark, folder).collect()] == [3]


@pytest.mark.parametrize("job", [jobs.count_reconciliation, jobs.municipality_lookup])
def test_reports_read_stored_results(spark, folder, job):
    report = job(spark, folder)
    assert parsers(report) == 0 and report.count() > 0


def test_serving_validates_all_input_once(spark, folder, monkeypatch):
    stored, marts = [], []
    monkeypatch.setattr(jobs, "materialize", lambda df: marts.append(df) or materialize(df))
    monkeypatch.setattr(jobs, "release", lambda spark, made: stored.extend(made))
    documents = jobs.serving_sync(spark, folder, cutoff="2025-01-01 12:00:00Z").collect()
    assert [parsers(df) for df in marts] == [0, 0] and len(stored) == 4
    assert [d.doc_key for d in documents] == ["2025|3550308|0"]
    early, late = (df.first() for df in marts)
    assert '"taxa_alfabetizacao_media":0.5,' in early.documento and early.documento != late.documento


def test_the_daily_run_reads_event_json_once(spark, folder, monkeypatch):
    calls = []

    def counted(eventos):
        calls.append(1)
        return typed_events(eventos)

    monkeypatch.setattr(pipeline, "typed_events", counted)
    monkeypatch.setattr(validation, "typed_events", counted)
    run = pipeline.Run(spark, RawTables(spark, folder), new_workspace(spark, "once"), "once")
    silver = pipeline.run_tasks(run, ["setup", "bronze_batch", "bronze_streaming", "silver"]).filter("task_name = 'silver'").first()
    assert len(calls) == 1
    alone = jobs.stage_audit(spark, folder).first()
    counts = ("rows_read", "rows_written", "rows_rejected", "max_event_time")
    assert [silver[c] for c in counts] == [alone[c] for c in counts] and silver.rows_read == 10
