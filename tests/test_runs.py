"""Runs on a lasting store: failures, resumption, failed gates and reruns."""

import os

import pytest

from indicalake.plans import jobs
from indicalake.plans.pipeline import TASKS, WORK, Run, run_tasks
from indicalake.sources.tables import RawTables

USED = [t for t in TASKS if t != "mlflow"]  # the smallest tables are too small for a model


@pytest.fixture
def run(spark, data_dir, tmp_path):
    return Run(spark, RawTables(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path), "daily", floor=0.0, buckets=4)


def statuses(run):
    return {r.task_name: r.status for r in run.audit_rows().collect()}


def contents(run):
    last = run.store.log().groupBy("table_name", "part").agg({"committed_at": "max"}).collect()
    return {(r.table_name, r.part): (p.row_count, p.content) for r in last for p in [run.store.parts(r.table_name)[r.part]]}


def test_a_broken_task_is_audited_and_resumed(run):
    def breaks(run, counts):
        counts["rows_read"] = 5
        run.store.publish({"silver": run.tables.uf.selectExpr("raise_error('disk full') AS x")}, run.run_id)

    with pytest.raises(Exception, match="disk full"):
        run_tasks(run, USED, {**WORK, "silver": breaks})
    assert statuses(run) == {"setup": "SUCCESS", "bronze_batch": "SUCCESS", "bronze_streaming": "SUCCESS", "silver": "FAILED",
                             "quality": "SKIPPED", "gold": "SKIPPED", "serving": "SKIPPED", "monitoring": "SUCCESS"}
    failed = run.audit_rows().filter("task_name = 'silver'").first()
    assert "disk full" in failed.error_message and (failed.rows_read, failed.rows_written) == (5, 0)
    assert run.store.read("silver") is None

    run.attempt = 2
    run_tasks(run, USED)
    assert statuses(run) == dict.fromkeys(["silver", "quality", "gold", "serving", "monitoring"], "SUCCESS")
    assert run.all_attempts().count() == 8 + 5

    # a rerun from the start adds nothing, and a failed gate leaves the marts readable
    before, log = contents(run), run.store.log().count()
    quarantined = run.spark.read.parquet(run.quarantine_path).count()
    run.attempt = 1
    run_tasks(run, USED)
    assert contents(run) == before and run.store.log().count() == log
    assert run.spark.read.parquet(run.quarantine_path).count() == quarantined
    indicators = run.store.read("indicador_municipio").count()
    published = jobs.gold_publish(run.spark, run.tables.root, floor=1.1, run_id="later", root=run.root)
    assert {tuple(r) for r in published.collect()} == {
        ("indicador_municipio", False, indicators), ("resumo_uf", False, run.store.read("resumo_uf").count())}
    assert indicators and contents(run).items() >= {k: v for k, v in before.items() if k[0] != "quality_report"}.items()


def test_merging_late_rows_equals_a_rebuild(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    merged = jobs.silver_merge_upsert(spark, folder).drop("processed_at")
    rebuilt = jobs.lakehouse(spark, folder)[1].silver.drop("processed_at")
    assert merged.count() == rebuilt.count() > 0 and merged.exceptAll(rebuilt).count() == 0
