"""Edge cases of the contracts: odd payloads, numbers, control tables and models."""

import pytest

from indicalake.operators.files import schema_drift
from indicalake.operators.validation import RAW_FIELDS, parse_payload
from indicalake.plans.pipeline import Run, census, now
from indicalake.session import new_workspace
from indicalake.sources.tables import RawTables


def test_only_one_json_object_is_a_payload(spark):
    # payloads made up for the test; the later ones are corrupt on purpose
    lines = ['{"ano": 2024}', '{"ano": 2024} junk', '{"ano": 2024},{"ano": 1}', '{"ano": 2024},null', '[1]', '{"ano": ', None]
    parsed = parse_payload(spark.createDataFrame([(x,) for x in lines], "payload string"))
    assert [r.ok for r in parsed.selectExpr("_v IS NOT NULL AS ok").collect()] == [True] + [False] * 6


def test_drift_counts_numbers_beyond_the_finite_range(spark):
    values = {c: "1" for c in RAW_FIELDS} | {"sigla_uf": "SP"}
    rows = [{"arquivo": "f", **values, "media_portugues": x} for x in ("700.5", "1e999", "NaN")]
    found = {r.coluna: r.falhas for r in schema_drift(spark.createDataFrame(rows)).collect()}
    assert found["sigla_uf"] == 0 and found["media_portugues"] == 2


def test_audit_keeps_run_ids_as_text_and_replaces_reruns(spark):
    run = Run(spark, RawTables(spark, "/nowhere"), new_workspace(spark, "audit"), "007")
    for status in ("FAILED", "SUCCESS"):
        run.audit("silver", status, now(), rows_read=3)
    assert [(r.run_id, r.status, r.rows_read) for r in run.audit_rows().collect()] == [("007", "SUCCESS", 3)]


def test_census_marks_unreadable_tables(spark, tmp_path):
    (tmp_path / "uf.parquet").write_bytes(b"not a table")  # corrupt on purpose
    spark.range(5).selectExpr("CAST(id AS int) AS ano", "0.5D AS meta").write.parquet(f"{tmp_path}/meta_brasil.parquet")
    run = Run(spark, RawTables(spark, str(tmp_path)), new_workspace(spark, "census"), "008")
    run.store.publish({"silver": spark.range(7), "resumo_uf": spark.range(0)}, "008")
    found = {r.table_name: r for r in census(run).collect()}
    readable = {"meta_brasil": 5, "silver": 7, "resumo_uf": 0}
    assert len(found) == 13
    for name, r in found.items():
        assert (r.row_count, r.status) == ((readable[name], "SUCCESS") if name in readable else (0, "NOT_AVAILABLE"))
        assert (r.error_message is None) == (name in readable)
