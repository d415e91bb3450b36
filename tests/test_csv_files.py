import csv
import gzip
import io

from pyspark.sql import functions as F

from indicalake.plans.file_loads import csv_file_load, source_load_status
from indicalake.sources.csv_files import CSV_COLUMNS, csv_records, read_file_texts

HEADER = ",".join(CSV_COLUMNS)


def records(spark, text, **options):
    files = spark.createDataFrame([("f.csv", text)], "arquivo string, conteudo string")
    return {r.linha: r for r in csv_records(files, **options).collect()}


def values(row):
    return [row[c] for c in CSV_COLUMNS]


def test_fields_stay_as_they_are(spark):
    # the lines are made up for the test, with deliberately broken ones
    found = records(spark, HEADER + "\r\n2023, sp ,0355,\"\",\"7\"\"43,5\",\r\n \t\n1,2,3,4,5\n"
                                    "1,2,3,4,5,\"6\n1,2,3,4,5,6\"7\n1,2,3,4,5,\"6\"7\n1,2,3,4,5,6,7\n,,,,,\n")
    assert values(found[2]) == ["2023", " sp ", "0355", "", '7"43,5', None]
    assert 3 not in found  # blank
    for line in range(4, 9):
        assert found[line].corrupt and values(found[line]) == [None] * 6
    assert found[4]._raw == "1,2,3,4,5"
    assert not found[9].corrupt and values(found[9]) == [None] * 6
    assert set(found) == {2, 4, 5, 6, 7, 8, 9}


def test_header_in_any_order_but_complete(spark):
    turned = ";".join(reversed(CSV_COLUMNS))
    assert values(records(spark, turned + "\nf;e;d;c;b;a", delimiter=";")[2]) == list("abcdef")
    for header in (HEADER + ",x", HEADER.replace("rede", "ano"), HEADER.replace("ano,", ""), "1,2,3,4,5,6", "", None):
        assert not records(spark, None if header is None else header + "\n1,2,3,4,5,6")


def test_plain_and_gzipped_files_in_another_encoding(spark, tmp_path):
    data = f"{HEADER}\n2023,SP,São,1,2,3\n".encode("latin-1")
    (tmp_path / "a.csv").write_bytes(data)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(data))
    found = csv_records(read_file_texts(spark, str(tmp_path), "ISO-8859-1")).collect()
    assert [r.id_municipio for r in found] == ["São", "São"]
    assert len({r.arquivo for r in found}) == 2


def test_whole_table_equals_a_csv_parser(spark, data_dir):
    loaded = csv_file_load(spark, f"{data_dir}/sf0.001")
    files = {r.arquivo: r.conteudo for r in spark.read.parquet(f"{data_dir}/sf0.001/arquivos_csv.parquet").collect()}
    sound = loaded.filter(~F.col("corrupt")).collect()
    assert sound
    for row in sound:
        header = next(csv.reader(io.StringIO(files[row.arquivo])))
        parsed = dict(zip(header, next(csv.reader(io.StringIO(row._raw)))))
        assert {c: row[c] or "" for c in CSV_COLUMNS} == parsed
        assert files[row.arquivo].split("\n")[row.linha - 1].rstrip("\r") == row._raw


def test_status_rows_are_replaced_and_failures_do_not_stop_the_rest(spark, tmp_path):
    # only two of the sources exist
    source, root = tmp_path / "in", str(tmp_path / "out")
    spark.createDataFrame([("good", HEADER + "\n1,2,3,4,5,6\nx"), ("bare", HEADER), ("empty", ""), ("null", None)],
                          "arquivo string, conteudo string").write.parquet(f"{source}/arquivos_csv.parquet")
    spark.createDataFrame([(2024, 0.5), (2024, 0.5)], "ano int, meta double").write.parquet(f"{source}/meta_brasil.parquet")
    for run_id in ("007", "008", "007"):
        status = source_load_status(spark, str(source), run_id, root).collect()
        assert {r.run_id for r in status} == {run_id}
        found = {r.fonte: (r.status, r.linhas, r.corrompidas) for r in status}
        assert len(found) == len(status) == 9
        assert found["good"] == ("SUCCESS", 2, 1) and found["bare"] == ("SUCCESS", 0, 0)
        assert found["empty"] == found["null"] == ("FAILED", 0, 0)
        assert found["meta_brasil"] == ("SUCCESS", 2, 0) and found["uf"] == ("NOT_AVAILABLE", 0, 0)
        assert all((r.erro is None) == (r.status == "SUCCESS") for r in status)
