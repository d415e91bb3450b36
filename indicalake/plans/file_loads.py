"""Jobs that load received files: raw records and one status row per source."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicalake.session import new_workspace
from indicalake.sources.csv_files import CSV_COLUMNS, csv_records, file_load_status
from indicalake.sources.large_csv import read_large_csv
from indicalake.sources.schemas import LOAD_STATUS_SCHEMA
from indicalake.sources.sinks import append_rows, overwrite_table, read_table
from indicalake.sources.tables import RawTables

REGISTERS = ("uf", "municipio", "meta_brasil", "meta_uf", "meta_municipio")


def received_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/arquivos_csv.parquet")


def load_files(files: DataFrame, root: str) -> DataFrame:
    """Replace the raw records under ``root`` by those of ``files`` and read them back."""
    records, path = csv_records(files), f"{root}/raw/arquivos_csv"
    overwrite_table(records, path)
    return read_table(files.sparkSession, path, records.schema)


def csv_file_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every line of the accepted CSV files as text, broken ones marked.

    The records go to the raw layer under ``root``, a new folder if not given.
    """
    return load_files(received_files(spark, tables_dir), root or new_workspace(spark, "csv-files"))


def source_load_status(spark: SparkSession, tables_dir: str, run_id: str = "load", root: str | None = None) -> DataFrame:
    """Load all files and registers; report what each source delivered.

    A bad file or missing table gets its row and does not stop the others.  The
    rows are kept under ``root``, where a rerun of ``run_id`` replaces its own.
    """
    root, tables = root or new_workspace(spark, "load-status"), RawTables(spark, tables_dir)
    files = received_files(spark, tables_dir)
    status = file_load_status(files, load_files(files, root)).withColumn("tipo", F.lit("arquivo"))

    rows = []
    for name in REGISTERS:
        try:
            path = f"{root}/raw/{name}"
            overwrite_table(tables.read(name), path)
            rows.append(("tabela", name, "SUCCESS", read_table(spark, path).count(), 0, None))
        except AnalysisException as error:
            rows.append(("tabela", name, "NOT_AVAILABLE", 0, 0, str(error)[:1000]))
    registers = spark.createDataFrame(
        rows, "tipo string, fonte string, status string, linhas long, corrompidas long, erro string")

    path = f"{root}/control/load_status"
    append_rows(status.unionByName(registers).withColumn("run_id", F.lit(run_id)), path, LOAD_STATUS_SCHEMA, ["run_id"])
    return (read_table(spark, path, LOAD_STATUS_SCHEMA).filter(F.col("run_id") == run_id)
            .select(*LOAD_STATUS_SCHEMA.fieldNames()))


def national_csv_load(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Land the national assessment CSV, a file of any size, as untouched text with line numbers."""
    target = f"{root or new_workspace(spark, 'national-csv')}/raw/avaliacao_nacional"
    overwrite_table(read_large_csv(spark, path), target)
    return spark.read.parquet(target).select("linha", *CSV_COLUMNS)
