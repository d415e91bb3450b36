"""Declared schemas of the raw tables and of the tables the pipeline writes."""

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS = {
    "uf": struct(("sigla_uf", S), ("codigo_uf", I), ("nome", S), ("regiao", S)),
    "municipio": struct(("id_municipio", S), ("nome", S), ("sigla_uf", S), ("populacao", L),
                        ("renda_per_capita", D), ("idhm", D)),
    "meta_brasil": struct(("ano", I), ("meta", D)),
    "meta_uf": struct(("ano", I), ("sigla_uf", S), ("meta", D)),
    "meta_municipio": struct(("ano", I), ("sigla_uf", S), ("id_municipio", S), ("meta", D)),
    "arquivos": struct(("arquivo", S), ("sistema", S), ("unidade_taxa", S), ("recebido_em", TS),
                       ("linhas_declaradas", L), ("tamanho_bytes", L)),
    "avaliacao": struct(("seq", L), ("arquivo", S), ("linha", L), ("ano", S), ("sigla_uf", S),
                        ("id_municipio", S), ("rede", S), ("media_portugues", S),
                        ("taxa_alfabetizacao", S)),
    "eventos": struct(("seq", L), ("arquivo", S), ("chegada", TS), ("payload", S)),
    "execucoes": struct(("run_id", S), ("task_name", S), ("status", S), ("started_at", TS),
                        ("finished_at", TS), ("rows_read", L), ("rows_written", L),
                        ("rows_rejected", L), ("max_event_time", TS), ("schema_version", S),
                        ("error_message", S)),
}

# Fields of one measurement event, in contract order.
EVENT_FIELDS = (
    ("event_id", S), ("event_time", TS), ("schema_version", S), ("ano", I), ("sigla_uf", S),
    ("id_municipio", S), ("rede", I), ("taxa_alfabetizacao", D), ("source", S),
)

SILVER_SCHEMA = struct(
    ("ano", I), ("sigla_uf", S), ("id_municipio", S), ("rede", I), ("rede_label", S),
    ("media_portugues", D), ("taxa_alfabetizacao", D), ("alfabetizado", B), ("event_id", S),
    ("event_time", TS), ("source", S), ("schema_version", S), ("record_id", S),
    ("processed_at", TS),
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

AUDIT_SCHEMA = struct(
    ("run_id", S), ("task_name", S), ("status", S), ("started_at", TS), ("finished_at", TS),
    ("rows_read", L), ("rows_written", L), ("rows_rejected", L), ("max_event_time", TS),
    ("schema_version", S), ("error_message", S),
)

QUARANTINE_SCHEMA = struct(
    ("run_id", S), ("task_name", S), ("origem", S), ("seq", L), ("rejection_reason", S),
    ("payload", S), ("ingestion_timestamp", TS),
)

CENSUS_SCHEMA = struct(
    ("run_id", S), ("task_name", S), ("table_name", S), ("row_count", L), ("status", S),
    ("error_message", S),
)

LOAD_STATUS_SCHEMA = struct(
    ("run_id", S), ("tipo", S), ("fonte", S), ("status", S), ("linhas", L), ("corrompidas", L), ("erro", S),
)
