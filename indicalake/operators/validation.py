"""Contract validation of raw assessment rows and landed events.

Each operator returns one row per input row with typed fields, the ordered
list of broken rules (``failures``) and ``valido``.  A field that breaks a
rule is NULL.  Everything is expressed with built-in functions so the whole
projection stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.functions.text import (
    is_finite, normalize_state, pad_code, parse_int_text, space_trim, strict_number,
)
from indicalake.operators.dims import key_set
from indicalake.rules import DEFAULT_RULES, ContractRules
from indicalake.sources.schemas import EVENT_FIELDS

UUID = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
JSON_OBJECT_START = r"\A[ \t\r\n]*\{"

BATCH_COLUMNS = ["seq", "arquivo", "linha", "ano", "sigla_uf", "id_municipio", "rede",
                 "media_portugues", "taxa_alfabetizacao", "failures", "valido"]
EVENT_COLUMNS = ["seq", "arquivo", "chegada", "event_id", "event_time", "schema_version", "ano",
                 "sigla_uf", "id_municipio", "rede", "taxa_alfabetizacao", "source",
                 "failures", "valido"]


def failures_of(checks: list[tuple[str, Column]]) -> Column:
    """Ordered names of the rules whose ``ok`` column is not true."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                                     for name, ok in checks]))


def register_keys(uf: DataFrame, municipio: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct state and municipality codes, each broadcast after a size check."""
    return (key_set(uf, "sigla_uf", "_uf_key"),
            key_set(municipio, "id_municipio", "_mun_key"))


def _with_dimension_hits(df: DataFrame, keys: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Join normalised state and municipality codes against the registers."""
    states, cities = keys
    return (df.join(states, df["_uf_norm"] == states["_uf_key"], "left")
              .join(cities, df["_mun_norm"] == cities["_mun_key"], "left")
              .drop("_uf_key", "_mun_key"))


def validate_assessments(avaliacao: DataFrame, arquivos: DataFrame, uf: DataFrame,
                         municipio: DataFrame, rules: ContractRules = DEFAULT_RULES,
                         keep_lineage: bool = False,
                         keys: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Normalise raw assessment rows to contract types and list broken rules.

    The file manifest gives each row's rate unit; a percentage is divided by
    100 before the [0, 1] range check, and a rate from a file without a
    declared unit is rejected rather than guessed.  With ``keep_lineage`` the
    file's receipt time and the raw text fields are kept for later stages.
    """
    files = arquivos.select(F.col("arquivo").alias("_arq"), "unidade_taxa", "recebido_em")
    divisor = F.create_map(*[x for u, d in rules.rate_units.items() for x in (F.lit(u), F.lit(d))])
    base = (avaliacao
            .join(files, avaliacao["arquivo"] == files["_arq"], "left").drop("_arq")
            .withColumn("_uf_norm", normalize_state("sigla_uf"))
            .withColumn("_mun_norm", pad_code("id_municipio", rules.code_width)))
    df = _with_dimension_hits(base, keys or register_keys(uf, municipio))

    ano = parse_int_text("ano")
    rede = parse_int_text("rede")
    score = strict_number("media_portugues")
    rate_num = strict_number("taxa_alfabetizacao")
    div = divisor[F.col("unidade_taxa")]
    rate = rate_num / div

    ok = {
        "year": ano.between(rules.min_year, rules.max_year),
        "state": F.col("_uf_key_hit"),
        "municipality_format": F.col("_mun_norm").isNotNull(),
        "municipality_unknown": F.col("_mun_norm").isNull() | F.col("_mun_key_hit").isNotNull(),
        "network": rede.isin(*rules.networks),
        "score": F.col("media_portugues").isNull() | score.isNotNull(),
        "rate": F.col("taxa_alfabetizacao").isNull() | rate_num.isNotNull()
                & (div.isNull() | rate.between(0.0, 1.0)),
        "unit": F.col("taxa_alfabetizacao").isNull() | div.isNotNull(),
    }
    staged = df.select(
        "*",
        F.when(ok["year"], ano).alias("_ano"),
        F.when(ok["state"], F.col("_uf_norm")).alias("_uf"),
        F.when(ok["municipality_format"] & F.col("_mun_key_hit"), F.col("_mun_norm")).alias("_mun"),
        F.when(ok["network"], rede).alias("_rede"),
        score.alias("_score"),
        F.when(ok["rate"] & ok["unit"], rate).alias("_rate"),
        failures_of(list(ok.items())).alias("failures"),
    )
    out = [
        "seq", "arquivo", "linha",
        F.col("_ano").alias("ano"), F.col("_uf").alias("sigla_uf"),
        F.col("_mun").alias("id_municipio"), F.col("_rede").alias("rede"),
        F.col("_score").alias("media_portugues"), F.col("_rate").alias("taxa_alfabetizacao"),
        "failures", (F.size("failures") == 0).alias("valido"),
    ]
    if keep_lineage:
        out += ["recebido_em", F.col("_mun_norm").alias("_mun_code"),
                *[F.col(c).alias(f"raw_{c}") for c in RAW_FIELDS]]
    return staged.select(*out)


RAW_FIELDS = ["ano", "sigla_uf", "id_municipio", "rede", "media_portugues", "taxa_alfabetizacao"]


def is_json_integer(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_json_number(t: Column) -> Column:
    return is_json_integer(t) | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_v`` (the contract fields as VARIANT each, NULL unless the payload is a JSON object),
    ``_t_<key>`` and ``_text`` (the same fields as text, numbers as they are written).

    ``_t_<key>`` is the field's JSON type: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID
    (JSON null), OBJECT<..>, ARRAY<..>; NULL when absent.  Converting each VARIANT to text would
    take longer than reading the text of all fields at once.
    """
    names = [k for k, _ in EVENT_FIELDS]
    is_obj = F.col(payload).rlike(JSON_OBJECT_START)
    # the parser ignores what follows a value, but not inside an array
    listed = df.withColumn("_list", F.when(is_obj, F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))))
    fields = ", ".join(f"{k} variant" for k in names)
    parsed = listed.withColumn("_v", F.expr(
        f"CASE WHEN variant_get(_list, '$[1]', 'variant') IS NULL THEN variant_get(_list, '$[0]', 'struct<{fields}>') END"))
    return parsed.drop("_list").select(
        "*", *[F.schema_of_variant(F.col("_v")[k]).alias(f"_t_{k}") for k in names],
        F.from_json(payload, ", ".join(f"{k} string" for k in names)).alias("_text"))


def json_string(key: str) -> Column:
    """A parsed payload's field, NULL unless it is a JSON string."""
    return F.when(F.col(f"_t_{key}") == "STRING", F.col("_text")[key])


def json_integer(key: str) -> Column:
    return F.when(is_json_integer(F.col(f"_t_{key}")), F.col("_text")[key].try_cast("bigint"))


def json_number(key: str) -> Column:
    return F.when(is_json_number(F.col(f"_t_{key}")), F.variant_get(F.col("_v")[key], "$", "double"))


def validate_events(eventos: DataFrame, uf: DataFrame, municipio: DataFrame,
                    rules: ContractRules = DEFAULT_RULES,
                    keys: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Parse landed event lines against the nine-field event contract.

    A line that is not a JSON object fails ``json`` alone.  Types are checked
    on the JSON value itself, so a quoted number or a JSON null fails its
    rule.  Repeated deliveries are validated independently.

    The work is staged as typed values, then one boolean per rule, then the
    outputs, so every rule is evaluated once per row however often it is used.
    """
    return validate_typed_events(typed_events(eventos), keys or register_keys(uf, municipio), rules)


def typed_events(eventos: DataFrame) -> DataFrame:
    """Landed event lines with the nine contract fields typed.

    A field of the wrong JSON type (or a JSON null, or missing) is NULL; a
    line that is not a JSON object is flagged ``corrupt``.
    """
    et = json_string("event_time")
    return parse_payload(eventos).select(
        "seq", "arquivo", "chegada", "payload", F.col("_v").isNull().alias("corrupt"),
        F.when(et.rlike(ISO_INSTANT), et.try_cast("timestamp")).alias("event_time"),
        *[json_string(k).alias(k) for k in ("event_id", "schema_version", "sigla_uf", "id_municipio", "source")],
        *[json_integer(k).try_cast("int").alias(k) for k in ("ano", "rede")],
        json_number("taxa_alfabetizacao").alias("taxa_alfabetizacao"))


def validate_typed_events(typed: DataFrame, keys: tuple[DataFrame, DataFrame],
                          rules: ContractRules = DEFAULT_RULES) -> DataFrame:
    """``validate_events`` for lines that ``typed_events`` has read already."""
    typed = typed.select(
        "seq", "arquivo", "chegada", "payload", (~F.col("corrupt")).alias("_obj"), F.col("event_time").alias("_et"),
        F.col("event_id").alias("_s_event_id"), F.col("schema_version").alias("_s_schema_version"),
        F.col("source").alias("_s_source"), F.col("ano").alias("_ano"), F.col("rede").alias("_rede"),
        F.col("taxa_alfabetizacao").alias("_rate"), normalize_state("sigla_uf").alias("_uf_norm"),
        pad_code("id_municipio", rules.code_width).alias("_mun_norm"))
    df = _with_dimension_hits(typed, keys)
    limit = F.col("chegada") + F.expr(f"INTERVAL {rules.max_future_seconds} SECONDS")
    ok = {
        "event_id": F.col("_s_event_id").rlike(UUID),
        "event_time": F.col("_et").isNotNull(),
        "future": F.col("_et").isNull() | (F.col("_et") <= limit),
        "version": F.col("_s_schema_version").isin(*rules.event_versions),
        "year": F.col("_ano").between(rules.min_year, rules.max_year),
        "state": F.col("_uf_key_hit"),
        "municipality_format": F.col("_mun_norm").isNotNull(),
        "municipality_unknown": F.col("_mun_norm").isNull() | F.col("_mun_key_hit").isNotNull(),
        "network": F.col("_rede").isin(*rules.networks),
        "rate": F.col("_rate").between(0.0, 1.0),
        "source": F.length(space_trim("_s_source")) > 0,
    }
    flags = df.select(
        "seq", "arquivo", "chegada", "payload", "_obj", "_s_event_id", "_et",
        "_s_schema_version", "_ano", "_uf_norm", "_mun_norm", "_rede", "_rate", "_s_source",
        *[(F.col("_obj") & F.coalesce(v, F.lit(False))).alias(f"_ok_{k}") for k, v in ok.items()])
    failures = F.when(~F.col("_obj"), F.array(F.lit("json"))).otherwise(
        failures_of([(k, F.col(f"_ok_{k}")) for k in ok]))
    staged = flags.select("*", failures.alias("failures"))

    def keep(name: str, value: str) -> Column:
        return F.when(F.col(f"_ok_{name}"), F.col(value))

    return staged.select(
        "seq", "arquivo", "chegada",
        keep("event_id", "_s_event_id").alias("event_id"),
        F.when(F.col("_ok_event_time") & F.col("_ok_future"), F.col("_et")).alias("event_time"),
        keep("version", "_s_schema_version").alias("schema_version"),
        keep("year", "_ano").alias("ano"),
        keep("state", "_uf_norm").alias("sigla_uf"),
        F.when(F.col("_ok_municipality_format") & F.col("_ok_municipality_unknown"),
               F.col("_mun_norm")).alias("id_municipio"),
        keep("network", "_rede").alias("rede"),
        keep("rate", "_rate").alias("taxa_alfabetizacao"),
        keep("source", "_s_source").alias("source"),
        "failures",
        (F.size("failures") == 0).alias("valido"),
        "payload", F.col("_mun_norm").alias("_mun_code"), F.col("_rate").alias("_sent_rate"),
    )
