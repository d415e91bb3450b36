"""Data-quality checks, the publication gate and reconciliation reports.

Checks are aggregate expressions evaluated together, so one scan of the
canonical table answers all column checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicalake.functions.text import TWO_CAPITALS
from indicalake.operators.dims import key_set
from indicalake.session import materialize

SEVEN_DIGITS = r"\A[0-9]{7}\z"
REPORT_COLUMNS = ["check_name", "violations", "passed"]


class QualityGateError(RuntimeError):
    """Raised when blocking checks fail; names every failed check."""

    def __init__(self, failed: list[str], report: list[tuple]):
        super().__init__("quality gate failed: " + ", ".join(failed))
        self.failed = failed
        self.report = report


def coverage(silver: DataFrame, municipio: DataFrame, floor: float = 0.8,
             previous: float | None = None) -> DataFrame:
    """Share of the register's municipalities present in the canonical table.

    The register (one row per municipality) is left-joined with the distinct
    codes seen, so one aggregation gives both counts.
    """
    seen = silver.select(F.col("id_municipio").alias("_seen")).distinct()
    joined = municipio.select("id_municipio").join(
        seen, F.col("id_municipio") == F.col("_seen"), "left")
    out = joined.agg(F.count(F.lit(1)).alias("municipios_dimensao"),
                     F.count("_seen").alias("municipios_cobertos"))
    prev = F.lit(previous).cast("double")
    out = out.select(
        "municipios_dimensao", "municipios_cobertos",
        F.try_divide(F.col("municipios_cobertos").cast("double"),
                     F.col("municipios_dimensao")).alias("cobertura"),
        F.lit(float(floor)).alias("piso"), prev.alias("cobertura_anterior"))
    passed = (F.col("cobertura") >= F.col("piso")) & F.coalesce(
        F.col("cobertura") >= F.col("cobertura_anterior"), F.lit(True))
    return out.withColumn("passou", F.coalesce(passed, F.lit(False)))


def blocking_checks(silver: DataFrame, uf: DataFrame, municipio: DataFrame,
                    floor: float = 0.8) -> DataFrame:
    """The ten blocking checks as (check_name, violations, passed) rows."""
    states = key_set(uf, "sigla_uf", "_uf")
    cities = key_set(municipio, "id_municipio", "_mun")
    s = (silver.join(states, silver["sigla_uf"] == states["_uf"], "left")
               .join(cities, silver["id_municipio"] == cities["_mun"], "left"))
    def nn(c: str) -> Column:
        return F.col(c).isNotNull()

    cnt = F.count_if
    rate = F.col("taxa_alfabetizacao")
    counts = s.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long").alias("not_empty"),
        cnt(F.col("ano").isNull() | F.col("sigla_uf").isNull() | F.col("id_municipio").isNull()
            | F.col("rede").isNull() | F.col("record_id").isNull()).alias("not_null"),
        cnt(nn("sigla_uf") & ~F.col("sigla_uf").rlike(TWO_CAPITALS)).alias("state_format"),
        cnt(nn("id_municipio") & ~F.col("id_municipio").rlike(SEVEN_DIGITS)).alias("municipality_format"),
        cnt(nn("sigla_uf") & F.col("_uf_hit").isNull()).alias("state_domain"),
        cnt(nn("rede") & ~F.col("rede").isin(0, 2, 3, 5)).alias("network_domain"),
        cnt(rate.isNotNull() & (F.isnan(rate) | ~rate.between(0.0, 1.0))).alias("rate_range"),
        cnt(nn("id_municipio") & F.col("_mun_hit").isNull()).alias("orphans"),
    )
    dups = (silver.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("v"))
            .select(F.lit("record_id_unique").alias("check_name"), F.col("v").alias("violations")))
    cov = coverage(silver, municipio, floor).select(
        F.lit("coverage").alias("check_name"),
        F.when(F.col("passou"), 0).otherwise(1).cast("long").alias("violations"))
    names = ["not_empty", "not_null", "state_format", "municipality_format", "state_domain",
             "network_domain", "rate_range", "orphans"]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations"))
        for n in names])).alias("c")).select("c.*")
    return (stacked.unionByName(dups).unionByName(cov)
            .withColumn("passed", F.col("violations") == 0))


def enforce_gate(report: DataFrame) -> list[tuple]:
    """Collect the (small, fixed-size) report and raise naming every failed check."""
    rows = [tuple(r) for r in report.select(*REPORT_COLUMNS).collect()]
    failed = [r[0] for r in rows if not r[2]]
    if failed:
        raise QualityGateError(failed, rows)
    return rows


def find_orphans(validated: DataFrame, origem: str) -> DataFrame:
    """Well-formed codes that the municipality register lacks, with row counts."""
    return (validated.filter(F.array_contains("failures", "municipality_unknown"))
            .groupBy("_mun_code").agg(F.count(F.lit(1)).alias("linhas"))
            .select(F.lit(origem).alias("origem"), F.col("_mun_code").alias("id_municipio"),
                    "linhas"))


def rejection_summary(validated: DataFrame, origem: str, threshold: float = 0.05) -> DataFrame:
    """Rows per broken rule (a row counts once per rule) and the 'any' total.

    Every row contributes its rules, 'any' when rejected, and a total marker,
    so a single partially aggregated group-by yields all counts.
    """
    tags = F.concat(F.col("failures"),
                    F.when(~F.col("valido"), F.array(F.lit("any"))).otherwise(F.array()),
                    F.array(F.lit("__rows__")))
    counts = (validated.select(F.explode(tags).alias("motivo"))
              .groupBy("motivo").agg(F.count(F.lit(1)).alias("linhas")))
    # "any" must appear even when nothing was rejected
    counts = counts.unionByName(
        validated.sparkSession.range(1).select(F.lit("any").alias("motivo"),
                                               F.lit(0).cast("long").alias("linhas")))
    counts = counts.groupBy("motivo").agg(F.sum("linhas").alias("linhas"))
    n = F.max(F.when(F.col("motivo") == "__rows__", F.col("linhas"))).over(
        Window.partitionBy(F.lit(1)))
    fr = F.try_divide(F.col("linhas").cast("double"), n)
    return (counts.select(F.lit(origem).alias("origem"), "motivo", "linhas", fr.alias("fracao"))
            .filter(F.col("motivo") != "__rows__")
            .withColumn("alerta", F.coalesce(F.col("fracao") > threshold, F.lit(False))))


def profile(df: DataFrame, columns: list[str], numeric: list[str], identifiers: Sequence[str] = (),
            approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: NULLs, distinct non-NULL values, min, max (as text) and mean.

    Min, max, NULLs and means come from one aggregation over typed columns.
    Exact distinct counts come from (column, value) pairs, of which each task
    passes on the distinct ones.  That would be nearly every row for
    ``identifiers``, so these columns are read and counted by themselves.  The
    approximate form uses HyperLogLog++ in the same single pass.
    """
    if not approximate:
        df = materialize(df.select(*columns))
    types = dict(df.dtypes)
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"),
                 as_text(F.min(c), types[c]).alias(f"{c}__min"),
                 as_text(F.max(c), types[c]).alias(f"{c}__max"),
                 (F.avg(c) if c in numeric else F.lit(None).cast("double")).alias(f"{c}__avg")]
        if approximate:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"{c}__d"))
    one = df.agg(*aggs)

    def fields(c: str) -> list[Column]:
        out = [F.lit(c).alias("coluna"), F.col(f"{c}__n").alias("nulos"),
               F.col(f"{c}__min").alias("minimo"), F.col(f"{c}__max").alias("maximo"),
               F.col(f"{c}__avg").alias("media")]
        return out + ([F.col(f"{c}__d").alias("distintos")] if approximate else [])

    stacked = one.select(F.explode(F.array(*[F.struct(*fields(c)) for c in columns]))
                         .alias("p")).select("p.*")
    if approximate:
        return stacked.select("coluna", "nulos", "distintos", "minimo", "maximo", "media")
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("coluna"), as_text(F.col(c), types[c]).alias("v"))
        for c in columns if c not in identifiers]))).distinct()
    distinct = pairs.groupBy("coluna").agg(F.count("v").alias("distintos"))
    for c in identifiers:
        distinct = distinct.unionByName(df.agg(F.count_distinct(c).alias("distintos")).withColumn("coluna", F.lit(c)))
    return (stacked.join(distinct, "coluna", "left")
            .select("coluna", "nulos", F.coalesce("distintos", F.lit(0)).alias("distintos"),
                    "minimo", "maximo", "media"))


def as_text(c: Column, dtype: str) -> Column:
    """Value as text: plain decimals, 'true'/'false', ISO-8601 UTC with microseconds."""
    if dtype == "timestamp":
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def indicator_diff(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Keys added, removed or changed between two publications of the municipal mart.

    NULL equals NULL; doubles differ when apart by more than ``tolerance``
    relative to the larger magnitude.
    """
    key = ["ano", "sigla_uf", "id_municipio", "rede"]
    measures = ["taxa_alfabetizacao_media", "media_portugues", "pct_registros_alfabetizados",
                "quantidade_registros"]
    o = old.select(*key, *[F.col(m).alias(f"o_{m}") for m in measures], F.lit(True).alias("_o"))
    n = new.select(*key, *[F.col(m).alias(f"n_{m}") for m in measures], F.lit(True).alias("_n"))
    j = o.join(n, key, "full_outer")

    def differs(m: str) -> Column:
        a, b = F.col(f"o_{m}"), F.col(f"n_{m}")
        if m == "quantidade_registros":
            return ~a.eqNullSafe(b)
        close = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        return F.when(a.isNull() & b.isNull(), False).when(a.isNull() | b.isNull(), True) \
            .otherwise(~close)

    changed = differs(measures[0])
    for m in measures[1:]:
        changed = changed | differs(m)
    estado = (F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed")
              .when(changed, "changed"))
    return (j.select(*key, estado.alias("estado"),
                     F.col("o_taxa_alfabetizacao_media").alias("taxa_antiga"),
                     F.col("n_taxa_alfabetizacao_media").alias("taxa_nova"),
                     F.col("o_quantidade_registros").alias("registros_antigos"),
                     F.col("n_quantidade_registros").alias("registros_novos"))
            .filter(F.col("estado").isNotNull()))


def stable_sample(df: DataFrame, fraction: float = 0.01, key: str = "record_id") -> DataFrame:
    """Rows whose hex key's first 32 bits fall below ``fraction * 2^32``: the same
    on every run and partitioning, and a pure filter (no shuffle)."""
    bucket = F.conv(F.substring(key, 1, 8), 16, 10).cast("long")
    return df.filter(bucket < F.lit(fraction * 2.0 ** 32))


def state_coverage(silver: DataFrame, municipio: DataFrame, uf: DataFrame) -> DataFrame:
    """Per year and state, the share of the state's registered municipalities
    with any canonical row (placed by the register's state, not the row's)."""
    home = municipio.select("id_municipio", F.col("sigla_uf").alias("_home"))
    covered = (silver.select("ano", "id_municipio").distinct()
               .join(home, "id_municipio")
               .groupBy("ano", F.col("_home").alias("sigla_uf"))
               .agg(F.count(F.lit(1)).alias("cobertos")))
    sizes = municipio.groupBy("sigla_uf").agg(F.count(F.lit(1)).alias("municipios"))
    years = silver.select("ano").distinct()
    # the (year, state) grid is tiny: distinct years times the 27 states
    grid = years.join(uf.select("sigla_uf"), how="inner", on=F.lit(True))
    out = (grid.join(sizes, "sigla_uf", "left").join(covered, ["ano", "sigla_uf"], "left")
           .select("ano", "sigla_uf",
                   F.coalesce("municipios", F.lit(0)).cast("long").alias("municipios"),
                   F.coalesce("cobertos", F.lit(0)).cast("long").alias("cobertos")))
    return out.withColumn("cobertura",
                          F.try_divide(F.col("cobertos").cast("double"), F.col("municipios")))


def dimension_key_check(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per dimension: rows, distinct keys, NULL keys, identical repeats and
    keys held by two or more distinct rows."""
    parts = []
    for name, (df, key) in tables.items():
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = whole.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"),
                                          F.sum("_copies").alias("_rows"))
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        parts.append(per_key.agg(
            F.sum("_rows").cast("long").alias("linhas"),
            F.count(F.lit(1)).alias("chaves"),
            F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).cast("long").alias("chaves_nulas"),
            (F.sum("_rows") - F.sum("_variants")).cast("long").alias("repetidas"),
            F.count_if(F.col("_variants") > 1).alias("conflitos"),
        ).select(F.lit(name).alias("tabela"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("linhas", F.coalesce("linhas", F.lit(0)).cast("long")) \
             .withColumn("repetidas", F.coalesce("repetidas", F.lit(0)).cast("long"))
    return out.withColumn("passou", (F.col("conflitos") == 0) & (F.col("chaves_nulas") == 0))


def duplicate_report(batch_validated: DataFrame, events_validated: DataFrame | None) -> DataFrame:
    """Valid rows, distinct keys, duplicates dropped and byte-identical repeats per source.

    Keys and digests of the raw contents are tagged and de-duplicated in one
    partially aggregated shuffle per source instead of two distinct aggregates.
    """
    from indicalake.operators.validation import RAW_FIELDS
    b = batch_validated.filter("valido")
    b_key = F.to_json(F.struct(*["ano", "sigla_uf", "id_municipio", "rede"]))
    b_raw = F.to_json(F.struct(*[F.col(f"raw_{c}") for c in RAW_FIELDS]))
    parts = [("batch", b, b_key, b_raw)]
    if events_validated is not None:
        e = events_validated.filter("valido")
        parts.append(("evento", e, F.col("event_id"), F.col("payload")))
    out = None
    for origem, df, key, raw in parts:
        tagged = df.select(F.explode(F.array(
            F.struct(F.lit("k").alias("t"), key.alias("v")),
            F.struct(F.lit("r").alias("t"), F.md5(raw).alias("v")),
            F.struct(F.lit("n").alias("t"), F.lit(None).cast("string").alias("v")))).alias("x"))
        counts = (tagged.groupBy("x.t", "x.v").agg(F.count(F.lit(1)).alias("c"))
                  .agg(F.coalesce(F.sum(F.when(F.col("t") == "n", F.col("c"))), F.lit(0)).alias("validas"),
                       F.count_if(F.col("t") == "k").alias("chaves"),
                       F.count_if(F.col("t") == "r").alias("_raw")))
        row = counts.select(F.lit(origem).alias("origem"), F.col("validas").cast("long"),
                            "chaves", (F.col("validas") - F.col("chaves")).alias("duplicadas"),
                            (F.col("validas") - F.col("_raw")).alias("identicas"))
        out = row if out is None else out.unionByName(row)
    return out


def count_reconciliation(batch_validation: DataFrame, event_validation: DataFrame | None,
                         silver: DataFrame) -> DataFrame:
    """Input rows against rows written plus rejected plus duplicates, per source."""
    # both counts of written rows come from one pass over the canonical table
    written = silver.agg(F.count_if(F.col("event_id").isNull()).alias("batch"), F.count("event_id").alias("evento"))

    def side(origem, validated):
        v = validated.agg(F.count(F.lit(1)).alias("lidas"),
                          F.count_if(~F.col("valido")).alias("rejeitadas"),
                          F.count_if("valido").alias("_valid"))
        return v.select(F.lit(origem).alias("origem"), "*")

    sides = side("batch", batch_validation)
    if event_validation is not None:
        sides = sides.unionByName(side("evento", event_validation))
    gravadas = F.when(F.col("origem") == "batch", F.col("batch")).otherwise(F.col("evento"))
    out = sides.join(written, how="inner", on=F.lit(True)).select(
        "origem", "lidas", gravadas.alias("gravadas"), "rejeitadas", (F.col("_valid") - gravadas).alias("duplicadas"))
    return out.withColumn("fecha", F.col("lidas") == F.col("gravadas") + F.col("rejeitadas")
                          + F.col("duplicadas"))


def freshness(batch_validated: DataFrame, event_validation: DataFrame | None, as_of: str,
              max_age_hours: float = 24.0) -> DataFrame:
    """Age of the newest accepted data per source against ``max_age_hours``."""
    b = batch_validated.filter("valido").agg(F.max("recebido_em").alias("mais_recente")) \
        .select(F.lit("batch").alias("fonte"), "mais_recente")
    out = b
    if event_validation is not None:
        e = event_validation.filter("valido").agg(F.max("chegada").alias("mais_recente")) \
            .select(F.lit("evento").alias("fonte"), "mais_recente")
        out = out.unionByName(e)
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("mais_recente")) / 3.6e9
    return out.select("fonte", "mais_recente", age.alias("idade_horas"),
                      (age > max_age_hours).alias("atrasado"))


def serving_key_conflicts(mart: DataFrame, municipio: DataFrame) -> DataFrame:
    """Mart rows whose serving key (year, municipality, network) is not unique."""
    key = ["ano", "id_municipio", "rede"]
    clashing = (mart.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(*key))
    home = (municipio.select("id_municipio",
                                              F.col("sigla_uf").alias("estado_cadastro")))
    return (mart.join(clashing, key, "left_semi").join(home, "id_municipio", "left")
            .select(*key, "sigla_uf", "quantidade_registros", "estado_cadastro"))
