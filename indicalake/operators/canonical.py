"""Canonical measurement table: labels, literacy flag, record id, dedup, union."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.rules import (
    BATCH_SOURCE, CANONICAL_SCHEMA_VERSION, LITERACY_CUTS, NETWORK_LABELS,
)
from indicalake.sources.schemas import SILVER_COLUMNS

EARLIEST = "0001-01-01 00:00:00"
BUSINESS_KEY = ["ano", "sigla_uf", "id_municipio", "rede"]


def keep_extreme(df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str],
                 last: bool = True) -> DataFrame:
    """One row per ``key``: the row that is greatest (``last``) or least by ``order_by``.

    Written as ``max/min(struct(order..., row...))`` grouped by the key, so
    Spark aggregates partially before the shuffle: a hot key costs one
    partial row per task instead of one giant sort.  ``order_by`` must make
    a total order (end with a unique column) for a deterministic winner.
    """
    cols = [c for c in df.columns if c not in key]
    order = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order_by)]
    agg = F.max if last else F.min
    picked = df.groupBy(*key).agg(agg(F.struct(*order, *[F.col(c) for c in cols])).alias("_w"))
    return picked.select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols]).select(*df.columns)


def label_codes(df: DataFrame, col: str = "rede", out: str = "rede_label",
                mapping: dict[int, str] = NETWORK_LABELS) -> DataFrame:
    """Add the label of a code from ``mapping``; an unknown code gives NULL."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, m[F.col(col)])


def threshold_flag(score: Column, cut: float = LITERACY_CUTS["1.0"]) -> Column:
    """True at or above the cut, NULL without a score."""
    return score >= F.lit(cut)


def record_id(event_id: Column | None = None) -> Column:
    """SHA-256 of ano|sigla_uf|id_municipio|rede|source|(event_id or 'batch')."""
    eid = F.coalesce(F.col("event_id"), F.lit("batch")) if event_id is None else event_id
    return F.sha2(F.concat_ws("|", F.col("ano").cast("string"), "sigla_uf", "id_municipio",
                              F.col("rede").cast("string"), "source", eid), 256)


def latest_assessments(valid_batch: DataFrame) -> DataFrame:
    """Per business key keep the row of the latest-received file, then highest
    line, then highest seq.  A file missing from the manifest counts as earliest."""
    return keep_extreme(
        valid_batch.select(*BUSINESS_KEY, "media_portugues", "taxa_alfabetizacao",
                           "recebido_em", "linha", "seq"),
        BUSINESS_KEY,
        [F.coalesce("recebido_em", F.lit(EARLIEST).cast("timestamp")), "linha", "seq"],
        last=True,
    )


def first_deliveries(valid_events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest arrival, then the lowest seq."""
    return keep_extreme(valid_events, ["event_id"], ["chegada", "seq"], last=False)


# Where the canonical table is kept current by merges, rows carry their merge key
# and rank: of rows with one key the highest rank stays.
MERGE_KEY, MERGE_RANK = "_key", "_rank"


def assessment_rank() -> Column:
    """The latest-received file wins, then the highest line, then the highest seq."""
    received = F.coalesce("recebido_em", F.lit(EARLIEST).cast("timestamp"))
    return F.struct(F.unix_micros(received).alias("a"), F.col("linha").alias("b"), F.col("seq").alias("c"))


def event_rank() -> Column:
    """The earliest arrival wins, then the lowest seq."""
    return F.struct((-F.unix_micros("chegada")).alias("a"), (-F.col("seq")).alias("b"),
                    F.lit(0).cast("long").alias("c"))


def conform_assessments(rows: DataFrame, cut: float = LITERACY_CUTS["1.0"], *more: Column) -> DataFrame:
    return rows.select(
        *more,
        *BUSINESS_KEY, "media_portugues", "taxa_alfabetizacao",
        threshold_flag(F.col("media_portugues"), cut).alias("alfabetizado"),
        F.lit(None).cast("string").alias("event_id"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(BATCH_SOURCE).alias("source"),
        F.lit(CANONICAL_SCHEMA_VERSION).alias("schema_version"),
    )


def conform_events(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.select(
        *more,
        *BUSINESS_KEY,
        F.lit(None).cast("double").alias("media_portugues"), "taxa_alfabetizacao",
        F.lit(None).cast("boolean").alias("alfabetizado"),
        "event_id", "event_time", "source", "schema_version",
    )


def finish_canonical(rows: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Label, hash and stamp conformed rows into the canonical column order."""
    stamped = label_codes(rows).select(
        "*", record_id().alias("record_id"),
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"))
    ranked = [F.coalesce("event_id", "record_id").alias(MERGE_KEY), MERGE_RANK] if MERGE_RANK in rows.columns else []
    return stamped.select(*SILVER_COLUMNS, *ranked)


def canonical_measurements(batch_validation: DataFrame, event_validation: DataFrame | None,
                           cut: float = LITERACY_CUTS["1.0"],
                           processed_at: Column | None = None, ranked: bool = False) -> DataFrame:
    """Merge valid, deduplicated assessment rows and events into one table.

    ``batch_validation`` must carry ``recebido_em`` (validate with
    ``keep_lineage=True``).  Without an event table the batch part stands alone.
    ``ranked`` adds the merge key and rank, for tables that later rows are merged into.
    """
    rank = [assessment_rank().alias(MERGE_RANK)] if ranked else []
    parts = conform_assessments(latest_assessments(batch_validation.filter("valido")), cut, *rank)
    if event_validation is not None:
        parts = parts.unionByName(canonical_events(event_validation, ranked))
    return finish_canonical(parts, processed_at)


def canonical_events(event_validation: DataFrame, ranked: bool = False) -> DataFrame:
    """Valid events, one row per event id, in the canonical table's columns but those that ``finish_canonical`` adds."""
    first = first_deliveries(event_validation.filter("valido").select(
        "event_id", "chegada", "seq", *BUSINESS_KEY, "taxa_alfabetizacao", "event_time", "source", "schema_version"))
    return conform_events(first, *([event_rank().alias(MERGE_RANK)] if ranked else []))
