"""What became of each received row: written, rejected, or set aside for another one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.operators.canonical import BUSINESS_KEY, first_deliveries, latest_assessments, record_id
from indicalake.operators.revisions import unchanged
from indicalake.rules import BATCH_SOURCE
from indicalake.session import materialize

ASSESSMENT_NUMBERS = ["media_portugues", "taxa_alfabetizacao"]
EVENT_VALUES = [*BUSINESS_KEY, "event_time", "source"]


def outcomes(validated: DataFrame, kept: DataFrame, origem: str, key: Sequence[str],
             exact: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Match every row of ``validated`` with the one row of ``kept`` that has its ``key``.

    There is one kept row per key, so the join multiplies nothing, and a key with
    very many deliveries can be split over tasks.  Rejected rows, whose keys are often
    null, take no part in it.
    """
    values = [*exact, *numbers]
    winners = kept.select(*key, F.col("seq").alias("seq_mantida"), record_id().alias("record_id"),
                          *[F.col(c).alias(f"_{c}") for c in values])
    same = F.lit(True)
    for c in exact:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    for c in numbers:
        same = same & unchanged(F.col(c), F.col(f"_{c}"))
    fate: Column = (F.when(F.col("seq") == F.col("seq_mantida"), "gravada")
                    .when(same, "repetida").otherwise("preterida"))
    accepted = validated.filter("valido").join(winners, list(key)).select(
        F.lit(origem).alias("origem"), "seq", fate.alias("destino"), "seq_mantida", "record_id")
    rejected = validated.filter("NOT valido").select(F.lit(origem).alias("origem"), "seq", F.lit("rejeitada").alias("destino"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def record_lineage(batch_validated: DataFrame, event_validation: DataFrame | None) -> DataFrame:
    """One row per received row: its fate, and the row of the canonical table that stands in its place.

    ``gravada`` was written, ``rejeitada`` broke a rule, ``repetida`` says the same as
    the row kept for its key, and ``preterida`` says something else.
    """
    rows = materialize(batch_validated.select(
        "seq", "valido", *BUSINESS_KEY, *ASSESSMENT_NUMBERS, "recebido_em", "linha"))
    kept = latest_assessments(rows.filter("valido")).withColumns(
        {"source": F.lit(BATCH_SOURCE), "event_id": F.lit(None).cast("string")})
    traced = outcomes(rows, kept, "batch", BUSINESS_KEY, [], ASSESSMENT_NUMBERS)
    if event_validation is None:
        return traced
    events = materialize(event_validation.select("seq", "valido", "event_id", "chegada", *EVENT_VALUES, "taxa_alfabetizacao"))
    return traced.unionByName(outcomes(events, first_deliveries(events.filter("valido")), "evento", ["event_id"],
                                       EVENT_VALUES, ["taxa_alfabetizacao"]))
