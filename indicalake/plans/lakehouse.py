"""The literacy lakehouse as one lazily composed set of DataFrames.

``Lakehouse`` wires the operators together for one set of raw inputs.  Each
stage is built once per instance, so a job that needs Silver twice plans it
once and Spark can reuse the exchanges it shares.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.operators import canonical, marts
from indicalake.operators.validation import (
    BATCH_COLUMNS, EVENT_COLUMNS, register_keys, validate_assessments, validate_events,
)
from indicalake.rules import DEFAULT_RULES, LITERACY_CUTS, ContractRules
from indicalake.session import materialize
from indicalake.sources.tables import RawTables, received_before


@dataclass
class Lakehouse:
    avaliacao: DataFrame
    arquivos: DataFrame
    eventos: DataFrame | None
    uf: DataFrame
    municipio: DataFrame
    rules: ContractRules = DEFAULT_RULES
    cut: float = LITERACY_CUTS["1.0"]
    processed_at: Column | None = None

    @classmethod
    def from_tables(cls, tables: RawTables, **kw) -> "Lakehouse":
        return cls(tables.avaliacao, tables.arquivos, tables.eventos, tables.uf,
                   tables.municipio, **kw)

    @classmethod
    def received_before(cls, tables: RawTables, cutoff: str, **kw) -> "Lakehouse":
        """Inputs as they stood at ``cutoff``: files received and events arrived before it."""
        rows, events = received_before(tables.arquivos, tables.avaliacao, tables.eventos, cutoff)
        return cls(rows, tables.arquivos, events, tables.uf, tables.municipio, **kw)

    @classmethod
    def received_from(cls, tables: RawTables, cutoff: str, **kw) -> "Lakehouse":
        """The complement of ``received_before``: later files (and files missing
        from the manifest are excluded) and events arrived at or after ``cutoff``."""
        late_files = tables.arquivos.filter(F.col("recebido_em") >= F.lit(cutoff).cast("timestamp"))
        rows = tables.avaliacao.join(late_files.select("arquivo"), "arquivo", "left_semi")
        events = tables.eventos.filter(F.col("chegada") >= F.lit(cutoff).cast("timestamp"))
        return cls(rows, tables.arquivos, events, tables.uf, tables.municipio, **kw)

    @cached_property
    def register_keys(self) -> tuple[DataFrame, DataFrame]:
        """State and municipality codes, size-checked once for broadcasting."""
        return register_keys(self.uf, self.municipio)

    @cached_property
    def batch_validated(self) -> DataFrame:
        """Validated assessment rows with receipt time and raw fields kept."""
        return validate_assessments(self.avaliacao, self.arquivos, self.uf, self.municipio,
                                    self.rules, keep_lineage=True, keys=self.register_keys)

    @property
    def batch_validation(self) -> DataFrame:
        return self.batch_validated.select(*BATCH_COLUMNS)

    @cached_property
    def events_validated(self) -> DataFrame | None:
        if self.eventos is None:
            return None
        return validate_events(self.eventos, self.uf, self.municipio, self.rules,
                               keys=self.register_keys)

    @property
    def event_validation(self) -> DataFrame | None:
        ev = self.events_validated
        return None if ev is None else ev.select(*EVENT_COLUMNS)

    def validated_once(self) -> "Lakehouse":
        """The same lakehouse over a stored copy of its validated rows, for jobs that use them
        more than once.  Of valid events the payload is left out."""
        stored = replace(self)
        stored.batch_validated = materialize(self.batch_validated)
        stored.events_validated = None if self.eventos is None else materialize(self.events_validated.withColumn(
            "payload", F.when(~F.col("valido"), F.col("payload"))))
        return stored

    def as_of(self, cutoff: str) -> "Lakehouse":
        """The same as ``received_before``, taken from rows and events that are validated already."""
        early = replace(self)
        early.batch_validated, early.events_validated = received_before(
            self.arquivos, self.batch_validated, self.events_validated, cutoff)
        return early

    @cached_property
    def silver(self) -> DataFrame:
        return canonical.canonical_measurements(self.batch_validated, self.events_validated,
                                                self.cut, self.processed_at)

    @property
    def ranked_silver(self) -> DataFrame:
        """``silver`` with merge key and rank."""
        return canonical.canonical_measurements(self.batch_validated, self.events_validated,
                                                self.cut, self.processed_at, ranked=True)

    @cached_property
    def indicators(self) -> DataFrame:
        return marts.municipality_indicators(self.silver)

    @cached_property
    def state_summary(self) -> DataFrame:
        return marts.state_summary(self.silver)
