"""Domain rules of the literacy pipeline, kept as configuration.

Operators take these as parameters; the defaults below are the published
rules of the indicator programme.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# School network codes and their labels (0 is the all-networks total).
NETWORK_LABELS: dict[int, str] = {0: "total", 2: "estadual", 3: "municipal", 5: "privada"}

# Literacy cut score per rule version: a Portuguese mean at or above it counts as literate.
LITERACY_CUTS: dict[str, float] = {"1.0": 743.0}

SUPPORTED_EVENT_VERSIONS = ("1.0",)

BATCH_SOURCE = "batch_inep"
CANONICAL_SCHEMA_VERSION = "1.0"

# Rule names, in the order in which they are reported.
BATCH_RULES = (
    "year", "state", "municipality_format", "municipality_unknown",
    "network", "score", "rate", "unit",
)
EVENT_RULES = (
    "json", "event_id", "event_time", "future", "version", "year", "state",
    "municipality_format", "municipality_unknown", "network", "rate", "source",
)


@dataclass(frozen=True)
class ContractRules:
    """Parameters of the assessment and event contracts."""

    min_year: int = 2000
    max_year: int = 2100
    networks: tuple[int, ...] = tuple(NETWORK_LABELS)
    code_width: int = 7
    max_future_seconds: int = 300
    event_versions: tuple[str, ...] = SUPPORTED_EVENT_VERSIONS
    # unit of the rate column declared per file -> divisor giving a fraction
    rate_units: dict[str, float] = field(
        default_factory=lambda: {"fracao": 1.0, "percentual": 100.0}
    )


DEFAULT_RULES = ContractRules()
