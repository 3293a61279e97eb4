"""Schemas, keys and required columns of the input and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ENGAGEMENT_FLAGS = ("holder_engagement", "closer_engagement", "impression_interaction")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types and key. Columns are required unless listed as optional."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def flags(self) -> list[str]:
        return [name for name in self.types if name in ENGAGEMENT_FLAGS]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    def arrivals(self, name: str) -> TableSpec:
        """Return the spec for this table's incoming inserts and updates."""
        types = {"arrival_id": "bigint", "arrived_at": "timestamp", **self.types}
        return TableSpec(name, types, self.key, self.optional)

    def quarantine(self) -> TableSpec:
        """Return the quarantine table spec: the original columns plus a rejection reason."""
        types = {**self.types, "reason": "string"}
        return TableSpec(f"{self.name}_quarantine", types, optional=tuple(self.types))


SESSIONS = TableSpec(
    "session_sources",
    {
        "session_id": "string",
        "user_id": "string",
        "event_date": "string",
        "event_time": "string",
        "channel_name": "string",
        "holder_engagement": "int",
        "closer_engagement": "int",
        "impression_interaction": "int",
    },
    key=("session_id",),
)

CONVERSIONS = TableSpec(
    "conversions",
    {
        "conv_id": "string",
        "user_id": "string",
        "conv_date": "string",
        "conv_time": "string",
        "revenue": "double",
    },
    key=("conv_id",),
)

COSTS = TableSpec(
    "session_costs",
    {"session_id": "string", "cost": "double"},
    key=("session_id",),
    optional=("cost",),
)

SESSION_ARRIVALS = SESSIONS.arrivals("session_arrivals")
CONVERSION_ARRIVALS = CONVERSIONS.arrivals("conversion_arrivals")
COST_ARRIVALS = COSTS.arrivals("cost_arrivals")

ARRIVAL_SPECS_BY_TABLE = {
    SESSIONS.name: SESSION_ARRIVALS,
    CONVERSIONS.name: CONVERSION_ARRIVALS,
    COSTS.name: COST_ARRIVALS,
}

STORED_CREDITS = TableSpec(
    "stored_credits",
    {"conv_id": "string", "session_id": "string", "credit": "double"},
    key=("conv_id", "session_id"),
)

RESPONSES = TableSpec(
    "scoring_responses",
    {
        "response_id": "bigint",
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    key=("response_id",),
    optional=("body",),
)

REDISTRIBUTION_RULES = TableSpec(
    "redistribution_rules",
    {"channel_name": "string", "fraction": "double"},
    optional=("channel_name", "fraction"),
)

# Credits scored from a journey carry denormalized report columns, which saves two joins.
# Credits loaded from a response carry its id and time instead, so older ones cannot overwrite them.
# When estimates supplement a service's credits, the source column distinguishes the two.
_CREDIT_METADATA_TYPES = {
    "channel_name": "string",
    "date": "string",
    "credit_revenue": "double",
    "response_id": "bigint",
    "received_at": "timestamp",
    "source": "string",
}

CREDITS = TableSpec(
    "credits",
    {**STORED_CREDITS.types, **_CREDIT_METADATA_TYPES},
    key=STORED_CREDITS.key,
    optional=tuple(_CREDIT_METADATA_TYPES),
)

REPORT = TableSpec(
    "channel_reporting",
    {
        "channel_name": "string",
        "date": "string",
        "cost": "double",
        "credit": "double",
        "credit_revenue": "double",
    },
    key=("channel_name", "date"),
)

# Report totals contributed by deleted users.
ARCHIVED_TOTALS = TableSpec("archived_totals", {**REPORT.types, "sessions": "bigint"})

REPORT_SNAPSHOTS = TableSpec(
    "report_snapshots",
    {"report_id": "bigint", "published_at": "timestamp", **REPORT.types},
    key=("report_id", "published_at", *REPORT.key),
)

SOURCE_TABLES = (SESSIONS, CONVERSIONS, COSTS)

INPUT_TABLES = (
    *SOURCE_TABLES,
    STORED_CREDITS,
    RESPONSES,
    SESSION_ARRIVALS,
    CONVERSION_ARRIVALS,
    COST_ARRIVALS,
    REDISTRIBUTION_RULES,
    REPORT_SNAPSHOTS,
)
