"""Streaming ingestion of scoring responses."""

from __future__ import annotations

from touchline.plans.credit_loads import upsert_responses
from touchline.schemas import RESPONSES
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import Landing, drain


def load_arriving_responses(warehouse: Warehouse, responses: Landing) -> None:
    """Upsert each order's latest valid scores into the credit table, regardless of arrival order."""
    stream = responses.stream(warehouse.spark, RESPONSES)
    drain(
        warehouse,
        "responses",
        stream,
        lambda batch_df, _: upsert_responses(warehouse, batch_df),
    )
