"""Load stored scoring responses into the credit table by append, upsert or overwrite.

``credit_field`` is the name of the response field that contains a session's credit.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.clock import timestamp_partition
from touchline.schemas import RESPONSES, TableSpec
from touchline.scratch import materialize
from touchline.service.batches import resolve_append_outcomes
from touchline.service.responses import (
    ScoringError,
    get_latest_credits,
    load_failure_reason,
    parse_responses,
    rejection_reason,
    extract_errors,
    require_accepted,
    extract_valid_credits,
)
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PARTIAL_ERRORS = TableSpec(
    "partial_errors",
    {
        "response_id": "bigint",
        "position": "int",
        "conv_id": "string",
        "error": "string",
    },
    key=("response_id", "position"),
    optional=("conv_id", "error"),
)


def screen_responses(
    warehouse: Warehouse, responses: DataFrame, strict: bool = False
) -> DataFrame:
    """Parse responses, quarantine rejected ones and log partial errors.

    In ``strict`` mode, any rejected response fails the job after being quarantined.
    """
    parsed = _parse_and_quarantine(warehouse, responses, rejection_reason())
    if strict:
        require_accepted(parsed, warehouse.quarantine(RESPONSES).path)
    return parsed


def append_responses(
    warehouse: Warehouse, responses: DataFrame, credit_field: str = "credit"
) -> DataFrame:
    """Append each response as an all-or-nothing batch, and return every batch's outcome."""
    warehouse.credits.create()
    parsed = materialize(parse_responses(responses, credit_field).drop("body"))
    existing = warehouse.credits.read_orders(parsed.select(F.inline("scores")))
    outcomes = materialize(resolve_append_outcomes(parsed, existing))
    accepted = outcomes.where(F.col("outcome") == "appended")
    credits = extract_valid_credits(parsed.join(accepted, "response_id", "left_semi"))
    warehouse.credits.append(materialize(credits))
    return outcomes


def upsert_responses(
    warehouse: Warehouse, responses: DataFrame, credit_field: str = "credit"
) -> None:
    """Upsert by order, replacing all its credits with those from its latest valid response.

    Incoming credits are compared with previously loaded ones, so responses may arrive out of
    order, and reloading a response is a no-op.
    """
    incoming = extract_valid_credits(
        _parse_and_quarantine(warehouse, responses, load_failure_reason(), credit_field)
    )
    version = F.struct("received_at", "response_id")
    stored_versions = (
        warehouse.credits.read_orders(incoming)
        .groupBy("conv_id")
        .agg(F.max(version).alias("had"))
    )
    joined = get_latest_credits(incoming).join(stored_versions, "conv_id", "left")
    updates = materialize(
        joined.where(F.col("had").isNull() | (version > F.col("had"))).drop("had")
    )
    warehouse.credits.upsert(updates, updates)


def replace_with_responses(
    warehouse: Warehouse, responses: DataFrame, credit_field: str = "credit"
) -> None:
    """Overwrite the credit table with the credits from each order's latest valid response.

    Raises ``ScoringError`` and leaves the table unchanged if any response was rejected and there
    are no valid credits.
    """
    parsed = _parse_and_quarantine(
        warehouse, responses, load_failure_reason(), credit_field
    )
    latest = materialize(get_latest_credits(extract_valid_credits(parsed)))
    if latest.isEmpty() and not parsed.where(F.col("reason").isNotNull()).isEmpty():
        raise ScoringError(
            f"no usable credits; see {warehouse.quarantine(RESPONSES).path}"
        )
    warehouse.credits.replace(latest)


def log_partial_errors(
    warehouse: Warehouse, parsed: DataFrame, spec: TableSpec
) -> None:
    """Upsert errors from partially successful responses into table ``spec`` and log the count."""
    table = warehouse.table(spec, timestamp_partition("received_at"))
    errors = extract_errors(parsed.where(F.col("outcome") == "partial"))
    if error_count := table.upsert(errors, spec.key[:1], same_day=True):
        log.warning(
            "the service reported %d partial error(s); see %s", error_count, table.path
        )


def _parse_and_quarantine(
    warehouse: Warehouse,
    responses: DataFrame,
    reason: Column,
    credit_field: str = "credit",
) -> DataFrame:
    """Parse responses once and quarantine those with a non-null ``reason``, including the body."""
    is_rejected = F.col("reason").isNotNull()
    parsed = materialize(
        parse_responses(responses, credit_field)
        .withColumn("reason", reason)
        .withColumn("body", F.when(is_rejected, F.col("body")))
    )
    quarantine = warehouse.quarantine(RESPONSES, timestamp_partition("received_at"))
    quarantined_count, _ = run_concurrently(
        warehouse.spark,
        lambda: quarantine.upsert(
            parsed.where(is_rejected), ["response_id"], same_day=True
        ),
        lambda: log_partial_errors(warehouse, parsed, PARTIAL_ERRORS),
    )
    if quarantined_count:
        log.warning(
            "quarantined %d response(s) in %s", quarantined_count, quarantine.path
        )
    return parsed
