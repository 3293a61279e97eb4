"""Queries that build scoring requests, parse the responses and load them as credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.kpis import with_kpis
from touchline.operators.journeys import build_journeys, journey_summaries
from touchline.plans import credit_loads
from touchline.plans.remote import write_daily_requests
from touchline.plans.reports import store_report
from touchline.service import requests, responses
from touchline.service.requests import DEFAULT_LIMITS, RequestLimits
from touchline.sources.dataset import Dataset
from touchline.sources.warehouse import Warehouse

FILE_REQUEST_LIMITS = RequestLimits(max_journeys=10)


def chunk_journeys(
    spark: SparkSession, folder: str, limits: RequestLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each journey's length and request chunk; an oversize journey gets its own chunk."""
    dataset = Dataset(spark, folder)
    lengths = journey_summaries(dataset.sessions, dataset.conversions).select(
        "conv_id", "sessions"
    )
    return requests.chunk_journeys(lengths.where(F.col("sessions") > 0), limits)


def encode_requests(
    spark: SparkSession, folder: str, limits: RequestLimits = FILE_REQUEST_LIMITS
) -> DataFrame:
    """Encode each order date's journeys as JSON request bodies and write them as JSON Lines."""
    dataset = Dataset(spark, folder)
    journeys = build_journeys(dataset.sessions, dataset.conversions)
    return write_daily_requests(Warehouse.fresh(spark), journeys, limits)


def route_responses(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return each response's outcome. Failures are quarantined, and also raise if ``strict``."""
    raw_responses = Dataset(spark, folder).responses
    return responses.summarize_responses(
        credit_loads.screen_responses(Warehouse.fresh(spark), raw_responses, strict)
    )


def decode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per score in each accepted response."""
    return responses.decode_responses(
        responses.parse_responses(Dataset(spark, folder).responses)
    )


def failed_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with errors reported by the service, flagging those it scored later."""
    return responses.find_failed_journeys(
        responses.parse_responses(Dataset(spark, folder).responses)
    )


def append_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Append each response atomically to the stored credits and return its outcome."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.fresh(spark)
    warehouse.credits.append(dataset.credits)
    return credit_loads.append_responses(warehouse, dataset.responses)


def upsert_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert responses, replacing all credits of each scored order, and return the credit table."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.fresh(spark)
    warehouse.credits.append(dataset.credits)
    credit_loads.upsert_responses(warehouse, dataset.responses)
    return warehouse.credits.read().select(
        "conv_id", "session_id", "credit", "response_id"
    )


def responses_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the channel report using only the responses' scores as credits."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.fresh(spark)
    credit_loads.replace_with_responses(warehouse, dataset.responses)
    store_report(warehouse, dataset.inputs)
    return with_kpis(warehouse.report.read())
