"""Client for sending requests to a scoring service from the executors."""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.service.requests import DEFAULT_LIMITS, RequestLimits

# Takes a request body, the conversion type id and the access key; returns the response body.
Transport = Callable[[str, str, str], str]

# The header and query parameter that carry the access key and the conversion type id.
ACCESS_KEY_HEADER = "x-api-key"
CONVERSION_TYPE_PARAMETER = "conv_type_id"

NOT_SENT_MESSAGE = "not sent: the service seems to be down"

_TOO_MANY_REQUESTS = 429
_MIN_SERVER_ERROR_STATUS = 500

# With this many input partitions per sending task, coalesce keeps all tasks busy without a shuffle.
_PARTITIONS_PER_SENDER = 2


@dataclass(frozen=True)
class ScoringService:
    """Connection, concurrency and retry settings for a scoring service.

    At most ``concurrency`` requests are in flight. If the transport raises, a request is tried up
    to ``attempts`` times in total, with exponential backoff starting at ``backoff_seconds``. As a
    circuit breaker, a task stops sending once ``give_up_after`` consecutive requests have
    exhausted their retries.
    """

    transport: Transport
    access_key: str = field(repr=False)
    conversion_type: str
    limits: RequestLimits = DEFAULT_LIMITS
    redistribution: Mapping[str, object] = field(default_factory=dict)
    credit_field: str = "credit"
    concurrency: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    give_up_after: int = 5

    def __post_init__(self) -> None:
        if not (self.access_key or "").strip():
            raise ValueError("the scoring service needs an access key")
        if not self.conversion_type:
            raise ValueError("the scoring service needs a conversion type id")
        if min(self.concurrency, self.attempts, self.give_up_after) < 1:
            raise ValueError(
                "concurrency, attempts and give_up_after must be at least 1"
            )


def http_transport(url: str, timeout_seconds: float = 60.0) -> Transport:
    """Return a transport that posts JSON to ``url``. HTTP 429 and 5xx raise to trigger a retry."""

    def post(body: str, conversion_type: str, access_key: str) -> str:
        query = urllib.parse.urlencode({CONVERSION_TYPE_PARAMETER: conversion_type})
        request_url = f"{url}{'&' if '?' in url else '?'}{query}"
        request = urllib.request.Request(request_url, body.encode(), method="POST")
        request.add_header("Content-Type", "application/json")
        request.add_unredirected_header(ACCESS_KEY_HEADER, access_key)
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            if (
                error.code == _TOO_MANY_REQUESTS
                or error.code >= _MIN_SERVER_ERROR_STATUS
            ):
                raise
            return error.read().decode(errors="replace")

    return post


def score_remote(requests: DataFrame, service: ScoringService) -> DataFrame:
    """Send each request, replace ``body`` with the response body, and add failure and received_at.

    An undeliverable request yields a null body and a ``failure`` message instead of raising, so
    the other responses are preserved. Every evaluation resends the requests: materialize the
    result before using it.
    """
    transport = service.transport
    access_key = service.access_key
    conversion_type = service.conversion_type
    max_failures = service.give_up_after
    delays = [0.0] + [
        service.backoff_seconds * 2**n for n in range(service.attempts - 1)
    ]

    def send_with_retries(body: str) -> tuple[str | None, str | None]:
        failure = None
        for delay in delays:
            time.sleep(delay)
            try:
                return transport(body, conversion_type, access_key), None
            except Exception as error:
                failure = f"{type(error).__name__}: {error}".replace(
                    access_key, "<access key>"
                )
        return None, failure

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        consecutive_failures = 0
        for batch in batches:
            metadata = batch.drop_columns(["body"])
            for index, body in enumerate(batch["body"]):
                response, failure = (
                    send_with_retries(body.as_py())
                    if consecutive_failures < max_failures
                    else (None, NOT_SENT_MESSAGE)
                )
                consecutive_failures = consecutive_failures + 1 if failure else 0
                result = metadata.take([index]).append_column(
                    "body", pa.array([response], pa.string())
                )
                yield result.append_column("failure", pa.array([failure], pa.string()))

    if requests.rdd.getNumPartitions() >= _PARTITIONS_PER_SENDER * service.concurrency:
        partitioned = requests.coalesce(service.concurrency)
    else:
        partitioned = requests.repartition(service.concurrency, "request_key")
    response_fields = StructType.fromDDL("body string, failure string")
    schema = StructType([*requests.drop("body").schema, *response_fields])
    return partitioned.mapInArrow(send_partition, schema).withColumn(
        "received_at", F.current_timestamp()
    )
