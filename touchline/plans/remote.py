"""Score journeys through an external service, caching responses to avoid duplicate requests."""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import with_pushdown_barrier, integer_divide
from touchline.operators.bounded import broadcast_if_small, distinct_keys
from touchline.operators.journeys import Journeys
from touchline.operators.membership import KeyFilter
from touchline.operators.scoring import Scorer
from touchline.operators.skew import small_group_rows
from touchline.plans.credit_loads import log_partial_errors
from touchline.schemas import TableSpec
from touchline.scratch import new_scratch_path, materialize
from touchline.semantics import Semantics
from touchline.service.client import ScoringService, score_remote
from touchline.service.requests import (
    RequestLimits,
    chunk_journeys,
    encode_journeys,
    encode_requests,
    number_daily_requests,
    build_request_body,
)
from touchline.service.responses import (
    ScoringError,
    response_mismatch_reason,
    parse_bodies,
    require_accepted,
)
from touchline.sources.files import COMPRESSION
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A session is several times larger as JSON than as a row, so each task processes fewer of them.
_LANES_PER_SMALL_GROUP = 8
_LANES_PER_TASK = 2

_STRETCHES_PER_WAVE = 100

OVERSIZE_JOURNEYS = TableSpec(
    "oversize_journeys", {"conv_id": "string", "sessions": "bigint"}, key=("conv_id",)
)

UNSCORED_JOURNEYS = TableSpec(
    "unscored_journeys", {"conv_id": "string"}, key=("conv_id",)
)

SERVICE_ANSWERS = TableSpec(
    "service_answers",
    {
        "request_key": "string",
        "received_at": "timestamp",
        "body": "string",
        "journeys": "array<struct<order_id: string, journey_key: string>>",
    },
    key=("request_key",),
)

SERVICE_ERRORS = TableSpec(
    "service_errors",
    {
        "request_key": "string",
        "position": "int",
        "conv_id": "string",
        "error": "string",
    },
    key=("request_key", "position"),
    optional=("conv_id", "error"),
)


@dataclass(frozen=True)
class RemoteScorer:
    """A scorer that calls ``service`` and caches the raw responses in ``warehouse``.

    Journeys are keyed by content hash. Only journeys without an accepted response are packed into
    requests, so neither a restart nor a change to other orders resends them. Requests are sent in
    batches (waves) of about ``wave_size``, each validated and stored before the next is sent.

    Journeys that exceed the request limits are quarantined, and scored by ``fallback`` if given.
    With ``send_oversize``, each is sent in its own request instead. Journeys omitted from a
    partially successful response are recorded as unscored and receive no credit.
    """

    warehouse: Warehouse
    service: ScoringService
    semantics: Semantics = Semantics.SPEC
    fallback: Scorer | None = None
    wave_size: int = 100_000
    send_oversize: bool = False

    def __call__(self, journeys: Journeys) -> DataFrame:
        """Score the journeys, raising if a response is rejected or does not match its request."""
        limits, sendable = self.service.limits, journeys
        if not self.send_oversize:
            sendable = quarantine_oversize_journeys(self.warehouse, journeys, limits)
        encoded = materialize(self._encode(sendable))
        for batch in self._waves(self._pack(self._unanswered(encoded))):
            self._send(batch)
        scores = self._stored_scores(
            encoded.select("conv_id", "order_id", "journey_key", "visits")
        )
        if self.fallback is None or self.send_oversize:
            return scores
        fallback_scores = self.fallback(journeys.where(limits.exceeded()))
        return scores.unionByName(fallback_scores, allowMissingColumns=True).select(
            *scores.columns
        )

    def _encode(self, journeys: Journeys) -> DataFrame:
        config_json = json.dumps(
            [self.service.conversion_type, dict(self.service.redistribution)]
        )
        digest = F.sha2(F.concat(F.lit(config_json), "listing"), 256)
        return encode_journeys(journeys, self.semantics).withColumn(
            "journey_key", digest
        )

    def _unanswered(self, encoded: DataFrame) -> DataFrame:
        stored = self.warehouse.log(SERVICE_ANSWERS).read()
        cached_keys = stored.select(
            F.explode("journeys.journey_key").alias("journey_key")
        )
        return (
            encoded
            if stored.isEmpty()
            else KeyFilter.of(cached_keys, encoded).outside(encoded)
        )

    def _pack(self, encoded: DataFrame) -> DataFrame:
        """Build requests, each with its ``journeys`` and their session IDs in ``asked``."""
        partitioned = _partition_by_lane(_deduplicate_journeys(encoded))
        chunked = chunk_journeys(
            partitioned, self.service.limits, apart="lane", bounded=True
        )
        chunks = chunked.groupBy("lane", "chunk_id")
        body = build_request_body(F.col("listings"), self.service.redistribution)
        requested_sessions = F.struct(
            "order_id", F.col("visits.session_id").alias("session_ids")
        )
        return materialize(
            chunks.agg(
                F.sort_array(F.collect_list("listing")).alias("listings"),
                F.collect_list(F.struct("order_id", "journey_key")).alias("journeys"),
                F.collect_list(requested_sessions).alias("asked"),
            )
            .select(body.alias("body"), "journeys", "asked")
            .withColumn("request_key", F.sha2(F.to_json(F.sort_array("journeys")), 256))
        )

    def _stored_scores(self, requested: DataFrame) -> DataFrame:
        """Return journey rows with credits from cached responses, and record unscored journeys.

        A cached response scores either every session of a journey exactly once or none of them.
        Sorting its credits by session ID therefore aligns them with the journey's ``visits``.
        """
        stored = self.warehouse.log(SERVICE_ANSWERS).read()
        index = stored.select("request_key", F.inline("journeys"))
        keys = distinct_keys(
            index.join(requested, "journey_key", "left_semi").select("request_key")
        )

        def with_credits(journey: Column) -> Column:
            matching = F.filter(
                "scores", lambda score: score["conv_id"] == journey["order_id"]
            )
            credits = F.sort_array(matching)["credit"].alias("credits")
            return F.struct(journey["journey_key"].alias("journey_key"), credits)

        journey_credits = materialize(
            parse_bodies(
                stored.join(keys, "request_key", "left_semi"), self.service.credit_field
            )
            .select("journeys", with_pushdown_barrier(F.col("scores")).alias("scores"))
            .select(F.inline(F.transform("journeys", with_credits)))
            .join(requested, "journey_key")
        )
        table = self.warehouse.table(UNSCORED_JOURNEYS)
        orders = journey_credits.select(F.col("order_id").alias("conv_id"), "credits")
        unscored = orders.where(F.size("credits") == 0).drop("credits").distinct()
        if count := table.upsert(unscored, ["conv_id"], also_remove=orders):
            log.warning(
                "the service left %d journey(s) unscored; see %s", count, table.path
            )
        return (
            journey_credits.where(F.size("credits") > 0)
            .select("conv_id", F.inline(F.arrays_zip("visits", "credits")))
            .select("conv_id", "visits.*", F.col("credits").alias("credit"))
        )

    def _waves(self, pending: DataFrame) -> list[DataFrame]:
        """Split requests into batches. Multiple batches are partitioned on disk to prune reads."""
        num_batches = math.ceil(pending.count() / self.wave_size)
        if num_batches <= 1:
            return [pending] * num_batches
        # Assign adjacent requests to one batch so each task writes few files without a shuffle.
        spark = self.warehouse.spark
        block_size = self.wave_size // _STRETCHES_PER_WAVE + 1
        block_id = integer_divide(F.monotonically_increasing_id(), block_size)
        folder = new_scratch_path(spark, "waves")
        batched = pending.withColumn(
            "wave", F.pmod(F.xxhash64(block_id), F.lit(num_batches))
        )
        batched.write.partitionBy("wave").parquet(folder, compression=COMPRESSION)
        stored = spark.read.schema(batched.schema).parquet(folder)
        return [
            stored.where(F.col("wave") == batch_id) for batch_id in range(num_batches)
        ]

    def _send(self, requests: DataFrame) -> None:
        """Send requests and cache valid responses.

        Failed or invalid responses are quarantined and fail the job; a rerun retries them.
        """
        responses = materialize(score_remote(requests, self.service))
        fault = F.when(
            F.col("failure").isNull(), response_mismatch_reason("asked")
        ).otherwise("undelivered")
        parsed = materialize(
            parse_bodies(responses, self.service.credit_field)
            .withColumn("fault", fault)
            .withColumn("outcome", F.coalesce("fault", "outcome"))
            .withColumn("accepted", F.col("fault").isNull())
            .drop("asked", "scores")
        )
        log_partial_errors(self.warehouse, parsed, SERVICE_ERRORS)
        self.warehouse.log(SERVICE_ANSWERS).append(parsed.where("accepted"))
        quarantine = self.warehouse.quarantine(SERVICE_ANSWERS)
        try:
            require_accepted(parsed, quarantine.path)
        except ScoringError:
            with_reason = parsed.withColumn("reason", F.coalesce("failure", "outcome"))
            quarantine.upsert(
                with_reason.where(~F.col("accepted")), SERVICE_ANSWERS.key
            )
            raise


def quarantine_oversize_journeys(
    warehouse: Warehouse, journeys: Journeys, limits: RequestLimits
) -> Journeys:
    """Quarantine journeys that exceed the per-request session limit and return the rest."""
    table = warehouse.table(OVERSIZE_JOURNEYS)
    if oversize_count := table.upsert(
        journeys.orders.where(limits.exceeded()), ["conv_id"]
    ):
        log.warning(
            "%d journey(s) are too long to send; see %s", oversize_count, table.path
        )
    return journeys.up_to(limits.max_sessions)


def write_daily_requests(
    warehouse: Warehouse, journeys: Journeys, limits: RequestLimits
) -> DataFrame:
    """Write requests as JSON Lines partitioned by order date, for a service that ingests files.

    Each request holds up to ``limits.max_journeys`` journeys of at most ``limits.max_sessions``
    sessions each.
    """
    sendable = quarantine_oversize_journeys(warehouse, journeys, limits)
    numbered = number_daily_requests(sendable.orders, limits.max_journeys)
    requests = materialize(
        encode_requests(replace(sendable, orders=numbered), ["conv_date", "request_no"])
    )
    lines = requests.select("conv_date", "body").hint("rebalance", "conv_date")
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("conv_date").text(warehouse.folder("requests"))
    return requests


def _deduplicate_journeys(encoded: DataFrame) -> DataFrame:
    """Deduplicate by ``journey_key``, shuffling only journeys whose key hash is repeated."""
    key_hash = F.xxhash64("journey_key")
    hash_counts = encoded.groupBy(key_hash.alias("repeated")).count()
    duplicate_hashes = broadcast_if_small(
        hash_counts.where("count > 1").select("repeated")
    )
    if duplicate_hashes.isEmpty():
        return encoded
    same_hash = key_hash == F.col("repeated")
    deduped = encoded.join(duplicate_hashes, same_hash, "left_semi").dropDuplicates(
        ["journey_key"]
    )
    return encoded.join(duplicate_hashes, same_hash, "left_anti").unionByName(
        materialize(deduped)
    )


def _partition_by_lane(encoded: DataFrame) -> DataFrame:
    """Repartition journeys by ``lane``, a salted ``run`` key with a bounded number of sessions."""
    sessions_per_lane = (
        small_group_rows(encoded.sparkSession) // _LANES_PER_SMALL_GROUP + 1
    )
    load = (F.sum("sessions") / sessions_per_lane).alias("load")
    run_loads = broadcast_if_small(encoded.groupBy("run").agg(load))
    num_partitions = math.ceil(
        (run_loads.agg(F.sum("load")).first()[0] or 1) / _LANES_PER_TASK
    )
    salted_key = F.concat_ws(
        ":", "run", F.pmod(F.xxhash64("journey_key"), F.ceil("load"))
    )
    return (
        encoded.join(run_loads, "run")
        .withColumn("lane", salted_key)
        .repartition(num_partitions, "lane")
    )
