"""Batch whole journeys into size-limited JSON requests."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import integer_divide
from touchline.operators.journeys import (
    Journeys,
    flag_converting_session,
    journey_fields,
)
from touchline.operators.ordered import OrderedGroups, total
from touchline.operators.scoring import SCORED_COLUMNS
from touchline.operators.skew import HotKeys, find_hot_keys, required_task_count
from touchline.scratch import materialize
from touchline.semantics import Semantics

# Journeys are batched by size class: up to 1/16, 1/4 or 1/2 of a request's capacity.
_SIZE_CLASSES = (16, 4, 2)


@dataclass(frozen=True)
class RequestLimits:
    """The maximum number of journeys and sessions the service accepts per request."""

    max_journeys: int = 100
    max_sessions: int = 500

    def __post_init__(self) -> None:
        if min(self.max_journeys, self.max_sessions) < 1:
            raise ValueError(f"request limits must be positive: {self}")

    def exceeded(self) -> Column:
        """Return a predicate for journeys that exceed the per-request session limit."""
        return F.col("sessions") > self.max_sessions


DEFAULT_LIMITS = RequestLimits()


def chunk_journeys(
    orders: DataFrame,
    limits: RequestLimits = DEFAULT_LIMITS,
    apart: str | None = None,
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add ``oversize`` and ``chunk_id`` to rows with a conv_id and a ``sessions`` count.

    A journey's weight is the larger of its shares of the two limits. Within each size class,
    journeys are sorted by conv_id and bucketed by cumulative weight, with a stride that leaves
    headroom for the class's maximum weight. Chunks are therefore deterministic regardless of
    partitioning, and at least half full on average. A journey above the largest size class gets
    its own chunk.

    If ``apart`` names a column, each of its values is chunked and numbered independently. Set
    ``bounded`` only if each such group fits in one task; rows already partitioned by that column
    are then chunked without a shuffle.
    """
    capacity = limits.max_journeys * limits.max_sessions
    weight = F.greatest(
        F.col("sessions") * limits.max_journeys, F.lit(limits.max_sessions)
    )
    stride = F.when(weight == limits.max_sessions, capacity)
    for max_weight in (capacity // divisor for divisor in _SIZE_CLASSES):
        stride = stride.when(weight <= max_weight, capacity - max_weight)
    with_stride = orders.withColumn("_stride", stride.otherwise(0))
    group_cols = (apart, "_stride") if apart else ("_stride",)
    if bounded:
        with_offset = _add_cumulative_offset(
            with_stride, group_cols, weight, HotKeys(group_cols, {})
        )
    else:
        with_offset = _add_cumulative_offset(
            materialize(with_stride), group_cols, weight
        )
    chunk_no = integer_divide(F.col("_offset"), F.greatest("_stride", F.lit(1)))
    chunk_id = F.when(
        F.col("_stride") > 0, F.concat_ws("-", "_stride", chunk_no)
    ).otherwise(F.concat(F.lit("single-"), "conv_id"))
    chunked = with_offset.withColumns(
        {"oversize": limits.exceeded(), "chunk_id": chunk_id}
    )
    return chunked.drop("_stride", "_offset")


def number_daily_requests(orders: DataFrame, max_journeys: int) -> DataFrame:
    """Add ``request_no``, filling each order date's requests in conv_id order."""
    with_offset = _add_cumulative_offset(orders, ["conv_date"], F.lit(1))
    request_no = integer_divide(F.col("_offset"), max_journeys)
    return with_offset.withColumn("request_no", request_no).drop("_offset")


def encode_requests(
    journeys: Journeys,
    request_key: Sequence[str],
    redistribution: Mapping[str, object] | None = None,
    semantics: Semantics | str = Semantics.SPEC,
) -> DataFrame:
    """Build one JSON ``body`` per request, with its ``journeys`` and ``sessions`` counts.

    ``request_key`` names the columns of ``journeys.orders`` that assign journeys to requests of
    bounded size. Sessions are sorted by conv_id and then by time, so the output is deterministic.
    """
    body = build_request_body(
        F.array(_serialize_journey_rows(semantics)), redistribution
    )
    return (
        flag_converting_session(journeys.rows())
        .groupBy(*request_key)
        .agg(
            F.sum("conversion").alias("journeys"),
            F.count("*").alias("sessions"),
            body.alias("body"),
        )
    )


def encode_journeys(
    journeys: Journeys, semantics: Semantics | str = Semantics.SPEC
) -> DataFrame:
    """Return each journey's ``run``, ``order_id``, ``sessions``, ``visits`` and JSON ``listing``.

    ``visits`` holds the fields of each journey row that scoring retains, sorted by session_id.
    """
    detail_cols = (
        name for name in SCORED_COLUMNS if name not in ("conv_id", "session_id")
    )
    visits = F.sort_array(F.collect_list(F.struct("session_id", *detail_cols)))
    rows = flag_converting_session(journeys.rows()).withColumns(
        {"journey": F.col("conv_id"), "run": journeys.run, "conv_id": journeys.order_id}
    )
    # Raw rows are smaller to shuffle than partially aggregated lists, which repeat their ids.
    session_count = journeys.orders.agg(F.sum("sessions")).first()[0] or 0
    return (
        rows.repartition(
            required_task_count(rows.sparkSession, session_count), "journey"
        )
        .groupBy("journey", "run", "conv_id")
        .agg(F.count("*"), visits, _serialize_journey_rows(semantics))
        .toDF("conv_id", "run", "order_id", "sessions", "visits", "listing")
    )


def build_request_body(
    json_fragments: Column, redistribution: Mapping[str, object] | None
) -> Column:
    """Build a JSON request body from an array of serialized journeys."""
    return F.concat(
        F.lit('{"customer_journeys":['),
        F.array_join(json_fragments, ","),
        F.lit(
            f'],"redistribution_parameter":{json.dumps(dict(redistribution or {}))}}}'
        ),
    )


def _serialize_journey_rows(semantics: Semantics | str) -> Column:
    """Serialize a group's journey rows as comma-separated JSON objects."""
    element = F.struct(
        "conv_id", "position", F.struct(*journey_fields(semantics)).alias("fields")
    )
    sorted_rows = F.sort_array(F.collect_list(element))["fields"]
    return F.btrim(F.to_json(sorted_rows, {"ignoreNullFields": "false"}), F.lit("[]"))


def _add_cumulative_offset(
    orders: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``_offset``: the total weight of the orders with a smaller conv_id in the same group."""
    hot_keys = find_hot_keys(orders, group_cols) if hot_keys is None else hot_keys
    groups = OrderedGroups.of(orders, group_cols, ["conv_id"], hot_keys)
    return groups.before(_offset=total(weight)).rows
