"""Determine which responses can be appended, as if they were loaded sequentially."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.bounded import distinct_keys
from touchline.operators.components import connected_components
from touchline.operators.skew import HotKeys, find_hot_keys, salted_join
from touchline.schemas import CREDITS
from touchline.scratch import materialize
from touchline.service.responses import load_failure_reason

_KEY = list(CREDITS.key)


def resolve_append_outcomes(parsed: DataFrame, stored_credits: DataFrame) -> DataFrame:
    """Return the ``outcome`` of appending each accepted response to ``stored_credits``.

    Responses are evaluated in (received_at, response_id) order, and each is atomic. The outcome is
    empty, null_field, repeated_key, stored_key or appended. A key counts as stored if it already
    exists in the table or belongs to an earlier response that was itself appended.
    """
    failure_reason = F.when(F.size("scores") == 0, "empty").otherwise(
        load_failure_reason()
    )
    accepted = parsed.where("accepted").withColumn("fault", failure_reason)
    response_keys = (
        accepted.where(F.col("fault").isNull())
        .select("response_id", "received_at", F.inline("scores"))
        .select("response_id", "received_at", *_KEY)
    )
    blocked_ids = materialize(
        response_keys.join(stored_credits, _KEY, "left_semi")
        .select("response_id")
        .distinct()
    )
    candidates = response_keys.join(blocked_ids, "response_id", "left_anti")
    rejected_ids = blocked_ids.union(
        _find_conflicting_responses(candidates, find_hot_keys(response_keys, _KEY))
    )

    score_count = F.size("scores").cast("bigint")
    outcome = F.coalesce("fault", "refusal", F.lit("appended"))
    rejections = rejected_ids.withColumn("refusal", F.lit("stored_key"))
    return accepted.join(rejections, "response_id", "left").select(
        "response_id",
        outcome.alias("outcome"),
        score_count.alias("offered"),
        F.when(outcome == "appended", score_count).otherwise(0).alias("appended"),
    )


def _find_conflicting_responses(
    response_keys: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the ids of responses that share a key with an earlier, appended response.

    A response that is earliest for all of its keys always succeeds, so later responses with any of
    those keys are rejected first. This pass handles even hot keys. The remaining conflicts form
    independent connected components, each of which is resolved sequentially.
    """
    duplicates = _find_duplicate_keys(response_keys, hot_keys)
    later_rows = duplicates.where(F.col("response_id") != F.col("leader"))
    unresolved_ids = distinct_keys(
        later_rows.select(F.col("response_id").alias("leader"))
    )
    hot_leaders = find_hot_keys(later_rows, ["leader"])
    rejected_rows = salted_join(
        later_rows, unresolved_ids, hot_leaders, salt_by="response_id", how="left_anti"
    )
    rejected_ids = materialize(rejected_rows.select("response_id").distinct())

    remaining = _find_duplicate_keys(
        duplicates.drop("leader").join(rejected_ids, "response_id", "left_anti"),
        hot_keys,
    )
    components = connected_components(remaining.select("response_id", "leader"))
    ordered = (
        remaining.groupBy("response_id", "received_at")
        .agg(F.collect_list(F.to_json(F.struct(*_KEY))).alias("keys"))
        .join(components.toDF("response_id", "group"), "response_id")
        .repartition("group")
        .sortWithinPartitions("group", "received_at", "response_id")
        .select("group", "response_id", "keys")
    )
    return rejected_ids.union(
        ordered.mapInArrow(_resolve_conflicts_in_order, "response_id bigint")
    )


def _find_duplicate_keys(response_keys: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return rows with a duplicate key, adding the key's earliest response_id as ``leader``."""
    earliest_id = F.min(F.struct("received_at", "response_id"))["response_id"]
    leaders = response_keys.groupBy(*_KEY).agg(
        earliest_id.alias("leader"), F.count("*").alias("rivals")
    )
    leaders = leaders.where(F.col("rivals") > 1).drop("rivals")
    return materialize(
        salted_join(response_keys, leaders, hot_keys, salt_by="response_id")
    )


def _resolve_conflicts_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream sorted responses and yield the ids of those rejected for a key conflict.

    Only the conflicting keys appended so far in the current group are tracked in memory.
    """
    current_group, appended_keys = None, set()
    for batch in batches:
        rejected_mask = []
        for group, keys in zip(
            batch["group"].to_pylist(), batch["keys"].to_pylist(), strict=True
        ):
            if group != current_group:
                current_group, appended_keys = group, set()
            rejected_mask.append(not appended_keys.isdisjoint(keys))
            if not rejected_mask[-1]:
                appended_keys.update(keys)
        yield batch.select(["response_id"]).filter(pa.array(rejected_mask, pa.bool_()))
