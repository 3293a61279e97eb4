"""Parse and validate raw responses from the scoring service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import with_pushdown_barrier
from touchline.operators.scoring import PHASES
from touchline.schemas import STORED_CREDITS

# Maps the status code in a response body to its outcome.
STATUS_OUTCOMES = {
    200: "success",
    206: "partial",
    400: "invalid_input",
    406: "journey_error",
}
ACCEPTED_OUTCOMES = ("success", "partial")

# The credit columns, plus metadata from the source response.
LOADED_CREDIT_COLUMNS = (*STORED_CREDITS.columns, "response_id", "received_at")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ERROR_SCHEMA = "conversion_id string, message string"

# Upper bound for a credit, with tolerance for rounding by the service.
_MAX_CREDIT = 1.000001


class ScoringError(RuntimeError):
    """Raised when the service rejects a request or its response cannot be parsed."""


def parse_bodies(responses: DataFrame, credit_field: str = "credit") -> DataFrame:
    """Add status_code, outcome, accepted and the arrays ``scores`` and ``errors``.

    A ``body`` that is not exactly one complete JSON object is marked unreadable and its contents
    are ignored. ``credit_field`` names the response field that holds a session's credit. Errors
    are kept as raw JSON strings because their schema is service-specific.
    """
    body = F.col("body")
    # The parser stops after the first value, so wrap the body in an array with a sentinel. The
    # sentinel is the second element only if the body is not truncated and has no trailing content.
    wrapped_body = F.concat(F.lit("["), body, F.lit(',{"end of body":true}]'))
    sentinels = F.from_json(
        wrapped_body, "array<struct<`end of body`: string>>", _STRICT_JSON_OPTIONS
    )
    is_complete = F.slice(sentinels["end of body"], 2, 2) == F.lit(["true"])
    schema = (
        f"statusCode int, value {_scores_ddl('conversion_id', credit_field)}, "
        "partialFailureErrors array<string>"
    )
    parsed = F.when(
        body.rlike(r"\A\s*\{") & is_complete,
        F.from_json(body, schema, _STRICT_JSON_OPTIONS),
    )

    payload = F.col("_answer")
    outcome = F.when(payload.isNull(), "unreadable")
    for status, name in STATUS_OUTCOMES.items():
        outcome = outcome.when(payload["statusCode"] == status, name)
    return (
        responses.withColumn("_answer", with_pushdown_barrier(parsed))
        .withColumns(
            {
                "status_code": payload["statusCode"],
                "outcome": outcome.otherwise("unknown"),
                "scores": F.coalesce(payload["value"].cast(_scores_ddl()), F.array()),
                "errors": F.coalesce(payload["partialFailureErrors"], F.array()),
            }
        )
        .withColumn("accepted", F.col("outcome").isin(*ACCEPTED_OUTCOMES))
        .drop("_answer")
    )


def parse_responses(responses: DataFrame, credit_field: str = "credit") -> DataFrame:
    """Deduplicate stored responses by response_id and apply :func:`parse_bodies`."""
    return parse_bodies(responses.dropDuplicates(["response_id"]), credit_field)


def rejection_reason() -> Column:
    """Return the outcome of a rejected response, or null if the response was accepted."""
    return F.when(~F.col("accepted"), F.col("outcome"))


def load_failure_reason() -> Column:
    """Return the reason a parsed response's scores cannot be loaded, or null if they are valid."""

    def has_null_field(score: Column) -> Column:
        return (
            score["conv_id"].isNull()
            | score["session_id"].isNull()
            | score["credit"].isNull()
        )

    distinct_key_count = F.size(F.array_distinct(_scored_keys()))
    return (
        rejection_reason()
        .when(F.exists("scores", has_null_field), "null_field")
        .when(distinct_key_count < F.size("scores"), "repeated_key")
    )


def response_mismatch_reason(journeys_col: str) -> Column:
    """Return the reason a parsed response does not match its request, or null if it matches.

    ``journeys_col`` names the array of requested journeys, each with an ``order_id`` and
    ``session_ids``. A success must score every session. A partial success may omit whole journeys.
    """

    def build_keys(journey: Column) -> Column:
        return F.transform(
            journey["session_ids"],
            lambda session_id: _composite_key(journey["order_id"], session_id),
        )

    def requires_scores(journey: Column) -> Column:
        has_scores = F.array_contains("scores.conv_id", journey["order_id"])
        return (F.col("outcome") == "success") | has_scores

    unexpected_keys = F.array_except(
        _scored_keys(), F.flatten(F.transform(journeys_col, build_keys))
    )
    expected_sessions = F.flatten(
        F.filter(journeys_col, requires_scores)["session_ids"]
    )
    return (
        load_failure_reason()
        .when(F.size(unexpected_keys) > 0, "foreign_key")
        .when(F.size("scores") < F.size(expected_sessions), "missing_key")
        .when(
            F.exists("scores.credit", lambda credit: ~credit.between(0, _MAX_CREDIT)),
            "credit_range",
        )
    )


def summarize_responses(parsed: DataFrame) -> DataFrame:
    """Return each response's outcome with its score and error counts."""
    return parsed.select(
        "response_id",
        "request_id",
        "status_code",
        "outcome",
        "accepted",
        *(F.size(name).cast("bigint").alias(name) for name in ("scores", "errors")),
    )


def require_accepted(parsed: DataFrame, quarantine_location: str) -> None:
    """Raise :class:`ScoringError` unless every response is a success or a partial success."""
    failures = parsed.where(~F.col("accepted")).groupBy("outcome").count().collect()
    if failures:
        summary = ", ".join(f"{count} {outcome}" for outcome, count in sorted(failures))
        raise ScoringError(
            f"responses not accepted: {summary}; see {quarantine_location}"
        )


def decode_responses(parsed: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per score, with its ``position`` in the array."""
    return (
        parsed.where("accepted")
        .select("response_id", F.posexplode("scores").alias("position", "score"))
        .select("response_id", "position", "score.*")
    )


def extract_errors(parsed: DataFrame) -> DataFrame:
    """Explode ``parsed`` into one row per error, adding position, error, conv_id and message."""
    detail = F.from_json("error", _ERROR_SCHEMA)
    return parsed.select(
        "*", F.posexplode("errors").alias("position", "error")
    ).withColumns({"conv_id": detail["conversion_id"], "message": detail["message"]})


def extract_valid_credits(parsed: DataFrame) -> DataFrame:
    """Return the credits from all responses whose :func:`load_failure_reason` is null."""
    valid = parsed.where(load_failure_reason().isNull())
    return valid.select("response_id", "received_at", F.inline("scores")).select(
        *LOADED_CREDIT_COLUMNS
    )


def get_latest_credits(credits: DataFrame) -> DataFrame:
    """Return the credits from the latest response for each order.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its latest
    version of a frequently rescored order.
    """
    window = Window.partitionBy("conv_id").orderBy(
        F.desc("received_at"), F.desc("response_id")
    )
    ranked = credits.withColumn("_rank", F.rank().over(window))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def find_failed_journeys(parsed: DataFrame) -> DataFrame:
    """Return orders with a reported error, flagging those scored by a later response."""

    def build_error_entry(error: Column, position: Column) -> Column:
        detail = F.from_json(error, _ERROR_SCHEMA)
        return _order_entry_struct(detail["conversion_id"], position, detail["message"])

    def build_success_entry(conv_id: Column) -> Column:
        return _order_entry_struct(
            conv_id, F.lit(None).cast("int"), F.lit(None).cast("string")
        )

    scored_ids = F.when(
        F.col("accepted"), F.array_distinct("scores.conv_id")
    ).otherwise(F.array())
    entries = F.concat(
        F.transform("errors", build_error_entry),
        F.transform(scored_ids, build_success_entry),
    )
    is_error = F.col("position").isNotNull()
    sort_key = F.struct("received_at", "response_id")
    error = F.struct(sort_key.alias("turn"), "position", "message")
    return (
        parsed.select("received_at", "response_id", F.inline(entries))
        .where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(
            F.count_distinct(F.when(is_error, F.col("response_id"))).alias("failures"),
            F.max(F.when(is_error, error)).alias("last"),
            F.max(F.when(~is_error, sort_key)).alias("last_scored"),
        )
        .where(F.col("failures") > 0)
        .select(
            "conv_id",
            "failures",
            F.col("last.turn.response_id").alias("last_response_id"),
            "last.message",
            (F.col("last_scored") > F.col("last.turn"))
            .eqNullSafe(True)
            .alias("recovered"),
        )
    )


def _composite_key(conv_id: Column, session_id: Column) -> Column:
    return F.concat_ws(":", F.length(conv_id), conv_id, session_id)


def _scored_keys() -> Column:
    return F.transform(
        "scores", lambda score: _composite_key(score["conv_id"], score["session_id"])
    )


def _order_entry_struct(conv_id: Column, position: Column, message: Column) -> Column:
    return F.struct(
        conv_id.alias("conv_id"), position.alias("position"), message.alias("message")
    )


def _scores_ddl(order_field: str = "conv_id", credit_field: str = "credit") -> str:
    numeric_fields = ", ".join(f"`{name}`: double" for name in (*PHASES, credit_field))
    return f"array<struct<{order_field}: string, session_id: string, {numeric_fields}>>"
