"""Tests for routing and loading scoring responses. All bodies, valid or malformed, are synthetic."""

import random

import pytest

from tests.support import (
    make_response_body,
    assert_rows,
    collect_rows,
    sql_rows,
    parse_utc,
)
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.scoring import project_attribution
from touchline.plans.credit_loads import (
    PARTIAL_ERRORS,
    append_responses,
    replace_with_responses,
    screen_responses,
    upsert_responses,
)
from touchline.queries import service
from touchline.schemas import RESPONSES, STORED_CREDITS
from touchline.service.batches import resolve_append_outcomes
from touchline.service.responses import (
    ScoringError,
    decode_responses,
    parse_responses,
    summarize_responses,
)


def responses(spark, bodies, first_id=0):
    """Build responses with the same received timestamp, so response IDs determine their order."""
    rows = [
        (n, n, parse_utc("2023-10-10"), body) for n, body in enumerate(bodies, first_id)
    ]
    return create_local_dataframe(spark, rows, RESPONSES.ddl)


def test_response_body_must_be_single_complete_json_object(spark):
    outcomes = {
        ' \n{"x": {"statusCode": 1}, "statusCode": 200}\n': "success",
        '{"statusCode": 206, "partialFailureErrors": ["plain text", 7]}': "partial",
        '{"end of body": true, "statusCode": 200}': "success",
        '{"statusCode": 200, "end of body": [{}]}': "success",
        '{"statusCode": 200}, {"end of body": true}': "unreadable",
        '{"statusCode": 400}': "invalid_input",
        '{"statusCode": 406, "value": {"not": "a list"}}': "journey_error",
        '{"statusCode": 503}': "unknown",
        '{"STATUSCODE": 200}': "unknown",
        '{"statusCode": [200]}': "unknown",
        '{"statusCode": 200': "unreadable",
        '{"statusCode": 200, "value": [{"credit": 1}': "unreadable",
        '{"statusCode": 200}}': "unreadable",
        '{"statusCode": 200}{"statusCode": 200}': "unreadable",
        '{"statusCode": 200}, "more": {}': "unreadable",
        '[{"statusCode": 200}]': "unreadable",
        "{'statusCode': 200}": "unreadable",
        "null": "unreadable",
        None: "unreadable",
    }
    summary = summarize_responses(parse_responses(responses(spark, outcomes)))
    assert_rows(summary.select("response_id", "outcome"), enumerate(outcomes.values()))


def test_credit_field_name_is_configurable(spark):
    body = make_response_body(("c1", "s1", 0.25)).replace("credit", "share")
    scores = decode_responses(
        parse_responses(responses(spark, [body]), credit_field="share")
    )
    assert_rows(project_attribution(scores), [("c1", "s1", 0.25)])


def test_failures_are_quarantined_once_and_raise_in_strict_mode(spark, warehouse):
    partial = make_response_body(status=206, errors=[("c1", "too long")])
    rejected = make_response_body(status=400)
    responses_df = responses(spark, [make_response_body(), partial, rejected, None])
    screen_responses(warehouse, responses_df)
    with pytest.raises(ScoringError, match="1 invalid_input, 1 unreadable"):
        screen_responses(warehouse, responses_df, strict=True)
    assert_rows(
        warehouse.quarantine(RESPONSES).read().select("response_id", "body", "reason"),
        [(2, rejected, "invalid_input"), (3, None, "unreadable")],
    )
    assert_rows(warehouse.table(PARTIAL_ERRORS).read().drop("error"), [(1, 0, "c1")])


def test_upsert_does_not_overwrite_newer_response_with_older(spark, warehouse):
    existing_rows = [("c1", "s0", 1.0), ("c9", "s0", 1.0)]
    warehouse.credits.append(
        create_local_dataframe(spark, existing_rows, STORED_CREDITS.ddl)
    )
    newer = responses(spark, [make_response_body(("c1", "s2", 1.0))], first_id=5)
    older = responses(spark, [make_response_body(("c1", "s1", 1.0), ("c2", "s1", 1.0))])
    for batch in (newer, older.union(newer)):
        upsert_responses(warehouse, batch)
    assert_rows(
        warehouse.credits.read().select("conv_id", "session_id", "response_id"),
        [("c1", "s2", 5), ("c2", "s1", 0), ("c9", "s0", None)],
    )


def test_replace_without_usable_credits_raises_and_preserves_table(
    spark, warehouse, shop
):
    warehouse.credits.append(shop.credits)
    responses_df = responses(
        spark, [make_response_body(("c1", "s1", 1.0)).replace("credit", "share")]
    )
    with pytest.raises(ScoringError, match="no usable credits"):
        replace_with_responses(warehouse, responses_df)
    assert warehouse.credits.read().count() == 7
    replace_with_responses(warehouse, responses_df, credit_field="share")
    assert_rows(project_attribution(warehouse.credits.read()), [("c1", "s1", 1.0)])


def apply_batches_sequentially(credits_by_key, batches):
    """Apply score batches to ``credits_by_key`` in order, yielding the outcome of each batch."""
    for batch_index, scores in enumerate(batches):
        keys = {score[:2] for score in scores}
        if not scores:
            outcome = "empty"
        elif any(None in score for score in scores):
            outcome = "null_field"
        elif len(keys) < len(scores):
            outcome = "repeated_key"
        elif keys & credits_by_key.keys():
            outcome = "stored_key"
        else:
            outcome = "appended"
            credits_by_key |= {score[:2]: score[2] for score in scores}
        yield batch_index, outcome, len(scores), len(scores) * (outcome == "appended")


def test_append_matches_sequential_batch_load(spark, warehouse, splitting):
    rng = random.Random(5)

    def make_random_score():
        conv_id = "hot" if rng.random() < 0.2 else f"c{rng.randrange(150)}"
        return conv_id, "s", None if rng.random() < 0.03 else 0.5

    batches = [
        [make_random_score() for _ in range(rng.randrange(4))] for _ in range(200)
    ]
    credits_by_key = {(f"c{i}", "s"): 1.0 for i in range(10)}
    existing_rows = [(*key, credit) for key, credit in credits_by_key.items()]
    warehouse.credits.append(
        create_local_dataframe(spark, existing_rows, STORED_CREDITS.ddl)
    )
    responses_df = responses(
        spark,
        [
            *(make_response_body(*scores) for scores in batches),
            make_response_body(status=400),
        ],
    )

    expected_outcomes = list(apply_batches_sequentially(credits_by_key, batches))
    assert len({row[1] for row in expected_outcomes}) == 5
    assert_rows(
        append_responses(warehouse, responses_df.union(responses_df)), expected_outcomes
    )
    assert not any(
        row[-1] for row in collect_rows(append_responses(warehouse, responses_df))
    )
    expected_credits = [(*key, credit) for key, credit in credits_by_key.items()]
    assert_rows(project_attribution(warehouse.credits.read()), expected_credits)


def test_append_query_matches_sequential_load_of_edge_case_responses(spark, odd_folder):
    batches = sql_rows(
        odd_folder,
        """SELECT response_id,
                  coalesce(list((conv_id, session_id, credit)) FILTER (position IS NOT NULL), [])
           FROM answers LEFT JOIN answer_scores USING (response_id, received_at)
           WHERE accepted GROUP BY response_id, received_at ORDER BY received_at, response_id""",
    )
    credits_by_key = {
        row[:2]: row[2] for row in sql_rows(odd_folder, "FROM stored_credits")
    }
    outcomes = apply_batches_sequentially(
        credits_by_key, [scores for _, scores in batches]
    )
    expected = [
        (batches[batch_index][0], *outcome) for batch_index, *outcome in outcomes
    ]
    assert_rows(service.append_credits(spark, odd_folder), expected)


def test_long_conflict_chain_appends_alternate_batches(spark):
    batches = [[(f"c{n}", "s", 0.5), (f"c{n + 1}", "s", 0.5)] for n in range(300)]
    parsed = parse_responses(
        responses(spark, [make_response_body(*scores) for scores in batches])
    )
    outcomes = resolve_append_outcomes(
        parsed, create_local_dataframe(spark, [], STORED_CREDITS.ddl)
    )
    assert_rows(outcomes, apply_batches_sequentially({}, batches))
