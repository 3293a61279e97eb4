"""Test PII detection and masking. All addresses, numbers and keys are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import collect_rows
from touchline.llm.pii import find_pii, mask_pii, train_pii_tagger
from touchline.llm.pii_examples import generate_synthetic_examples
from touchline.llm.pii_patterns import pattern_spans

LABELLED_DDL = "text string, spans array<struct<kind: string, start: int, end: int>>"
TEXT_FRAGMENTS = [
    *"a@.-_+ (0é٣",
    "a@b.c",
    "255.",
    "256.",
    "007.",
    "1.2",
    "4111 ",
    "1111",
    "+49 30 1234",
]


def find_expected_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + pos % 2)
            for pos, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in rules.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )


@pytest.fixture(scope="module")
def documents(spark, sample_root):
    return spark.read.parquet(f"{sample_root}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def tagger(documents):
    return train_pii_tagger(
        generate_synthetic_examples(documents.where("doc_id < 800"))
    )


def mask(spark, tagger, texts):
    tagged_df = find_pii(corpus.create_df(spark, enumerate(texts)), tagger).orderBy(
        "doc_id"
    )
    return [
        text
        for (text,) in collect_rows(
            tagged_df.select(mask_pii(F.col("text"), F.col("pii")))
        )
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "4111111111111111"]), max_size=14).map(
        "".join
    )
)
def test_linear_time_search_matches_reference_regexes(text):
    assert list(pattern_spans(text)) == list(find_expected_spans(text))


def test_long_near_matches_avoid_excessive_backtracking():
    text = f"{'a' * 300_000}@ {'7' * 300_000}.1.1 {'0' * 9_000}1.2.3.4"
    assert list(pattern_spans(text)) == [("ip", len(text) - 9_007, len(text))]


def test_exact_span_precision_and_recall_on_held_out_examples(documents, tagger):
    examples = generate_synthetic_examples(
        documents.where("doc_id >= 800"), 600
    ).toArrow()
    expected = {
        (row, tuple(span.values()))
        for row, spans in enumerate(examples["spans"].to_pylist())
        for span in spans
    }
    predicted = set(tagger.tag(examples["text"].combine_chunks()))
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_model_detects_pii_missed_by_patterns_and_ignores_lookalikes(spark, tagger):
    cases = {
        "Écris à ann.lee@example.com, \U0001f600 10.0.0.1.": "Écris à <email>, \U0001f600 <ip>.",
        "write to carol [at] example [dot] org today": "write to <email> today",
        "or ring\n(202) 555-0143.": "or ring\n<phone>.",
        "paid with 3782 822463 10005 then": "paid with <card> then",
        f'set token = "{"0a1b2c3d4e" * 4}" first': 'set token = "<secret>" first',
        "+12345678@example.com twice": "<email> twice",
    }
    non_pii = [
        "on 2021-03-04 at 10:30",
        "not 4111111111111112 nor 300.1.1.1",
        *corpus.EDGE_CASE_TEXTS,
    ]
    non_pii += ["He. Meet at station. At at that."]
    assert mask(spark, tagger, [*cases, *non_pii]) == [*cases.values(), *non_pii]


def test_finds_no_pii_in_plain_prose(documents, tagger):
    prose_df = corpus.with_conflicting_columns(
        documents.where("text NOT RLIKE '[0-9@]'")
    )
    tagged_df = find_pii(prose_df, tagger)
    assert tagged_df.where(F.size("pii") > 0).count() == 0
    corpus.assert_extra_columns_preserved(tagged_df)


def test_training_supports_custom_pii_types_and_empty_input(spark):
    rows = [(f"badge XK{n} is lost", [("badge", 6, 11)]) for n in range(100, 130)]
    rows += [(None, None), ("nothing here", None), ("", [(None, 0, 1), None])]
    text = "badge ZQ777 is at a@b.c"
    custom_tagger, untrained_tagger = (
        train_pii_tagger(corpus.create_df(spark, x, LABELLED_DDL)) for x in (rows, [])
    )
    assert mask(spark, custom_tagger, [text]) == ["badge <badge> is at <email>"]
    assert mask(spark, untrained_tagger, [text]) == ["badge ZQ777 is at <email>"]
