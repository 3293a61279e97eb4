"""Test benchmark decontamination against a brute-force sliding-window search."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import get_physical_plan, collect_rows
from touchline.llm.automaton import SuffixAutomaton
from touchline.llm.decontamination import (
    OverlapLimits,
    find_contamination,
    remove_contamination,
)

ITEMS_DDL = "item_id bigint, text string"
QUESTION = "one two three four five six seven eight nine ten eleven"


def tokenize(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower_ascii(text))
    )


def brute_force(text, items, limits):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(limits.window_words, math.ceil(limits.item_coverage * len(item)))
        windows = {
            item[start : start + width] for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if words[start : start + width] in windows:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab", max_size=9), max_size=4), st.text("abc", max_size=15))
def test_automaton_finds_longest_match_and_matching_windows(items, text):
    widths = [min(len(item), 2 + index % 2) for index, item in enumerate(items)]
    automaton = SuffixAutomaton(items, widths)
    assert len(automaton) <= 2 * sum(map(len, items)) + 1
    for end, (state, length) in enumerate(automaton.matches(text), 1):
        lengths = [
            n for n in range(end + 1) if any(text[end - n : end] in x for x in items)
        ]
        assert length == max(lengths, default=0)
        assert {
            (n, item)
            for n, matches in automaton.windows(state, length)
            for item in matches
        } == {
            (n, item)
            for item, n in enumerate(widths)
            if 0 < n <= end and text[end - n : end] in items[item]
        }


@pytest.mark.parametrize(
    "limits",
    [OverlapLimits(), OverlapLimits(6, 0.5), OverlapLimits(automaton_bytes=700)],
)
def test_find_contamination_matches_brute_force(spark, limits):
    rng = random.Random(1)
    items = [
        (n, " ".join(corpus.generate_words(rng, rng.randint(3, 30), 6)))
        for n in range(30)
    ]
    items += [
        (30, None),
        (31, "?"),
        (32, "Word!"),
        (33, "éa"),
        (None, "中文"),
        items[0],
        (0, "nul"),
    ]
    texts = [
        ", ".join(corpus.generate_words(rng, 25, 6))
        + f" ü-{rng.choice(items[:30])[1][rng.randrange(20) :].upper()}.\n"
        + " ".join(corpus.generate_words(rng, 9, 6))
        for _ in range(100)
    ]
    rows = corpus.assign_random_ids(texts + corpus.EDGE_CASE_TEXTS)
    result_df = find_contamination(
        corpus.create_df(spark, rows), corpus.create_df(spark, items, ITEMS_DDL), limits
    )
    assert sorted(
        collect_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"))
    ) == sorted((doc_id, *brute_force(text, items, limits)) for doc_id, text in rows)


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    padding = "é\U0001f600 " * 12
    rows = [
        (1, f"{padding}({QUESTION.title()}) end"),
        (2, f"Say {QUESTION}"),
        (3, QUESTION[8:]),
    ]
    rows += [(None, None), (4, "clean"), (4, "clean")]
    docs = corpus.create_df(spark, rows)
    items_df = corpus.create_df(spark, [(7, QUESTION)], ITEMS_DDL)
    expected = [(1, f"{padding}() end"), *rows[2:]]
    assert sorted(
        collect_rows(remove_contamination(docs, items_df)), key=str
    ) == sorted(expected, key=str)
    row = find_contamination(docs, items_df).where("doc_id = 1").first()
    assert (row.longest_match, row.spans) == (11, [(12, 23, 37, 37 + len(QUESTION))])


def test_plan_has_single_udf_evaluation_and_no_shuffle(spark):
    docs = spark.range(5).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    plan = get_physical_plan(
        remove_contamination(docs, corpus.create_df(spark, [(1, "3")], ITEMS_DDL))
    )
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_handles_empty_tables_and_conflicting_columns(spark):
    empty_items_df = corpus.create_df(spark, [], ITEMS_DDL)
    docs = corpus.create_df(spark, [(1, "text")])
    assert find_contamination(corpus.create_df(spark, []), empty_items_df).count() == 0
    docs = corpus.with_conflicting_columns(docs)
    corpus.assert_extra_columns_preserved(
        find_contamination(docs, empty_items_df), ["n_words", "spans"]
    )
    corpus.assert_extra_columns_preserved(remove_contamination(docs, empty_items_df))
