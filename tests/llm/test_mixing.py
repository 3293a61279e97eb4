"""Test source mixing targets against exact fractions and check rounding properties."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm import corpus
from tests.support import collect_rows
from touchline.llm.mixing import (
    Mixture,
    mix_sources,
    plan_mixture,
    cyclic_source_weights,
)

SOURCE_DOCS_DDL = "doc_id bigint, text string, source string"
WEIGHTS_DDL = "source string, weight double"
SOURCES = ["B", "a", "b", "～", "\U0001f600", None]


def compute_exact_targets(sizes, weights):
    targets, remaining, uncapped = {}, Fraction(sum(sizes.values())), set(sizes)
    while True:
        scale = remaining / sum(weights[source] for source in uncapped)
        capped = {
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - 3 * sum(sizes[source] for source in capped),
            uncapped - capped,
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = ["w " * rng.randint(1, 90) for _ in range(600)] + corpus.EDGE_CASE_TEXTS
    sources = rng.choices(SOURCES, [1, 40, 30, 12, 10, 7], k=len(texts))
    return [
        (*row, source)
        for row, source in zip(corpus.assign_random_ids(texts), sources, strict=True)
    ]


@pytest.mark.parametrize("fan_in", [1024, 7])
def test_source_sizes_are_within_half_a_document_of_target(spark, rows, fan_in):
    docs = corpus.create_df(spark, rows, SOURCE_DOCS_DDL)
    plan = plan_mixture(
        docs, cyclic_source_weights(docs, [5, 2, 1]), Mixture(fan_in=fan_in)
    ).collect()
    assert {r.doc_id: r.size for r in plan} == {
        r[0]: len(corpus.split_words(r[1])) for r in rows
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_exact_targets(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 2, strict=True))
    )
    assert sum(targets[source] == 3 * sizes[source] for source in SOURCES) > 1
    assert all(abs(sampled_sizes[source] - targets[source]) <= 45 for source in SOURCES)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert abs(row.copies - row.target / row.source_size * bool(row.size)) < 1


def test_mix_matches_plan_regardless_of_partitioning(spark, rows):
    docs = corpus.create_df(spark, rows, SOURCE_DOCS_DDL)
    weights = cyclic_source_weights(docs, [5, 2, 1])
    planned_copies = Counter(
        dict(collect_rows(plan_mixture(docs, weights).select("doc_id", "copies")))
    )
    mixed_rows = collect_rows(mix_sources(docs.repartition(7, "text"), weights))
    assert Counter(row[0] for row in mixed_rows) == planned_copies and set(
        mixed_rows
    ) <= set(rows)


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1, 40)[n % 2], "web") for n in range(8_000)]
    docs = corpus.create_df(spark, rows, SOURCE_DOCS_DDL)
    weights = corpus.create_df(spark, [("web", 1.0)], WEIGHTS_DDL)
    plan = plan_mixture(docs, weights, Mixture(budget=1.3, fan_in=100))
    rates = dict(collect_rows(plan.groupBy("size").avg("copies")))
    assert rates == pytest.approx({1: 1.3, 40: 1.3}, abs=0.025)


def test_handles_duplicate_rows_null_ids_and_unweighted_or_empty_sources(spark):
    rows = [(1, "a b", "x")] * 2 + [
        (None, "a b", "x"),
        (2, "a b c", "unlisted"),
        (3, None, "y"),
    ]
    weights = corpus.create_df(
        spark, [("x", 1.0), ("y", 4.0), ("absent", 9.0)], WEIGHTS_DDL
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, SOURCE_DOCS_DDL)
    )
    plan = plan_mixture(docs, weights, Mixture(budget=4)).select(
        "doc_id", "target", "copies"
    )
    expected = {(1, 18.0, 3): 2, (None, 18.0, 3): 1, (2, 0.0, 0): 1, (3, 0.0, 0): 1}
    assert Counter(collect_rows(plan)) == expected
    corpus.assert_extra_columns_preserved(mix_sources(docs, weights))


def test_draw_last_meets_budget_across_many_small_sources(spark):
    docs = corpus.create_df(
        spark, [(n, "a b c", f"host{n}") for n in range(4_000)], SOURCE_DOCS_DDL
    )
    plan = plan_mixture(
        docs, cyclic_source_weights(docs, [1]), Mixture(budget=0.3, draw_last=True)
    )
    assert plan.groupBy().avg("copies").first()[0] == pytest.approx(0.3, abs=0.025)
