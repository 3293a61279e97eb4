"""Test passage deduplication against a brute-force reference that tracks every window seen."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import get_physical_plan, collect_rows
from touchline.llm.passages import (
    SketchConfig,
    estimate_repeated_keys,
    remove_repeated_passages,
)


def brute_force(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = corpus.split_words(text), set()
        for pos in range(len(words) - width + 1):
            window = tuple(words[pos : pos + width])
            if window in seen:
                removed.update(range(pos, pos + width))
            seen.add(window)
        yield doc_id, len(words), len(removed), [
            w for pos, w in enumerate(words) if pos not in removed
        ]


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = np.concatenate((np.arange(50_000), np.arange(500))).astype(np.uint32)
    is_repeated = estimate_repeated_keys(keys, SketchConfig())
    assert is_repeated[keys < 500].all() and is_repeated[keys >= 500].mean() < 0.01


@pytest.mark.parametrize(
    "width, sketch",
    [
        (20, SketchConfig()),
        (20, SketchConfig(block_bytes=9_000)),
        (3, SketchConfig(1, 1, 12_000, 2)),
    ],
    ids=["one block", "many blocks", "overfull sketch"],
)
def test_passage_removal_matches_brute_force(spark, width, sketch):
    rng = random.Random(6)
    passages = [corpus.generate_words(rng, count) for count in (19, 20, 21, 45, 70)]
    token_lists = [
        corpus.generate_words(rng, rng.randint(0, 30))
        + corpus.apply_random_edits(rng, rng.choice(passages), rng.randint(0, 1))
        * repeats
        for repeats in (1, 2) * 75
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in token_lists]
    rows = corpus.assign_random_ids(texts + corpus.EDGE_CASE_TEXTS + [texts[0].upper()])
    results = remove_repeated_passages(
        corpus.create_df(spark, rows), width, sketch
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, corpus.split_words(r.text)) for r in results
    ]
    assert sorted(actual) == list(brute_force(rows, width))
    assert all(r.text == dict(rows)[r.doc_id] for r in results if not r.n_removed)
    assert all(
        r.n_removed == sum(end - start for start, end in r.removed) for r in results
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "é a b\nz"), (6, None)]
    cleaned_df = remove_repeated_passages(
        corpus.with_conflicting_columns(corpus.create_df(spark, rows)), 2
    )
    expected = [(5, "a b c", 0), (None, "é \nz", 2), (6, None, 0)]
    assert Counter(
        collect_rows(cleaned_df.select("doc_id", "text", "n_removed"))
    ) == Counter(expected)
    corpus.assert_extra_columns_preserved(cleaned_df, ["n_words"])


def test_all_three_passes_share_one_text_shuffle(spark, sample_root):
    docs = spark.read.parquet(f"{sample_root}/sf0.001/documents.parquet")
    cleaned_df = remove_repeated_passages(docs)
    cleaned_df.collect()
    final_plan = get_physical_plan(cleaned_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("Scan parquet") == 1
        and final_plan.count("ReusedExchange") == 2
    )
