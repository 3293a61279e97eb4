"""Test near-duplicate line removal against a brute-force comparison with all preceding lines."""

import random
import re
from collections import Counter

import pytest

from tests.llm import corpus
from tests.support import get_physical_plan, collect_rows
from touchline.llm import lines
from touchline.llm.lines import LineSimilarity, remove_similar_lines
from touchline.llm.tasks import map_batches


def brute_force(rows, percent):
    seen = set()
    for doc_id, text in sorted(rows):
        input_lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in input_lines:
            words = frozenset(corpus.split_words(line.lower()))
            matches = (100 * len(words & x) >= percent * len(words | x) for x in seen)
            if not (words and any(matches)):
                kept_lines.append(line)
            seen.add(words)
        yield doc_id, text and "\n".join(kept_lines), len(input_lines), len(
            input_lines
        ) - len(kept_lines)


def generate_line_variants():
    """Generate lines for every bitmap width, with variants above and below the threshold."""
    rng = random.Random(7)
    token_lists = [corpus.generate_words(rng, rng.randint(0, 6), 9) for _ in range(150)]
    for size in (4, 8, 12, 30, 33, 40, 70, 105, 115, 125, 400):
        original = corpus.generate_words(rng, size, 100_000)
        token_lists += [
            corpus.apply_random_edits(rng, original, rng.randint(0, size // 2))
            for _ in range(40)
        ]
    token_lists += [
        corpus.apply_random_edits(rng, token_lists[-50], 1) for _ in range(60)
    ]
    rng.shuffle(token_lists)
    line_texts = [rng.choice([" ", " ", "\t "]).join(line) for line in token_lists]
    texts = [
        "\n".join(line_texts[start : start + 7])
        for start in range(0, len(line_texts), 7)
    ]
    return corpus.assign_random_ids(
        texts + corpus.EDGE_CASE_TEXTS + ["a b c\r\n\r\nA B C d\r\n\nÉa\néa\n"]
    )


def test_line_removal_matches_brute_force(spark):
    rows = generate_line_variants()
    cleaned_df = remove_similar_lines(corpus.create_df(spark, rows))
    assert sorted(collect_rows(cleaned_df)) == list(brute_force(rows, 75))


@pytest.mark.parametrize("percent", [50, 90])
def test_second_pass_handles_hot_words_and_degenerate_frequency_table(
    spark, no_broadcasts, monkeypatch, percent
):
    find_candidates = lines.likely_partners
    monkeypatch.setattr(
        lines,
        "likely_partners",
        lambda *args: find_candidates(*args).where("later % 5 = 0"),
    )
    rows = generate_line_variants()
    cleaned_df = remove_similar_lines(
        corpus.create_df(spark, rows), LineSimilarity(percent, 1, 25)
    )
    assert sorted(collect_rows(cleaned_df)) == list(brute_force(rows, percent))


def test_near_duplicate_cluster_needs_few_comparisons_per_line(spark, monkeypatch):
    rng = random.Random(11)
    original = corpus.generate_words(rng, 40, 100_000)
    cluster = [
        original,
        *(corpus.apply_random_edits(rng, original, 2) for _ in range(3000)),
    ]
    verify, pair_counts = lines._verified, []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(lines, "_verified", verify_spy)
    rows = [(doc_id, " ".join(line)) for doc_id, line in enumerate(cluster)]
    cleaned_df = remove_similar_lines(corpus.create_df(spark, rows))
    assert collect_rows(cleaned_df.where("n_removed = 0").select("doc_id")) == [(0,)]
    assert sum(pair_counts) < 5 * len(cluster)


def test_cluster_without_first_pass_candidates_needs_one_comparison_per_line(
    spark, monkeypatch
):
    shared_prefix = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{shared_prefix} own{i}") for i in range(300)]
    find_candidates = lines.likely_partners
    verify = lines._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(
        lines, "likely_partners", lambda *args: find_candidates(*args).limit(0)
    )
    monkeypatch.setattr(lines, "_verified", verify_spy)
    cleaned_df = remove_similar_lines(
        corpus.create_df(spark, rows), LineSimilarity(rarity_cells=4096)
    )
    assert collect_rows(cleaned_df.where("n_removed = 0").select("doc_id")) == [(0,)]
    assert sum(pair_counts) == len(rows) - 1


@pytest.mark.parametrize(("members", "readings"), [(40, 1), (600, 2)])
def test_only_large_clusters_trigger_extra_verification_pass(
    spark, monkeypatch, members, readings
):
    shared_prefix = " ".join(f"w{i}" for i in range(40))
    texts = [f"{shared_prefix} own{i}" for i in range(members)]
    texts += [" ".join(f"w{line}.{i}" for i in range(40)) for line in range(100)]
    rows = list(enumerate([*texts, f"{texts[-1]} more"]))
    verify, calls = lines._verified, []
    monkeypatch.setattr(
        lines, "_verified", lambda *args: calls.append(1) or verify(*args)
    )
    cleaned_df = remove_similar_lines(
        corpus.create_df(spark, rows), LineSimilarity(rarity_cells=1)
    )
    assert sorted(collect_rows(cleaned_df)) == list(brute_force(rows, 75))
    assert len(calls) == readings


def test_lowercases_per_character_without_python_udfs(spark, monkeypatch):
    docs = corpus.create_df(spark, [(1, "ΟΔΟΣ İz c\nοδοσ\viz\fc d\r\nοδος iz c")])
    original_checkpoint = type(docs).checkpoint
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_spy)
    cleaned_df = remove_similar_lines(
        docs, LineSimilarity(rarity_cells=16)
    ).checkpoint()
    assert collect_rows(cleaned_df) == [(1, "ΟΔΟΣ İz c\nοδος iz c", 3, 1)]
    assert len(plans) > 1 and not re.findall(
        "EvalPython|InArrow|InPandas", "".join(plans)
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(5, "a b c\na b c"), (5, "a b c\na b c"), (None, "z\nc b a d"), (6, None)]
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    cleaned_df = remove_similar_lines(docs, LineSimilarity(rarity_cells=16))
    expected = [(5, "a b c", 1), (None, "z", 1), (6, None, 0)]
    assert Counter(
        collect_rows(cleaned_df.select("doc_id", "text", "n_removed"))
    ) == Counter(expected)
    corpus.assert_extra_columns_preserved(cleaned_df)


def test_limits_arrow_batch_size_during_join(spark, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    find_candidates = lines.possible_partners
    batch_sizes = []

    def find_candidates_spy(*args):
        long_rows_df = spark.range(0, 400, 1, 1).selectExpr(
            "repeat('x', 50000 + int(id))"
        )
        sizes_df = map_batches(
            long_rows_df, lambda batches: ([[x.nbytes]] for x in batches), "size bigint"
        )
        batch_sizes.extend(size for (size,) in collect_rows(sizes_df))
        return find_candidates(*args)

    monkeypatch.setattr(lines, "possible_partners", find_candidates_spy)
    remove_similar_lines(
        corpus.create_df(spark, [(1, "a b")]), LineSimilarity(rarity_cells=16)
    )
    assert max(batch_sizes) < 4_000_000 < sum(batch_sizes)
    assert spark.conf.get(conf_key) == original_value
