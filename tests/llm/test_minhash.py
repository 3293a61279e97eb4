"""Test MinHash signatures against their definition and groups against all-pairs comparison."""

import itertools
import random
from collections import Counter

import pyarrow as pa

from tests.llm import corpus
from tests.support import collect_rows
from touchline.llm import minhash
from touchline.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from touchline.llm.superminhash import ShingleSets, compute_signatures


def shingles(text):
    words = corpus.split_words(corpus.lower_ascii(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    groups = corpus.find_connected_components(sets, edges)
    return sorted((n, len(sets[n]), groups[n], groups[n] == n) for n in sets)


def generate_near_duplicates():
    """Generate near-threshold clusters, an edit chain, a shared passage and boundary pairs."""
    rng = random.Random(3)
    texts = []
    chain_words = corpus.generate_words(rng, 90)
    passage = corpus.generate_words(rng, 50)
    for cluster_size in (90, 9, 5, 2):
        original = corpus.generate_words(rng, 100)
        texts += [
            corpus.apply_random_edits(rng, original, rng.randint(0, 6))
            for _ in range(cluster_size)
        ]
    for _ in range(40):
        texts.append(chain_words := corpus.apply_random_edits(rng, chain_words, 2))
        texts.append(passage + corpus.generate_words(rng, rng.randint(4, 30)))
    for pair_id in range(20):
        unique_words = [f"f{pair_id}-{n}" for n in range(17)]
        texts += [unique_words[:13], unique_words[: 16 + pair_id % 2]]
    return corpus.assign_random_ids(
        [*map(" ".join, texts), *corpus.EDGE_CASE_TEXTS, *corpus.EDGE_CASE_TEXTS]
    )


def sign(texts, length):
    return compute_signatures(ShingleSets.of(pa.array(texts), 1), length)


def test_early_stopping_does_not_change_signature():
    words = [f"w{n}" for n in range(300)]
    for size in (2, 30, 300):
        assert (
            sign([" ".join(words[:size])], 60)[0] == sign(words[:size], 60).min(axis=0)
        ).all()


def test_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    def make_texts(start):
        return [
            " ".join(f"{n}-{word}" for word in range(start, start + 30))
            for n in range(600)
        ]

    estimates = (sign(make_texts(0), 240) == sign(make_texts(10), 240)).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * 0.25 / 240


def test_groups_match_brute_force(spark):
    rows = generate_near_duplicates()
    assert sorted(
        collect_rows(near_duplicate_groups(corpus.create_df(spark, rows)))
    ) == brute_force(rows)


def test_tiled_search_finds_pairs_missed_by_leader_pass(
    spark, monkeypatch, no_broadcasts
):
    leader_visits = minhash._leader_visits
    monkeypatch.setattr(
        minhash, "_leader_visits", lambda df: leader_visits(df).where("node % 2 = 0")
    )
    rows = generate_near_duplicates()
    groups_df = near_duplicate_groups(
        corpus.create_df(spark, rows), MinHash(block_rows=8)
    )
    assert sorted(collect_rows(groups_df)) == brute_force(rows)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [(1, "a b")] * 2 + [
        (1, "c"),
        (2, "A  B"),
        (None, "c"),
        (None, "d"),
        (3, ""),
        (4, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    )
    expected = [(1, "a b"), (1, "c"), (None, "d"), (3, ""), (4, "")]
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )
    corpus.assert_extra_columns_preserved(deduplicated_df)
