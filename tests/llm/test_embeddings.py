"""Test binary codebooks and compare vector deduplication with all-pairs cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import collect_rows
from touchline.llm.binary_codes import learn_codebook
from touchline.llm.embeddings import HammingIndex, near_duplicate_vectors

VECTORS_DDL = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    groups = corpus.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, groups[n], groups[n] == n)
        for n in range(len(vectors))
    ]


def search(spark, vectors, index=HammingIndex()):
    vectors_df = corpus.create_df(spark, enumerate(vectors.tolist()), VECTORS_DDL)
    return sorted(collect_rows(near_duplicate_vectors(vectors_df, index)))


def test_training_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(8)
    vectors = unit(rng.standard_normal((900, 16)) * np.linspace(0.2, 2, 16) + 0.5)
    codebook = learn_codebook(vectors, len(vectors), 0.95, 0.99)
    rotation = codebook.rotations[:, :16]
    centred = vectors - codebook.centre
    assert np.allclose(rotation.T @ rotation, np.eye(16))
    assert np.abs((centred @ codebook.rotations > 0).mean(axis=0) - 0.5).max() < 0.08
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert (
        np.abs(centred @ rotation).sum()
        > 1.03 * np.abs(centred @ random_rotation).sum()
    )
    assert learn_codebook(vectors[:50], 10**7, 0.95, 0.99).key_bits > codebook.key_bits


def test_exact_and_near_duplicate_groups_match_brute_force(spark, no_broadcasts):
    rng = np.random.default_rng(9)
    centres = np.repeat(rng.standard_normal((200, 64)), [120, 6, 3] + [1] * 197, axis=0)
    vectors = centres + 0.12 * rng.standard_normal(centres.shape)
    vectors = rng.permutation(
        np.vstack((vectors, vectors[:5], vectors[-1:] * 3, [vectors[-2]] * 50))
    )
    assert search(spark, vectors, HammingIndex(block_rows=16)) == brute_force(vectors)


@pytest.mark.parametrize("width, shift", [(3, 0), (64, 0), (64, 2), (200, 0)])
def test_recall_of_pairs_just_above_threshold(spark, width, shift):
    rng = np.random.default_rng(10)
    vectors = unit(rng.standard_normal((400, width)) + shift)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(400) % 4, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        (vectors, cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal)
    )
    actual, expected = (
        np.array(rows)[:, 1] for rows in (search(spark, vectors), brute_force(vectors))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
    ]
    rows += [(None, [1e-300, 1e-300]), (22, [1.0, 1.0, 0.0]), (None, [-1.0, -1.0])]
    result_df = near_duplicate_vectors(
        corpus.with_conflicting_columns(corpus.create_df(spark, rows, VECTORS_DDL))
    )
    expected = [(n, 0, n, True) for n in [*range(12), 22, None]] + [
        (20, 3, 20, True)
    ] * 2
    assert Counter(collect_rows(result_df)) == Counter(
        [*expected, (21, 3, 20, False), (None, 3, 20, False)]
    )


def test_oversized_vector_matches_its_duplicate_without_being_indexed(spark):
    oversized = [1.0] * 100_000
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.01]),
        (3, [0.0, 1.0]),
        (4, oversized),
        (5, oversized),
    ]
    result_df = near_duplicate_vectors(
        corpus.create_df(spark, rows, "vec_id int, embedding array<float>")
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True)]
    assert sorted(collect_rows(result_df)) == [*expected, (5, 1, 4, False)]
