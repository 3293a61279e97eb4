"""Test CRF inference against brute-force enumeration and training against a known labelling rule."""

import itertools

import numpy as np

from touchline.llm.crf import (
    PackedSequences,
    Crf,
    DenseFeatures,
    IndicatorFeatures,
    fit_crf,
)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(11)
    lengths = np.array([3, 0, 1, 6, 3, 5])
    features = DenseFeatures(rng.standard_normal((lengths.sum(), 4)))
    crf = Crf(rng.standard_normal((4, 3)), 2 * rng.standard_normal((3, 3)))
    best_labels, marginals = [], []
    for scores in filter(len, np.split(features.scores(crf.weights), lengths.cumsum())):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        path_scores = scores[np.arange(len(scores)), paths].sum(axis=1)
        path_scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        best_labels += paths[path_scores.argmax()].tolist()
        marginals.append(
            np.average(np.eye(3)[paths], axis=0, weights=np.exp(path_scores))
        )
    assert crf.viterbi(features, PackedSequences(lengths)).tolist() == best_labels
    assert np.allclose(
        crf.marginals(features, PackedSequences(lengths)), np.vstack(marginals)
    )


def test_learned_transitions_propagate_labels_from_first_token():
    def make_sequences(first_labels, length):
        observations = np.full((len(first_labels), length), 2)
        observations[:, 0] = first_labels
        labels = (np.array(first_labels)[:, None] + np.arange(length)) % 2
        sequences = PackedSequences(np.full(len(first_labels), length))
        return (
            IndicatorFeatures(observations.reshape(1, -1), 3),
            labels.ravel(),
            sequences,
        )

    crf = fit_crf(*make_sequences([0, 1] * 20, 5), 2)
    features, labels, sequences = make_sequences([1, 0], 3_000)
    assert (crf.viterbi(features, sequences) == labels).all()
    assert np.allclose(crf.marginals(features, sequences).sum(axis=1), 1)
