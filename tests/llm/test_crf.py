"""Tests that CRF inference matches brute-force enumeration and training recovers a known rule."""

from itertools import pairwise, product

import numpy as np
import pytest

from marketgraph.llm.kernels import crf


@pytest.mark.parametrize("seed", range(25))
def test_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 7, 6)
    bounds = np.append(0, np.cumsum(lengths))
    is_sequence_start = np.isin(np.arange(bounds[-1]), bounds)
    scores = rng.normal(size=(bounds[-1], 3))
    scores[:, 0] += rng.choice([0, 9], bounds[-1])
    model = crf.LinearChainCRF(np.empty((0, 3)), rng.normal(size=(3, 3)))

    expected_marginals = np.zeros_like(scores)
    expected_labels = []
    for start, end in pairwise(bounds):
        tokens = np.arange(start, end)
        path_weights = {
            path: np.exp(
                scores[tokens, path].sum()
                + model.transitions[path[:-1], path[1:]].sum()
            )
            for path in product(range(3), repeat=end - start)
        }
        expected_labels += max(path_weights, key=path_weights.get)
        total_weight = sum(path_weights.values())
        for path, weight in path_weights.items():
            expected_marginals[tokens, path] += weight / total_weight

    assert model.best_labels(scores, is_sequence_start).tolist() == expected_labels
    assert model.marginals(scores, is_sequence_start) == pytest.approx(
        expected_marginals
    )


def test_learned_transitions_label_tokens_with_uninformative_features():
    labels = np.repeat(np.arange(200) % 2, 5)
    is_sequence_start = np.arange(1_000) % 5 == 0
    features = [crf.Features(crf.feature_ids([np.where(is_sequence_start, labels, 2)]))]
    model = crf.fit(features, labels, is_sequence_start, n_labels=2, penalty=0.1)
    assert (
        model.best_labels(model.scores(features), is_sequence_start) == labels
    ).all()


@pytest.mark.parametrize("block_tokens", [1, 2, 7, 50])
@pytest.mark.parametrize("evidence", [0.01, 3])
def test_blockwise_marginals_match_full_sequence(monkeypatch, block_tokens, evidence):
    rng = np.random.default_rng(0)
    scores = evidence * rng.normal(size=(300, 3))
    is_sequence_start = np.isin(range(300), [0, 1, 101])
    model = crf.LinearChainCRF(
        np.empty((0, 3)), 6 * np.eye(3) + rng.normal(size=(3, 3))
    )
    expected = model.marginals(scores, is_sequence_start)
    monkeypatch.setattr(crf, "BLOCK_TOKENS", block_tokens)
    assert model.marginals(scores, is_sequence_start) == pytest.approx(
        expected, abs=1e-4
    )
