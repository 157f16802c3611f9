"""Skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Adjacent tokens form a linear chain. Skip edges connect similar tokens in a document, regardless of distance, through
a single shared node. As a result, m mentions need only m edges and evidence propagates to all of them in one step.

Arrays have shape (n_labels, n_tokens). Message updates are vectorized over a batch of documents.
"""

from typing import NamedTuple

import numpy as np

from pitchframe.llm.texts import offsets_to_segment_ids, splitmix64

SWEEPS = 5


class Graph(NamedTuple):
    """CRF graph for a batch of documents.

    `features` has one row of feature IDs per template. `joined` flags tokens with a chain edge to the previous token.
    `mentions` holds the indices of tokens with a skip edge, and `groups` the offsets of mentions that share a node.
    """

    features: np.ndarray
    joined: np.ndarray
    mentions: np.ndarray
    groups: np.ndarray


class Weights(NamedTuple):
    """Log potentials of the CRF.

    `feature` is indexed by (label, feature), `chain` by (label, next label), `skip` by (shared label, mention label)
    and `shared` by shared label.
    """

    feature: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    shared: np.ndarray


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalise(np.exp(np.maximum(scores - scores.max(axis=0), -30)))


def _compute_mention_weights(graph: Graph) -> np.ndarray:
    """Return the weight of each mention's contribution to its group's label.

    Mentions with identical features are not independent evidence, so their weights sum to 1. Otherwise repetition
    alone could determine whether a token is tagged as an entity.
    """
    context_hashes = splitmix64(offsets_to_segment_ids(graph.groups))
    for row in graph.features:
        context_hashes = splitmix64(
            context_hashes + row[graph.mentions].astype(np.uint64)
        )
    _, inverse, counts = np.unique(
        context_hashes, return_inverse=True, return_counts=True
    )
    return 1 / counts[inverse]


class Beliefs:
    """Belief propagation messages. A fixed iteration count keeps each document's result independent of its batch."""

    def __init__(self, graph: Graph, weights: Weights):
        self._graph = graph
        self._chain = np.exp(weights.chain)
        self._skip = np.exp(weights.skip)
        unary = _softmax(
            sum(weights.feature.take(row, axis=1) for row in graph.features)
        )
        mentions = graph.mentions
        group_ids = offsets_to_segment_ids(graph.groups)
        chain_starts = np.flatnonzero(~graph.joined)
        self._local = unary.copy()
        self._forward = np.ones_like(unary)
        self._backward = np.ones_like(unary)
        unary, mention_weights = unary[:, mentions], _compute_mention_weights(
            graph
        ).astype(unary.dtype)
        self._local[:, mentions] = _normalise(
            unary * (self._skip.T @ _softmax(weights.shared))
        )
        for _ in range(SWEEPS):
            self._forward[:, 1:] = _normalise(
                self._chain.T @ (self._local * self._forward)[:, :-1]
            )
            self._backward[:, :-1] = _normalise(
                self._chain @ (self._local * self._backward)[:, 1:]
            )
            self._forward[:, chain_starts] = self._backward[:, chain_starts - 1] = 1

            self._mention = _normalise(
                unary * self._forward[:, mentions] * self._backward[:, mentions]
            )
            log_messages = np.log(self._skip @ self._mention)
            self._shared = weights.shared + np.add.reduceat(
                mention_weights * log_messages, graph.groups[:-1], axis=1
            )
            self._others = _softmax(self._shared[:, group_ids] - log_messages)
            self._local[:, mentions] = _normalise(unary * (self._skip.T @ self._others))

    def marginals(self) -> np.ndarray:
        return _normalise(self._local * self._forward * self._backward)

    def expected_counts(self, n_features: int) -> Weights:
        """Return the expected count of each potential under the model."""

        def sum_edge_marginals(
            left: np.ndarray, potential: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return potential * (
                left / (left * (potential @ right)).sum(axis=0) @ right.T
            )

        edge_ends = np.flatnonzero(self._graph.joined)
        forward = (self._local * self._forward)[:, edge_ends - 1]
        backward = (self._local * self._backward)[:, edge_ends]
        return Weights(
            _sum_by_feature(self._graph, self.marginals(), n_features),
            sum_edge_marginals(_normalise(forward), self._chain, _normalise(backward)),
            sum_edge_marginals(self._others, self._skip, self._mention),
            _softmax(self._shared).sum(axis=1, keepdims=True),
        )


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    steps: int = 80,
    l2_penalty: float = 0.1,
) -> Weights:
    """Maximize the L2-regularized log-likelihood with Adam, using expected counts from belief propagation."""
    one_hot = np.eye(n_labels, dtype=np.float32)
    token_labels = one_hot[:, labels]
    edge_ends = np.flatnonzero(graph.joined)
    group_labels = one_hot[
        :, np.maximum.reduceat(labels[graph.mentions], graph.groups[:-1])
    ]
    observed = Weights(
        _sum_by_feature(graph, token_labels, n_features),
        token_labels[:, edge_ends - 1] @ token_labels[:, edge_ends].T,
        group_labels[:, offsets_to_segment_ids(graph.groups)]
        @ token_labels[:, graph.mentions].T,
        group_labels.sum(axis=1, keepdims=True),
    )
    weights, first_moments, second_moments = (
        Weights(*map(np.zeros_like, observed)) for _ in range(3)
    )
    for step in range(1, steps + 1):
        expected = Beliefs(graph, weights).expected_counts(n_features)
        for weight, m, v, n_observed, n_expected in zip(
            weights, first_moments, second_moments, observed, expected
        ):
            gradient = n_observed - n_expected - l2_penalty * weight
            m += 0.2 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            weight += 0.4 * (1 - step / steps) * m / (np.sqrt(v) + 1e-3)
    return weights


def _sum_by_feature(
    graph: Graph, token_probs: np.ndarray, n_features: int
) -> np.ndarray:
    sums = [
        sum(np.bincount(row, probs, n_features) for row in graph.features)
        for probs in token_probs
    ]
    return np.array(sums, np.float32)
