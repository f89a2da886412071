"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, ICML 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from promptmill.llm.fitting import Adam


class Step(NamedTuple):
    """One position in a sequence. ``joined`` selects which of two transition matrices scores the incoming edge."""

    features: Sequence[str]
    joined: bool


@dataclass(frozen=True)
class ChainModel:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of the feature ``weights`` of its positive steps, plus
    ``transitions[joined][previous_label][label]`` for each transition.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        sequences: Sequence[Sequence[Step]],
        labels: Sequence[Sequence[bool]],
        l2_penalty: float = 0.1,
        n_epochs: int = 120,
    ) -> "ChainModel":
        """Fit the model by maximising the L2-regularised conditional log-likelihood of the labels."""
        steps = [step for sequence in sequences for step in sequence]
        if not steps:
            raise ValueError("There is nothing to learn from")
        feature_names = sorted({name for step in steps for name in step.features})
        feature_to_index = {name: index for index, name in enumerate(feature_names)}
        step_indices = np.repeat(
            np.arange(len(steps)), [len(step.features) for step in steps]
        )
        feature_indices = np.array(
            [feature_to_index[name] for step in steps for name in step.features]
        )
        joined = np.array([step.joined for step in steps], int)
        positions = np.concatenate([np.arange(len(sequence)) for sequence in sequences])
        targets = np.eye(2)[[int(label) for sequence in labels for label in sequence]]
        pair_targets = np.roll(targets, 1, axis=0)[:, :, None] * targets[:, None, :]
        transition_mask = np.eye(2)[joined] * (positions > 0)[:, None]

        weights = np.zeros(len(feature_names))
        transitions = np.zeros((2, 2, 2))
        optimiser = Adam([weights, transitions], rate=0.15)
        for _ in range(n_epochs):
            scores = np.bincount(step_indices, weights[feature_indices], len(steps))
            unary_marginals, pair_marginals = compute_marginals(
                scores, transitions[joined], positions
            )
            weight_grad = np.bincount(
                feature_indices, (unary_marginals - targets)[step_indices, 1]
            )
            transition_grad = np.tensordot(
                transition_mask, pair_marginals - pair_targets, (0, 0)
            )
            optimiser.step(
                [
                    weight_grad + l2_penalty * weights,
                    transition_grad + l2_penalty * transitions,
                ]
            )
        return cls(dict(zip(feature_names, weights.tolist())), transitions.tolist())

    def decode(self, sequence: Sequence[Step]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to ``False``."""
        scores, backpointers = [0.0, 0.0], []
        for step in sequence:
            transitions = (
                self.transitions[step.joined] if backpointers else [[0, 0], [0, 0]]
            )
            prev_labels = [
                scores[1] + transitions[1][label] > scores[0] + transitions[0][label]
                for label in (0, 1)
            ]
            scores = [
                scores[prev] + transitions[prev][label]
                for label, prev in enumerate(prev_labels)
            ]
            scores[1] += sum(self.weights.get(name, 0.0) for name in step.features)
            backpointers.append(prev_labels)
        labels, label = [], scores[1] > scores[0]
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each step's unary and pairwise (previous label, label) marginals using forward-backward.

    Sequences are concatenated and processed as one batch, with ``positions`` restarting at 0 for each.
    """
    unary_potentials = np.exp(np.stack([-scores, scores], axis=1) / 2)
    pair_potentials = np.exp(transitions) * unary_potentials[:, None, :]
    forward = _normalise(unary_potentials)
    backward = np.ones_like(unary_potentials)
    rows_by_position = np.split(
        np.argsort(positions), np.cumsum(np.bincount(positions))[:-1]
    )[1:]
    for rows in rows_by_position:
        forward[rows] = _normalise(
            np.einsum("na,nab->nb", forward[rows - 1], pair_potentials[rows])
        )
    for rows in reversed(rows_by_position):
        backward[rows - 1] = _normalise(
            np.einsum("nab,nb->na", pair_potentials[rows], backward[rows])
        )
    pair_marginals = (
        np.roll(forward, 1, axis=0)[:, :, None] * pair_potentials * backward[:, None, :]
    )
    return _normalise(forward * backward), _normalise(pair_marginals)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)
