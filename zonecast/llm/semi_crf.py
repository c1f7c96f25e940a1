"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling splits a token sequence into segments of bounded width. Its score is the sum of the
segments' feature weights for their labels, plus a transition weight for each pair of adjacent
labels. Tokens outside all entities are single-token segments with label 0 and no features.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE = 0

# Start token index, end token index (exclusive) and label.
Entity = tuple[int, int, int]


class Lattice(NamedTuple):
    """Candidate segments over a token sequence, each with a zero-padded row of feature hashes."""

    n_tokens: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    def mirrored(self) -> "Lattice":
        """Return the lattice with token positions reversed, for the backward pass."""
        return self._replace(
            starts=self.n_tokens - self.ends, ends=self.n_tokens - self.starts
        )


class _ForwardScores(NamedTuple):
    """Scores by position and label, for prefixes that end with or transition into the label."""

    ending: np.ndarray
    entering: np.ndarray
    by_end_and_width: np.ndarray

    def options(self, end: int) -> np.ndarray:
        """Return the scores of prefixes ending at `end`, by the last segment's width and label."""
        max_width = min(end, self.by_end_and_width.shape[1])
        return (
            self.entering[end - max_width : end][::-1]
            + self.by_end_and_width[end, :max_width]
        )


def _forward_pass(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray, combine: np.ufunc
) -> _ForwardScores:
    """Aggregate the scores of all labellings of each prefix, using max (Viterbi) or log-sum-exp."""
    n_positions = lattice.n_tokens + 1
    n_labels = len(transitions)
    widths = lattice.ends - lattice.starts
    score_table = np.full((n_positions, widths.max(initial=1), n_labels), -np.inf)
    score_table[lattice.ends, widths - 1, 1:] = scores
    score_table[:, 0, OUTSIDE] = 0
    forward = _ForwardScores(*np.full((2, n_positions, n_labels), -np.inf), score_table)
    forward.ending[0, OUTSIDE], forward.entering[0] = 0, transitions[OUTSIDE]
    for end in range(1, n_positions):
        forward.ending[end] = combine.reduce(forward.options(end))
        forward.entering[end] = combine.reduce(
            forward.ending[end, :, None] + transitions
        )
    return forward


@dataclass(frozen=True)
class SemiCrf:
    """A model with sorted feature hashes, their weights for labels >= 1, and transition weights."""

    features: np.ndarray
    weights: np.ndarray
    changes: np.ndarray

    def _rows(self, lattice: Lattice) -> np.ndarray:
        """Return each feature's index in `weights`. Unknown features map to the zero padding row."""
        indices = np.searchsorted(self.features, lattice.features, side="right") - 1
        return np.where(self.features[indices] == lattice.features, indices, 0)

    def best_entities(self, lattice: Lattice) -> list[Entity]:
        """Return the entities of the highest-scoring (Viterbi) labelling, from left to right."""
        scores = self.weights[self._rows(lattice)].sum(axis=1)
        forward = _forward_pass(lattice, scores, self.changes, np.maximum)
        entities = []
        end = lattice.n_tokens
        label = OUTSIDE
        while end:
            label = int(np.argmax(forward.ending[end] + self.changes[:, label]))
            start = end - 1 - int(np.argmax(forward.options(end)[:, label]))
            if label != OUTSIDE:
                entities.append((start, end, label))
            end = start
        return entities[::-1]

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals by label and expected transition counts via forward-backward."""
        scores = self.weights[self._rows(lattice)].sum(axis=1)
        forward = _forward_pass(lattice, scores, self.changes, np.logaddexp)
        backward = _forward_pass(
            lattice.mirrored(), scores, self.changes.T, np.logaddexp
        )
        log_z = forward.entering[-1, OUTSIDE]
        context_scores = (
            forward.entering[lattice.starts]
            + backward.entering[lattice.n_tokens - lattice.ends]
        )
        transition_scores = (
            forward.ending[:, :, None] + self.changes + backward.ending[::-1, None, :]
        )
        return np.exp(context_scores[:, 1:] + scores - log_z), np.exp(
            transition_scores - log_z
        ).sum(axis=0)

    def _learn(self, lattice: Lattice, entities: Sequence[Entity], rate: float) -> None:
        """Take one gradient ascent step on the log-likelihood of the true labelling."""
        segment_grad, transition_grad = self.expectations(lattice)
        labels, last_end = [OUTSIDE], 0
        for start, end, label in entities:
            segment_grad[
                (lattice.starts == start) & (lattice.ends == end), label - 1
            ] -= 1
            labels = [*labels, *[OUTSIDE] * (start - last_end), label]
            last_end = end
        labels += [OUTSIDE] * (lattice.n_tokens - last_end + 1)
        np.subtract.at(transition_grad, (labels[:-1], labels[1:]), 1)
        update_mask = np.abs(segment_grad).max(axis=1, initial=0) > 1e-4
        np.subtract.at(
            self.weights,
            self._rows(lattice)[update_mask],
            rate * segment_grad[update_mask, None, :],
        )
        self.weights[0] = 0
        self.changes[:] -= rate * transition_grad

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, Sequence[Entity]]],
        n_labels: int,
        epochs: int = 3,
    ) -> "SemiCrf":
        """Fit the model by maximum likelihood using SGD, with seeded shuffling for reproducibility."""
        feature_hashes = [
            np.zeros(1, np.uint32),
            *(lattice.features.ravel() for lattice, _ in examples),
        ]
        features = np.unique(np.concatenate(feature_hashes))
        model = cls(
            features, np.zeros((len(features), n_labels)), np.zeros((n_labels + 1,) * 2)
        )
        for epoch in range(epochs):
            for lattice, entities in random.Random(epoch).sample(
                examples, len(examples)
            ):
                model._learn(lattice, entities, rate=0.3 / (1 + epoch))
        return model
