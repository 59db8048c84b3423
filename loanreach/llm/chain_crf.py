"""A linear-chain conditional random field with binary tags (Lafferty, McCallum and Pereira, 2001).

A tag sequence's score is the sum of its tagged tokens' emission scores, plus ``coupling`` for each adjacent
tagged pair. With binary tags, any transition matrix can be expressed in this form.
"""

from typing import NamedTuple

import numpy as np

from loanreach.llm.arrays import RaggedArray
from loanreach.llm.training import minimise

# Probabilities saturate in double precision beyond this score. Clipping keeps products of odds in range.
_MAX_LOG_ODDS = 60.0


class ChainModel(NamedTuple):
    """CRF parameters. A token's emission score is ``bias`` plus the ``weights`` of its features."""

    weights: np.ndarray
    bias: float
    coupling: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute clipped emission scores from weight indices of shape ``(n_feature_types, n_tokens)``."""
        return np.clip(
            self.bias + self.weights[features].sum(axis=0),
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )


class Marginals(NamedTuple):
    """Per-token tag probabilities, with the expected adjacent tagged pairs and log partition summed over rows."""

    tagged: np.ndarray
    tagged_pairs: float
    log_partition: float


def forward_backward(scores: RaggedArray, coupling: float) -> Marginals:
    """Compute exact marginals for a batch of token score sequences."""
    odds = np.exp(scores.values)
    pair_potential = np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    # A pairwise potential of 1 at row boundaries keeps the sequences independent.
    transitions = np.where(scores.positions() > 0, pair_potential, 1.0)
    forward = _solve_odds_recurrence(odds * transitions, odds, np.ones(len(odds)))
    backward = _solve_odds_recurrence(
        (odds * np.roll(transitions, -1))[::-1], odds[::-1], np.ones(len(odds))
    )[::-1]
    pair_weights = transitions[1:] * forward[:-1] * backward[1:]
    pair_probs = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    tag_probs = 1 / (1 + odds / (forward * backward))
    return Marginals(
        tag_probs, pair_probs[scores.positions()[1:] > 0].sum(), np.log1p(forward).sum()
    )


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute all terms of ``x[t] = (a[t] x[t - 1] + b[t]) / (c[t] x[t - 1] + 1)``, starting from 0.

    Two steps compose into one of the same form, so this uses odd-even reduction instead of a sequential loop.
    """
    if len(a) <= 1:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(a))
    x[odd] = _solve_odds_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[0], x[2::2] = b[0], (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def fit_chain_crf(
    features: np.ndarray, tags: RaggedArray, penalties: np.ndarray
) -> ChainModel:
    """Fit the CRF to tag sequences by maximum conditional likelihood, with a per-feature L2 penalty."""
    tagged_pairs = np.sum(
        tags.values & np.roll(tags.values, 1) & (tags.positions() > 0)
    )
    penalties = np.append(penalties, [1e-3, 1.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = ChainModel(params[:-2], *params[-2:])
        scores = model.scores(features)
        marginals = forward_backward(tags.holding(scores), model.coupling)
        loss = (
            marginals.log_partition
            - scores[tags.values].sum()
            - model.coupling * tagged_pairs
        )
        residuals = marginals.tagged - tags.values
        weight_gradient = sum(
            np.bincount(feature_ids, residuals, len(model.weights))
            for feature_ids in features
        )
        gradient = np.append(
            weight_gradient, [residuals.sum(), marginals.tagged_pairs - tagged_pairs]
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    if not tags.values.any():
        return ChainModel(np.zeros(len(penalties) - 2), -_MAX_LOG_ODDS, 0.0)
    params = minimise(objective, np.zeros(len(penalties)))
    return ChainModel(params[:-2], *params[-2:])
