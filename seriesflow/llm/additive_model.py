"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are binned, then shallow trees are boosted on them in round-robin order with a small learning rate. Each
tree uses a single feature, so its leaf values accumulate into that feature's lookup table. The feature pairs that
best explain the residuals are then fitted the same way, using two-dimensional tables.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from seriesflow.llm.training import logistic

BINS, PAIR_BINS = 64, 16
TREE_DEPTH = 2

# L2 regularization: added to a leaf's Hessian sum to shrink the values of leaves with few rows.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveTerm:
    """A lookup table of log-odds with one axis per feature. ``edges`` holds the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[AdditiveTerm, ...]

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, with shape ``(n_terms, n_rows)``."""
        return np.array(
            [term.table.take(term.cells(values)) for term in self.terms]
        ).reshape(-1, len(values))

    def score(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        return logistic(self.intercept + self.contributions(values).sum(axis=0))


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges: half are quantiles, and half are evenly spaced to resolve sparse tails and gaps."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.unique(
        np.concatenate(
            [np.quantile(column, fractions), column.min() + fractions * np.ptp(column)]
        )
    )


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> AdditiveTerm:
    term_edges = tuple(edges[feature] for feature in features)
    return AdditiveTerm(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _build_histograms(
    term: AdditiveTerm, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals and the Hessians in each cell."""
    probs = logistic(logits)
    row_stats = (labels - probs, probs * (1 - probs))
    return [
        np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
        for stat in row_stats
    ]


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Grow a tree greedily on the histograms using Newton steps, and return the leaf value for each cell."""
    res_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_gain = res_sum**2 / (hess_sum + LEAF_PENALTY)
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        cum_res = residuals.sum(other_axes).cumsum()[:-1]
        cum_hess = hessians.sum(other_axes).cumsum()[:-1]
        gains = cum_res**2 / (cum_hess + LEAF_PENALTY) + (res_sum - cum_res) ** 2 / (
            hess_sum - cum_hess + LEAF_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            # Splits within a run of empty bins have equal gain; the middle one leaves the widest margin.
            best_gain = gains.max()
            tied_indices = np.flatnonzero(gains == gains.max())
            best_split = [tied_indices[len(tied_indices) // 2] + 1], axis
    if best_split is None:
        return np.full(residuals.shape, res_sum / (hess_sum + LEAF_PENALTY))
    children = zip(np.split(residuals, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _interaction_strength(residuals: np.ndarray, hessians: np.ndarray) -> float:
    """Return the gain of the best four-quadrant split. Unlike a greedy tree, this detects pure interactions."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        corner = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = corner[:, -1:], corner[-1:, :]
        return np.stack(
            [corner, top - corner, left - corner, corner[-1, -1] - top - left + corner]
        )

    return (
        (sum_quadrants(residuals) ** 2 / (sum_quadrants(hessians) + LEAF_PENALTY))
        .sum(axis=0)
        .max()
    )


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    pairs: int = 4,
    cycles: int = 80,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit one main effect per column of ``values``, then the top ``pairs`` pairwise interactions, to 0/1 labels.

    If the training set is empty, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(labels) == 0:
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)

    def boost(terms: list[AdditiveTerm]) -> None:
        term_cells = [(term, term.cells(values)) for term in terms]
        for term, cells in term_cells * cycles:
            step = learning_rate * _fit_tree(
                *_build_histograms(term, cells, labels, logits)
            )
            term.table[...] += step
            logits[...] += step.take(cells)

    main_edges, pair_edges = (
        [_compute_bin_edges(column, bins) for column in values.T]
        for bins in (BINS, PAIR_BINS)
    )
    main_terms = [
        _init_term((feature,), main_edges) for feature in range(values.shape[1])
    ]
    boost(main_terms)
    pair_terms = [
        _init_term(pair, pair_edges) for pair in combinations(range(values.shape[1]), 2)
    ]
    pair_terms.sort(
        key=lambda term: -_interaction_strength(
            *_build_histograms(term, term.cells(values), labels, logits)
        )
    )
    boost(pair_terms[:pairs])
    return AdditiveModel(intercept, (*main_terms, *pair_terms[:pairs]))
