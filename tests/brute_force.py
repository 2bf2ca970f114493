"""Brute-force reference implementations of the library's distributed computations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from funnelcast.models.bundle import ModelBundle


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def logit(probability):
    return np.log(probability / (1 - probability))


def roc_area(scores, labels, weights=None) -> float:
    """Compute ROC AUC as the weighted fraction of correctly ranked won/lost pairs, counting ties as half."""
    scores, won = np.asarray(scores), np.asarray(labels) == 1
    weights = np.ones(len(scores)) if weights is None else np.asarray(weights)
    concordant_weights = [
        weights[~won] @ (np.sign(score - scores[~won]) + 1) / 2 for score in scores[won]
    ]
    return float(
        weights[won] @ concordant_weights / (weights[won].sum() * weights[~won].sum())
    )


def average_precision(scores, labels, weights) -> float:
    scores, labels, weights = map(np.asarray, (scores, labels, weights))
    precisions = [
        np.average(labels[scores >= score], weights=weights[scores >= score])
        for score in scores
    ]
    return float(np.average(precisions, weights=weights * labels))


def discrete_mutual_info(values, labels) -> float:
    joint = pd.crosstab(
        np.asarray(values), np.asarray(labels), normalize=True
    ).to_numpy()
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return float(
        np.sum(joint[joint > 0] * np.log(joint[joint > 0] / independent[joint > 0]))
    )


def knn_mutual_info(values, labels, seed: int) -> float:
    """Estimate mutual information with k-NN (k=3), breaking ties with random jitter. Not clipped at zero."""
    labels = np.asarray(labels)
    noise = np.random.default_rng(seed).standard_normal(len(labels))
    jittered = np.asarray(values, np.longdouble) + 1e-9 * noise
    all_values = np.sort(jittered)
    digamma = (
        np.r_[np.nan, 0, np.cumsum(1 / np.arange(1, len(labels) + 1))] - np.euler_gamma
    )
    total = 0.0
    for label in (0, 1):
        class_values = np.sort(jittered[labels == label])
        padded = np.r_[[-np.inf] * 3, class_values, [np.inf] * 3]
        windows = np.stack(
            [padded[shift : shift + len(class_values)] for shift in range(7)], axis=1
        )
        kth_neighbour = windows[
            np.arange(len(class_values)),
            np.argsort(abs(windows - class_values[:, None]), axis=1)[:, 3],
        ]
        low = np.minimum(kth_neighbour, 2 * class_values - kth_neighbour)
        high = np.maximum(kth_neighbour, 2 * class_values - kth_neighbour)
        n_in_radius = np.searchsorted(all_values, high, "left") - np.searchsorted(
            all_values, low, "right"
        )
        total += np.sum(
            digamma[len(labels)]
            + digamma[3]
            - digamma[len(class_values)]
            - digamma[np.maximum(n_in_radius, 1)]
        )
    return float(total / len(labels))


def fit_logistic(inputs, labels, weights, penalty: float) -> np.ndarray:
    """Return the coefficients (intercept last) minimising weighted log loss plus an L2 term scaled by penalty / 2."""
    design = np.column_stack([inputs, np.ones(len(labels))])
    labels = np.asarray(labels)
    weights = np.asarray(weights)
    ridge = np.diag([penalty] * (design.shape[1] - 1) + [0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        p = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (p - labels)) + ridge @ coefficients
        coefficients -= 0.5 * np.linalg.solve(
            design.T * (weights * p * (1 - p)) @ design + ridge, gradient
        )
    return coefficients


def fit_isotonic(scores, labels, weights) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their fitted rates, using the pool adjacent violators algorithm (PAVA)."""
    score_totals = (
        pd.DataFrame({"won": weights * labels, "weight": weights})
        .groupby(np.asarray(scores))
        .sum()
    )
    pools = []
    for won, weight in score_totals.to_numpy():
        pools.append(np.array([won, weight, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return score_totals.index.to_numpy(), np.concatenate(
        [[won / weight] * int(size) for won, weight, size in pools]
    )


def expected_margin(bundle: ModelBundle, deal: dict, known_features: set[str]) -> float:
    """Compute the expected margin given ``known_features``. Other splits take the cover-weighted mean of children."""
    nodes = {(node.tree_id, node.node_id): node for node in bundle.nodes}

    def evaluate_node(node) -> float:
        if node.feature is None:
            return node.leaf_value
        left = nodes[node.tree_id, node.left_id]
        right = nodes[node.tree_id, node.right_id]
        if node.feature not in known_features:
            return (
                left.cover * evaluate_node(left) + right.cover * evaluate_node(right)
            ) / node.cover
        value = deal[node.feature]
        if node.feature in bundle.categories:
            goes_left = (
                value in node.left_categories
                if value in bundle.categories[node.feature]
                else node.missing_left
            )
        else:
            goes_left = node.missing_left if value is None else value < node.threshold
        return evaluate_node(left if goes_left else right)

    return sum(evaluate_node(node) for node in bundle.nodes if node.node_id == 0)


def shapley_values(bundle: ModelBundle, deal: dict) -> list[float]:
    """Compute each feature's exact Shapley value by enumerating all subsets of the other features."""
    n_features = len(bundle.features)
    return [
        sum(
            (
                expected_margin(bundle, deal, {*subset, feature})
                - expected_margin(bundle, deal, set(subset))
            )
            / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
            for subset in combinations(set(bundle.features) - {feature}, size)
        )
        for feature in bundle.features
    ]


def shapley_interaction(
    bundle: ModelBundle, deal: dict, first: str, second: str
) -> float:
    """Compute the SHAP interaction value: half the pair's interaction, or the main effect if ``first == second``."""
    other_features = [name for name in bundle.features if name not in (first, second)]
    if first == second:
        interaction_sum = sum(
            shapley_interaction(bundle, deal, first, other) for other in other_features
        )
        return (
            shapley_values(bundle, deal)[bundle.features.index(first)] - interaction_sum
        )
    return sum(
        sign
        * expected_margin(bundle, deal, {*subset, *added})
        / (2 * (len(other_features) + 1) * math.comb(len(other_features), size))
        for size in range(len(other_features) + 1)
        for subset in combinations(other_features, size)
        for sign, added in (
            (1, [first, second]),
            (-1, [first]),
            (-1, [second]),
            (1, []),
        )
    )


def paired_gains(
    df: pd.DataFrame, old_column: str, new_column: str
) -> tuple[float, float, float, float]:
    """Return the ROC AUC gain, the average precision gain, and the AUC gain's 95% CI bounds, clustered by deal."""

    def compute_gain(metric, subset: pd.DataFrame) -> float:
        before, after = (
            metric(subset[column], subset.label_won, subset.sample_weight)
            for column in (old_column, new_column)
        )
        return after - before

    variance = 0.0
    for label, class_df in df.groupby("label_won"):
        other_class_df = df[df.label_won != label]
        deal_gains = [
            compute_gain(roc_area, pd.concat([deal, other_class_df]))
            for _, deal in class_df.groupby("opportunity_id")
        ]
        variance += np.var(deal_gains, ddof=1) / len(deal_gains)
    roc_gain = compute_gain(roc_area, df)
    margin = 1.96 * math.sqrt(variance)
    return (
        roc_gain,
        compute_gain(average_precision, df),
        roc_gain - margin,
        roc_gain + margin,
    )


def greedy_feature_selection(
    df: pd.DataFrame, features
) -> list[tuple[str, float, float]]:
    """Return (feature, mutual information, gain) tuples in selection order."""

    def discretize(values: pd.Series) -> np.ndarray:
        if pd.api.types.is_numeric_dtype(values) and len(
            non_null := np.sort(values.dropna())
        ):
            bin_edges = {
                non_null[math.ceil(decile * len(non_null) / 10) - 1]
                for decile in range(1, 10)
            }
            values = sum(values > edge for edge in bin_edges).where(values.notna())
        return pd.factorize(values, use_na_sentinel=False)[0]

    def entropy(*columns: np.ndarray) -> float:
        counts = np.unique(
            np.ravel_multi_index(columns, [max(column) + 1 for column in columns]),
            return_counts=True,
        )[1]
        return -np.sum(counts / len(df) * np.log(counts / len(df)))

    def conditional_mutual_info(column: np.ndarray, given: np.ndarray) -> float:
        cmi = (
            entropy(column, given)
            + entropy(labels, given)
            - entropy(column, labels, given)
            - entropy(given)
        )
        return cmi if cmi >= 1e-9 else 0.0

    bins = {name: discretize(df[name]) for name in features}
    labels = df.label_won.to_numpy()
    mutual_info = {
        name: conditional_mutual_info(column, 0 * column)
        for name, column in bins.items()
    }
    gains, selected = dict(mutual_info), []
    while gains:
        best = min(gains, key=lambda name: (-round(gains[name], 9), name))
        selected.append((best, mutual_info[best], gains.pop(best)))
        gains = {
            name: min(gain, conditional_mutual_info(bins[name], bins[best]))
            for name, gain in gains.items()
        }
    return selected
