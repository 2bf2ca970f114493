"""Compile a bundle's trees into lookup tables for scoring and explaining an Arrow batch within a task.

Adjacent leaves are grouped so that the outcomes of all their ancestor splits fit in one byte. A group's contribution
to a row's margin, or to a feature's Shapley value, depends only on that byte. Contributions are precomputed for
all 256 values, so a batch needs one comparison per split and one lookup per table.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import product

import numpy as np

from funnelcast.models.bundle import ModelBundle, Node
from funnelcast.settings import MAX_DEPTH

# One step of a decision path: the split, whether the path goes left, and that branch's fraction of the cover.
PathStep = tuple[Node, bool, float]
Leaf = tuple[float, tuple[PathStep, ...]]

# Per tree depth, the Gauss-Legendre rule that integrates polynomials of any lower degree exactly.
_QUADRATURE = [
    np.polynomial.legendre.leggauss(max((depth + 1) // 2, 1))
    for depth in range(MAX_DEPTH + 1)
]


class Forest:
    """Evaluates a bundle on matrices with one row per feature, using codes for categories and NaN for missing values."""

    def __init__(self, bundle: ModelBundle) -> None:
        nodes = {(node.tree_id, node.node_id): node for node in bundle.nodes}
        roots = sorted(node for node in bundle.nodes if node.node_id == 0)
        self._groups = [
            _LeafGroup(bundle, leaves)
            for root in roots
            for leaves in _group_leaves(_leaves(nodes, root, ()))
        ]

    @cached_property
    def base_value(self) -> float:
        """The expected margin when no feature is known: the cover-weighted mean leaf value, summed over trees."""
        return sum(group.mean_value() for group in self._groups)

    def apply(
        self, inputs: np.ndarray, explain: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each row's margin in log-odds and, if ``explain`` is set, Shapley values shaped like ``inputs``."""
        margins = np.zeros(inputs.shape[1])
        attributions = np.zeros(inputs.shape) if explain else None
        for group in self._groups:
            patterns = group.patterns(inputs)
            margins += group.margins.take(patterns)
            if explain:
                for feature, table in zip(group.features, group.attributions):
                    attributions[feature] += table.take(patterns)
        return margins, attributions

    def interactions(self, inputs: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Return each row's Shapley interaction values for the pairs of feature indices that interact in a tree."""
        values = defaultdict(lambda: np.zeros(inputs.shape[1]))
        for group in self._groups:
            patterns = group.patterns(inputs)
            for pair, table in group.interactions.items():
                values[pair] += table.take(patterns)
        return values


class _LeafGroup:
    """A group of leaves from one tree. A row's pattern has one bit per ancestor split, set if the row goes left."""

    def __init__(self, bundle: ModelBundle, leaves: list[Leaf]) -> None:
        self._leaves = leaves
        self._values = np.array([value for value, _ in leaves])
        self._splits = list(
            {
                split.node_id: split for _, path in leaves for split, _, _ in path
            }.values()
        )
        self._names = list(dict.fromkeys(split.feature for split in self._splits))
        self._inputs = [bundle.features.index(split.feature) for split in self._splits]
        self._left_codes = [
            build_left_category_mask(split, bundle) for split in self._splits
        ]
        self.features = [bundle.features.index(name) for name in self._names]

    def patterns(self, inputs: np.ndarray) -> np.ndarray:
        patterns = np.zeros(inputs.shape[1], np.uint8)
        for split, feature_index, category_mask in zip(
            self._splits, self._inputs, self._left_codes
        ):
            patterns += patterns
            patterns += goes_left(split, inputs[feature_index], category_mask).view(
                np.uint8
            )
        return patterns.astype(np.intp)

    def mean_value(self) -> float:
        return float(self._values @ self._paths[1].prod(axis=1).ravel())

    @cached_property
    def margins(self) -> np.ndarray:
        return self._values @ self._paths[0].all(axis=1)

    @cached_property
    def attributions(self) -> np.ndarray:
        """The group's contribution to the exact path-dependent Shapley value, per feature and pattern.

        If each feature is known with probability t, the probability of reaching a leaf is the product over features of
        ``cover_fraction + t * (on_path - cover_fraction)``. A feature's Shapley value is the integral over t of the
        partial derivative for that feature (Owen, 1972). The integrand is a polynomial, so quadrature is exact.
        """
        on_path, cover_fractions = self._paths
        deltas = on_path - cover_fractions
        integrals = 0
        for point, weight in zip(
            *_QUADRATURE[max(len(path) for _, path in self._leaves)]
        ):
            factors = cover_fractions + (point + 1) / 2 * deltas
            integrals = (
                integrals + weight / 2 * factors.prod(axis=1, keepdims=True) / factors
            )
        return np.einsum("l,lfp,lfp->fp", self._values, deltas, integrals)

    @cached_property
    def interactions(self) -> dict[tuple[int, int], np.ndarray]:
        """Half the integral of the mixed derivative per feature pair; the diagonal holds the remaining main effects."""
        on_path, cover_fractions = self._paths
        deltas = on_path - cover_fractions
        matrix = 0
        for point, weight in zip(
            *_QUADRATURE[max(len(path) for _, path in self._leaves)]
        ):
            factors = cover_fractions + (point + 1) / 2 * deltas
            weighted_values = self._values[:, None] * factors.prod(axis=1)
            matrix = matrix + weight / 4 * np.einsum(
                "lp,lap,lbp->abp", weighted_values, deltas / factors, deltas / factors
            )
        diagonal = np.arange(len(self.features))
        matrix[diagonal, diagonal] = 0
        matrix[diagonal, diagonal] = self.attributions - matrix.sum(axis=1)
        pairs = product(enumerate(self.features), repeat=2)
        return {
            (first, second): matrix[a, b]
            for (a, first), (b, second) in pairs
            if first <= second and matrix[a, b].any()
        }

    @cached_property
    def _paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Per leaf and feature: whether each pattern satisfies the path's splits, and the cover fraction that does."""
        patterns = np.arange(2 ** len(self._splits))
        left_masks = (patterns >> np.arange(len(self._splits))[::-1, None] & 1).astype(
            bool
        )
        branch_masks = {
            split.node_id: {True: mask, False: ~mask}
            for split, mask in zip(self._splits, left_masks)
        }
        on_path = np.ones((len(self._leaves), len(self._names), len(patterns)), bool)
        cover_fractions = np.ones((len(self._leaves), len(self._names), 1))
        for leaf_index, (_, path) in enumerate(self._leaves):
            for split, is_left, cover_fraction in path:
                feature_index = self._names.index(split.feature)
                on_path[leaf_index, feature_index] &= branch_masks[split.node_id][
                    is_left
                ]
                cover_fractions[leaf_index, feature_index, 0] *= cover_fraction
        return on_path, cover_fractions


def _leaves(
    nodes: dict[tuple[int, int], Node], node: Node, path: tuple[PathStep, ...]
) -> Iterator[Leaf]:
    if node.feature is None:
        yield node.leaf_value, path
        return
    for is_left, child_id in ((True, node.left_id), (False, node.right_id)):
        child = nodes[node.tree_id, child_id]
        yield from _leaves(
            nodes, child, (*path, (node, is_left, child.cover / node.cover))
        )


def _group_leaves(leaves: Iterator[Leaf]) -> Iterator[list[Leaf]]:
    group, group_splits = [], set()
    for leaf in leaves:
        leaf_splits = {split.node_id for split, _, _ in leaf[1]}
        if len(leaf_splits) > MAX_DEPTH:
            raise ValueError(f"trees may be at most {MAX_DEPTH} splits deep")
        if len(group_splits | leaf_splits) > MAX_DEPTH:
            yield group
            group, group_splits = [], set()
        group.append(leaf)
        group_splits |= leaf_splits
    yield group


def goes_left(
    split: Node, values: np.ndarray, category_mask: np.ndarray | None
) -> np.ndarray:
    """Return a mask of the feature values that go left. ``category_mask`` comes from ``build_left_category_mask``."""
    if category_mask is not None:
        return category_mask.take(
            np.fmin(values, len(category_mask) - 1).astype(np.intp)
        )
    return (
        ~(values >= split.threshold) if split.missing_left else values < split.threshold
    )


def build_left_category_mask(split: Node, bundle: ModelBundle) -> np.ndarray | None:
    """Return whether each code goes left at a categorical split; the last entry is for missing values."""
    if split.feature not in bundle.categories:
        return None
    left_categories = set(split.left_categories)
    return np.array(
        [
            *(value in left_categories for value in bundle.categories[split.feature]),
            split.missing_left,
        ]
    )
