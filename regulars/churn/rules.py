"""Gradient-boosted trees as nested decision rules, for vectorised batch scoring."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from regulars.churn.boosting import BoostSettings, Node

# Either a leaf's contribution to the margin (half the log-odds), or a split of the form
# [feature, threshold, left rule, right rule]. Values above the threshold go right.
Rule = float | list


def extract_rules(trees: Sequence[Node], settings: BoostSettings) -> list[Rule]:
    """Convert each tree to a rule, with leaf values scaled by the tree's weight."""

    def to_rule(node: Node, weight: float) -> Rule:
        children = [to_rule(child, weight) for child in node.children]
        return [node.column, node.cut, *children] if children else weight * node.value

    return [to_rule(tree, settings.tree_weight(i)) for i, tree in enumerate(trees)]


def iter_split_features(rules: Sequence[Rule]) -> Iterator[int]:
    """Yield the feature index of each split."""
    for rule in rules:
        if isinstance(rule, list):
            yield rule[0]
            yield from iter_split_features(rule[2:])


def predict_probabilities(
    rules: Sequence[Rule], features: Sequence[int], rows: np.ndarray
) -> np.ndarray:
    """Return the churn probability for each row of a matrix whose columns are `features`."""
    columns = dict(zip(features, np.ascontiguousarray(rows.T)))
    margins = np.zeros(len(rows))
    for rule in rules:
        leaf_values: list[float] = []
        leaf_indices = _assign_leaf_indices(rule, columns, leaf_values)
        margins += np.take(leaf_values, leaf_indices)
    return 1 / (1 + np.exp(-2 * margins))


def _assign_leaf_indices(
    rule: Rule, columns: Mapping[int, np.ndarray], leaf_values: list[float]
) -> np.ndarray:
    """Append a rule's leaf values to `leaf_values` and return each row's index into that list."""
    if not isinstance(rule, list):
        leaf_values.append(rule)
        return np.array([len(leaf_values) - 1], np.min_scalar_type(len(leaf_values)))
    feature, threshold, *children = rule
    left, right = (
        _assign_leaf_indices(child, columns, leaf_values) for child in children
    )
    return left + (right - left) * (columns[feature] > threshold).view(np.uint8)
