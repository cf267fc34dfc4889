"""Histogram-based gradient boosting that trains all models of a search or stack in shared passes.

Uses the same algorithm as MLlib's `GBTClassifier` (Friedman, "Stochastic Gradient Boosting", 1999):
regression trees fitted to residuals, with half the log-odds as the margin. MLlib fits one model at
a time, shuffles for every tree level and scans every one-hot column of every row. Here, a single
pass over the cached data grows one level in every model and counts each categorical feature once,
regardless of cardinality. Only the smaller child of a split is counted; its sibling is derived by
histogram subtraction. With fewer blocks than cores, a block's models are spread over several tasks.
"""

import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from regulars.churn.bins import Bins, fit_bin_edges
from regulars.churn.inputs import TrainingSide
from regulars.operators.blocks import FAN_IN, ordered_sum, prepare_for_short_tasks
from regulars.operators.iteration import IterationCache
from regulars.sources.scratch import scratch_scope

# Each one-hot indicator is a model feature, so their number is capped at what a model can hold.
MAX_INDICATORS = 50_000
# Ratio of residual variance reduction to deviance reduction at probabilities near 0.5.
_VARIANCE_PER_DEVIANCE = 4
# Relative tolerance for tied gains, and the threshold below which a gain is treated as zero.
_TIE, _NO_GAIN = 1e-9, 1e-15
# Passes between updates of the cached margins. In between, each pass applies the pending trees.
_PASSES_PER_UPDATE = 16

# Split condition: (feature index, bin index, is categorical). Categorical splits send only that
# bin right; numeric splits send all higher bins right.
Test = tuple[int, int, bool]
# Path from the root to a node, as (split condition, goes right) pairs.
Path = tuple[tuple[Test, bool], ...]


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters. Each level of each tree costs one pass over the data.

    `min_split_gain` is the minimum deviance reduction for a split of the full training set; smaller
    nodes must achieve the same reduction per user.
    """

    trees: int = 50
    max_depth: int = 2
    learning_rate: float = 0.1
    min_leaf_weight: int = 10
    row_share: float = 1.0
    column_share: float = 1.0
    min_split_gain: float = 0.0
    max_indicators: int = MAX_INDICATORS

    def tree_weight(self, tree_idx: int) -> float:
        """Return 1.0 for the first tree and the learning rate for later trees."""
        return self.learning_rate if tree_idx else 1.0

    def check(self) -> None:
        """Raise `ValueError` if a hyperparameter is out of range."""
        rates = (self.learning_rate, self.row_share, self.column_share)
        min_slack = min(
            self.trees - 1,
            self.max_depth,
            self.min_leaf_weight - 1,
            self.min_split_gain,
        )
        if min_slack < 0 or not all(0 < rate <= 1 for rate in rates):
            raise ValueError(f"a setting is out of range in {self}")


@dataclass
class Node:
    """A tree node with its user count, total weight and mean residual (`value`).

    At an internal node, users whose feature `column` is at most `cut` go to the left child.
    """

    users: int
    weight: float
    value: float
    gain: float = -1.0
    column: int = -1
    cut: float = 0.0
    test: Test | None = None
    children: tuple["Node", ...] = ()

    def outline(self, scale: float) -> tuple | float:
        """Return a compact tree for executors: nested conditions and scaled leaf values."""
        subtrees = (child.outline(scale) for child in self.children)
        return (self.test, *subtrees) if self.children else scale * self.value


class _HistogramRequest(NamedTuple):
    """The nodes whose histograms a model needs next, and whether to include user counts."""

    tree: int
    paths: list[Path]
    count_users: bool = True


class _Answers(dict[int, np.ndarray]):
    """Histograms keyed by model index. Addition sums them per model."""

    def __add__(self, other: "_Answers") -> "_Answers":
        return _Answers(
            {
                **self,
                **{i: self.get(i, 0) + histogram for i, histogram in other.items()},
            }
        )

    def __radd__(self, _: int) -> "_Answers":
        return self


def boost(
    train_set: TrainingSide,
    blocks: RDD,
    category_counts: list[int],
    model_specs: Sequence[tuple[BoostSettings, int]],
    seed: int,
) -> list[list[Node]]:
    """Train a tree ensemble for each (settings, held-out fold) pair.

    `blocks` holds indexed matrices of fold, label, numeric features and category indices.
    """
    edges_by_fold = fit_bin_edges(
        train_set, blocks.values(), sorted({fold for _, fold in model_specs}), seed
    )
    bins, seed = {
        fold: Bins(edges, category_counts) for fold, edges in edges_by_fold.items()
    }, seed % 2**64
    models = [
        _BoostingState(settings, bins[fold], train_set, fold, seed)
        for settings, fold in model_specs
    ]
    fit_params = [(settings.row_share, bins[fold]) for settings, fold in model_specs]
    folds = [fold for _, fold in model_specs]
    trainers = [model.grow() for model in models]
    requests, passes = {i: next(trainer) for i, trainer in enumerate(trainers)}, 0
    spark = train_set.rows.sparkSession
    with scratch_scope(spark), IterationCache(spark) as cache:
        assignments = _distribute_blocks(blocks, len(models))
        binned = cache.advance(
            assignments.flatMapValues(partial(_bin_block, bins, folds))
        )
        while requests:
            passes += 1
            if passes % _PASSES_PER_UPDATE == 0:
                pending_trees = {i: models[i].take_newer() for i in requests}
                binned = cache.advance(
                    binned.mapValues(partial(_update_margins, pending_trees))
                )
            payloads = {
                i: (*fit_params[i], models[i].newer, *request)
                for i, request in requests.items()
            }
            histograms = ordered_sum(
                binned.map(partial(_compute_histograms, payloads, seed))
            )
            for i, request in list(requests.items()):
                requests[i] = trainers[i].send(
                    histograms[i].reshape(len(request.paths), 2, 2, -1)
                )
            requests = {i: request for i, request in requests.items() if request}
    return [model.trees for model in models]


class _BoostingState:
    """Selects one model's splits from histograms of user counts and error sums by class and bin."""

    def __init__(
        self,
        settings: BoostSettings,
        bins: Bins,
        train_set: TrainingSide,
        holdout_fold: int,
        seed: int,
    ):
        self._settings, self._seed = settings, seed
        self._class_weights = train_set.class_weights(holdout_fold)
        self._weight = self._class_weights @ train_set.class_sizes(holdout_fold)
        self.trees: list[Node] = []
        self.newer: list[tuple | float] = []
        self._starts = offsets = np.cumsum([0, *bins.sizes]).tolist()
        self.width = offsets[-1]
        self._column_count = len(bins.cuts) + sum(bins.values)
        splits = [
            (i, edge, (i, bin_idx, False), offsets[i] + bin_idx + 1, offsets[i + 1])
            for i, edges in enumerate(bins.cuts)
            for bin_idx, edge in enumerate(edges.tolist())
        ]
        categories = [
            (i, bin_idx)
            for i, count in enumerate(bins.values, start=len(bins.cuts))
            for bin_idx in range(count)
        ]
        splits += (
            (
                column,
                0.5,
                (i, bin_idx, True),
                offsets[i] + bin_idx,
                offsets[i] + bin_idx + 1,
            )
            for column, (i, bin_idx) in enumerate(categories, start=len(bins.cuts))
        )
        columns, self._cuts, self._tests, *right_bins = zip(*splits)
        self._columns, self._right_from, self._right_to = map(
            np.array, (columns, *right_bins)
        )

    def take_newer(self) -> list[tuple | float]:
        """Return and clear the compact trees not yet applied to the cached margins."""
        pending_trees, self.newer = self.newer, []
        return pending_trees

    def grow(self) -> Generator[_HistogramRequest | None, np.ndarray, None]:
        """Grow all trees, yielding a histogram request per level and None when finished."""
        root_counts = None
        for tree_idx in range(self._settings.trees):
            # Without row subsampling, the root's bin counts are the same for every tree.
            count_users = root_counts is None or self._settings.row_share < 1
            (histogram,) = yield _HistogramRequest(tree_idx, [()], count_users)
            root_counts = histogram[0] if count_users else root_counts
            histogram = np.array([root_counts, histogram[1]])
            root = self._node(self._totals(histogram), tree_idx)
            level = [(root, 1, (), histogram)]
            for depth in range(1, self._settings.max_depth + 1):
                parents = [entry for entry in level if self._split(tree_idx, *entry)]
                if not parents or depth == self._settings.max_depth:
                    break
                level = yield from self._children(tree_idx, parents)
            self.trees.append(root)
            self.newer.append(root.outline(self._settings.tree_weight(tree_idx)))
        yield None

    def _children(
        self, tree_idx: int, parents: list[tuple]
    ) -> Generator[_HistogramRequest, np.ndarray, list]:
        smaller_paths = [
            (*path, (node.test, node.children[1].users < node.children[0].users))
            for node, _, path, _ in parents
        ]
        histograms = yield _HistogramRequest(tree_idx, smaller_paths)
        level = []
        for (node, node_id, path, parent_hist), smaller_path, smaller_hist in zip(
            parents, smaller_paths, histograms
        ):
            for is_right, child in zip((False, True), node.children):
                child_path = (*path, (node.test, is_right))
                histogram = (
                    smaller_hist
                    if child_path == smaller_path
                    else parent_hist - smaller_hist
                )
                level.append((child, 2 * node_id + is_right, child_path, histogram))
        return level

    def _totals(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, :, : self._starts[1]].sum(axis=2)

    def _moments(
        self, sums: np.ndarray, tree_idx: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the user count, weight and mean residual. The first tree fits labels -1 and 1."""
        weight = self._class_weights @ sums[0]
        residual = (4 if tree_idx else 2) * (self._class_weights * (-1, 1)) @ sums[1]
        return sums[0].sum(axis=0), weight, residual / np.where(weight > 0, weight, 1)

    def _node(self, sums: np.ndarray, tree_idx: int) -> Node:
        count, weight, value = self._moments(sums, tree_idx)
        return Node(int(count), float(weight), float(value))

    def _split(
        self, tree_idx: int, node: Node, number: int, _: Path, histogram: np.ndarray
    ) -> bool:
        """Apply the valid split with the largest variance reduction; return whether one exists."""
        settings = self._settings
        prefix_sums = np.zeros((2, 2, self.width + 1))
        np.cumsum(histogram, axis=2, out=prefix_sums[:, :, 1:])
        right_sums = (
            prefix_sums[:, :, self._right_to] - prefix_sums[:, :, self._right_from]
        )
        child_sums = (self._totals(histogram)[:, :, None] - right_sums, right_sums)
        counts, weights, values = zip(
            *(self._moments(sums, tree_idx) for sums in child_sums)
        )
        gains = (
            weights[0]
            * weights[1]
            * ((values[0] - values[1]) / (node.weight or 1)) ** 2
        )
        gains[np.minimum(*counts) < settings.min_leaf_weight] = 0
        if settings.column_share < 1:
            rng = np.random.default_rng([self._seed, tree_idx, number])
            column_ranks = rng.permutation(self._column_count)
            gains[
                column_ranks[self._columns]
                >= math.ceil(settings.column_share * len(column_ranks))
            ] = 0
        best = int(np.argmax(gains >= gains.max() * (1 - _TIE)))
        min_gain = _VARIANCE_PER_DEVIANCE * settings.min_split_gain / self._weight
        if gains[best] < max(min_gain, _NO_GAIN):
            return False
        node.gain, node.column = float(gains[best]), int(self._columns[best])
        node.cut, node.test = self._cuts[best], self._tests[best]
        node.children = tuple(
            self._node(sums[:, :, best], tree_idx) for sums in child_sums
        )
        return True


def _distribute_blocks(blocks: RDD, num_models: int) -> RDD:
    """Assign each task a block id, the block's matrix and a subset of the models.

    Every model sees the same blocks in the same order, so results do not depend on the core count.
    """
    num_partitions = blocks.getNumPartitions()
    num_cores = blocks.context.defaultParallelism
    replicas = max(1, min(num_models, min(num_cores, FAN_IN) // num_partitions))
    assignments = blocks.flatMap(
        lambda keyed: [
            (keyed[0] * replicas + i, (*keyed, range(i, num_models, replicas)))
            for i in range(replicas)
        ]
    )
    return (
        assignments.partitionBy(num_partitions * replicas)
        if replicas > 1
        else assignments
    )


def _bin_block(
    bins: dict[int, Bins], parts: list[int], share: tuple
) -> Iterator[tuple]:
    """For each held-out fold, yield the block id and the remaining rows' labels, bins and margins.

    These records are re-read on every pass, so they are kept small and a task holds one at a time.
    """
    block_id, block, model_ids = share
    columns = np.ascontiguousarray(block.T)
    for fold in {parts[i] for i in model_ids}:
        train_mask = columns[0] != fold
        signs = 2 * columns[1, train_mask].astype(np.int8) - 1
        margins = {i: np.zeros(len(signs)) for i in model_ids if parts[i] == fold}
        yield block_id, signs, bins[fold].of(columns[2:]).compress(
            train_mask, axis=1
        ), margins


def _update_margins(newer: dict[int, list], users: tuple) -> tuple:
    block_id, signs, bins, margins = users
    active_ids = margins.keys() & newer.keys()
    return (
        block_id,
        signs,
        bins,
        {i: _add_tree_predictions(margins[i], newer[i], bins) for i in active_ids},
    )


def _goes_right(condition: Test, bins: np.ndarray) -> np.ndarray:
    feature_idx, bin_idx, is_categorical = condition
    return (
        bins[feature_idx] == bin_idx if is_categorical else bins[feature_idx] > bin_idx
    )


def _assign_leaf_indices(
    tree: tuple | float, bins: np.ndarray, values: list[float]
) -> np.ndarray:
    """Append the tree's leaf values to `values` and return each user's index into that list."""
    if not isinstance(tree, tuple):
        values.append(tree)
        return np.array([len(values) - 1], np.min_scalar_type(len(values)))
    left, right = (_assign_leaf_indices(child, bins, values) for child in tree[1:])
    return left + (right - left) * _goes_right(tree[0], bins).view(np.uint8)


def _add_tree_predictions(
    margins: np.ndarray, trees: list, bins: np.ndarray
) -> np.ndarray:
    for tree in trees:
        leaf_values: list[float] = []
        leaf_indices = _assign_leaf_indices(tree, bins, leaf_values)
        margins = margins + np.take(leaf_values, leaf_indices)
    return margins


def _compute_histograms(
    asked: dict[int, tuple], seed: int, keyed: tuple
) -> tuple[int, _Answers]:
    """Compute a task's partial histograms for the requested nodes, as one flat array per model."""
    prepare_for_short_tasks()
    task_id, (block_id, signs, bins, margins) = keyed
    histograms, codes = _Answers(), None
    for model_id in margins.keys() & asked.keys():
        subsample_rate, layout, pending_trees, tree_idx, paths, count_users = asked[
            model_id
        ]
        codes, groups, node_hists = (
            codes or layout.combined(bins, signs > 0),
            layout.groups,
            [],
        )
        current_margins = _add_tree_predictions(margins[model_id], pending_trees, bins)
        sample_mask = np.ones(len(signs), bool)
        if subsample_rate < 1:
            rng = np.random.default_rng([seed, tree_idx, 0, block_id])
            sample_mask = rng.random(len(signs), np.float32) < subsample_rate
        for path in paths:
            node_mask = sample_mask
            for condition, is_right in path:
                node_mask = node_mask & (_goes_right(condition, bins) == is_right)
            rows = slice(None) if node_mask.all() else np.flatnonzero(node_mask)
            errors = 1 / (1 + np.exp(2 * signs[rows] * current_margins[rows]))
            group_hists = (
                _marginal_histograms(code[rows], errors, sizes, count_users)
                for code, sizes in zip(codes, groups)
            )
            node_hists.append(
                np.hstack([hist for group in group_hists for hist in group]).ravel()
            )
        histograms[model_id] = np.concatenate(node_hists)
    return task_id, histograms


def _marginal_histograms(
    codes: np.ndarray, errors: np.ndarray, sizes: list[int], count_users: bool
) -> list[np.ndarray]:
    """Return a (4, bins) array of user counts and error sums by class per feature in a group."""
    codes = codes.astype(np.intp)
    num_cells = 2 * math.prod(sizes)
    counts = np.bincount(codes, None, num_cells) if count_users else np.zeros(num_cells)
    joint = np.array([counts, np.bincount(codes, errors, num_cells)], float)
    return [
        np.einsum("ijkl->ik", joint.reshape(4, math.prod(sizes[:i]), size, -1))
        for i, size in enumerate(sizes)
    ]
