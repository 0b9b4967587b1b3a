"""Flat-array forest representation for vectorized leaf lookup over a batch of rows.

Traversing 200 trees node by node takes over a thousand dependent lookups per row. Instead, the 63 highest-weight
splits of each tree are evaluated together with one 64-bit mask per feature (QuickScorer, Lucchese et al., 2015).
The few rows that have not reached a leaf after those splits fall back to node-by-node traversal.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_EXITS = 64
_ALL_EXITS_MASK = (1 << _MAX_EXITS) - 1


class Forest(NamedTuple):
    """Compiled forest, with nodes indexed across all trees. An exit is the first node below a tree's masked splits."""

    roots: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    fraud_share: np.ndarray
    exits: np.ndarray
    cuts: list[np.ndarray]
    open_exits: list[np.ndarray]


def _select_top_splits(
    tree_idx: np.ndarray, weight: np.ndarray, is_split: np.ndarray
) -> np.ndarray:
    sort_order = np.lexsort((-weight, ~is_split, tree_idx))
    rank_in_tree = np.empty_like(sort_order)
    rank_in_tree[sort_order] = np.arange(len(tree_idx)) - tree_idx.searchsorted(
        tree_idx
    )
    return is_split & (rank_in_tree < _MAX_EXITS - 1)


def compile_forest(nodes: pa.Table, num_features: int) -> Forest:
    """Compile a node table into the arrays used by `find_leaf_nodes`."""
    sort_order = np.lexsort([nodes[name].to_numpy() for name in ("node_no", "tree_no")])
    columns = {name: nodes[name].to_numpy()[sort_order] for name in nodes.column_names}
    tree_idx = np.unique(columns["tree_no"], return_inverse=True)[1]
    input_no = columns["input_no"]
    threshold = columns["threshold"]
    if input_no.max() >= num_features:
        raise ValueError(
            f"the forest tests input {input_no.max()}, but only {num_features} inputs are named"
        )
    node_keys = (tree_idx << 32) + columns["node_no"]
    children = np.stack(
        [
            node_keys.searchsorted((tree_idx << 32) + columns[side])
            for side in ("left_no", "right_no")
        ],
        1,
    )
    roots = np.flatnonzero(columns["node_no"] == 0)
    weight = columns["legit_weight"] + columns["fraud_weight"]

    is_masked = _select_top_splits(tree_idx, weight, input_no >= 0)
    exits = np.zeros((len(roots), _MAX_EXITS), np.intp)
    left_subtree_masks = np.zeros(len(tree_idx), np.uint64)

    def assign_exit_indices(node: int, start: int) -> int:
        if not is_masked[node]:
            exits[tree_idx[node], start] = node
            return start + 1
        right_start = assign_exit_indices(children[node, 0], start)
        left_subtree_masks[node] = (1 << right_start) - (1 << start)
        return assign_exit_indices(children[node, 1], right_start)

    for root in roots:
        assign_exit_indices(root, 0)

    cuts, open_exits = [], []
    for feature_idx in range(num_features):
        splits = np.flatnonzero(is_masked & (input_no == feature_idx))
        unique_thresholds, rank = np.unique(threshold[splits], return_inverse=True)
        masks = np.full(
            (len(unique_thresholds) + 1, len(roots)), _ALL_EXITS_MASK, np.uint64
        )
        np.bitwise_and.at(
            masks, (rank + 1, tree_idx[splits]), ~left_subtree_masks[splits]
        )
        cuts.append(unique_thresholds)
        open_exits.append(np.bitwise_and.accumulate(masks))
    return Forest(
        roots,
        input_no,
        threshold,
        children,
        columns["fraud_weight"] / weight,
        exits,
        cuts,
        open_exits,
    )


def find_leaf_nodes(forest: Forest, features: np.ndarray) -> np.ndarray:
    """Return the leaf index for every row in every tree. Feature values at or below a threshold go left."""
    num_trees = len(forest.roots)
    reachable_exits = np.full((len(features), num_trees), _ALL_EXITS_MASK, np.uint64)
    for values, thresholds, exit_masks in zip(
        features.T, forest.cuts, forest.open_exits
    ):
        reachable_exits &= exit_masks.take(thresholds.searchsorted(values), axis=0)
    first_set_bit = np.bitwise_count(reachable_exits ^ (reachable_exits - np.uint64(1)))
    nodes = forest.exits.take(
        first_set_bit + (np.arange(num_trees) * _MAX_EXITS - 1)
    ).ravel()

    active_indices = np.flatnonzero(forest.input_no.take(nodes) >= 0)
    while len(active_indices):
        current_nodes = nodes[active_indices]
        goes_right = (
            features[active_indices // num_trees, forest.input_no[current_nodes]]
            > forest.threshold[current_nodes]
        )
        nodes[active_indices] = current_nodes = forest.children.take(
            2 * current_nodes + goes_right
        )
        active_indices = active_indices[forest.input_no[current_nodes] >= 0]
    return nodes.reshape(len(features), num_trees)


def compute_path_contributions(forest: Forest) -> np.ndarray:
    """Compute each feature's cumulative contribution to `fraud_share` along the path from the root to each node."""
    contributions = np.zeros((len(forest.input_no), len(forest.cuts)))
    level_nodes = forest.roots
    while len(parents := level_nodes[forest.input_no[level_nodes] >= 0]):
        level_nodes = forest.children[parents].ravel()
        parents = parents.repeat(2)
        contributions[level_nodes] = contributions[parents]
        contributions[level_nodes, forest.input_no[parents]] += (
            forest.fraud_share[level_nodes] - forest.fraud_share[parents]
        )
    return contributions
