"""Distributed training of a class-balanced random forest, growing one level of every tree per Spark job.

Splits depend only on binned feature values, so rows are first aggregated into counts per cell: a distinct combination
of feature bins and label. Bootstrapping samples each row Poisson(1) times, and hence a cell of n rows Poisson(n) times.
This is equivalent to per-row sampling, but cost scales with the number of cells and no per-row, per-tree state is kept.

At each level, tasks build node histograms from blocks of cells, which are shuffled by tree to select splits. Only the
trees are collected to the driver. Sampling is deterministic for a seed, regardless of partitioning or cluster size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from txnrisk.schemas import FOREST_NODE
from txnrisk.scratch import ScratchSpace
from txnrisk.session import cached, core_count
from txnrisk.settings import ForestSettings

_BLOCK_CELLS = 100_000

# Rows sampled per class to compute bin edges; MLlib samples this many across both classes.
_BORDER_ROWS = 10_000

# Bins <= `border` go to node `left_no`, the rest to `left_no + 1`. An open node is a leaf that can still be split.
_NODE = np.dtype(
    [
        ("input_no", "i4"),
        ("border", "i4"),
        ("left_no", "i4"),
        ("weights", "f8", 2),
        ("is_open", "?"),
    ]
)
_NEW_NODE = np.array([(-1, 0, -1, (0, 0), True)], _NODE)


@dataclass(frozen=True)
class _Growth:
    """The seed, bin edges and class weights shared by all tasks in a training run."""

    seed: int
    borders: Sequence[np.ndarray]
    class_weights: np.ndarray

    @property
    def bins(self) -> int:
        return max(1, *map(len, self.borders)) + 1

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % (1 << 64), *stream_key])

    def bootstrap(self, tree_no: int, block_no: int, rows: np.ndarray) -> np.ndarray:
        """Return a tree's bootstrap sample count for each cell in a block."""
        return self._random(0, tree_no, block_no).poisson(rows)

    def candidates(self, tree_no: int, depth: int, nodes: int) -> np.ndarray:
        """Sample ceil(sqrt(feature count)) candidate split features for each open node."""
        shuffled = (
            self._random(1, tree_no, depth).random((nodes, len(self.borders))).argsort()
        )
        return shuffled[:, : math.ceil(math.sqrt(len(self.borders)))]


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between adjacent distinct values that form at most `max_bins` bins of roughly equal weight."""
    distinct, rank = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    weighted_cdf = np.bincount(rank, weights).cumsum()[:-1] / weights.sum()
    edge_indices = np.interp(
        np.arange(1, max_bins) / max_bins, weighted_cdf, np.arange(len(midpoints))
    ).round()
    return np.unique(midpoints[edge_indices.astype(int)])


def _build_training_plan(
    examples: DataFrame, class_counts: tuple[int, int], settings: ForestSettings
) -> _Growth:
    class_count = get(lit(list(class_counts)), col("isfraud"))
    is_sampled = (
        pmod(xxhash64(lit("borders"), lit(settings.seed), "id"), class_count)
        < _BORDER_ROWS
    )
    sample = examples.filter(is_sampled).select("inputs", "isfraud").toArrow()
    labels = sample["isfraud"].to_numpy()
    features = (
        sample["inputs"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
    )
    sample_counts = np.maximum(np.bincount(labels, minlength=2), 1)
    edges = [
        _compute_bin_edges(values, sample_counts[1 - labels], settings.max_bins)
        for values in features.T
    ]
    return _Growth(
        settings.seed,
        edges,
        sum(class_counts)
        / (np.count_nonzero(class_counts) * np.maximum(class_counts, 1)),
    )


def _count_binned_rows(examples: DataFrame, plan: _Growth) -> DataFrame:
    """Count `rows` per `cell`, a binary key holding each feature's bin index followed by the label."""

    @arrow_udf("binary")
    def encode_cell(features: pa.Array, labels: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(-1, len(plan.borders))
        bin_indices = map(np.searchsorted, plan.borders, values.T)
        cells = np.column_stack([*bin_indices, labels.to_numpy()]).astype(
            np.min_scalar_type(plan.bins)
        )
        packed = pa.Array.from_buffers(
            pa.binary(cells.strides[0]), len(cells), [None, pa.py_buffer(cells)]
        )
        return packed.cast(pa.binary())

    return (
        examples.select(encode_cell("inputs", "isfraud").alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias("rows"))
    )


def _partition_cells(cells: DataFrame, trees: int) -> tuple[DataFrame, int]:
    """Return a DataFrame with one packed block of cells per partition, and the partition count.

    Each block is replicated to one or more partitions, each handling a disjoint subset of the trees.
    """

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("cell")
        packed = {
            "cells": b"".join(block["cell"].to_pylist()),
            "rows": block["rows"].to_numpy().tobytes(),
        }
        return pa.Table.from_pylist(
            [{"block_no": block["block_no"][0].as_py(), **packed}]
        )

    num_blocks = math.ceil(cells.count() / _BLOCK_CELLS)
    num_replicas = min(trees, max(1, 2 * core_count(cells.sparkSession) // num_blocks))
    partitioned = (
        cells.withColumn("block_no", pmod(xxhash64("cell"), lit(num_blocks)))
        .repartition(num_blocks, "block_no")
        .groupBy("block_no")
        .applyInArrow(pack_block, "block_no long, cells binary, rows binary")
        .withColumn("share", explode(sequence(lit(0), lit(num_replicas - 1))))
        .withColumn("tree_nos", sequence("share", lit(trees - 1), lit(num_replicas)))
        .repartitionById(
            num_blocks * num_replicas,
            (col("block_no") * num_replicas + col("share")).cast("int"),
        )
    )
    return partitioned, num_blocks * num_replicas


def _build_node_histograms(
    tree: np.ndarray,
    depth: int,
    cells: np.ndarray,
    sample_counts: np.ndarray,
    candidates: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Return a flattened histogram of bootstrap sample counts by candidate feature, open node, bin and label."""
    feature_idx, split_bin, left_child = (
        tree[field].astype(np.intp) for field in ("input_no", "border", "left_no")
    )
    is_active = (feature_idx >= 0) | tree["is_open"]
    width = cells.shape[1]
    offsets = np.flatnonzero(sample_counts) * width
    node_idx = np.zeros_like(offsets)
    for _ in range(depth):
        node_idx = left_child.take(node_idx) + (
            cells.take(offsets + feature_idx.take(node_idx)) > split_bin.take(node_idx)
        )
        active_idx = np.flatnonzero(is_active.take(node_idx))
        offsets, node_idx = offsets.take(active_idx), node_idx.take(active_idx)
    open_idx = (tree["is_open"].cumsum() - 1).take(node_idx)
    base_idx = 2 * num_bins * open_idx + cells.take(offsets + width - 1)
    counts = sample_counts.take(offsets // width).astype(float)
    flat_indices = (
        base_idx + 2 * cells.take(offsets + features.take(open_idx)).astype(np.intp)
        for features in candidates.T
    )
    return np.concatenate(
        [
            np.bincount(indices, counts, 2 * num_bins * len(candidates))
            for indices in flat_indices
        ]
    )


def _split_open_nodes(
    tree: np.ndarray, histogram: np.ndarray, candidates: np.ndarray, plan: _Growth
) -> np.ndarray:
    """Return the tree with each open node split to minimize Gini impurity. Nodes with no gain remain leaves."""

    def weighted_purity(weights: np.ndarray) -> np.ndarray:
        total = weights.sum(-1)
        return np.divide(
            (weights**2).sum(-1),
            total,
            out=np.full(total.shape, -np.inf),
            where=total > 0,
        )

    cumulative_counts = (
        histogram.reshape(-1, len(candidates), plan.bins, 2).swapaxes(0, 1).cumsum(2)
    )
    node_weights = cumulative_counts[:, 0, -1] * plan.class_weights
    child_weights = (
        np.stack(
            [cumulative_counts, cumulative_counts[:, :, -1:] - cumulative_counts], 3
        )
        * plan.class_weights
    )
    split_scores = weighted_purity(child_weights).sum(-1).reshape(len(candidates), -1)
    # The tolerance prevents floating-point error from counting as a gain.
    splittable = np.flatnonzero(
        split_scores.max(1) > weighted_purity(node_weights) * (1 + 1e-14)
    )
    best_candidate, best_bin = np.divmod(split_scores.argmax(1)[splittable], plan.bins)

    children = _NEW_NODE.repeat(2 * len(splittable))
    children["weights"] = child_weights[splittable, best_candidate, best_bin].reshape(
        -1, 2
    )
    children["is_open"] = children["weights"].all(1)
    new_tree = np.concatenate([tree, children])
    open_nodes = np.flatnonzero(tree["is_open"])
    new_tree["weights"][open_nodes], new_tree["is_open"][open_nodes] = (
        node_weights,
        False,
    )
    parents = open_nodes[splittable]
    new_tree["input_no"][parents], new_tree["border"][parents] = (
        candidates[splittable, best_candidate],
        best_bin,
    )
    new_tree["left_no"][parents] = len(tree) + 2 * np.arange(len(splittable))
    return new_tree


def _grow_level(
    blocks: DataFrame,
    num_partitions: int,
    trees: dict[int, np.ndarray],
    depth: int,
    plan: _Growth,
) -> dict[int, np.ndarray]:
    """Grow each of `trees` by one level. All open nodes must be at `depth`."""
    broadcast_trees = blocks.sparkSession.sparkContext.broadcast(trees)

    def get_tree_and_candidates(tree_no: int) -> tuple[np.ndarray, np.ndarray]:
        tree = broadcast_trees.value[tree_no]
        return tree, plan.candidates(tree_no, depth, tree["is_open"].sum())

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            row_counts = np.frombuffer(block["rows"], np.int64)
            cells = np.frombuffer(
                block["cells"], np.min_scalar_type(plan.bins)
            ).reshape(len(row_counts), -1)
            for tree_no in broadcast_trees.value.keys() & block["tree_nos"]:
                tree, candidates = get_tree_and_candidates(tree_no)
                sample_counts = plan.bootstrap(tree_no, block["block_no"], row_counts)
                histogram = _build_node_histograms(
                    tree, depth, cells, sample_counts, candidates, plan.bins
                )
                is_nonzero = histogram > 0
                sparse = {
                    "filled": np.packbits(is_nonzero).tobytes(),
                    "drawn": histogram[is_nonzero].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([{"tree_no": tree_no, **sparse}])

    def choose_splits(partial_histograms: pa.Table) -> pa.Table:
        tree_no = partial_histograms["tree_no"][0].as_py()
        tree, candidates = get_tree_and_candidates(tree_no)
        histogram = np.zeros(2 * plan.bins * candidates.size)
        for bitmap, counts in zip(
            partial_histograms["filled"], partial_histograms["drawn"]
        ):
            is_nonzero = np.unpackbits(
                np.frombuffer(bitmap.as_py(), np.uint8), count=len(histogram)
            ).view(bool)
            histogram[is_nonzero] += np.frombuffer(counts.as_py())
        new_tree = _split_open_nodes(tree, histogram, candidates, plan)
        return pa.Table.from_pylist([{"tree_no": tree_no, "nodes": new_tree.tobytes()}])

    try:
        new_trees = (
            blocks.mapInArrow(
                build_partial_histograms, "tree_no long, filled binary, drawn binary"
            )
            .repartition(min(math.ceil(num_partitions / 2), len(trees)), "tree_no")
            .groupBy("tree_no")
            .applyInArrow(choose_splits, "tree_no long, nodes binary")
            .collect()
        )
    finally:
        broadcast_trees.destroy()
    return {tree_no: np.frombuffer(nodes, _NODE) for tree_no, nodes in new_trees}


def _tree_to_node_table(tree_no: int, tree: np.ndarray, plan: _Growth) -> pa.Table:
    """Convert a tree to the `FOREST_NODE` schema. As in MLlib, sibling leaves predicting the same class are merged."""
    left_child = tree["left_no"]
    prediction = tree["weights"].argmax(1)
    is_split = tree["input_no"] >= 0
    keep_mask = np.ones(len(tree), bool)
    same_prediction = prediction[left_child] == prediction[left_child + 1]
    while (
        prunable := is_split
        & same_prediction
        & ~is_split[left_child]
        & ~is_split[left_child + 1]
    ).any():
        is_split[prunable] = keep_mask[left_child[prunable]] = keep_mask[
            left_child[prunable] + 1
        ] = False
    thresholds = np.array(
        [np.pad(edges, (0, plan.bins - len(edges))) for edges in plan.borders]
    )
    columns = [
        np.full(len(tree), tree_no),
        np.arange(len(tree)),
        np.where(is_split, tree["input_no"], -1),
        np.where(is_split, thresholds[tree["input_no"], tree["border"]], 0.0),
        np.where(is_split, left_child, -1),
        np.where(is_split, left_child + 1, -1),
        *tree["weights"].T,
    ]
    return pa.table([column[keep_mask] for column in columns], FOREST_NODE.names)


def grow_forest(
    examples: DataFrame, class_counts: tuple[int, int], settings: ForestSettings
) -> DataFrame:
    """Fit a forest on all `examples`, given their row counts per class, and return its `FOREST_NODE` table.

    Each example must have a unique `id`, an array of finite `inputs` and an integer `isfraud` of 0 or 1.
    """
    spark = examples.sparkSession
    plan = _build_training_plan(examples, class_counts, settings)
    root = _NEW_NODE.copy()
    root["weights"] = plan.class_weights * class_counts
    trees = dict.fromkeys(range(settings.trees), root)
    with ScratchSpace(spark) as scratch:
        partitioned, num_partitions = _partition_cells(
            scratch.save(_count_binned_rows(examples, plan)), settings.trees
        )
        with cached(partitioned) as blocks:
            for depth in range(settings.max_depth):
                if active_trees := {
                    tree_no: tree
                    for tree_no, tree in trees.items()
                    if tree["is_open"].any()
                }:
                    trees |= _grow_level(
                        blocks, num_partitions, active_trees, depth, plan
                    )
    nodes = pa.concat_tables(
        _tree_to_node_table(tree_no, tree, plan) for tree_no, tree in trees.items()
    )
    return spark.createDataFrame(nodes.combine_chunks(), FOREST_NODE)
