"""Distributed connected components for graphs of any size and shape.

Randomised contraction (Bögeholz, Brand and Todor, 2020) shrinks the graph by a constant factor per iteration, so
even a long chain takes a logarithmic number of iterations. Each one is written to a table to survive executor loss.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from txnrisk.operators.joins import join_lookup
from txnrisk.scratch import ScratchSpace

_FEWEST_EDGES_PER_TASK = 100_000


def _find_component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Map each node from 0 to `size` - 1 to the lowest node in its component, given the edges (`a`, `b`)."""
    parents = np.arange(size)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[a] != parents[b]
        a = parents[a[roots_differ]]
        b = parents[b[roots_differ]]
    return parents


def _find_block_representatives(block: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        block["a"].chunks + block["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[endpoints.indices.to_numpy()] = np.concatenate(
        [block["draw_a"].to_numpy(), block["draw_b"].to_numpy()]
    )
    sort_order = np.argsort(priorities)
    rank = np.argsort(sort_order)
    roots = sort_order[
        _find_component_roots(
            *rank[endpoints.indices.to_numpy()].reshape(2, -1), len(nodes)
        )[rank]
    ]
    return pa.record_batch(
        [nodes, priorities[roots], nodes.take(roots)], ["node", "draw", "leader"]
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each block of edges, map each node to the connected node with the lowest random priority (`draw`)."""
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= _FEWEST_EDGES_PER_TASK:
            yield _find_block_representatives(pa.Table.from_batches(block))
            block = []
    if block:
        yield _find_block_representatives(pa.Table.from_batches(block))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to one in its component whose random priority is no higher than its own or any neighbour's.

    Searching beyond direct neighbours within a block needs no shuffle and saves the final iterations once the
    remaining graph is small.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    priorities = (
        xxhash64(endpoint, lit(seed)).alias(f"draw_{endpoint}") for endpoint in "ab"
    )
    return (
        edges.select("a", "b", *priorities)
        .mapInArrow(
            _find_local_representatives,
            f"node {node_type}, draw long, leader {node_type}",
        )
        .groupBy("node")
        .agg(min_by("leader", "draw").alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_lookup(
            edges, representatives.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    return (
        edges.filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a `leader` that uniquely identifies its component.

    `edges` must be a materialized table without nulls. The result is stored in `scratch`.
    """
    mappings: list[DataFrame] = []
    while edge_count := edges.count():
        coalesced_edges = edges.coalesce(math.ceil(edge_count / _FEWEST_EDGES_PER_TASK))
        mappings.append(
            scratch.save(_choose_representatives(coalesced_edges, len(mappings)))
        )
        edges = scratch.save(_contract_edges(coalesced_edges, mappings[-1]))
    components = (
        mappings.pop() if mappings else edges.select("a", "b").toDF("node", "leader")
    )
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("leader", "final"), ["leader"], "left"
        )
        components = scratch.save(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return components
