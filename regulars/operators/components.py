"""Connected components for graphs of any size and diameter.

The graph is contracted as in Boegeholz, Brand and Todor, "In-database connected component
analysis" (2020): every node merges into its neighbour with the lowest hash. Each iteration shrinks
the graph by a constant factor on average, even on a long chain, until it fits in a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.joins import lazy_hot_keys, join_dimension
from regulars.sources.scratch import materialise

SINGLE_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, single_task_edges: int = SINGLE_TASK_EDGES
) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node id.

    `edges` holds undirected edges in columns `a` and `b`. Nodes with only self-loops are omitted.
    """
    edges, contractions = _normalise_edges(edges), []
    while edges.count() > single_task_edges:
        contractions.append(_merge_neighbours(edges, salt=len(contractions)))
        hot_keys = {endpoint: lazy_hot_keys(edges, endpoint) for endpoint in "ab"}
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            node_mapping = contractions[-1].withColumnRenamed("node", endpoint)
            mapped_edges = join_dimension(
                edges,
                node_mapping,
                endpoint,
                spread_by=other_endpoint,
                hot=hot_keys[endpoint],
            )
            edges = mapped_edges.selectExpr(f"merged AS {endpoint}", other_endpoint)
        edges = _normalise_edges(edges)
    labels = edges.coalesce(1).mapInArrow(
        _label_small_graph, "node bigint, component bigint"
    )
    for contraction in reversed(contractions):
        contracted_labels = materialise(
            labels.withColumnRenamed("node", "merged"), "labels"
        )
        labels = join_dimension(
            contraction, contracted_labels, "merged", spread_by="node"
        ).selectExpr("node", "coalesce(component, merged) AS component")
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise(canonical_edges.distinct(), "edges")


def _merge_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each `node` to `merged`, the smallest id among the nodes that select the same leader."""
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    leader_expr = F.expr(f"min_by(candidate, xxhash64({salt}, candidate)) AS leader")
    leaders = materialise(candidates.groupBy("node").agg(leader_expr), "leaders")
    merged_ids = leaders.groupBy("leader").agg(F.min("node").alias("merged"))
    return materialise(
        join_dimension(leaders, merged_ids, "leader", "node").drop("leader"), "merged"
    )


def label_in_memory(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a two-column edge array and the smallest id in each node's component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return nodes, nodes[root]


def _label_small_graph(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, component_ids = label_in_memory(np.concatenate(edge_arrays))
        yield pa.record_batch({"node": nodes, "component": component_ids})
