"""Connected components of a graph with numeric or string node IDs."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges (``a``, ``b``).

    A component is identified by one of its nodes. Each iteration contracts the edges within every
    partition. A node that appears in several partitions links their local leaders, and those links become
    the next iteration's edges. Leaders are chosen by a hash that is reseeded every iteration, so a chain
    of any length shrinks by a roughly constant fraction each time. A high-degree node is reduced to one
    row per partition before any grouping by node, which avoids skew.
    """
    id_type = edges.schema["a"].dataType.simpleString()
    labels_by_iteration = []
    for seed in itertools.count():
        contracted = materialize(
            edges.select("a", "b", _hash_priority("a", seed), _hash_priority("b", seed))
            .hint("rebalance", col("b"))
            .mapInArrow(
                _contract_partition_edges,
                f"node {id_type}, leader {id_type}, priority long",
            )
            .repartition("node")
            .distinct()
            .withColumn(
                "component",
                F.min(struct("priority", "leader")).over(Window.partitionBy("node"))[
                    "leader"
                ],
            )
        )
        labels_by_iteration.append(
            contracted.filter("leader = component").select("node", "component")
        )
        edges = contracted.filter("leader != component").selectExpr(
            "leader AS a", "component AS b"
        )
        if edges.isEmpty():
            break
    # Later iterations are smaller, so propagating labels in reverse order joins the largest only once.
    labels = labels_by_iteration.pop()
    while labels_by_iteration:
        labels = materialize(_propagate_labels(labels_by_iteration.pop(), labels))
    return labels


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, given one partition's edges."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _hash_priority(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column).alias(f"{column}_priority")


def _propagate_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    component_mapping = next_labels.selectExpr(
        "node AS component", "component AS merged_into"
    )
    joined = broadcast_or_salted_join(
        labels, component_mapping, ["component"], compute_salt("node")
    )
    return joined.selectExpr("node", "coalesce(merged_into, component) AS component")


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its leader: the connected node with the smallest priority value."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in "ab" for batch in batches]
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[node_indices] = np.concatenate(
        [batch[f"{side}_priority"] for side in "ab" for batch in batches]
    )
    order = np.argsort(priority)
    leaders = order[
        find_local_components(len(order), *np.split(np.argsort(order)[node_indices], 2))
    ]
    nodes = endpoints.dictionary
    yield pa.record_batch(
        {
            "node": nodes.take(order),
            "leader": nodes.take(leaders),
            "priority": priority[leaders],
        }
    )
