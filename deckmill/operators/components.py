"""Connected components of a graph with bigint nodes, of any diameter and any degree.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose iteration count is polylogarithmic in the number of nodes.
Each task also contracts its local edges between iterations, which eliminates most iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmill.operators.batches import rebatch
from deckmill.operators.joins import skew_join
from deckmill.session import register_pickle_by_value
from deckmill.sources.files import Scratch

# Maximum number of edges that a task contracts in one batch.
EDGE_BATCH_SIZE = 1 << 20

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    `edges` has two bigint columns. Roots, including isolated nodes, get no row of their own.
    """

    def contract_edges(links: DataFrame, *n_partitions: int) -> DataFrame:
        # Rebalancing co-locates each root's edges while still splitting skewed roots.
        return links.hint("rebalance", *n_partitions, "root").mapInArrow(
            lambda batches: map(_contract_to_stars, rebatch(batches, batch_size)),
            "node bigint, root bigint",
        )

    scratch = Scratch(edges.sparkSession, "components")
    links = scratch.hold(contract_edges(edges.toDF("node", "root")))
    while not _has_converged(links):
        with scratch as prev_scratch:
            scratch = Scratch(edges.sparkSession, "components")
            # Contraction is more effective on larger batches, so aim for a full batch per task.
            n_partitions = math.ceil(links.count() / batch_size)
            links = scratch.hold(
                contract_edges(
                    _small_star(prev_scratch.hold(_large_star(links))), n_partitions
                )
            )
    return links


def merge_sets(parent: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Union the disjoint sets connected by edges, given as the two rows of `endpoints`.

    Both `parent` and the result map each member to the smallest member of its set.
    """
    while True:
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return parent
        parent = parent.copy()
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(F.expr("node AS root")).agg(
        F.expr("min(root) AS least")
    )
    joined = skew_join(links, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.expr("min(root) AS least"))
    joined = skew_join(links, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Check that every node has exactly one link to a root and no root has an outgoing link."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (member, outgoing)")
    status = endpoints.groupBy("member").agg(
        F.expr("max(outgoing) = 1 AND count(*) > 1 AS open")
    )
    return status.filter("open").isEmpty()


def _contract_to_stars(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node directly to the smallest node it can reach, preserving connectivity."""
    edges = np.stack([column.to_numpy() for column in batch.columns])
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = merge_sets(np.arange(len(nodes)), endpoints.reshape(edges.shape))
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )
