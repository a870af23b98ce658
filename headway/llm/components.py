"""Connected components of the duplicate graph, computed by contracting bounded chunks of edges within tasks.

Duplicate clusters are numerous and have a small diameter. Most converge in the first iteration, whereas
join-based contraction needs a number of iterations logarithmic in the size of the largest cluster.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import run_start_mask
from headway.operators.merging import join_null_safe
from headway.sources.workspace import ScratchTables

EDGES_PER_CHUNK = 500_000


def find_connected_components(
    links: DataFrame, scratch: ScratchTables, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in the (``src``, ``dst``) edge list ``links`` to a ``label``: its component's representative node.

    Nodes are ranked randomly, and each chunk contracts its local components into their lowest-ranked nodes.
    If a node gets different roots in different chunks, those roots are connected in the next iteration, so the
    graph shrinks by a constant factor each time. Rebalancing spreads a high-degree node's edges across tasks.
    """
    label_dfs: list[DataFrame] = []
    while not label_dfs or not links.isEmpty():
        rank_cols = {
            f"{endpoint}_rank": F.xxhash64(F.lit(len(label_dfs)), endpoint)
            for endpoint in ("src", "dst")
        }
        ranked_df = (
            links.select("src", "dst")
            .withColumns(rank_cols)
            .withColumn("higher", F.greatest(*rank_cols))
        )
        forest_df = ranked_df.hint("rebalance", "higher").mapInArrow(
            lambda batches: map(_contract_edges, _iter_chunks(batches, chunk_links)),
            "node long, root long, rank long",
        )
        label_col = F.min_by("root", "rank").alias("label")
        roots_col = F.collect_set("root").alias("roots")
        label_dfs.append(
            scratch.store(forest_df.groupBy("node").agg(label_col, roots_col))
        )
        links = (
            label_dfs[-1]
            .select(F.col("label").alias("src"), F.explode("roots").alias("dst"))
            .filter("src != dst")
        )
    # Use a sort-merge join: broadcasting these narrow rows would take many times their on-disk size in memory.
    labels_df = reduce(
        lambda acc, df: relabel(df, "label", acc.hint("merge")), reversed(label_dfs)
    )
    return labels_df.select("node", "label")


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined_df = join_null_safe(
        df,
        labels_df.select("node", "label").toDF(column, "new_label"),
        [column],
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("new_label", column)).drop(
        "new_label"
    )


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and, for each, the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, len(sources))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def find_tile_components(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run `find_component_roots` on the adjacency matrix between the ``left`` and ``right`` nodes.

    Avoids materializing the full edge list of a dense matrix.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    if not len(rows):
        return left[:0], left[:0]
    # Rows with the same first neighbor are connected through it, so only the union of their edges is needed.
    first_neighbors = adjacency[rows].argmax(axis=1)
    order = np.argsort(first_neighbors)
    group_starts = np.flatnonzero(run_start_mask(first_neighbors[order]))
    groups, columns = np.nonzero(
        np.logical_or.reduceat(adjacency[rows[order]], group_starts)
    )
    sources = [left[rows], right[first_neighbors[order[group_starts[groups]]]]]
    targets = [right[first_neighbors], right[columns]]
    return find_component_roots(np.concatenate(sources), np.concatenate(targets))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch[start : start + chunk_size])
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_edges(links: pa.Table) -> pa.RecordBatch:
    src_ranks = links["src_rank"].to_numpy()
    dst_ranks = links["dst_rank"].to_numpy()
    ranks, root_ranks = find_component_roots(src_ranks, dst_ranks)
    nodes = np.empty_like(ranks)
    nodes[np.searchsorted(ranks, src_ranks)] = links["src"].to_numpy()
    nodes[np.searchsorted(ranks, dst_ranks)] = links["dst"].to_numpy()
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[np.searchsorted(ranks, root_ranks)],
            "rank": root_ranks,
        }
    )
