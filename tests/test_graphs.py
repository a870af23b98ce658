"""Test graph algorithms against Python and NumPy reference implementations."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from headway.operators import graphs
from headway.plans.network import stop_importance_rank
from headway.schemas import LONG, record
from headway.sources.tables import read_table
from headway.sources.workspace import create_small_dataframe
from tests.comparing import assert_rows_equal, records

EDGE = record(src=LONG, dst=LONG, weight=LONG)


@pytest.fixture
def many_tasks(monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 20)


def exact_pagerank(weights: Counter) -> list[tuple]:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array([[weights[src, dst] for dst in nodes] for src in nodes], float)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return list(
        zip(
            nodes,
            np.linalg.matrix_power(transition_matrix, 512)[0].tolist(),
            strict=True,
        )
    )


def test_stop_importance_rank(spark, awkward_dir):
    weights = Counter()
    for snapshot in records(
        read_table(spark, awkward_dir, "decoded_snapshots").filter("feed = 'trips'")
    ):
        for entity in filter(None, snapshot["entity"] or []):
            stops = [
                stop and stop["stop_id"]
                for stop in (entity["trip_update"] or {}).get("stop_time_update") or []
            ]
            weights.update(
                edge for edge in pairwise(stops) if all(edge) and edge[0] != edge[1]
            )
    assert_rows_equal(stop_importance_rank(spark, awkward_dir), exact_pagerank(weights))


def test_pagerank_with_hub_directed_cycle_and_dangling_nodes(spark, many_tasks):
    weights = Counter({(node, node % 5 + 1): 1 for node in range(1, 6)})
    weights.update(
        {(0, leaf): leaf for leaf in range(5, 40)}
        | {(leaf, 0): 1 for leaf in range(6, 25)}
    )
    edges_df = create_small_dataframe(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGE
    )
    assert_rows_equal(graphs.pagerank(edges_df), exact_pagerank(weights))


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(3_000), 3_000)
    star = range(3_000, 4_500)
    edges = [*pairwise(chain), *((leaf, star[700]) for leaf in star), (-1, -1)]
    labels_df = graphs.connected_components(
        create_small_dataframe(spark, [(*edge, 1) for edge in edges], EDGE)
    )
    components = labels_df.groupBy("label").agg({"node": "collect_list"}).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == [
        [-1],
        sorted(chain),
        list(star),
    ]


def test_hop_counts_use_shortest_directed_paths(spark, many_tasks):
    edges = [*pairwise(range(20)), (2, 6), (19, 0), (99, 0)]
    edges_df = create_small_dataframe(spark, [(*edge, 1) for edge in edges], EDGE)
    hops_df = graphs.compute_hop_counts(
        edges_df, create_small_dataframe(spark, [(0,), (500,)], record(node=LONG))
    )
    assert_rows_equal(
        hops_df,
        [(500, 0), *((node, node if node < 6 else node - 3) for node in range(20))],
    )


def test_iterative_algorithms_clean_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    edges_df = create_small_dataframe(
        spark, [(*edge, 1) for edge in pairwise(range(9))], EDGE
    )
    existing_paths = set(checkpoint_dir.iterdir())
    graphs.connected_components(edges_df)
    graphs.compute_hop_counts(
        edges_df, create_small_dataframe(spark, [(0,)], record(node=LONG))
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
