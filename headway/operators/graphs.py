"""Graph algorithms implemented as joins and aggregations on an edge table with ``src`` and ``dst``.

Each algorithm iterates to convergence and truncates its lineage with scratch tables. Neighbours are aggregated,
never collected into lists, and joins are null-safe so that Spark can split partitions skewed by high-degree nodes
(see `join_summary`).
"""

from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators.merging import join_null_safe, join_summary
from headway.sources.workspace import ScratchTables, spool

# Number of PageRank steps between materialized states, and of BFS levels between compactions.
STEPS_PER_CYCLE = 6

# Scale the partition count with graph size; otherwise task scheduling overhead dominates on small graphs.
EDGES_PER_TASK = 200_000


def _repartition_by_node(rows: DataFrame, num_edges: int) -> DataFrame:
    return rows.repartition(num_edges // EDGES_PER_TASK + 1, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``label`` identifying the connected component of each ``node`` that has an edge.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member of
    its neighbourhood with the lowest hash. The graph shrinks by a constant factor on each iteration,
    regardless of its diameter.
    """
    both_directions = F.stack(F.lit(2), "src", "dst", "dst", "src").alias(
        "node", "neighbour"
    )
    mappings: list[DataFrame] = []
    remaining = edges.select("src", "dst")
    with ScratchTables() as scratch:
        while not mappings or not remaining.isEmpty():
            min_rank = F.min(
                F.least(
                    _hash_rank("node", len(mappings)),
                    _hash_rank("neighbour", len(mappings)),
                )
            )
            labels = scratch.store(
                remaining.select(both_directions)
                .groupBy("node")
                .agg(min_rank["id"].alias("label"))
            )
            mappings.append(labels)
            contracted = scratch.store(
                _to_undirected(
                    _relabel(_relabel(remaining, "src", labels), "dst", labels)
                )
            )
            scratch.free(remaining)
            remaining = contracted
        return spool(
            reduce(
                lambda acc, mapping: _relabel(mapping, "label", acc), reversed(mappings)
            )
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    return non_loops.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _hash_rank(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("id")
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = rows.join(
        labels.select("node", "label").toDF(column, "new_label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")


def compute_hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any ``node`` in ``sources`` to each reachable node, using BFS.

    Only the frontier is joined to the edges. It is materialized so that Spark knows its size and can avoid
    shuffling the edges while it is small. Visited levels are compacted into one table every few hops.
    """
    with ScratchTables() as scratch:
        stored_edges = scratch.store(edges.select("src", "dst"))
        frontier = scratch.store(
            sources.select("node", F.lit(0).alias("hops")).distinct()
        )
        levels = [frontier]
        while not frontier.isEmpty():
            visited = reduce(DataFrame.union, levels)
            frontier = scratch.store(expand_frontier(frontier, stored_edges, visited))
            if len(levels) >= STEPS_PER_CYCLE:
                compacted = scratch.store(visited.hint("rebalance"))
                scratch.free(*levels)
                levels = [compacted]
            levels.append(frontier)
        return spool(reduce(DataFrame.union, levels))


def expand_frontier(
    frontier: DataFrame, edges: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return the nodes one hop from ``frontier`` that are not in ``visited``."""
    out_edges = join_null_safe(
        edges, frontier.withColumnRenamed("node", "src"), ["src"]
    )
    neighbours = out_edges.select(
        F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops")
    )
    return neighbours.distinct().join(visited, "node", "left_anti")


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build a transition from ``node`` to ``dst`` for each edge, plus a self-loop flagged ``stays`` for each node.

    The self-loops preserve a node's state across a step. A union would do the same, but would reference the
    state twice and double the query plan at every step.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    self_loops = nodes.distinct().withColumns(
        {"dst": F.col("node"), "stays": F.lit(True)}
    )
    out_edges = edges.withColumnRenamed("src", "node").withColumn("stays", F.lit(False))
    return out_edges.unionByName(self_loops, allowMissingColumns=True)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``weight``, to a relative ``tolerance``.

    Scores are proportional to the solution of ``visits = 1 + damping * flow(visits)``, which needs no
    special case for dangling nodes. The ``residual`` of that equation bounds every node's relative error.
    Each cycle propagates the residual a few steps, then applies the linear combination of those steps that
    minimizes the residual (restarted GMRES). This needs about a third as many steps as power iteration.
    The solver falls back to power iteration whenever it converges more slowly than that method guarantees.
    """
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    weights = join_summary(edges, outflow, ["src"]).select("src", "dst", damped_weight)
    with ScratchTables() as scratch:
        visits = _solve_visits(
            scratch.store(_build_transitions(weights).fillna(0.0, ["share"])),
            damping,
            tolerance,
            scratch,
        )
        return spool(
            visits.select(
                "node",
                (F.col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score"),
            )
        )


def _solve_visits(
    transitions: DataFrame, damping: float, tolerance: float, scratch: ScratchTables
) -> DataFrame:
    num_edges = transitions.count()
    state = transitions.filter("stays").select(
        "node", F.lit(0.0).alias("visits"), F.lit(1.0).alias("residual")
    )
    steps = [F.col(f"step_{index}") for index in range(STEPS_PER_CYCLE + 1)]
    residual_bound, basis = 1.0, None
    while True:
        prev_basis = basis
        basis = scratch.store(
            _propagate_residual(transitions, _repartition_by_node(state, num_edges))
        )
        scratch.free(prev_basis)
        gram, mean_residual, max_residual = _compute_residual_stats(basis, steps)
        converged = max_residual <= tolerance / 2
        weights = (
            np.ones(STEPS_PER_CYCLE)
            if converged or mean_residual > residual_bound
            else _solve_step_weights(gram)
        )
        terms = list(zip(weights.tolist(), steps, steps[1:], strict=False))
        state = basis.select(
            "node",
            sum((weight * step for weight, step, _ in terms), F.col("visits")).alias(
                "visits"
            ),
            sum(
                (weight * (next_step - step) for weight, step, next_step in terms),
                steps[0],
            ).alias("residual"),
        )
        if converged:
            return state
        residual_bound *= damping**STEPS_PER_CYCLE


def _propagate_residual(transitions: DataFrame, state: DataFrame) -> DataFrame:
    """Return ``state`` with the Krylov basis: its residual as ``step_0``, plus one column per propagation step."""
    basis = state.withColumnRenamed("residual", "step_0")
    state_aggs = [F.expr("max(if(stays, visits, NULL)) AS visits")]
    for index in range(STEPS_PER_CYCLE):
        state_aggs.append(F.expr(f"max(if(stays, step_{index}, NULL)) AS step_{index}"))
        inflow = F.expr(f"sum(share * step_{index}) AS step_{index + 1}")
        basis = (
            join_null_safe(basis, transitions, ["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg(*state_aggs, inflow)
        )
    return basis


def _compute_residual_stats(
    basis: DataFrame, steps: list[Column]
) -> tuple[np.ndarray, float, float]:
    """Return the Gram matrix of ``steps``, the first step's mean magnitude and the last step's maximum magnitude."""
    inner_products = [
        F.sum(left * right) for left, right in combinations_with_replacement(steps, 2)
    ]
    stats = basis.agg(
        F.avg(F.abs(steps[0])), F.max(F.abs(steps[-1])), *inner_products
    ).first()
    mean_residual, max_residual, *upper_triangle = (value or 0.0 for value in stats)
    gram = np.zeros((len(steps), len(steps)))
    gram[np.triu_indices(len(steps))] = upper_triangle
    return gram + np.triu(gram, 1).T, mean_residual, max_residual


def _solve_step_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the weight of each step in the visits update that minimizes the squared residual."""
    diff_matrix = -np.diff(np.eye(len(gram)), axis=1)
    return np.linalg.lstsq(
        diff_matrix.T @ gram @ diff_matrix, diff_matrix.T @ gram[:, 0], rcond=1e-12
    )[0]
