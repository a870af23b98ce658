"""Tests for the Chosen Path similarity join and its helpers against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from headway.llm import queries, queries_sql, shingles
from headway.llm.components import find_connected_components
from headway.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from headway.llm.tiles import TILE_KEY, assign_tiles
from headway.schemas import LONG, record
from headway.session import forced_settings
from headway.sources.workspace import ScratchTables, create_small_dataframe
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.samples import (
    components,
    documents,
    least_id,
    make_edge_case_rows,
    generate_text,
    tokenize,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_adversarial_rows() -> list[tuple]:
    """Build a cluster near the Jaccard threshold, a transitive chain, a shared passage, and pairs exactly at and just below 0.8."""
    texts = [
        apply_random_edits(generate_text(1_001, 120), seed % 4, seed)
        for seed in range(70)
    ]
    chain_words = generate_text(1_002, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        f"{generate_text(1_003, 60)} {generate_text(2_000 + seed, 20)}"
        for seed in range(90)
    ]
    texts += [
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in product("a", (20, 24))
    ]
    texts += [
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in product("b", (19, 23))
    ]
    return make_edge_case_rows() + list(
        enumerate([*texts, "Two  words", "two\nwords", "É", "é"])
    )


def cluster_by_brute_force(rows: list[tuple]) -> tuple[list[set], list[set[int]]]:
    token_lists = [tokenize(row[1]) for row in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return shingle_sets, components(len(rows), edges)


def test_matches_brute_force_with_deep_trees_and_many_tiles(spark):
    rows, expected = make_adversarial_rows(), []
    for row, shingle_set, component in zip(
        rows, *cluster_by_brute_force(rows), strict=True
    ):
        component_id = least_id(rows[member][0] for member in component)
        expected.append(
            (
                row[0],
                len(shingle_set),
                component_id,
                row[0] == component_id,
                len(component),
            )
        )
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), ChosenPathConfig(leaf_size=12)),
        expected,
    )


def test_non_broadcast_plan_shuffles_texts_once_and_shingles_only_by_tile(
    spark, monkeypatch, capsys
):
    rows = (
        make_adversarial_rows()
        + [(None, generate_text(1_004, 60))] * 2
        + [(None, f"{generate_text(1_004, 60)} more")]
    )
    docs_df, expected = documents(spark, rows), []
    for row, shingle_set, component in zip(
        rows, *cluster_by_brute_force(rows), strict=True
    ):
        expected.append(
            (
                row[0],
                len(shingle_set),
                least_id(rows[member][0] for member in component),
                len(component),
            )
        )

    def explain_and_get_writer(df):
        df.explain("formatted")
        return DataFrameWriter(df)

    monkeypatch.setattr(type(docs_df), "write", property(explain_and_get_writer))
    with forced_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            find_near_duplicates(docs_df, ChosenPathConfig(leaf_size=40)).drop("kept"),
            expected,
        )
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (hash.*)",
        capsys.readouterr().out,
    )
    text_shuffles = [
        keys
        for columns, keys in shuffles
        if re.search(r"\b(text|first)#", columns) and "set_hash" not in keys
    ]
    shingle_shuffles = [
        keys for columns, keys in shuffles if re.search(r"\bshingles#", columns)
    ]
    assert (
        len(text_shuffles) == 1
        and shingle_shuffles
        and all("tile#" in keys for keys in shingle_shuffles)
    )
    assert not spark.catalog.listTables(pattern="headway_scratch*")


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = make_adversarial_rows()
    clusters = {frozenset(cluster) for cluster in cluster_by_brute_force(rows)[1]}
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.dtypes == documents(spark, rows).dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(least_id(rows[member][0] for member in cluster),) for cluster in clusters],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_dedup(spark, sample_dir), queries_sql.NEAR_DEDUP, sample_dir
    )


def test_branch_collision_probability_matches_recall_assumption(monkeypatch):
    monkeypatch.setattr(shingles, "CELLS", 500_000)
    shingle_hashes = np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    multipliers = shingles.path_hash_multipliers(np.arange(3_000), 3, 3)
    collisions = shingles.child_nodes(
        shingle_hashes[:90], multipliers
    ) == shingles.child_nodes(shingle_hashes[10:], multipliers)
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.02)


def test_intersections_are_exact_across_chunks(monkeypatch):
    monkeypatch.setattr(shingles, "CELLS", 40)
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.unique(rng.integers(60, size=size, dtype=np.uint64))
        for size in range(1, 48, 8)
    ]
    sizes = shingles.intersection_sizes(shingle_sets, np.arange(3), np.arange(3, 6))
    assert sizes.tolist() == [
        [len(np.intersect1d(left, right)) for right in shingle_sets[3:]]
        for left in shingle_sets[:3]
    ]


def test_each_probe_member_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    members_df = spark.range(200).select(
        F.lit(0).alias("group"), "id", (F.col("id") < 50).alias("probe")
    )
    tiles_df = assign_tiles(members_df, F.lit(0.05))
    left_df, right_df = (
        tiles_df.filter(F.col(side)).select(*TILE_KEY, F.col("id").alias(side))
        for side in ("left", "right")
    )
    assert_rows_equal(
        left_df.join(right_df, list(TILE_KEY)).select("left", "right"),
        list(product(range(50), range(200))),
    )
    assert tiles_df.groupBy(*TILE_KEY).count().agg(F.max("count")).first()[0] < 70


def test_finds_components_of_path_and_star_graphs_across_chunks(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (1_000, node) for node in range(1_001, 1_200)
    ]
    with ScratchTables() as scratch:
        labels_df = find_connected_components(
            create_small_dataframe(spark, edges, record(src=LONG, dst=LONG)),
            scratch,
            chunk_links=100,
        )
        component_stats_df = (
            labels_df.groupBy("label")
            .agg(F.min("node"), F.max("node"), F.count("*"))
            .drop("label")
        )
        assert_rows_equal(component_stats_df, [(0, 300, 301), (1_000, 1_199, 200)])
