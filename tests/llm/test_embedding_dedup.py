"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from headway.llm import queries, queries_sql
from headway.llm.binary_codes import (
    compute_error_bounds,
    estimate_cosines,
    quantize,
    quantize_queries,
    random_rotation,
)
from headway.llm.embedding_dedup import find_embedding_duplicates
from headway.schemas import DOUBLE, INT, LONG, record
from headway.sources.workspace import create_small_dataframe
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.samples import components, least_id, with_conflicting_columns

EMBEDDING = record(vec_id=LONG, embedding=ArrayType(DOUBLE), label=INT)


def make_adversarial_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 32))
    vectors = [centroids[i % 6] + rng.normal(0, 0.14, 32) for i in range(240)]
    vectors += list(rng.normal(size=(99, 32)))
    rows = [
        (i, vector.tolist(), i % 5 // 4)
        for i, vector in enumerate(vectors + [vectors[0]] * 60)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(500 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    low_dim_vectors = [
        [1.0, 2.0],
        [1e200, 2e200],
        [1e-200, 2e-200],
        [-1.0, -2.0],
        [1.0, 2.0, 0.0],
        [3.0],
        [4.0],
        [-4.0],
    ]
    rows += [(600 + i, vector, 0) for i, vector in enumerate(low_dim_vectors)]
    return (
        rows
        + [(700, [1.0, 2.0], None), (701, [1.0, 2.0], None), (None, [2.0, 4.0], 0)]
        + [(702, [5.0, 1.0], 0)] * 2
    )


def normalize_vector(vector: list | None) -> np.ndarray | None:
    is_valid = vector and None not in vector and 0 < math.hypot(*vector) < math.inf
    return np.array(vector) / math.hypot(*vector) if is_valid else None


@pytest.mark.parametrize(
    "bucket_vectors", [1_024, 16], ids=["one bucket", "many tables and tiles"]
)
def test_edges_and_components_match_brute_force(spark, bucket_vectors):
    rows = make_adversarial_rows()
    unit_vectors = {
        i: vector
        for i, row in enumerate(rows)
        if row[2] is not None and (vector := normalize_vector(row[1])) is not None
    }
    candidates = [
        (a, b)
        for a, b in permutations(unit_vectors, 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [(a, b) for a, b in candidates if unit_vectors[a] @ unit_vectors[b] >= 0.98]
    expected = []
    for i, component in enumerate(components(len(rows), edges)):
        component_id = least_id(rows[member][0] for member in component)
        expected.append(
            (
                rows[i][0],
                sum(a == i for a, _ in edges),
                component_id,
                rows[i][0] == component_id,
            )
        )
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, EMBEDDING).repartition(3)
    )
    assert_rows_equal(
        find_embedding_duplicates(embeddings_df, bucket_vectors=bucket_vectors),
        expected,
    )


def test_small_file_with_many_vectors_stays_within_broadcast_limit(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "embeddings")
    num_pairs = 15_000
    session.conf.set("spark.sql.maxBroadcastTableSize", "2m")
    signs = np.random.default_rng(0).choice([-1.0, 1.0], size=(num_pairs, 48))
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.concatenate([signs, 2 * signs]).tolist())
    ]
    create_small_dataframe(session, rows, EMBEDDING).write.parquet(path)
    expected = [
        (vec_id, 1, vec_id % num_pairs, vec_id < num_pairs)
        for vec_id in range(2 * num_pairs)
    ]
    assert_rows_equal(find_embedding_duplicates(session.read.parquet(path)), expected)


def test_results_unchanged_when_labels_and_skewed_buckets_exceed_broadcast_limit(
    spark, monkeypatch
):
    embeddings_df = create_small_dataframe(spark, make_adversarial_rows(), EMBEDDING)
    expected_df = find_embedding_duplicates(embeddings_df, bucket_vectors=16)
    monkeypatch.setattr("headway.llm.embedding_dedup.MAX_BROADCAST_ROWS", 0)
    assert_rows_equal(
        find_embedding_duplicates(embeddings_df, bucket_vectors=16), expected_df
    )


def test_identical_vectors_match_only_within_same_label(spark):
    embeddings_df = create_small_dataframe(
        spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], EMBEDDING
    )
    assert_rows_equal(
        find_embedding_duplicates(embeddings_df),
        [(1, 0, 1, True), (2, 1, 2, True), (3, 1, 2, False)],
    )


def test_cosine_estimates_are_unbiased_and_error_bounds_exclude_unrelated_vectors():
    vectors = np.eye(64, dtype=np.float32)[:3]
    errors = []
    vectors[1, :2] = 0.98, math.sqrt(1 - 0.98**2)
    for seed in range(300):
        rotated = vectors @ random_rotation(64, seed)
        (codes, factors), (levels, steps) = quantize(rotated[:1]), quantize_queries(
            rotated[1:], seed
        )
        similar_cosine, unrelated_cosine = estimate_cosines(
            levels, steps, codes, factors, 64
        )[:, 0]
        (error_bound,) = compute_error_bounds(steps.max(), factors, 64, 0.98)
        assert unrelated_cosine < 0.98 - error_bound < similar_cosine
        errors.append(similar_cosine - 0.98)
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            create_small_dataframe(spark, [], EMBEDDING)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.embedding_dedup(spark, sample_dir),
        queries_sql.EMBEDDING_DEDUP,
        sample_dir,
    )
