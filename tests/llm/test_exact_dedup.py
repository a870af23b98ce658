"""Tests for exact deduplication against a pure-Python reference that groups by text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from headway.llm import queries, queries_sql, sieve
from headway.llm.exact_dedup import (
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.samples import documents, make_edge_case_rows, has_no_python_udfs

ROWS = make_edge_case_rows() + [
    (1, "x" * 900 + "a"),
    (2, "x" * 900 + "b"),
    (3, "x" * 900 + "a"),
    (None, "x" * 900 + "a"),
]
ROWS += [(100 + i, "a popular text") for i in range(300)]


def expected() -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids_by_text[text or ""].append(doc_id)
    ranked_groups = [
        sorted(ids, key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for ids in ids_by_text.values()
    ]
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "slot_bits", [sieve.SLOT_BITS, 1], ids=["roomy filter", "crowded filter"]
)
def test_keeps_one_row_per_distinct_text(spark, monkeypatch, slot_bits):
    monkeypatch.setattr(sieve, "SLOT_BITS", slot_bits)
    result_df = find_exact_duplicates(documents(spark, ROWS))
    assert_rows_equal(result_df, expected())
    assert has_no_python_udfs(result_df)


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "suspect"),
        [(row[0], "extra") for row in expected() if row[3]],
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    docs_df = documents(spark, [(1, "abc1"), (2, "abc2"), (3, "xyz1"), (4, "abc12")])
    assert_rows_equal(
        _flag_duplicate_candidates(docs_df, F.col("doc_id"), 3)
        .filter("suspect")
        .select("row"),
        [(1,), (2,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), queries_sql.EXACT_DEDUP, sample_dir
    )
