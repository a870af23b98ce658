"""Tests for source mixing by weighted fair queueing, against hand-computed targets and a pure-Python replay."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.llm.mixing import round_robin_weights, plan_mix
from headway.llm.running_totals import with_exclusive_running_totals
from headway.session import use_default_settings
from headway.sources.workspace import ScratchTables
from tests.comparing import assert_rows_equal, records
from tests.llm.samples import documents, make_edge_case_rows, generate_text, tokenize


def test_running_totals_span_range_partitions(spark):
    df = spark.range(1_000, numPartitions=3)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with use_default_settings(spark, no_coalesce_conf), ScratchTables() as scratch:
        totals_df = with_exclusive_running_totals(
            df, ["id"], {"earlier": F.col("id")}, scratch
        )
        assert_rows_equal(totals_df, [(i, i * (i - 1) // 2) for i in range(1_000)])


def test_unused_quota_of_small_sources_is_redistributed_by_weight(spark):
    # "B", "a", "é" and null get weights 5, 2, 1 and 5. Of the 3,000-word budget, "B" is capped at 300, then null at 1,500.
    sources = ["B"] * 10 + ["a"] * 90 + ["é"] * 150 + [None] * 50
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mix = plan_mix(docs_df, round_robin_weights(5, 2, 1))
    assert Counter(row.source for row in mix.apply(docs_df).collect()[:26]) == {
        "B": 10,
        "a": 4,
        "é": 2,
        None: 10,
    }
    report_df = mix.report()
    totals_df = report_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    expected_capped = [("B", 100, 300.0, 300, 3, 3), (None, 500, 1500.0, 1500, 3, 3)]
    assert_rows_equal(
        totals_df,
        expected_capped + [("a", 900, 800.0, 800, 0, 1), ("é", 1500, 400.0, 400, 0, 1)],
    )


def test_edge_case_rows_are_scheduled_by_finish_time(spark):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 20 * doc_id), "en", "abc"[doc_id % 3])
        for doc_id in range(90)
    ]
    docs_df = documents(spark, rows)
    weights = {"a": 5, "b": 2, "c": 1, "odd": 5, None: 2}
    mix = plan_mix(docs_df, round_robin_weights(5, 2, 1))
    words_by_source = Counter()
    position = 0
    virtual_time = 0.0
    for entry in records(mix.schedule.orderBy("position", "size")):
        words_by_source[entry["source"]] += entry["size"]
        assert (
            entry["position"] == position
            and entry["finish"]
            == words_by_source[entry["source"]] / weights[entry["source"]]
        )
        assert entry["finish"] >= virtual_time
        position = position + entry["size"]
        virtual_time = entry["finish"]
    assert 0 < position <= sum(len(tokenize(row[1])) for row in rows)

    report = records(mix.report())
    assert_rows_equal(
        [(row["doc_id"], row["size"]) for row in report],
        [(row[0], len(tokenize(row[1]))) for row in rows],
    )
    assert {
        source: sum(row["taken"] for row in report if row["source"] == source)
        for source in words_by_source
    } == words_by_source
    assert_rows_equal(
        mix.apply(docs_df).select("doc_id"),
        [(row["doc_id"],) for row in report for _ in range(row["copies"])],
    )
    assert mix.apply(docs_df).dtypes == docs_df.dtypes
    assert_rows_equal(
        plan_mix(
            documents(spark, rows[::-1]).repartition(5), round_robin_weights(5, 2, 1)
        ).report(),
        report,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_plan_mix_handles_empty_corpus(spark, rows):
    report_df = plan_mix(documents(spark, rows), round_robin_weights(1)).report()
    assert_rows_equal(
        report_df.drop("copies", "source"), [(1, 0, 0, 0.0, 0)] * len(rows)
    )
