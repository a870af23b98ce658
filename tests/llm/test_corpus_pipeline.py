"""Tests for the corpus pipeline stages, run individually and in sequence."""

from collections import Counter

import pytest

import corpus_pipeline
from headway.llm.corpus import DOCUMENT_COLUMNS
from headway.sources.workspace import spool
from tests.llm.samples import SYLLABLES, documents, make_edge_case_rows, generate_text


def test_chained_stages_produce_expected_documents(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang, lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(100, *rows[0][1:]), (101, rows[1][1] + " thing", *rows[1][2:])]
    rows += [
        row for row in make_edge_case_rows() if row[0] not in (10_004, 10_005, 10_006)
    ]
    docs_df, id_counts = documents(spark, rows), [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spool(stage(spark, docs_df, str(tmp_path)))
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    input_ids, after_language_id, after_exact_dedup, after_near_dedup, after_mix = (
        id_counts
    )
    assert input_ids - after_language_id == Counter(
        [10_000, 10_001, 10_002, 10_003, None]
    )
    assert after_language_id - after_exact_dedup == Counter([0, 10_020, 10_020])
    assert after_exact_dedup - after_near_dedup == Counter([101])
    assert set(after_mix) <= set(after_near_dedup) and after_mix[3] == 3
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == after_mix
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.language_id, [10_000, 10_001, 10_002, 10_003, None]),
        (corpus_pipeline.exact_dedup, [10_000, 10_020, 10_020, None]),
        (corpus_pipeline.near_dedup, [10_005, 10_020, 10_020]),
    ],
)
def test_filter_stages_drop_expected_edge_case_rows(spark, tmp_path, stage, dropped):
    retained_rows = stage(
        spark, documents(spark, make_edge_case_rows()), str(tmp_path)
    ).collect()
    assert Counter(row.doc_id for row in retained_rows) == Counter(
        row[0] for row in make_edge_case_rows()
    ) - Counter(dropped)
    assert {row[:4] for row in retained_rows} <= set(make_edge_case_rows())


def test_source_mix_upsamples_small_source_three_times(spark, tmp_path):
    mixed_rows = corpus_pipeline.source_mix(
        spark, documents(spark, make_edge_case_rows()), str(tmp_path)
    ).collect()
    input_counts = Counter(make_edge_case_rows())
    output_counts = Counter(row[:4] for row in mixed_rows)
    assert all(
        count in (input_counts[row], 2 * input_counts[row], 3 * input_counts[row])
        for row, count in output_counts.items()
    )
    assert [output_counts[row] for row in input_counts if row[3] is None] == [3, 3, 3]


def test_sequence_packing_includes_every_edge_case_row(spark, tmp_path):
    packed_rows = corpus_pipeline.sequence_packing(
        spark, documents(spark, make_edge_case_rows()), str(tmp_path)
    ).collect()
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert {
        row.doc_id for row in packed_rows if row.piece == 0 and row.length == 1
    } == {10_000, 10_001, 10_002, None}
    assert {row.doc_id for row in packed_rows if row.piece > 0} == {10_007}


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
