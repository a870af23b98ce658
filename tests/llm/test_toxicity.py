"""Test lattice decoding against a brute-force search, and toxicity scoring on unseen texts.

The insults and their obfuscated variants are synthetic test data.
"""

import math
import re
from itertools import groupby, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headway.llm import deobfuscation, queries
from headway.llm.corpus import read_corpus_table
from headway.llm.deobfuscation import (
    NUM_CONTEXTS,
    SYMBOLS,
    get_char_candidates,
    symbol_of,
)
from headway.llm.toxicity import fit_toxicity_model, score_toxicity
from headway.schemas import INT, LONG, record
from headway.sources.workspace import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "moron", "stupid", "loser"]


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, record(doc_id=LONG, toxic=INT))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {INSULTS[doc_id % 4]} {INSULTS[doc_id // 4 % 4]}",
        )
        for doc_id in range(40)
    ]
    rows += [(doc_id, generate_text(doc_id, 40)) for doc_id in range(40, 300)]
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(300)]
    rows += [
        (doc_id, f"{generate_text(400, 80, 'de')} idiot moron {doc_id}")
        for doc_id in range(400, 420)
    ]
    label_rows += [(doc_id, 1) for doc_id in range(400, 420)]
    label_rows += [(None, 1), (50, None), (1, 1), (999, 1), (10_000, 0)]
    return fit_toxicity_model(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("o01!.$t", max_size=5), min_size=1, max_size=4))
def test_decoding_finds_highest_scoring_path(model, segments):
    log_probabilities = model.characters.value
    decoded = deobfuscation._decode(pa.array(segments), log_probabilities).to_pylist()
    for segment, decoded_text in zip(segments, decoded, strict=True):
        run_lengths = [len(list(run)) for _, run in groupby(segment)]
        runs, scores = [
            length * bool(i) for length in run_lengths for i in range(length)
        ], {}
        separators = {
            match.start() + offset
            for match in re.finditer(r"(?=(.)(?!\1).\1)", segment)
            for offset in (0, 2)
        }
        for path in product(
            *(
                get_char_candidates(char, runs[i], i in separators)
                for i, char in enumerate(segment)
            )
        ):
            text = "".join(output for output, _ in path)
            score = sum(math.log(arc[1]) for arc in path)
            context = 0
            for symbol in map(symbol_of, text + " "):
                score += (
                    float(log_probabilities[context * SYMBOLS + symbol])
                    if context or symbol
                    else 0
                )
                context = (context * SYMBOLS + symbol) % NUM_CONTEXTS if symbol else 0
            scores[text] = max(score, scores.get(text, -math.inf))
        assert scores[decoded_text] == pytest.approx(max(scores.values()), abs=1e-3)


def test_restores_obfuscated_text(spark, model):
    obfuscated_texts = [
        "1D10T, m0r0n!",
        "i d i o t. m.o.r.o.n",
        "iiiidiooot mo-ron",
        "id*ot mоrоn",
    ]
    docs_df = documents(spark, list(enumerate(obfuscated_texts)))
    assert_rows_equal(
        docs_df.select(model.restore(F.col("text"))), [("idiot moron",)] * 4
    )


def test_split_words_are_merged_only_within_a_document(model):
    clean_text = generate_text(7, 40)
    cases = {
        "idi ot mor on": "idiot moron",
        "5tu p1d": "stupid",
        "the stu": "the stu",
        "pid": "pid",
        clean_text: clean_text,
    }
    words = deobfuscation.deobfuscate_words(
        pa.array(list(cases)), model.characters.value
    )
    decoded = pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.codes)
    ).to_pylist()
    assert list(map(" ".join, decoded)) == list(cases.values())


def test_detects_obfuscated_insults_anywhere_in_a_document(spark, model):
    texts = [
        generate_text(500, 40),
        f"{generate_text(501, 40)} $tup1d l o s e r",
        f"{generate_text(502, 30_000)} 1d10t mooooron l0s3r 5tup1d",
    ]
    result_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    assert_rows_equal(result_df.drop("score"), [(0, 0), (1, 1), (2, 1)])


def test_toxic_near_duplicates_do_not_bias_benign_words(spark, model):
    assert_rows_equal(
        score_toxicity(
            documents(spark, [(1, generate_text(400, 80, "de"))]), model
        ).drop("score"),
        [(1, 0)],
    )


def test_edge_case_rows_are_scored_non_toxic(spark, model):
    rows = make_edge_case_rows() + [(1, "a1" * 50_000), (2, "x " * 5_000)]
    result_df = score_toxicity(documents(spark, rows), model)
    predictions_df = result_df.select(
        "doc_id", F.col("score").between(0, 0.1), "predicted"
    )
    assert_rows_equal(predictions_df, [(row[0], True, 0) for row in rows])


def test_model_without_labels_returns_neutral_scores(spark):
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, "thing"), (2, None)]), untrained_model),
        [(1, 0.5, 0), (2, 0.5, 0)],
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    joined_df = queries.toxicity(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        joined_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02
