"""Secrets and personal data against Python's regular expressions.

Every credential, name, address and number here is made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.llm import queries
from headway.llm.corpus import read_corpus_table
from headway.llm.pii import estimate_accuracies, find_personal_data
from headway.llm.secret_scan import scan_secrets
from tests.comparing import assert_rows_equal, records
from tests.llm.samples import documents, make_edge_case_rows, has_no_python_udfs


def extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def is_card(match: re.Match) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (i % 2 + 1), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

SECRET_FRAGMENTS = (
    'token|API_KEY|Secret|=| : |"| |😀|\n|abc|0123456789ab|AKIA|QWERTY12'.split("|")
)
PII_FRAGMENTS = "a|@|@b.c|_|.|-| |😀|+|1|0255|1.2.3|4111 1111 |1111 1111|(555)".split(
    "|"
)


def generate_fuzz_rows(fragments: list[str]) -> list[tuple]:
    return [
        (20_000 + seed, "".join(random.Random(seed).choices(fragments, k=60)))
        for seed in range(400)
    ]


def compute_expected_report(
    rows: list[tuple], rules: dict, sort_by_start: bool
) -> list[tuple]:
    report = []
    for doc_id, text, *_ in rows:
        matches = [
            (kind, match)
            for kind in rules
            for match in re.finditer(rules[kind][0], text or "")
        ]
        spans = [
            (kind, *match.span()) for kind, match in matches if rules[kind][1](match)
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(spans, key=lambda span: span[1] * sort_by_start)
        )
        counts = (sum(span[0] == kind for span in spans) for kind in rules)
        report.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    return report


@pytest.mark.parametrize(
    ("query", "kinds", "parts", "by_start"),
    [
        (queries.secrets, SECRET_RULES, SECRET_FRAGMENTS, True),
        (queries.personal_data, PII_RULES, PII_FRAGMENTS, False),
    ],
    ids=["secrets", "personal data"],
)
def test_base_spans_match_regex_reference(
    spark, sample_dir, tmp_path, query, kinds, parts, by_start
):
    sample_rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = (
        make_edge_case_rows()
        + generate_fuzz_rows(parts)
        + [tuple(row) for row in sample_rows]
    )
    rows += [(30_000, "token=abcdef a@b.c 1.2.3.4, " * 3_000)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = query(spark, str(tmp_path))
    expected = compute_expected_report(rows, kinds, by_start)
    assert all(any(row[i] for row in expected) for i in range(1, len(kinds) + 1))
    assert_rows_equal(
        result_df.select("doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256"),
        expected,
    )
    assert (
        result_df.filter("doc_id < 20000")
        .filter(F.sha2("spans", 256) != F.col("base_sha256"))
        .isEmpty()
    )
    assert has_no_python_udfs(result_df)


@pytest.mark.parametrize("scan", [scan_secrets, find_personal_data])
def test_empty_input_returns_no_rows(spark, scan):
    assert scan(documents(spark, [])).collect() == []


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "7" * 200_000,
        "z" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "1 " * 100_000,
        "+1" + " " * 200_000,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    for scan, expected in [
        (scan_secrets, (0, "hex", 200_000)),
        (find_personal_data, (2, "email", 200_003)),
    ]:
        assert_rows_equal(
            scan(docs_df)
            .select("doc_id", F.inline("findings"))
            .select("doc_id", "kind", "end"),
            [expected],
        )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_" + "Tq7Lm2Vx9Rb4Kw8Zn3Hs6"
    live_token = "ghp_" + "Yd5Pj1Gc8Nu3Wf7Xk2Mv9"
    rows = [
        (doc_id, f"use {example_token}", "en", owner)
        for doc_id, owner in enumerate(["a", "b", None])
    ]
    rows += [
        (doc_id, f"{live_token} {live_token}", "en", "a") for doc_id in (3, 4, 5, 5)
    ]
    rows += [(6, "token: changeme", "en", "a")]
    findings_df = scan_secrets(documents(spark, rows)).select(
        "doc_id", F.inline("findings")
    )
    expected = [(doc_id, 3, 3, "example") for doc_id in range(3)] + [
        (6, 1, 1, "placeholder")
    ]
    expected += [(doc_id, 1, 3, "live") for doc_id in (3, 4, 5, 5)] * 2
    assert_rows_equal(
        findings_df.select("doc_id", "owners", "repositories", "verdict"), expected
    )


def test_estimates_accuracies_from_vote_agreement_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.8, 0.7, 0.9]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = rng.choice([1, -1])
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.7) for vote in votes)] += 1
    assert estimate_accuracies(pattern_counts, 4) == pytest.approx(accuracies, abs=0.02)


def test_classifier_detects_pii_spans_without_false_positives(spark):
    pii_by_text = {
        "Dear Maria Zoltberg, thanks": "Maria Zoltberg",
        "we asked Dr. Quill Harbinth about it": "Quill Harbinth",
        "please call (212) 555-0147 today": "(212) 555-0147",
        "my ssn is 219-09-9999": "219-09-9999",
        "she lives at 12 Wren Hollow Road now": "12 Wren Hollow Road",
        "he was born 1984-02-29": "1984-02-29",
        "call +1 (212) 555-0147 today": "+1 (212) 555-0147",
    }
    non_pii_texts = [
        "under the Apache License",
        "it rained on 2020-05-01",
        "The The",
        "order 1234567890123",
    ]
    non_pii_texts += ["Green Tea is hot"]
    texts = [*pii_by_text, *non_pii_texts]
    findings = records(
        find_personal_data(documents(spark, list(enumerate(texts)))).select(
            "doc_id", F.inline("findings")
        )
    )
    spans = [
        (texts[row["doc_id"]], texts[row["doc_id"]][row["start"] : row["end"]])
        for row in findings
    ]
    assert sorted(spans) == sorted(pii_by_text.items())
