"""Secret scanning that separates copied examples from live credentials by ownership, using only Spark expressions.

A value shared by many owners is assumed to come from documentation or a template. A random-looking value with a
single owner is probably live, however many repositories contain it. Values are compared by their SHA-256, and
raw values are never included in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.spans import SpanPattern, case_by_kind, find_spans, aggregate_findings
from headway.operators.merging import join_summary
from headway.sources.workspace import spool

# Well-known secret formats that are reported regardless of ownership.
BASE_PATTERNS = {
    "assign": SpanPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": SpanPattern("AKIA[A-Z0-9]{16,}", "AKIA"),
    "hex": SpanPattern("[0-9a-f]{24,}"),
}

FURTHER_PATTERNS = {
    "vendor": SpanPattern(
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_)[A-Za-z0-9_-]{20,}"
    ),
    "jwt": SpanPattern(r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", ".eyJ"),
    "bearer": SpanPattern(r"Bearer ([\w.~+/=-]{20,})", "Bearer "),
    "url_password": SpanPattern(r"://[^\s/:@]++:([^\s/@]{6,}+)@", "://"),
    "private_key": SpanPattern(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,}+)",
        "PRIVATE KEY",
    ),
}

# The capture group containing the secret, for patterns where it is not the whole match.
SECRET_GROUPS = {"assign": 2, "bearer": 1, "url_password": 1, "private_key": 1}
MIN_SECRET_CHARS = 6

# Words and character sequences that mark a value as a placeholder.
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|xxxxx|123456"
MIN_DISTINCT_CHARS = 6

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 20


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    example_repositories: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Scan each row for secrets and return its ``doc_id`` and an array of ``findings`` sorted by position.

    A finding has ``start``, ``end``, ``kind``, a ``base`` kind flag, the ``fingerprint`` of its value, the value's
    distinct ``owners`` and ``repositories`` counts across ``docs``, and a ``verdict``. The verdict is ``example``
    with at least ``example_owners`` owners, or at least two owners and ``example_repositories`` repositories;
    otherwise ``placeholder`` for dummy values and ``live`` for the rest. ``owner`` and ``repository`` are column names.

    Texts are scanned in full; null or empty texts have no findings. Findings of different kinds may overlap.
    Null counts as one owner or repository, and null ids are preserved. Duplicate rows get the same findings
    and do not inflate the counts. Other columns are ignored, and empty input produces empty output.
    """
    patterns = BASE_PATTERNS | FURTHER_PATTERNS
    secret = F.col("secret")
    doc_index, spans = find_spans(
        docs,
        patterns,
        [F.col(owner).alias("owner"), F.col(repository).alias("repository")],
    )
    captures = {
        kind: F.regexp_extract("value", patterns[kind].regex, group)
        for kind, group in SECRET_GROUPS.items()
    }
    spans = spans.withColumn("secret", case_by_kind(captures, F.col("value"))).filter(
        F.length(secret) >= MIN_SECRET_CHARS
    )
    is_placeholder = secret.rlike(PLACEHOLDER_PATTERN) | (
        F.size(F.array_distinct(F.split(secret, ""))) < MIN_DISTINCT_CHARS
    )
    hashed = spans.withColumns(
        {"fingerprint": F.sha2(secret, 256), "made_up": is_placeholder}
    )
    candidates = spool(hashed.drop("value", "secret", "before", "after"))

    n_owners = F.col("owners")
    n_repositories = F.col("repositories")
    is_example = (n_owners >= example_owners) | (n_owners > 1) & (
        n_repositories >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("made_up"), "placeholder")
        .otherwise("live")
    )
    findings = join_summary(
        candidates, count_owners_and_repositories(candidates), ["fingerprint"]
    )
    findings = findings.withColumns(
        {"base": F.col("kind").isin(*BASE_PATTERNS), "verdict": verdict}
    )
    return aggregate_findings(
        doc_index, findings, "base", "fingerprint", "owners", "repositories", "verdict"
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``owners`` and ``repositories`` per ``fingerprint`` with a multi-stage aggregation.

    Each stage uses partial aggregation, so the rows of a hot key never all land in one task.
    """
    repos_per_owner = (
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
    )
    return repos_per_owner.groupBy("fingerprint").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
