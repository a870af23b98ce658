"""Regex span extraction, using only native Spark expressions.

Spark returns matches but not their offsets. Splitting a text on the same pattern gives the gaps between matches,
and a running sum of gap and match lengths gives the offsets in code points. Texts are scanned once and never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.corpus import text_or_empty
from headway.sources.workspace import spool


class SpanPattern(NamedTuple):
    """A Java ``regex`` with no empty matches, and a ``needle`` substring of every match, used to prefilter texts."""

    regex: str
    needle: str = ""


def find_spans(
    docs: DataFrame,
    patterns: Mapping[str, SpanPattern],
    extra_cols: Sequence[Column] = (),
    context_chars: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return a row index (``serial``, ``doc_id``) and the leftmost non-overlapping matches of each pattern.

    A match has its row's ``serial`` and ``extra_cols``, its ``kind``, ``value``, ``start`` and exclusive ``end``,
    and the context ``before`` and ``after`` it, up to ``context_chars`` or the adjacent match of the same kind.
    """
    text = F.col("text")

    def extract_matches(pattern: SpanPattern) -> Column:
        return F.when(
            text.contains(pattern.needle),
            F.regexp_extract_all(text, F.lit(pattern.regex), 0),
        )

    def build_gap_struct(gap: Column) -> Column:
        context = F.left(gap, F.lit(context_chars)).alias("head"), F.right(
            gap, F.lit(context_chars)
        ).alias("tail")
        return F.struct(F.length(gap).alias("length"), *context)

    def build_kind_struct(kind: str) -> Column:
        gaps = F.transform(F.split(text, patterns[kind].regex), build_gap_struct).alias(
            "gaps"
        )
        return F.when(
            F.size(kind) > 0,
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("values"), gaps),
        )

    texts = docs.select(
        F.struct("doc_id", *extra_cols).alias("row"), text_or_empty().alias("text")
    )
    matched = texts.withColumns(
        {kind: extract_matches(pattern) for kind, pattern in patterns.items()}
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = spool(
        matched.select(
            row_id,
            "row",
            F.array_compact(F.array(*map(build_kind_struct, patterns))).alias("kinds"),
        )
    )

    next_gaps = F.slice("gaps", 2, F.size("values")).alias("following")
    by_kind = indexed.select("serial", "row", F.inline("kinds"))
    matches = by_kind.select(
        "serial", "row", "kind", F.posexplode(F.arrays_zip("values", "gaps", next_gaps))
    )
    value = F.col("col.values")
    end = F.sum(F.col("col.gaps.length") + F.length(value)).over(
        Window.partitionBy("serial", "kind").orderBy("pos")
    )
    spans = matches.filter(value.isNotNull()).select(
        "serial",
        "row.*",
        "kind",
        value.alias("value"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        F.col("col.gaps.tail").alias("before"),
        F.col("col.following.head").alias("after"),
    )
    return indexed.select("serial", "row.doc_id"), spans


def case_by_kind(cases: Mapping[str, Column], default: Column | None = None) -> Column:
    """Build a CASE expression that selects from ``cases`` by the span's ``kind``, falling back to ``default``."""
    (first_kind, value), *rest = cases.items()
    case_expr = F.when(F.col("kind") == first_kind, value)
    for kind, value in rest:
        case_expr = case_expr.when(F.col("kind") == kind, value)
    return case_expr.otherwise(default)


def aggregate_findings(
    doc_index: DataFrame, spans: DataFrame, *fields: str
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings`` (``start``, ``end``, ``kind``, ``fields``), sorted by position."""
    findings = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", *fields))
    ).alias("findings")
    joined = doc_index.join(spans.groupBy("serial").agg(findings), "serial", "left")
    return joined.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def format_spans(
    findings: Column, sort_keys: Callable[[Column], Sequence[Column]]
) -> Column:
    """Format ``findings`` as comma-separated ``kind:start:end`` entries, ordered by ``sort_keys``."""

    def to_sortable_label(span: Column) -> Column:
        label = F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string")
        )
        return F.struct(F.array(*sort_keys(span)).alias("keys"), label.alias("label"))

    return F.array_join(
        F.sort_array(F.transform(findings, to_sortable_label))["label"], ","
    )
