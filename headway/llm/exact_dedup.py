"""Exact deduplication by progressive refinement, using only Spark expressions.

Documents are grouped by length, then by prefix hash. The full text is hashed only for documents that match
on both. Every grouping is an aggregation, so partial aggregation shrinks large duplicate groups before
the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.corpus import text_or_empty
from headway.llm.sieve import flag_bloom_matches
from headway.operators.merging import join_summary, get_latest_per_key
from headway.sources.workspace import ScratchTables, spool

PREFIX_CHARS = 512


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[Column] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group identical texts and return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns.

    Among identical texts of any length, the row with the largest id is kept. Null text is treated as empty,
    and null ids sort lowest. Duplicate rows are all counted and returned, but exactly one row per group is
    marked ``kept``. Other columns are ignored, and empty input produces empty output.
    """
    flagged_df = _flag_duplicate_candidates(
        docs, F.struct("doc_id", *carry), prefix_chars
    )
    digest = F.when(F.col("suspect"), _text_digest()).alias("digest")
    hashed_df = spool(
        flagged_df.select(
            "row", digest, F.monotonically_increasing_id().alias("serial")
        )
    )
    sort_key = F.struct(F.col("row.doc_id"), "serial")
    candidates = hashed_df.filter(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    unique_df = hashed_df.filter(F.col("digest").isNull()).withColumns(
        {"winner": sort_key, "group_size": F.lit(1).cast("long")}
    )
    return unique_df.unionByName(join_summary(candidates, groups, ["digest"])).select(
        "row.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.serial") == F.col("serial")).alias("kept"),
        *(F.col("row")[name].alias(name) for name in docs.select(*carry).columns),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns. Only duplicate candidates are shuffled."""
    flagged_df = _flag_duplicate_candidates(docs, F.struct("*"), prefix_chars)
    candidates = flagged_df.filter("suspect").select(
        _text_digest().alias("digest"), "row"
    )
    tie_breaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated_df = get_latest_per_key(
        candidates, ["digest"], [F.col("row.doc_id"), tie_breaker]
    )
    return (
        flagged_df.filter(~F.col("suspect"))
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _flag_duplicate_candidates(
    docs: DataFrame, row: Column, prefix_chars: int
) -> DataFrame:
    """Return each ``row`` and its ``text``, flagged as ``suspect`` unless its length or prefix proves it unique."""
    text = text_or_empty()
    length_hash = F.xxhash64(F.octet_length(text)).alias("length")
    prefix_hash = F.xxhash64(
        F.octet_length(text), F.substring(text, 1, prefix_chars)
    ).alias("prefix")
    with ScratchTables() as scratch:
        keys = scratch.store(docs.select(length_hash, prefix_hash))
        length_matches = flag_bloom_matches(
            keys, _find_duplicate_keys(keys, "length"), "length"
        ).filter("suspect")
        duplicate_prefixes = spool(_find_duplicate_keys(length_matches, "prefix"))
    return flag_bloom_matches(
        docs.select(row.alias("row"), text.alias("text"), prefix_hash),
        duplicate_prefixes,
        "prefix",
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)
