"""Jobs that build, validate and inspect the bronze, silver and gold layers of station events."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headway.functions.times import utc_date
from headway.operators import quality, station_events
from headway.schemas import STATION_EVENT
from headway.sources.channels import Channel, publish, read_messages
from headway.sources.layers import validate_paths, replace_layer
from headway.sources.workspace import create_small_dataframe

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


class QualityError(RuntimeError):
    """Raised when data fails a strict quality check."""


def preview_layer(
    spark: SparkSession, path: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a limited number of rows from a layer, in no guaranteed order."""
    validate_paths(spark, layer=path)
    return spark.read.parquet(path).limit(rows)


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Overwrite silver with the bronze rows, removing duplicates caused by retries."""
    validate_paths(spark, bronze=bronze_path, silver=silver_path)
    return replace_layer(
        station_events.deduplicate_events(spark.read.parquet(bronze_path)), silver_path
    )


def run_quality_suite(
    name: str, rows: DataFrame, rules: Sequence[quality.Rule], strict: bool = False
) -> DataFrame:
    """Validate ``rows``, log the outcome and return the report. Failures raise `QualityError` only if ``strict``."""
    report = quality.evaluate(rows, rules)
    results = report.collect()
    failed_rules = [
        f"{result.rule} ({result.column_name})"
        for result in results
        if not result.success
    ]
    if not failed_rules:
        log.info("The %s suite passed", name)
    else:
        log.warning("The %s suite failed: %s", name, "; ".join(failed_rules))
        if strict:
            raise QualityError(f"The {name} suite failed: {'; '.join(failed_rules)}")
    return create_small_dataframe(rows.sparkSession, results, report.schema)


def validate_silver(
    spark: SparkSession, silver_path: str, strict: bool = False
) -> DataFrame:
    """Validate silver against its quality rules and report the result of each, without modifying the data."""
    validate_paths(spark, silver=silver_path)
    return run_quality_suite(
        "silver", spark.read.parquet(silver_path), quality.silver_rules(), strict
    )


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Overwrite gold with the mean delay and event count for each station in silver."""
    validate_paths(spark, silver=silver_path, gold=gold_path)
    return replace_layer(
        station_events.compute_station_metrics(spark.read.parquet(silver_path)),
        gold_path,
    )


def check_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Log the schema and sample rows of a gold table, and return its row count per station."""
    validate_paths(spark, gold=gold_path)
    gold = spark.read.parquet(gold_path)
    sample = "\n".join(str(row.asDict()) for row in gold.take(PREVIEW_ROWS))
    log.info("Gold at %s:\n%s%s", gold_path, gold.schema.treeString(), sample)
    counts = station_events.count_rows_per_station(gold)
    if duplicate_station_count := counts.filter(F.col("row_count") > 1).count():
        log.warning(
            "%d stations stand more than once in %s", duplicate_station_count, gold_path
        )
    return counts


def refresh_layers(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    strict: bool = False,
) -> DataFrame:
    """Run the hourly refresh: rebuild silver, validate it, rebuild gold and check gold.

    Each stage overwrites its output from the upstream layer, so the refresh is safe to rerun after a failure.
    Validation is report-only unless ``strict`` is set. Returns gold with the results of both checks.
    """
    validate_paths(spark, bronze=bronze_path, silver=silver_path, gold=gold_path)
    build_silver(spark, bronze_path, silver_path)
    report = validate_silver(spark, silver_path, strict).collect()
    gold = build_gold(spark, silver_path, gold_path)
    counts = check_gold(spark, gold_path).withColumnRenamed("row_count", "gold_rows")
    return gold.join(counts, "station", "left").withColumns(
        {
            "unexpected_rows": F.lit(
                sum(result.unexpected_rows or 0 for result in report)
            ).cast("long"),
            "suite_success": F.lit(all(result.success for result in report)),
        }
    )


def refresh_with_quarantine(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Refresh the layers, quarantining rows that violate a quality rule and excluding them from gold.

    With ``strict``, any violation fails the job before gold is written. Returns each station's gold
    metrics with its ``quarantined`` row count.
    """
    validate_paths(
        spark,
        bronze=bronze_path,
        silver=silver_path,
        gold=gold_path,
        quarantine=quarantine_path,
    )
    silver = build_silver(spark, bronze_path, silver_path)
    valid, invalid = quality.split_by_rules(silver, quality.silver_rules())
    quarantine = replace_layer(invalid, quarantine_path)
    if strict:
        validate_silver(spark, silver_path, strict=True)
    gold = replace_layer(station_events.compute_station_metrics(valid), gold_path)
    quarantine_counts = quarantine.groupBy("station").agg(
        F.count("*").alias("quarantined")
    )
    return gold.join(quarantine_counts, "station", "full").fillna(
        0, ["num_events", "quarantined"]
    )


def rebuild_layers(
    spark: SparkSession,
    source: Channel | str,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
) -> DataFrame:
    """Rebuild all three layers from the station topic and return gold. Bronze must not be a streaming sink."""
    validate_paths(spark, bronze=bronze_path, silver=silver_path, gold=gold_path)
    replace_layer(
        station_events.extract_accepted_events(read_messages(spark, source)),
        bronze_path,
    )
    build_silver(spark, bronze_path, silver_path)
    validate_silver(spark, silver_path)
    return build_gold(spark, silver_path, gold_path)


def keep_rejected_messages(
    spark: SparkSession, source: Channel | str, dead_letter_path: str
) -> DataFrame:
    """Overwrite the dead-letter table with station messages rejected at ingestion, including payload and reason."""
    validate_paths(spark, dead_letter=dead_letter_path)
    return replace_layer(
        station_events.extract_rejected_messages(read_messages(spark, source)),
        dead_letter_path,
    )


def publish_events(
    spark: SparkSession, layer_path: str, destination: Channel | str
) -> int:
    """Replay bronze or silver events to a topic as unkeyed JSON messages, and return the message count."""
    validate_paths(spark, layer=layer_path)
    return publish(
        station_events.to_messages(spark.read.parquet(layer_path)), destination
    )


def compact_bronze(
    spark: SparkSession, bronze_path: str, compacted_path: str
) -> DataFrame:
    """Overwrite a compacted copy of bronze, with a few large files per event date, and return its manifest.

    Raises `QualityError` if the copy's row count or checksum differs from the source. Bronze is not modified.
    """
    validate_paths(spark, bronze=bronze_path, compacted=compacted_path)
    bronze = spark.read.schema(STATION_EVENT).parquet(bronze_path)
    compacted = replace_layer(
        bronze.withColumn("event_date", utc_date("event_time")),
        compacted_path,
        ["event_date"],
    )
    source_fingerprint = _compute_fingerprint(bronze)
    target_fingerprint = _compute_fingerprint(compacted)
    if source_fingerprint != target_fingerprint:
        raise QualityError(
            f"Compaction read {source_fingerprint} but wrote {target_fingerprint}"
        )
    return _build_manifest(compacted)


def _compute_fingerprint(events: DataFrame) -> Row:
    checksum = F.sum(F.hash(*STATION_EVENT.names).cast("decimal(10,0)"))
    return events.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()


def _build_manifest(compacted: DataFrame) -> DataFrame:
    return (
        compacted.groupBy(
            "event_date", "station", F.col("_metadata.file_name").alias("file")
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("delay_minutes").alias("delay"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("station").alias("stations"),
            F.sum("delay").alias("delay_sum"),
            F.min("earliest").alias("first_timestamp"),
            F.max("latest").alias("last_timestamp"),
            F.count_distinct("file").alias("file_count"),
        )
    )
