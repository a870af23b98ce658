"""Incremental loads that update silver, station gold and route features without a full rebuild."""

import datetime as dt
import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import schemas
from headway.functions.columns import build_range_filter
from headway.functions.times import parse_instant, utc_date
from headway.operators import route_features, station_events
from headway.operators.event_validation import extract_valid_events
from headway.operators.message_repair import classify_recovery_outcomes, repair_messages
from headway.schemas import (
    LONG,
    MESSAGE_KEY,
    STATION_EVENT,
    STATION_EVENT_KEY,
    TEXT,
    TIME,
    record,
)
from headway.sources.channels import Channel, read_messages
from headway.sources.layers import (
    validate_paths,
    read_layer,
    replace_layer,
    replace_partitions,
)
from headway.sources.partitioned import (
    MergeOnReadTable,
    InsertOnlyTable,
    PartitionedTable,
    partition_by_timestamp_day,
    partition_by_day,
    single_partition,
)
from headway.sources.workspace import cached, scratch_folder, spool

log = logging.getLogger(__name__)

STATION_TOTALS_SCHEMA = record(
    station=TEXT, total_delay=LONG, events=LONG, last_event_time=TIME
)


def silver_table(spark: SparkSession, path: str) -> InsertOnlyTable:
    """Return the incremental silver table, partitioned by day.

    Duplicates share a ``timestamp``, so each load only needs to check its own time range for them.
    """
    return InsertOnlyTable(
        spark, path, STATION_EVENT, partition_by_timestamp_day("timestamp")
    )


def gold_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the merge-on-read station gold table, which stores the totals added by each load."""
    return MergeOnReadTable(
        spark,
        path,
        STATION_TOTALS_SCHEMA,
        single_partition(),
        ["station"],
        station_events.sum_station_totals,
    )


def seed_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> None:
    """Initialize an incremental silver table from deduplicated bronze rows."""
    validate_paths(spark, bronze=bronze_path, silver=silver_path)
    silver_table(spark, silver_path).insert_unseen(
        spark.read.parquet(bronze_path), STATION_EVENT_KEY, "seed"
    )


def merge_into_silver(
    spark: SparkSession, source: Channel | str, silver_path: str
) -> DataFrame:
    """Merge station messages into silver, skipping duplicates, with one load per arrival date, oldest first.

    Returns silver with ``loaded_on``, the date of the load that inserted each row.
    """
    validate_paths(spark, silver=silver_path)
    silver = silver_table(spark, silver_path)
    events = station_events.extract_accepted_events(
        read_messages(spark, source), "broker_time"
    )
    with scratch_folder(spark) as staging_path:
        staging_table = PartitionedTable(
            spark,
            staging_path,
            STATION_EVENT,
            partition_by_day(utc_date("broker_time")),
        )
        staging_table.replace_partitions(events)
        for arrival_date in sorted(staging_table.stored_partitions()):
            silver.insert_unseen(
                staging_table.read([arrival_date]), STATION_EVENT_KEY, arrival_date
            )
            log.info("Merged the messages of %s into silver", arrival_date)
    return silver.read_with_loads().select(
        *STATION_EVENT.names, F.col("load").try_cast("date").alias("loaded_on")
    )


def recover_dead_letters(
    spark: SparkSession, source: Channel | str, silver_path: str, dead_letter_path: str
) -> DataFrame:
    """Load accepted station messages into silver, followed by events recovered from rejected messages.

    Unrecoverable messages go to the dead-letter table with their raw payloads. Returns the outcome of each
    rejected message. The job is idempotent: a rerun adds nothing to either table and returns the same report.
    """
    validate_paths(spark, silver=silver_path, dead_letter=dead_letter_path)
    silver = silver_table(spark, silver_path)
    messages = read_messages(spark, source)
    is_rejected = station_events.rejection_reason().isNotNull()
    parsed = station_events.parse_messages(messages).withColumn(
        "value", F.when(is_rejected, F.col("value"))
    )
    with cached(parsed):
        silver.insert_unseen(
            station_events.with_event_time(parsed.filter(~is_rejected)),
            STATION_EVENT_KEY,
            "accepted",
        )
        repaired = spool(
            repair_messages(parsed.filter(is_rejected).select(*messages.columns))
        )
    dead_letters = InsertOnlyTable(
        spark,
        dead_letter_path,
        schemas.MESSAGE,
        partition_by_timestamp_day("broker_time"),
    )
    dead_letters.insert_unseen(
        repaired.filter(F.col("station").isNull()), MESSAGE_KEY, "recovery"
    )
    recovered = silver.insert_unseen(
        repaired.filter(F.col("station").isNotNull()), STATION_EVENT_KEY, "recovery"
    )
    return classify_recovery_outcomes(repaired, recovered)


def compact_silver(spark: SparkSession, silver_path: str) -> int:
    """Compact small files in every daily partition of incremental silver. Do not run with concurrent writers.

    Loads already compact partitions where they leave too many files; this job also covers the rest.
    Returns the number of partitions rewritten.
    """
    validate_paths(spark, silver=silver_path)
    silver = silver_table(spark, silver_path)
    return len(silver.compact(list(silver.stored_partitions()), spare_files=1))


def _load_silver_and_gold(
    events: DataFrame, silver: InsertOnlyTable, gold: MergeOnReadTable
) -> str:
    """Load the ``events`` not yet in ``silver`` into both tables, and return the load id.

    New silver rows are tagged with the load id, and gold receives the part of their totals it has not yet applied.
    The next run therefore recovers from a failure at any step, regardless of its own input events.
    """
    with gold.next_load() as load_id:
        silver.insert_unseen(events, STATION_EVENT_KEY, load_id)
        gold.recover()
        expected = station_events.compute_station_totals(
            silver.read_with_loads().filter(F.col("load") == load_id)
        )
        applied = (
            gold.read_with_loads()
            .filter(F.col("load").startswith(load_id))
            .drop("load")
        )
        negated = applied.withColumns(
            {name: -F.col(name) for name in ("total_delay", "events")}
        )
        delta = station_events.sum_station_totals(expected.unionByName(negated)).filter(
            F.col("events") > 0
        )
        gold.add(delta, f"{load_id}-{uuid.uuid4().hex}")
    return load_id


def seed_gold(
    spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str
) -> None:
    """Initialize an incremental gold table from bronze, along with the silver table that tracks counted events."""
    validate_paths(spark, bronze=bronze_path, silver=silver_path, gold=gold_path)
    _load_silver_and_gold(
        spark.read.parquet(bronze_path),
        silver_table(spark, silver_path),
        gold_table(spark, gold_path),
    )


def upsert_gold(
    spark: SparkSession, source: Channel | str, silver_path: str, gold_path: str
) -> DataFrame:
    """Upsert new events from station messages into gold, and return gold with each station's ``change`` type."""
    validate_paths(spark, silver=silver_path, gold=gold_path)
    gold = gold_table(spark, gold_path)
    events = station_events.extract_accepted_events(read_messages(spark, source))
    load_id = _load_silver_and_gold(events, silver_table(spark, silver_path), gold)
    new_event_count = F.sum(
        F.when(F.col("load").startswith(load_id), F.col("events")).otherwise(0)
    ).alias("new_events")
    change_type = F.when(F.col("new_events") == 0, "unchanged").when(
        F.col("new_events") == F.col("events"), "inserted"
    )
    totals = station_events.sum_station_totals(gold.read_with_loads(), new_event_count)
    return station_events.metrics_from_totals(
        totals, "new_events", change_type.otherwise("updated").alias("change")
    )


def read_gold(
    spark: SparkSession, gold_path: str, output_path: str | None = None
) -> DataFrame:
    """Read incremental gold as one row per station, optionally exporting a snapshot to ``output_path``."""
    gold = station_events.metrics_from_totals(
        gold_table(spark, gold_path).current(), "last_event_time"
    )
    return export_snapshot(gold, gold_path, output_path)


def export_snapshot(
    snapshot: DataFrame, table_path: str, output_path: str | None
) -> DataFrame:
    """Return the ``snapshot`` of a merge-on-read table, first overwriting ``output_path`` with it if given."""
    if output_path is None:
        return snapshot
    validate_paths(snapshot.sparkSession, table=table_path, output=output_path)
    return replace_layer(snapshot, output_path)


def restate_route_features(
    spark: SparkSession,
    source: Channel | str,
    events_path: str,
    late_events_path: str,
    features_path: str,
) -> DataFrame:
    """Merge feed messages into stored route features by recomputing only the affected date partitions.

    Each message is stored once in the late events table, so later restatements of its date still include it.
    Returns the features, with ``restated`` flagging the dates that were overwritten.
    """
    validate_paths(
        spark, events=events_path, late_events=late_events_path, features=features_path
    )
    fetch_date = utc_date(parse_instant(F.col("feed_timestamp_utc")))
    late_table = InsertOnlyTable(
        spark, late_events_path, schemas.LANDED_EVENT, partition_by_day(fetch_date)
    )
    with cached(
        extract_valid_events(read_messages(spark, source), *MESSAGE_KEY)
    ) as events:
        incoming_events = events.filter(fetch_date.isNotNull())
        dates = dict(
            incoming_events.select(late_table.layout.value, F.unix_date(fetch_date))
            .distinct()
            .collect()
        )
        late_table.insert_unseen(incoming_events, MESSAGE_KEY, "restatement")
    if dates:
        lake_events = (
            spark.read.schema(schemas.FEED_EVENT)
            .parquet(events_path)
            .filter(build_fetch_time_filter(dates.values()))
        )
        all_events = lake_events.select(*schemas.FEED_EVENT.names).unionByName(
            late_table.read(dates).drop(*MESSAGE_KEY)
        )
        features = route_features.build_hourly_features(all_events).filter(
            F.col("event_date").isin(list(dates))
        )
        replace_partitions(features, features_path, "event_date")
    log.info("Restated the route features of %d dates", len(dates))
    stored_features = read_layer(spark, features_path, schemas.ROUTE_FEATURES)
    return stored_features.withColumn("restated", F.col("event_date").isin(list(dates)))


def build_fetch_time_filter(epoch_days: Iterable[int]) -> Column:
    """Build a string range filter on ``feed_timestamp_utc`` that covers the UTC ``epoch_days`` for any offset."""
    epoch = dt.date(1970, 1, 1).toordinal()
    ordinals = {
        epoch + day + day_offset for day in epoch_days for day_offset in (-1, 0, 1)
    }
    dates = [
        dt.date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= dt.date.max.toordinal()
    ]
    return build_range_filter(
        F.col("feed_timestamp_utc"),
        [(date.toordinal(), f"{date}T00", f"{date}T24") for date in dates],
    )
