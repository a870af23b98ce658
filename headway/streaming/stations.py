"""Streaming jobs for station events. Each runs until it is stopped or has caught up, then returns its output table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.times import hour_start, utc_date
from headway.jobs.incremental import gold_table, read_gold, silver_table
from headway.operators import topic_audits
from headway.operators.station_delays import (
    compute_delay_quantiles,
    aggregate_sliding_windows,
    sum_windows,
)
from headway.operators.station_events import (
    extract_accepted_events,
    deduplicate_events,
    compute_station_totals,
)
from headway.schemas import (
    DOUBLE,
    INT,
    LONG,
    MAX_DELAY_MINUTES,
    MESSAGE_KEY,
    STATION_EVENT,
    STATION_EVENT_KEY,
    TEXT,
    TIME,
    record,
)
from headway.sources import filesystem
from headway.sources.channels import Channel, stream_messages, stream_table
from headway.sources.layers import validate_paths, read_layer, replace_layer
from headway.sources.partitioned import (
    MergeOnReadTable,
    InsertOnlyTable,
    PartitionedTable,
    partition_by_timestamp_day,
    partition_by_day,
    partition_by_timestamp_hour,
)
from headway.sources.workspace import cached
from headway.streaming.running import (
    DEFAULT_TRIGGER,
    batch_writer,
    parquet_writer,
    run_stream,
    upsert_writer,
)

WINDOW_TOTALS = record(
    hour=TIME,
    station=TEXT,
    window_start=TIME,
    window_end=TIME,
    num_events=LONG,
    total_delay=LONG,
    max_delay=INT,
)
DELAY_BOARD = record(
    station=TEXT,
    window_start=TIME,
    window_end=TIME,
    num_events=LONG,
    avg_delay=DOUBLE,
    max_delay=INT,
)
ALARM = record(station=TEXT, delay_minutes=INT, timestamp=DOUBLE, threshold=INT)

# A delay triggers an alarm when it exceeds this quantile of the station's historical delays.
THRESHOLD_QUANTILE = Fraction(99, 100)


def ingest_bronze(
    spark: SparkSession,
    source: Channel | str,
    bronze_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append the event from each valid station message to bronze exactly once."""
    validate_paths(spark, bronze=bronze_path, checkpoint=checkpoint_path)
    events = extract_accepted_events(stream_messages(spark, source))
    run_stream(spark, parquet_writer(events, bronze_path), checkpoint_path, trigger)
    return read_layer(spark, bronze_path, STATION_EVENT)


def feed_silver(
    spark: SparkSession,
    source: Channel | str,
    silver_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate events from the station topic into silver, keeping the first occurrence of each.

    Duplicates can arrive arbitrarily late. Deduplicating against silver itself avoids unbounded streaming
    state, and each batch reads only the time range around its own events.
    """
    validate_paths(spark, silver=silver_path, checkpoint=checkpoint_path)
    silver = silver_table(spark, silver_path)
    events = extract_accepted_events(stream_messages(spark, source))
    writer = batch_writer(
        events,
        lambda batch_df, batch_name: silver.insert_unseen(
            batch_df, STATION_EVENT_KEY, batch_name
        ),
    )
    run_stream(spark, writer, checkpoint_path, trigger)
    return silver.read()


def maintain_gold(
    spark: SparkSession,
    bronze: Channel | str,
    silver_path: str,
    gold_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update silver from bronze and upsert changed stations into gold, matching a full rebuild.

    Each batch appends per-station totals for its new events; `read_gold` merges them on read.
    """
    validate_paths(
        spark, silver=silver_path, gold=gold_path, checkpoint=checkpoint_path
    )
    silver = silver_table(spark, silver_path)
    gold = gold_table(spark, gold_path)

    def process_batch(events: DataFrame, batch_name: str) -> None:
        gold.add(
            compute_station_totals(
                silver.insert_unseen(events, STATION_EVENT_KEY, batch_name, rescan=True)
            ),
            batch_name,
        )

    run_stream(
        spark,
        batch_writer(stream_table(spark, bronze, STATION_EVENT), process_batch),
        checkpoint_path,
        trigger,
    )
    return read_gold(spark, gold_path)


def maintain_delay_board(
    spark: SparkSession,
    source: Channel | str,
    board_path: str,
    untimely_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain one-hour sliding window metrics per station, and quarantine messages that fail the timeliness check.

    Timeliness depends only on a message's own arrival time. A watermark would make it depend on other messages,
    and therefore on batch boundaries. Processed events and their totals are stored under ``checkpoint_path``,
    and each batch overwrites only the affected hourly partitions of the board.
    """
    validate_paths(
        spark, board=board_path, untimely=untimely_path, checkpoint=checkpoint_path
    )
    events = extract_accepted_events(
        stream_messages(spark, source), *MESSAGE_KEY, "broker_time"
    )
    quarantine = InsertOnlyTable(
        spark, untimely_path, events.schema, partition_by_timestamp_day("broker_time")
    )
    seen_events = silver_table(spark, f"{checkpoint_path}/counted")
    keys = ["station", "window_start"]
    totals = MergeOnReadTable(
        spark,
        f"{checkpoint_path}/totals",
        WINDOW_TOTALS,
        partition_by_timestamp_day("hour"),
        keys,
        sum_windows,
    )
    board = PartitionedTable(
        spark, board_path, DELAY_BOARD, partition_by_timestamp_hour("window_start")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            quarantine.insert_unseen(
                batch_df.filter(~topic_audits.is_timely()), MESSAGE_KEY, batch_name
            )
            new_events = seen_events.insert_unseen(
                batch_df.filter(topic_audits.is_timely()), STATION_EVENT_KEY, batch_name
            )
        updated_totals = totals.add(
            aggregate_sliding_windows(new_events).withColumn(
                "hour", hour_start("window_start")
            ),
            batch_name,
        )
        board.replace_partitions(
            updated_totals.withColumn(
                "avg_delay", F.col("total_delay") / F.col("num_events")
            )
        )

    run_stream(
        spark, batch_writer(events, process_batch), f"{checkpoint_path}/stream", trigger
    )
    return board.read()


def monitor_quality(
    spark: SparkSession,
    source: Channel | str,
    report_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a data quality report of rejected, out-of-range and undated messages per arrival hour."""
    validate_paths(spark, report=report_path, checkpoint=checkpoint_path)
    hourly_quality = topic_audits.compute_hourly_quality(stream_messages(spark, source))
    report = PartitionedTable(
        spark,
        report_path,
        hourly_quality.schema,
        partition_by_day(utc_date("hour_start")),
    )
    run_stream(
        spark,
        upsert_writer(hourly_quality, report, ["hour_start"]),
        checkpoint_path,
        trigger,
    )
    return report.read()


def raise_alarms(
    spark: SparkSession,
    source: Channel | str,
    bronze_path: str,
    alarms_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append one alarm for each incoming event whose delay exceeds its station's threshold.

    Thresholds are computed from bronze on the first run and stored under ``checkpoint_path``, so restarts reuse
    them. Stations without history default to the data quality limit, `MAX_DELAY_MINUTES`. The join runs inside
    ``foreachBatch``, where Spark can split skewed partitions; it cannot do so in a streaming plan.
    """
    validate_paths(
        spark, bronze=bronze_path, alarms=alarms_path, checkpoint=checkpoint_path
    )
    thresholds = _load_thresholds(spark, bronze_path, f"{checkpoint_path}/thresholds")
    alarms = InsertOnlyTable(
        spark, alarms_path, ALARM, partition_by_timestamp_day("timestamp")
    )

    def process_batch(events: DataFrame, batch_name: str) -> None:
        joined_df = events.join(thresholds, "station", "left").fillna(
            MAX_DELAY_MINUTES, ["threshold"]
        )
        alarms.insert_unseen(
            joined_df.filter(F.col("delay_minutes") > F.col("threshold")),
            STATION_EVENT_KEY,
            batch_name,
        )

    writer = batch_writer(
        extract_accepted_events(stream_messages(spark, source)), process_batch
    )
    run_stream(spark, writer, f"{checkpoint_path}/stream", trigger)
    return alarms.read()


def _load_thresholds(spark: SparkSession, bronze_path: str, path: str) -> DataFrame:
    if not filesystem.exists(spark, f"{path}/_COMPLETE"):
        history = deduplicate_events(
            spark.read.schema(STATION_EVENT).parquet(bronze_path)
        )
        replace_layer(
            compute_delay_quantiles(history, {"threshold": THRESHOLD_QUANTILE}), path
        )
        filesystem.touch(spark, f"{path}/_COMPLETE")
    return read_layer(spark, path, record(station=TEXT, threshold=INT))
