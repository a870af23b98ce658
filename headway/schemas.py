"""Table schemas and related domain constants."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# The two real-time feeds and their corresponding event types.
TRIPS_FEED, ALERTS_FEED = "trips", "alerts"
TRIP_UPDATE = "TRIP_UPDATE"
SERVICE_ALERT = "SERVICE_ALERT"

# Valid range of a station delay in minutes (inclusive).
MIN_DELAY_MINUTES, MAX_DELAY_MINUTES = 0, 60

# A trip is late if its delay exceeds this many seconds.
LATE_THRESHOLD_SECONDS = 300


def record(**columns: DataType) -> StructType:
    """Build a struct of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE = record(
    msg_offset=LONG, msg_partition=LONG, broker_time=TIME, msg_key=TEXT, value=BYTES
)
OUTGOING_MESSAGE = record(msg_key=TEXT, value=BYTES)
MESSAGE_KEY = ("msg_partition", "msg_offset")

STATION_EVENT = record(
    station=TEXT, delay_minutes=INT, timestamp=DOUBLE, event_time=TIME
)
STATION_EVENT_KEY = ("station", "delay_minutes", "timestamp")
STATION_GOLD = record(station=TEXT, avg_delay=DOUBLE, num_events=LONG)

ENTITY = record(
    id=TEXT,
    trip_update=record(
        trip=record(trip_id=TEXT, route_id=TEXT),
        stop_time_update=ArrayType(record(stop_id=TEXT, arrival=record(delay=INT))),
    ),
    alert=record(cause=INT, effect=INT),
)
FEED_SNAPSHOT = record(snapshot_id=LONG, feed=TEXT, fetched_at=TIME, content=BYTES)
DECODED_SNAPSHOT = record(
    snapshot_id=LONG, feed=TEXT, fetched_at=TIME, entity=ArrayType(ENTITY)
)
FEED_EVENT = record(
    event_type=TEXT,
    feed_timestamp_utc=TEXT,
    entity_id=TEXT,
    trip_id=TEXT,
    route_id=TEXT,
    stop_id=TEXT,
    delay_seconds=LONG,
    cause=TEXT,
    effect=TEXT,
    raw=TEXT,
)
LANDED_EVENT = StructType([*record(msg_partition=LONG, msg_offset=LONG), *FEED_EVENT])

ROUTE_FEATURES = record(
    event_date=TEXT,
    event_hour=TEXT,
    route_id=TEXT,
    avg_delay_seconds=DOUBLE,
    max_delay_seconds=DOUBLE,
    tu_events=LONG,
    alerts_count=LONG,
)
ROUTE_KEY = ("event_date", "event_hour", "route_id")
CSV_LINE = record(file_id=LONG, line_no=LONG, line_text=TEXT)

PREDICTION_REQUEST = record(request_id=LONG, requested_at=TIME, num_events=LONG)
MODEL_RUN = record(
    run_ts=TIME,
    model_name=TEXT,
    source_table=TEXT,
    rows_seen=LONG,
    mae=DOUBLE,
    artifact_path=TEXT,
)
