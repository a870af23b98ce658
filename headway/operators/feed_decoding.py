"""Decode binary GTFS-Realtime snapshots into nested columns.

``from_protobuf`` requires a JAR that PySpark does not ship, so the Python protobuf runtime parses snapshots
in Arrow batches. All downstream entity processing runs in Spark.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from headway.schemas import ENTITY, TEXT

try:
    from google.protobuf import descriptor_pb2, message, message_factory
except ImportError:
    descriptor_pb2 = message = message_factory = None

# The subset of the public GTFS-Realtime schema that is decoded, as (name, number, type) per field.
# Enums are read as integers and strings as bytes, so unknown codes and invalid UTF-8 do not fail parsing.
PROTO_SCHEMA = {
    "FeedMessage": [("entity", 2, "repeated FeedEntity")],
    "FeedEntity": [
        ("id", 1, "bytes"),
        ("trip_update", 3, "TripUpdate"),
        ("alert", 5, "Alert"),
    ],
    "TripUpdate": [
        ("trip", 1, "TripDescriptor"),
        ("stop_time_update", 2, "repeated StopTimeUpdate"),
    ],
    "TripDescriptor": [("trip_id", 1, "bytes"), ("route_id", 5, "bytes")],
    "StopTimeUpdate": [("arrival", 2, "StopTimeEvent"), ("stop_id", 4, "bytes")],
    "StopTimeEvent": [("delay", 1, "int32")],
    "Alert": [("cause", 6, "int32"), ("effect", 7, "int32")],
}

# Python objects use far more memory than the wire format, so each task decodes about this many bytes at a time.
SLICE_BYTES = 2**20

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_snapshots(snapshots: DataFrame, first_stop_only: bool = False) -> DataFrame:
    """Add the decoded ``entity`` list, or a ``decode_error`` if ``content`` cannot be decoded.

    ``content`` is retained only for failed rows, so they can be quarantined. Events use only a trip's first stop,
    so ``first_stop_only`` skips converting the others; their wire format is still validated.
    """
    if message_factory is None:
        raise ImportError("Decoding feed snapshots needs the protobuf package")
    entity_type = to_arrow_type(ArrayType(ENTITY))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feed_message_cls = _build_feed_message_class()
        for batch in _slice_batches(batches):
            contents = batch["content"].to_pylist()
            results = [
                _decode_feed(feed_message_cls, content, first_stop_only)
                for content in contents
            ]
            failed_contents = [
                content if error else None
                for content, (_, error) in zip(contents, results, strict=True)
            ]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["content"] = pa.array(failed_contents, batch["content"].type)
            columns["entity"] = pa.array(
                [entities for entities, _ in results], entity_type
            )
            columns["decode_error"] = pa.array(
                [error for _, error in results], pa.string()
            )
            yield pa.RecordBatch.from_pydict(columns)

    schema = (
        StructType(list(snapshots.schema))
        .add("entity", ArrayType(ENTITY))
        .add("decode_error", TEXT)
    )
    return snapshots.mapInArrow(decode_batches, schema.toNullable())


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = accumulated_bytes = 0
        for end, size in enumerate(pc.binary_length(batch["content"]).to_pylist(), 1):
            accumulated_bytes += size or 0
            if accumulated_bytes >= SLICE_BYTES or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, accumulated_bytes = end, 0


def _build_feed_message_class() -> type:
    field_type = descriptor_pb2.FieldDescriptorProto
    scalar_types = {"bytes": field_type.TYPE_BYTES, "int32": field_type.TYPE_INT32}
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="feed.proto", package="feed", syntax="proto2"
    )
    for message_name, fields in PROTO_SCHEMA.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for name, number, type_spec in fields:
            repeated, _, type_name = type_spec.rpartition(" ")
            message_proto.field.add(
                name=name,
                number=number,
                label=(
                    field_type.LABEL_REPEATED if repeated else field_type.LABEL_OPTIONAL
                ),
                type=scalar_types.get(type_name, field_type.TYPE_MESSAGE),
                type_name=None if type_name in scalar_types else f".feed.{type_name}",
            )
    return message_factory.GetMessages([file_proto])["feed.FeedMessage"]


def _decode_feed(
    feed_message_cls: type, content: bytes | None, first_stop_only: bool
) -> tuple[list | None, str | None]:
    if content is None:
        return None, "no content"
    try:
        feed = feed_message_cls.FromString(content)
    except message.DecodeError:
        return None, "broken wire format"
    return [_decode_entity(entity, first_stop_only) for entity in feed.entity], None


def _decode_entity(entity, first_stop_only: bool) -> tuple:
    """Convert an entity to nested tuples matching `schemas.ENTITY`, with None for unset fields."""
    update = alert = None
    if entity.HasField("trip_update"):
        update = _decode_trip_update(entity.trip_update, first_stop_only)
    if entity.HasField("alert"):
        alert = _get_int_field(entity.alert, "cause"), _get_int_field(
            entity.alert, "effect"
        )
    return _get_string_field(entity, "id"), update, alert


def _decode_trip_update(update, first_stop_only: bool) -> tuple:
    trip = (
        (
            _get_string_field(update.trip, "trip_id"),
            _get_string_field(update.trip, "route_id"),
        )
        if update.HasField("trip")
        else None
    )
    stops = update.stop_time_update[:1] if first_stop_only else update.stop_time_update
    return trip, [
        (
            _get_string_field(stop, "stop_id"),
            (
                (_get_int_field(stop.arrival, "delay"),)
                if stop.HasField("arrival")
                else None
            ),
        )
        for stop in stops
    ]


def _get_int_field(parent, name: str) -> int | None:
    return getattr(parent, name) if parent.HasField(name) else None


def _get_string_field(parent, name: str) -> str | None:
    return (
        getattr(parent, name).decode(errors="replace")
        if parent.HasField(name)
        else None
    )
