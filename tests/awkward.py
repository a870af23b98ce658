"""Small edge-case tables with ties, boundary values, nulls, duplicates and one hot key.

All data is synthetic, including the deliberately corrupted messages and files.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from headway import schemas
from headway.sources.tables import TABLES, table_path
from tests import wire

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
MIDNIGHT = 1_762_041_600
NAN, INF = float("nan"), float("inf")
HEADER = ",".join(schemas.ROUTE_FEATURES.names)

STATIONS = ["Hub"] * 6 + [
    "hub",
    " Hub ",
    "",
    "7",
    "Cr\u00e9pon",
    "Cre\u0301pon",
    'a "b", c\\',
    "\U0001f686",
    "\uff5e",
]
GAP_SECONDS = [
    0,
    0,
    1,
    120,
    239,
    240,
    241,
    599,
    600,
    601,
    1799,
    1800,
    1801,
    3599,
    3600,
    3601,
]

MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"42",
    b"[{}]",
    b"{}",
    b'{"station": "Hu',
    b"\x1f\x8b\xff",
    b"{'a': 1}",
    b"{} x",
]


def epoch_to_datetime(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def make_event(station: str, delay: int, timestamp: float) -> tuple:
    return (
        station,
        delay,
        timestamp,
        epoch_to_datetime(int(timestamp)) if abs(timestamp) < 1e10 else None,
    )


def message(
    offset: int, value: dict | bytes | None, arrival: float = MIDNIGHT
) -> tuple:
    return (
        offset,
        offset % 3,
        epoch_to_datetime(arrival),
        None,
        json.dumps(value).encode() if isinstance(value, dict) else value,
    )


def make_station_message(
    offset: int, station: str, delay: int, timestamp: float, arrival: float = MIDNIGHT
) -> tuple:
    return message(
        offset,
        {"station": station, "delay_minutes": delay, "timestamp": timestamp},
        arrival,
    )


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(TABLES[table_name].names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name]))


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Append ``rows`` to each named table in ``data_dir`` as a new Parquet file, and return the directory."""
    for table_name, table_rows in rows.items():
        path = Path(table_path(data_dir, table_name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(table_name, table_rows),
            path / f"part-{len(list(path.iterdir()))}.parquet",
        )
    return str(data_dir)


def _generate_timestamps(rng: random.Random, count: int) -> list[int]:
    timestamps = [MIDNIGHT - 7_200]
    for _ in range(count - 1):
        timestamps.append(timestamps[-1] + rng.choice(GAP_SECONDS))
    return timestamps


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _events(rng: random.Random, count: int) -> list[tuple]:
    delays = [-3, 0, 1, 2, 2, 3, 5, 15, 16, 16, 40, 60, 61, 999]
    rows = [
        make_event(rng.choice(STATIONS), rng.choice(delays), ts + rng.choice([0, 0.25]))
        for ts in _generate_timestamps(rng, count)
    ]
    rows += [
        make_event("Hub", 20, -1.5),
        make_event("Hub", 3, 4e27),
        make_event("Lost", 70, 1.7e12),
    ]
    return rows + [
        make_event("Wide", delay, MIDNIGHT) for delay in (-(2**31), 0, 2**31 - 1)
    ]


def _generate_station_messages(
    rng: random.Random, bronze_rows: list[tuple]
) -> list[tuple]:
    lags = [-301, -300, -0.5, 0, 60, 60.5, 3600, 3600.5, 86400, 86401]
    messages = []
    events = _events(rng, 120) + bronze_rows[:15] + [make_event("New", 61, MIDNIGHT)]
    for station, delay, timestamp, _ in _with_duplicates(rng, events):
        arrival = (
            int(timestamp) if abs(timestamp - MIDNIGHT) < 1e6 else MIDNIGHT
        ) + rng.choice(lags)
        messages.append(
            (
                {"timestamp": timestamp, "station": station, "delay_minutes": delay},
                arrival,
            )
        )
    valid_payload = {"station": "Hub", "delay_minutes": 5, "timestamp": MIDNIGHT + 0.5}
    for field_name in (*valid_payload, "Station", "note"):
        for edge_value in (None, 7, 5.5, "5", "NaN", 3 * 10**9, True, [1], {"a": "b"}):
            messages.append(({**valid_payload, field_name: edge_value}, MIDNIGHT))
    messages += [(payload, MIDNIGHT) for payload in MALFORMED_MESSAGES]
    return [
        message(offset, payload, arrival)
        for offset, (payload, arrival) in enumerate(messages)
    ]


def _generate_feed_events(rng: random.Random, num_polls: int) -> list[dict]:
    rows = []
    for ts in _generate_timestamps(rng, num_polls):
        tz = dt.timezone(dt.timedelta(minutes=rng.choice([0, 0, 120, -570])))
        ts_strings = [epoch_to_datetime(ts).astimezone(tz).isoformat()] * 12 + [
            epoch_to_datetime(ts).isoformat()[:19] + "Z"
        ] * 6
        ts_strings += [
            "",
            "2025-02-30T08:15:00+00:00",
            "2025-11-02T24:00:00Z",
            epoch_to_datetime(ts).isoformat()[:19],
        ]
        for _ in range(rng.randint(1, 6)):
            row = dict.fromkeys(schemas.FEED_EVENT.names) | {
                "feed_timestamp_utc": rng.choice(ts_strings)
            }
            row |= {
                "entity_id": rng.choice(["a", "a", "b", "c", ""]),
                "raw": {"note": rng.choice(STATIONS[:10])},
            }
            if rng.random() < 0.45:
                row |= {
                    "event_type": "SERVICE_ALERT",
                    "cause": rng.choice(["1", None]),
                    "effect": rng.choice("3334"),
                }
            else:
                row |= {
                    "event_type": "TRIP_UPDATE",
                    "trip_id": rng.choice(["T1", "T1", "T1", "T2", "t2", "", None]),
                    "route_id": rng.choice(["CORE", "CORE", "R, 2", "", None]),
                    "stop_id": rng.choice(["S1", "S2", "", None]),
                    "delay_seconds": rng.choice(
                        [None, 0, -60, 300, 301, 900, 901, 901, 901, 86_400]
                    ),
                }
            rows.append(row)
    return _with_duplicates(rng, rows)


def _generate_feed_messages(rng: random.Random) -> list[tuple]:
    payloads = _generate_feed_events(rng, 50)
    for field_name in schemas.FEED_EVENT.names:
        payloads += [
            {**payloads[0], field_name: edge_value}
            for edge_value in (None, 3, 120.0, 92.5, "120", "{}", [], {}, True, 2**63)
        ]
        payloads.append(
            {key: value for key, value in payloads[0].items() if key != field_name}
        )
    payloads += MALFORMED_MESSAGES
    return [
        message(offset, payload, MIDNIGHT + rng.randrange(3))
        for offset, payload in enumerate(payloads)
    ]


def _generate_entity(rng: random.Random) -> dict | None:
    stop_ids = rng.choice(["ABCDEFGH", "GHIJ", "XYZ", "Q"])
    start = rng.randrange(len(stop_ids))
    stop_updates = []
    for stop_id in stop_ids[start : start + rng.randint(0, 4)]:
        arrival = rng.choice(
            [{"delay": rng.choice([0, -60, 60, 300, None, 2**31 - 1])}] * 7 + [None]
        )
        stop_updates += [
            {"stop_id": rng.choice([stop_id] * 12 + ["", None]), "arrival": arrival}
        ] * rng.choice([1] * 9 + [2])
    trip = {
        "trip_id": rng.choice(["T1", "T1", "T2", "", None]),
        "route_id": rng.choice(["CORE", "Ré", "", None]),
    }
    trip_update = {
        "trip": rng.choice([trip] * 9 + [None]),
        "stop_time_update": rng.choice([stop_updates] * 9 + [None, [None]]),
    }
    alert = {"cause": rng.choice([0, 3, 99, None]), "effect": rng.choice([3, -1, None])}
    entity = {
        "id": rng.choice(["e1", "e2", "", None]),
        "trip_update": rng.choice([trip_update] * 4 + [None]),
    }
    return rng.choice([entity | {"alert": rng.choice([alert, None])}] * 19 + [None])


def _generate_decoded_snapshots(rng: random.Random) -> list[tuple]:
    rows = []
    for snapshot_id, ts in enumerate(_generate_timestamps(rng, 90)):
        feed = rng.choice(["trips"] * 6 + ["alerts"] * 3 + ["TRIPS"])
        entities = rng.choice(
            [[_generate_entity(rng) for _ in range(rng.randint(0, 5))]] * 9 + [None]
        )
        rows.append(
            (
                snapshot_id,
                feed,
                epoch_to_datetime(ts + rng.choice([0, 0, 0.75])),
                entities,
            )
        )
    return rows


def _generate_feed_snapshots(
    rng: random.Random, decoded_snapshots: list[tuple]
) -> list[tuple]:
    rows = []
    for snapshot_id, feed, fetched_at, entities in decoded_snapshots:
        encoded = wire.field(1, wire.field(1, b"2.0")) + wire.encode(
            {"entity": entities}
        )
        payload = rng.choice(
            [encoded] * 12 + [encoded[:-1], b"<html>503</html>", b"", None]
        )
        rows.append((snapshot_id, feed, fetched_at, payload))
    refetched = [
        (100 + snapshot_id, feed, ts + dt.timedelta(seconds=snapshot_id % 2), payload)
        for snapshot_id, feed, ts, payload in rows
    ]
    return rows + refetched[:12]


def _generate_route_hours(rng: random.Random, days: range) -> list[tuple]:
    edge_values_by_column = [
        [None, "", "2025-02-30", "2025-9-1"],
        [None, "24", "7", "x"],
        [None, "", " R1", 'R "x", y'],
        [None, NAN, INF],
        [None, NAN, -600.0],
        [None, -1],
        [None, -1],
    ]
    rows = []
    for day in days:
        for hour in (0, 1, 7, 8, 23):
            for route_index, route in enumerate(["CORE", "R1", "R2"]):
                alert_count = rng.randrange(20)
                mean_delay = (
                    50.0 * route_index + 2 * alert_count + hour + rng.gauss(0, 10)
                )
                key = f"2025-09-{day:02}", f"{hour:02}", route
                row = zip(
                    [
                        *key,
                        mean_delay,
                        mean_delay + rng.uniform(0, 99),
                        rng.randrange(9),
                        alert_count,
                    ],
                    edge_values_by_column,
                    strict=True,
                )
                rows.append(
                    tuple(
                        rng.choice(edge_values) if rng.random() < 0.04 else value
                        for value, edge_values in row
                    )
                )
    return _with_duplicates(rng, rows) + [
        (f"2025-09-{days[-1]:02}", "12", "Once", 5.0, 5.0, 1, 1)
    ]


def csv_line(row: tuple) -> str:
    fields = [
        "" if value is None else "NaN" if value != value else str(value)
        for value in row
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if '"' in field else field
        for field in fields
    )


def _generate_feature_csv(rng: random.Random) -> list[tuple]:
    lines = [csv_line(row) for row in _generate_route_hours(rng, range(14, 19))]
    lines += [
        "",
        HEADER,
        "a,b",
        "d,1,r,1,1,1,1,extra",
        '"d","07","NA",1e2,.5,NA,+3',
        "d,1,r,1d,1,1,1",
        ",,,,,,",
    ]
    lines += [
        'd,1,"r,1,1,1,1',
        "d,1,r,1e999,1,1,1",
        f"d,1,r,1,1,{2**63},1",
        "d,1.0,r,1,1,1,1",
        "d, 1,r,1,1,1,1",
    ]
    files = {file_id: [HEADER, *rng.sample(lines, 110)] for file_id in (5, 11)}
    return [
        (file_id, line_number, line)
        for file_id, file_lines in files.items()
        for line_number, line in enumerate(file_lines, 1)
    ]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    bronze_rows = _with_duplicates(rng, _events(rng, 200))
    decoded_snapshots = _generate_decoded_snapshots(rng)
    gold_rows = [
        (rng.choice([*STATIONS, None]), rng.uniform(0, 9), rng.randrange(1, 500))
        for _ in range(40)
    ]
    gold_rows += [
        ("a", None, 1),
        ("b", NAN, 1),
        ("c", INF, 1),
        ("d", 1.0, None),
        ("Giant", 30.0, 10**12),
    ]
    counts = [None, 0, -5, 40, 2**40]
    requests = [
        (i, epoch_to_datetime(MIDNIGHT + (i - 12) * 21_600), rng.choice(counts))
        for i in range(40)
    ]
    return {
        "bronze_events": bronze_rows,
        "station_messages": _generate_station_messages(rng, bronze_rows),
        "feed_events": [
            tuple({**row, "raw": json.dumps(row["raw"])}.values())
            for row in _generate_feed_events(rng, 160)
        ],
        "feed_messages": _generate_feed_messages(rng),
        "decoded_snapshots": decoded_snapshots,
        "feed_snapshots": _generate_feed_snapshots(rng, decoded_snapshots),
        "route_hours": _generate_route_hours(rng, range(1, 18)),
        "feature_csv": _generate_feature_csv(rng),
        "warehouse_stations": _with_duplicates(rng, gold_rows),
        "prediction_requests": requests,
        "model_runs": [
            (
                epoch_to_datetime(MIDNIGHT),
                "route_delay_model",
                "route_hours",
                9,
                30.0,
                "models/lost",
            )
        ]
        * 2,
    }
