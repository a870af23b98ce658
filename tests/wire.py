"""Minimal Protocol Buffers wire-format codec, used as an independent reference for testing the decoder."""

# Each schema maps field numbers to (name, type). A dict is a nested message; a one-element list is a repeated message.
STOP_SCHEMA = {2: ("arrival", {1: ("delay", int)}), 4: ("stop_id", str)}
TRIP_UPDATE = {
    1: ("trip", {1: ("trip_id", str), 5: ("route_id", str)}),
    2: ("stop_time_update", [STOP_SCHEMA]),
}
ENTITY_SCHEMA = {
    1: ("id", str),
    3: ("trip_update", TRIP_UPDATE),
    5: ("alert", {6: ("cause", int), 7: ("effect", int)}),
}
FEED_SCHEMA = {2: ("entity", [ENTITY_SCHEMA])}


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def encode(message: dict, schema: dict = FEED_SCHEMA) -> bytes:
    encoded = b""
    for field_number, (name, field_type) in schema.items():
        value = message.get(name)
        if isinstance(field_type, list):
            encoded += b"".join(
                field(field_number, encode(item or {}, field_type[0]))
                for item in value or []
            )
        elif value is not None:
            encoded += field(
                field_number,
                (
                    value
                    if field_type is int
                    else (
                        value.encode()
                        if field_type is str
                        else encode(value, field_type)
                    )
                ),
            )
    return encoded


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    if data[offset] < 128:
        return data[offset], offset + 1
    high_bits, end = _read_varint(data, offset + 1)
    return data[offset] - 128 + high_bits * 128, end


def _read(data: bytes, schema: dict) -> dict:
    message = {
        name: [] if isinstance(field_type, list) else None
        for name, field_type in schema.values()
    }
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag % 8 == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, start = (
                _read_varint(data, offset)
                if tag % 8 == 2
                else ({1: 8, 5: 4}[tag % 8], offset)
            )
            value = data[start : start + size]
            offset = start + size
            if offset > len(data):
                raise IndexError("cut off")
        name, field_type = schema.get(tag // 8, (None, None))
        if isinstance(field_type, list):
            message[name].append(_read(value, field_type[0]))
        elif isinstance(field_type, dict):
            message[name] = _read(value, field_type)
        elif field_type:
            message[name] = (
                (value + 2**31) % 2**32 - 2**31
                if field_type is int
                else value.decode(errors="replace")
            )
    return message


def entities(content: bytes | None) -> list[dict] | None:
    """Return the entities in a snapshot, or None if it cannot be decoded."""
    try:
        return None if content is None else _read(content, FEED_SCHEMA)["entity"]
    except LookupError:
        return None
