"""Recover rejected messages by leniently re-parsing payloads that are incorrectly encoded or wrapped."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfspark.feeds import ALL_FIELDS
from shelfspark.operators.frames import (
    skew_join,
    map_rows,
    semi_join,
    materialize,
    union_all,
)
from shelfspark.operators.messages import (
    decode_messages,
    message_key,
    message_seq,
    get_rejected_messages,
    rejected_payload,
)
from shelfspark.schemas import MESSAGE_ID_COLUMNS

# Maps Python's surrogate escapes for invalid UTF-8 bytes to the corresponding ISO 8859-1 characters.
_SURROGATE_TO_LATIN1 = {0xDC00 + byte: byte for byte in range(0x80, 0x100)}


def recover_messages(messages: DataFrame) -> DataFrame:
    """Return one row per rejected message, with its `reason`, original `payload`, `outcome` and recovered fields.

    The outcome is 'rejected' if the repaired payload is still invalid, 'superseded' if a later message in the topic has
    the same key, and otherwise 'republished'. Only rejected payloads reach Python; accepted messages supply only keys.
    """
    decoded = materialize(
        decode_messages(messages).select(
            *MESSAGE_ID_COLUMNS, "reason", rejected_payload(), message_key()
        )
    )
    quarantined = (
        get_rejected_messages(decoded)
        .distinct()
        .withColumnsRenamed({"reason": "first_reason", "payload": "original"})
    )
    repaired = map_rows(
        quarantined, mend_payload, ["original"], quarantined.columns, "payload BINARY"
    )
    reparsed = materialize(
        decode_messages(repaired).select("*", message_key()).drop("payload")
    )

    same_key_messages = union_all(
        [semi_join(decoded, reparsed, ["topic", "key"]), reparsed]
    )
    latest_per_key = same_key_messages.groupBy("topic", "key").agg(
        F.max(message_seq()).alias("latest")
    )
    is_recovered = col("reason").isNull()
    outcome = when(~is_recovered, "rejected").when(
        message_seq() < col("latest"), "superseded"
    )
    return skew_join(reparsed, latest_per_key, ["topic", "key"]).select(
        *MESSAGE_ID_COLUMNS,
        col("first_reason").alias("reason"),
        outcome.otherwise("republished").alias("outcome"),
        *(when(is_recovered, col(field)).alias(field) for field in ALL_FIELDS),
        col("original").alias("payload"),
    )


def mend_payload(payload: bytes | None) -> bytes | None:
    """Repair a payload and return it as strict JSON, or None if it cannot be repaired.

    Invalid UTF-8 bytes are decoded as ISO 8859-1. Double-encoded JSON or a single-element array is unwrapped once.
    Unquoted NaN and infinities become null, and duplicate keys keep their last value.
    """
    try:
        value = _parse_json(
            (payload or b"")
            .decode(errors="surrogateescape")
            .translate(_SURROGATE_TO_LATIN1)
        )
        if isinstance(value, str):
            value = _parse_json(value)
        elif isinstance(value, list) and len(value) == 1:
            (value,) = value
        return _to_json_bytes(value)
    except (ValueError, RecursionError):
        return None


def _parse_json(text: str):
    """Parse JSON, keeping numeric literals as raw bytes to avoid float precision loss and overflow."""
    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=lambda _: None,
    )


def _to_json_bytes(value) -> bytes:
    if isinstance(value, dict):
        return b"{%b}" % b",".join(
            _to_json_bytes(key) + b":" + _to_json_bytes(member)
            for key, member in value.items()
        )
    if isinstance(value, list):
        return b"[%b]" % b",".join(map(_to_json_bytes, value))
    return value if isinstance(value, bytes) else json.dumps(value).encode()
