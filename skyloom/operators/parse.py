"""Decoding of JSON payloads into message fields, with a reason for each reject.

The payload is parsed once with an all-text schema (so a quoted and an unquoted
number read alike, and a bare number in ``flight`` keeps its text), and its
top-level keys are listed to tell an absent key from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyloom.functions.coerce import lenient_double, lenient_int, lenient_long
from skyloom.functions.timeutil import seconds_to_timestamp
from skyloom.schemas import HEADER_KEYS, MESSAGE_FIELDS, PAYLOAD_SCHEMA, TYPE_OWNS

MALFORMED = "malformed"
MISSING_KEY = "missing_key"
NULL_ICAO = "null_icao"


def _keys_required_by_type(msg_type: Column, keys: Column) -> Column:
    """True when the payload lacks a key its message type reads."""
    cond = None
    for t, owned in TYPE_OWNS.items():
        missing = None
        for k in owned:
            m = ~F.array_contains(keys, k)
            missing = m if missing is None else (missing | m)
        cond = F.when(msg_type == t, missing) if cond is None else cond.when(msg_type == t, missing)
    return cond.otherwise(F.lit(False))


def _numbers_as_text(value: Column) -> Column:
    """The payload with its fields' numbers quoted where one has a fraction or exponent.

    The parser would write such a number anew, 30.50 as 30.5; a quoted one keeps its text.
    """
    fields = "|".join(MESSAGE_FIELDS)
    quoted = F.regexp_replace(value, rf'((?<!\\)"(?:{fields})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    # The quote before the colon tells a number from a time of day inside a string, which nearly every message has.
    return F.when(value.rlike(r'"\s*:\s*-?[0-9]+[.eE]'), quoted).otherwise(value)


def decode(records: DataFrame) -> DataFrame:
    """Add ``payload`` (struct of the twelve fields as text), ``type_number`` (its message type) and
    ``reason`` (null when accepted).

    The payload is parsed once per record: the parse results come out of a
    one-row generator, so filters on them are never pushed below it (pushing
    them would copy both JSON parses into every condition that reads them).
    """
    keys = F.json_object_keys("value")
    payload = F.from_json(_numbers_as_text(F.col("value")), PAYLOAD_SCHEMA)
    # The parser stops at the end of the first value. Where the first closing brace is the last character,
    # nothing can follow it; otherwise the text, as an array's first item, must be one value.
    flat = F.instr("value", "}") == F.length("value")
    single = flat | (F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit(",0]"))) == 2)
    parsed = F.inline(F.array(F.struct(keys.alias("_keys"), payload.alias("payload"), single.alias("_single"))))
    out = records.select("*", parsed)
    # Read once here: every rule about owned fields asks for it.
    out = out.select("*", F.inline(F.array(F.struct(lenient_int(F.col("payload.msg_type")).alias("type_number")))))
    msg_type = F.col("type_number")
    missing_header = None
    for k in HEADER_KEYS:
        m = ~F.array_contains(F.col("_keys"), k)
        missing_header = m if missing_header is None else (missing_header | m)
    reason = (F.when(F.col("_keys").isNull() | ~F.coalesce("_single", F.lit(False)), F.lit(MALFORMED))
              .when(missing_header | _keys_required_by_type(msg_type, F.col("_keys")), F.lit(MISSING_KEY))
              .when(F.col("payload.icao").isNull(), F.lit(NULL_ICAO)))
    return out.withColumn("reason", reason).drop("_keys", "_single")


def payload_fields() -> list[Column]:
    return [F.col(f"payload.{f}").alias(f) for f in MESSAGE_FIELDS]


def owned(field: str) -> Column:
    """True when the row's ``msg_type`` owns ``field``."""
    types = [t for t, fields in TYPE_OWNS.items() if field in fields]
    return F.col("msg_type").isin(types)


def _p(field: str) -> Column:
    return F.col(f"payload.{field}")


def _owns(msg_type: Column, field: str) -> Column:
    return msg_type.isin([t for t, fs in TYPE_OWNS.items() if field in fs])


def typed_fields() -> list[Column]:
    """Typed, routed message columns from the ``payload`` struct.

    Header fields are converted for every message; an attribute keeps its
    converted value only when the message type owns it and is null otherwise.
    ``set_flight`` is true for call-sign messages, whose flight may be null.
    """
    p = _p
    msg_type = F.col("type_number")

    def owns(field: str) -> Column:
        return _owns(msg_type, field)

    ts = lenient_long(p("timestamp"))
    return [
        p("icao").alias("icao"),
        msg_type.alias("msg_type"),
        ts.alias("timestamp"),
        seconds_to_timestamp(ts).alias("event_time"),
        p("timestamp_verbose").alias("timestamp_verbose"),
        lenient_long(p("counter")).alias("counter"),
        owns("flight").alias("set_flight"),
        F.when(owns("flight"), p("flight")).alias("flight"),
        F.when(owns("altitude"), lenient_int(p("altitude"))).alias("altitude"),
        F.when(owns("lat"), lenient_double(p("lat"))).alias("lat"),
        F.when(owns("lon"), lenient_double(p("lon"))).alias("lon"),
        F.when(owns("speed"), lenient_int(p("speed"))).alias("speed"),
    ]


def coerced_fields() -> list[Column]:
    """Every message field converted, whatever the type (no routing)."""
    p = _p
    return [
        p("icao").alias("icao"),
        p("flight").alias("flight"),
        p("timestamp_verbose").alias("timestamp_verbose"),
        F.col("type_number").alias("msg_type"),
        lenient_long(p("timestamp")).alias("timestamp"),
        lenient_long(p("counter")).alias("counter"),
        lenient_int(p("altitude")).alias("altitude"),
        lenient_double(p("lat")).alias("lat"),
        lenient_double(p("lon")).alias("lon"),
        lenient_int(p("speed")).alias("speed"),
    ]
