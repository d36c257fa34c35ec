"""Fixed schemas of the landed topic, the messages and the aircraft record."""

from pyspark.sql import types as T

# Landed topic record, as the at-least-once consumer writes it.
RAW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A record is identified by these; rows equal in them are copies of one record.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
# Arrival order: broker time, then partition, then offset.
ARRIVAL_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]

# The twelve payload keys of a well-formed message, in wire order.
MESSAGE_FIELDS = ["flight", "timestamp_verbose", "msg_type", "track", "timestamp",
                  "altitude", "counter", "lon", "icao", "vr", "lat", "speed"]

# Every payload key read as text: numbers keep the text they were written with.
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS])

# Keys every message must carry.
HEADER_KEYS = ["icao", "timestamp", "timestamp_verbose", "msg_type", "counter"]

# Attributes each message type owns: 1 call sign; 3 airborne position;
# 4 velocity; 5 and 7 altitude. Other types own nothing.
TYPE_OWNS = {
    1: ["flight"],
    3: ["altitude", "lat", "lon"],
    4: ["speed"],
    5: ["altitude"],
    7: ["altitude"],
}

# Merged aircraft record fields, in the order the record is reported.
RECORD_FIELDS = ["icao", "flight", "timestamp_verbose", "msg_type", "track", "timestamp",
                 "altitude", "counter", "lat", "lon", "speed", "equipment", "tail"]

RECORD_TYPES = {
    "icao": T.StringType(), "flight": T.StringType(), "timestamp_verbose": T.StringType(),
    "msg_type": T.IntegerType(), "track": T.IntegerType(), "timestamp": T.LongType(),
    "altitude": T.IntegerType(), "counter": T.LongType(), "lat": T.DoubleType(),
    "lon": T.DoubleType(), "speed": T.IntegerType(), "equipment": T.StringType(),
    "tail": T.StringType(),
}

# Columns of a snapshot row.
SNAPSHOT_COLUMNS = ["window_start", "window_end", "icao", "msg_count", "flight",
                    "timestamp_verbose", "msg_type", "track", "timestamp", "altitude",
                    "counter", "lat", "lon", "speed", "equipment", "tail"]

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
     T.StructField("icao", T.StringType()), T.StructField("msg_count", T.LongType())]
    + [T.StructField(c, RECORD_TYPES[c]) for c in SNAPSHOT_COLUMNS[4:]])

LATEST_COLUMNS = RECORD_FIELDS + ["last_seq"]

AIRSPACE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("icaos", T.ArrayType(T.StringType())),
    T.StructField("n_aircraft", T.LongType()),
])

REGISTRY_COLUMNS = ["icao", "tailnumber", "equipment"]
REGISTRY_CHANGE_COLUMNS = ["change_id", "icao", "tailnumber", "equipment", "changed_at"]
PRIOR_STATE_COLUMNS = ["icao", "flight", "timestamp_verbose", "msg_type", "track", "timestamp",
                       "altitude", "counter", "lat", "lon", "speed", "equipment", "tail", "saved_at"]
