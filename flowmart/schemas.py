"""Fixed schemas of the warehouse layers.  No layer infers its types."""

from __future__ import annotations

from pyspark.sql import types as T

END_STRUCT = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("sourceFile", T.StringType()),
    T.StructField("startSession", T.TimestampType()),
    T.StructField("endSession", T.TimestampType()),
])

# Raw staged record: times still text, counters in the switch's units.
STAGING = T.StructType([
    T.StructField("idSession", T.LongType()),
    T.StructField("idPSX", T.IntegerType()),
    T.StructField("idSubscriber", T.IntegerType()),
    T.StructField("startSession", T.StringType()),
    T.StructField("endSession", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("upTx", T.LongType()),
    T.StructField("downTx", T.LongType()),
    T.StructField("sourceFile", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Typed record: parsed times, counters in bytes.
RECORD = T.StructType([
    T.StructField("idSession", T.LongType()),
    T.StructField("idPSX", T.IntegerType()),
    T.StructField("idSubscriber", T.IntegerType()),
    T.StructField("startSession", T.TimestampType()),
    T.StructField("endSession", T.TimestampType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("upTx", T.LongType()),
    T.StructField("downTx", T.LongType()),
    T.StructField("sourceFile", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Mergeable partial state of one session.
STATE = T.StructType([
    T.StructField("idPSX", T.IntegerType()),
    T.StructField("idSession", T.LongType()),
    T.StructField("idSubscriber", T.IntegerType()),
    T.StructField("startSession", T.TimestampType()),
    T.StructField("endSession", END_STRUCT),
    T.StructField("duration", T.LongType()),
    T.StructField("upTx", T.LongType()),
    T.StructField("downTx", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

# Topic message as a Kafka source or a file export delivers it.
MESSAGE = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("df_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

# JSON body of a message, with the wire names, decoded leniently: every field as text
# so that the validator can tell a JSON integer from a string or a fraction.
MESSAGE_FIELDS = (
    ("IdSession", "idSession", T.LongType()),
    ("IdPSX", "idPSX", T.IntegerType()),
    ("IdSubscriber", "idSubscriber", T.IntegerType()),
    ("StartSession", "startSession", T.StringType()),
    ("EndSession", "endSession", T.StringType()),
    ("Duration", "duration", T.IntegerType()),
    ("UpTx", "upTx", T.LongType()),
    ("DownTx", "downTx", T.LongType()),
    ("SourceFile", "sourceFile", T.StringType()),
)

LOG_LINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SUBSCRIBER = T.StructType([
    T.StructField("idClient", T.StringType()),
    T.StructField("idOnPSX", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CLIENT = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("contract", T.StringType()),
    T.StructField("documents", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("idPlan", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

PHYSICAL = T.StructType(CLIENT.fields[:-1] + [
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("passport", T.StringType()),
    T.StructField("phones", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

COMPANY = T.StructType(CLIENT.fields[:-1] + [
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phones", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PLAN = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
    T.StructField("closedAt", T.TimestampType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("attrs", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SWITCH_ATTRS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("psx", T.StringType()),
    T.StructField("transmitUnits", T.StringType()),
    T.StructField("delimiter", T.StringType()),
    T.StructField("dateFormat", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
