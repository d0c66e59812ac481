"""Declared schemas of the input tables.

Sources never infer a schema: a scan of terabytes of documents should not
depend on which rows a sampler happened to see.
"""

from pyspark.sql import types as T

MEASURES = ("temp", "hum", "lum", "nrj")

SENSOR_DATA = T.StructType([
    T.StructField("temp", T.DoubleType()),
    T.StructField("hum", T.DoubleType()),
    T.StructField("lum", T.DoubleType()),
    T.StructField("nrj", T.DoubleType()),
    T.StructField("co2", T.LongType()),
    T.StructField("fw", T.StringType()),
])

SENSOR_EVENT = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("deviceType", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("data", T.StructType([T.StructField("d", SENSOR_DATA)])),
])

SENSOR_DOCS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", SENSOR_EVENT),
])

ENTITY_DOCS = T.StructType([
    T.StructField("doc", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

REGISTERED_THINGS = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("adapter_id", T.StringType()),
    T.StructField("properties", T.ArrayType(T.StructType([
        T.StructField("pid", T.StringType()),
        T.StructField("monitors", T.StringType()),
    ]))),
])

PROPERTY_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("oid", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value_json", T.StringType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("oid", T.StringType()),
    T.StructField("pid", T.StringType()),
])

PROPERTY_REPLIES = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message", T.ArrayType(T.StructType([
        T.StructField("timestamp", T.StringType()),
        T.StructField("value_json", T.StringType()),
    ]))),
])

DEVICE_MESSAGES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

TABLES = {
    "sensor_docs": SENSOR_DOCS,
    "entity_docs": ENTITY_DOCS,
    "registered_things": REGISTERED_THINGS,
    "property_updates": PROPERTY_UPDATES,
    "lookup_requests": LOOKUP_REQUESTS,
    "property_replies": PROPERTY_REPLIES,
    "device_messages": DEVICE_MESSAGES,
}
