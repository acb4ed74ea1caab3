"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

# One conformed alert as the crawler keeps it (nested location).
ALERT = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("nearBy", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("pubMillis", T.LongType()),
])

ALERT_LOG = T.StructType(
    [T.StructField("seq", T.LongType()),
     T.StructField("crawl_round", T.LongType()),
     T.StructField("landed_at", T.TimestampType())] + list(ALERT.fields))

STORED_ALERTS = T.StructType(
    [T.StructField("_id", T.StringType())] + list(ALERT.fields)
    + [T.StructField("stored_at", T.TimestampType())])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("crawl_round", T.LongType()),
    T.StructField("cell_row", T.IntegerType()),
    T.StructField("cell_col", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CACHE_WRITES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("_id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ttl_s", T.IntegerType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("indice", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("fuente", T.StringType()),
    T.StructField("tiempo_ms", T.DoubleType()),
])

# Eight flat columns of an exported alert.
FLAT_ALERT = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("nearBy", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("pubMillis", T.LongType()),
])

# One incident: an alert reduced to one row per place and second.
INCIDENT = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("nearBy", T.StringType()),
    T.StructField("x_norm", T.DoubleType()),
    T.StructField("y_norm", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TABLES = {
    "alert_log": ALERT_LOG,
    "stored_alerts": STORED_ALERTS,
    "feed_responses": FEED_RESPONSES,
    "tsv_lines": TSV_LINES,
    "cache_writes": CACHE_WRITES,
    "search_requests": SEARCH_REQUESTS,
}
