"""Declared schemas: the record envelope, the commit log and decoded payments."""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

HEADERS = T.ArrayType(HEADER)

# The column layout of a keyed-record source, as Spark's Kafka source produces it.
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("headers", HEADERS),
])

RECORD_COLUMNS = [f.name for f in RECORD.fields]

# Offset-commit log of consumer groups: the next offset a group will read.
OFFSET_COMMIT = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

# A decoded payment.
TRANSACTION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

# Table names of the record exports and the commit log.
LINE_RECORDS = "line_records"
VOTE_RECORDS = "vote_records"
KEYED_VOTES = "keyed_votes"
TXN_RECORDS = "txn_records"
OFFSET_COMMITS = "offset_commits"
RECORD_TABLES = (LINE_RECORDS, VOTE_RECORDS, KEYED_VOTES, TXN_RECORDS)

# Topic names inside those tables.
TEXT_TOPIC = "text-lines"
VOTE_TOPIC = "colour-votes"
KEYED_VOTE_TOPIC = "colour-by-user"
PAYMENT_TOPIC = "payments-in"
