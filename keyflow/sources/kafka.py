"""Kafka topics as sources and sinks, in the same record layout as the file exports.

These need Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
Every job in keyflow takes DataFrames in the record layout, so a topic read here
can replace an exported table, and a job's output records can be published here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow import schemas


def read_topic_stream(spark: SparkSession, bootstrap: str, topic: str,
                      starting: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A topic as an unbounded record stream, headers included.

    ``starting`` is ``earliest`` (oldest records) or ``latest`` (new records only);
    it applies only when the query's checkpoint holds no saved position.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("includeHeaders", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*schemas.RECORD_COLUMNS)


def read_topic(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """A bounded read of a topic's current contents, for batch jobs."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic).option("includeHeaders", "true").load()
            .select(*schemas.RECORD_COLUMNS))


def write_topic(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish batch records (key, value, optional headers) to a topic.

    Kafka's sink delivers at least once; consumers deduplicate on the source
    partition and offset that keyflow's outputs carry.
    """
    cols = [c for c in ("key", "value", "headers") if c in records.columns]
    (records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
     .option("topic", topic).save())
