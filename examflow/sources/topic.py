"""The exam topic as a stream (or batch) of broker envelopes.

Two transports share one layout, the envelope columns (topic, partition,
offset, timestamp, key, value):

- ``kafka``: Spark's Kafka source (needs the spark-sql-kafka package);
- a file log (``parquet`` by default): a folder of envelope rows, read by
  Spark's file source; new files are new messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.spec import DEFAULT_TOPIC, ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def _from_kafka(df: DataFrame) -> DataFrame:
    """Kafka's columns under the envelope names (``timestampType`` becomes
    ``timestamp_type``)."""
    return df.select("offset", "topic", "partition", "timestamp",
                     F.col("timestampType").alias("timestamp_type"), "key", "value")


def read_topic_stream(spark: SparkSession, source: str, topic: str = DEFAULT_TOPIC,
                      starting_offsets: str = "earliest", fmt: str = "parquet",
                      max_files_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Streaming envelopes of ``topic``. For Kafka ``source`` is the
    bootstrap server list; for a file log it is the log folder (or a glob)."""
    opts = dict(options or {})
    if fmt == "kafka":
        df = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", source)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .options(**opts).load())
        return _from_kafka(df)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).where(F.col("topic") == F.lit(topic)).select(*ENVELOPE_COLUMNS)


def read_topic_batch(spark: SparkSession, source: str, topic: str | None = DEFAULT_TOPIC,
                     fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The topic's current content as a batch DataFrame."""
    opts = dict(options or {})
    if fmt == "kafka":
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", source)
              .option("subscribe", topic).options(**opts).load())
        return _from_kafka(df)
    df = spark.read.schema(ENVELOPE_SCHEMA).format(fmt).options(**opts).load(source)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def log_end_offsets(spark: SparkSession, source: str, topic: str = DEFAULT_TOPIC,
                    fmt: str = "parquet") -> dict[int, int]:
    """Per partition the last offset present now (the log end). One small
    aggregate: at most one row per topic partition reaches the driver."""
    rows = (read_topic_batch(spark, source, topic, fmt)
            .groupBy("partition").agg(F.max("offset").alias("end")).collect())
    return {int(r["partition"]): int(r["end"]) for r in rows if r["partition"] is not None}
