"""Publishing encoded records as topic messages.

``fmt="kafka"`` writes with Spark's Kafka sink (the broker assigns
partitions and offsets). A file log (``parquet``) appends envelope rows:
write tasks share a fixed number of log partitions and offsets continue after
the log's current end, increasing in publish order within a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from examflow.functions.payloads import json_payload
from examflow.sources.fs import path_exists
from examflow.sources.topic import ENVELOPE_COLUMNS
from examflow.spec import DEFAULT_TOPIC, EXAM_RECORD, RecordSpec

#: Partitions of a file log.
LOG_PARTITIONS = 16


def to_messages(records: DataFrame, topic: str = DEFAULT_TOPIC, keep: list[str] | None = None,
                spec: RecordSpec = EXAM_RECORD) -> DataFrame:
    """One unkeyed message per record: ``keep`` columns (not sent), topic,
    null key and the UTF-8 JSON of the record in field order."""
    keep = list(keep or [])
    return records.select(*keep, F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                          F.encode(json_payload(spec=spec), "UTF-8").alias("value"))


def publish(messages: DataFrame, target: str, topic: str = DEFAULT_TOPIC, fmt: str = "parquet") -> int:
    """Send every message row to ``topic`` at ``target`` (bootstrap servers
    for Kafka, a log folder otherwise). Returns how many this call sent."""
    sent = Observation()
    messages = messages.observe(sent, F.count(F.lit(1)).alias("n"))
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).option("topic", topic).save())
        return int(sent.get["n"])
    spark: SparkSession = messages.sparkSession
    end = None
    if path_exists(spark, target):
        end = spark.read.schema("offset bigint").format(fmt).load(target).agg(F.max("offset")).first()[0]
    base = (end + 1) if end is not None else 0
    envelopes = messages.select(
        (F.monotonically_increasing_id() + F.lit(base)).alias("offset"), F.lit(topic).alias("topic"),
        (F.spark_partition_id() % LOG_PARTITIONS).alias("partition"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"), "key", "value")
    envelopes.select(*ENVELOPE_COLUMNS).write.mode("append").format(fmt).save(target)
    return int(sent.get["n"])
