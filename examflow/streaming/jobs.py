"""The streaming jobs: replay, land, score, fan out, count."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examflow.functions import linear
from examflow.functions.payloads import parse_payload, payload_text
from examflow.operators.messages import message_status
from examflow.operators.models import MAX_CLASSES, LinearModel
from examflow.sinks.files import prediction_lines
from examflow.spec import EXAM_RECORD, FEATURES, LABEL, RECORD_FIELDS


#: A landed micro-batch: how many messages, and their first and last timestamp in microseconds.
FIGURES_SCHEMA = "messages long, oldest long, newest long"


def once_per_position(rows: DataFrame, fmt: str = "parquet") -> DataFrame:
    """One row per log position of a topic, for rows that carry ``partition``
    and ``offset``. Apply it to the columns a job keeps, so that whole payloads
    are not shuffled.

    A file log may deliver a position again, at any time later, so its state
    keeps every position seen. A Kafka query never receives an offset twice
    (offset ranges are checkpointed, and a batch that runs again replays the
    same range into idempotent sinks), so it needs no state."""
    return rows if fmt == "kafka" else rows.dropDuplicates(["partition", "offset"])


def envelope_text(envelopes: DataFrame) -> DataFrame:
    """partition, offset, timestamp, key and the payload as UTF-8 text."""
    return envelopes.select("partition", "offset", "timestamp", "key", payload_text(F.col("value")).alias("value_text"))


def parsed_records(envelopes: DataFrame, with_label: bool = True, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns and the record fields parsed from each payload."""
    names = RECORD_FIELDS if with_label else FEATURES
    p = parse_payload(F.col("value"), EXAM_RECORD, with_label)
    return envelopes.select(*keep, p.alias("__p")).select(*keep, *[F.col("__p").getField(n).alias(n) for n in names])


def scored_records(envelopes: DataFrame, model: LinearModel) -> DataFrame:
    """partition, offset and the model's prediction of each message's
    features (a label in the payload is ignored)."""
    return parsed_records(envelopes, with_label=False).select(
        "partition", "offset", linear.predict(model).alias("prediction"))


def judged_records(envelopes: DataFrame, model: LinearModel) -> DataFrame:
    """partition, offset, the UTC day of each message, whether it can be
    ``evaluated`` (its features give a prediction and its label is known), and
    whether the model's prediction is ``correct``."""
    p = parse_payload(F.col("value"), EXAM_RECORD, True)
    parsed = envelopes.select("partition", "offset", F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("day"),
                              p.alias("__p"))
    scored = parsed.select("partition", "offset", "day", F.col(f"__p.{LABEL}").alias("target"),
                           linear.predict(model, [F.col(f"__p.{f}") for f in model.features]).alias("prediction"))
    known = F.col("prediction").isNotNull() & (F.col("target") >= 0)
    return scored.select("partition", "offset", "day", F.coalesce(known, F.lit(False)).alias("evaluated"),
                         F.coalesce(known & (F.col("prediction") == F.col("target")), F.lit(False)).alias("correct"))


def parse_status(envelopes: DataFrame) -> DataFrame:
    """partition, offset and status (``ok`` / ``quarantined``) of each message."""
    return message_status(envelopes, keep=["partition", "offset"]).drop("reason")


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: dict | None = None, options: dict | None = None) -> StreamingQuery:
    """Append to a file sink (exactly once via its commit log)."""
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if fmt == "csv":
        w = w.option("header", "true")
    return w.options(**(options or {})).trigger(**(trigger or {"availableNow": True})).start()


def write_batch_log(batch: DataFrame, batch_id: int, log_path: str, prediction_col: str = "prediction") -> None:
    """One micro-batch's predictions as headerless lines under
    ``<log_path>/batch_id=<id>``, replacing that batch's earlier attempt."""
    prediction_lines(batch, prediction_col).write.mode("overwrite").text(f"{log_path}/batch_id={batch_id}")


def batch_folder(path: str, checkpoint: str, spark: SparkSession, batch_id: int) -> str:
    """Where a micro-batch of the query with this checkpoint writes under
    ``path``. A new checkpoint counts its batches from 0 again, so the query's
    own id, which the checkpoint keeps, stands above the batch id."""
    identity = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"{path}/query={identity}/batch_id={batch_id}"


def show_class_counts(batch: DataFrame) -> None:
    """A micro-batch's predictions on the console: one line per predicted
    class with its messages, null for those that cannot be scored."""
    prediction_counts(batch).orderBy(F.asc_nulls_last("prediction")).show(MAX_CLASSES + 1, truncate=False)


def fan_out_writer(table_path: str, log_path: str, checkpoint: str, console: bool = False):
    """foreachBatch function feeding the prediction table and the log from
    one scoring of the batch. Each output is replaced per query and batch id,
    so a batch re-run after a failure leaves neither output short or doubled;
    an exception in either write stops the query."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if console:
                show_class_counts(batch)
            batch.write.mode("overwrite").parquet(batch_folder(table_path, checkpoint, spark, batch_id))
            prediction_lines(batch).write.mode("overwrite").text(batch_folder(log_path, checkpoint, spark, batch_id))
        finally:
            batch.unpersist()
    return write


def snapshot_writer(path: str, checkpoint: str):
    """foreachBatch function for running aggregates: each batch writes its
    counts under its batch id. In complete mode these are all counts, and
    readers take the latest batch; in update mode only the changed ones, and
    readers take the latest of each group."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, checkpoint, batch.sparkSession, batch_id))
    return write


def landing_writer(table_path: str, figures_path: str, checkpoint: str):
    """foreachBatch function that lands a micro-batch's records and, once they
    are written, its figures: messages, oldest and newest timestamp. All are
    observed while the records are written, and replaced when a batch runs again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        seen, micros = Observation(), F.unix_micros("timestamp")
        batch.observe(seen, F.count(F.lit(1)).alias("messages"), F.min(micros).alias("oldest"), F.max(micros).alias("newest")).write.mode(
            "overwrite").parquet(batch_folder(table_path, checkpoint, batch.sparkSession, batch_id))
        figures = batch.sparkSession.createDataFrame([tuple(seen.get[c] for c in ("messages", "oldest", "newest"))], FIGURES_SCHEMA)
        figures.where("messages > 0").coalesce(1).write.mode("overwrite").parquet(
            batch_folder(figures_path, checkpoint, batch.sparkSession, batch_id))
    return write


def day_counts(judged: DataFrame) -> DataFrame:
    """Per day: messages, evaluated and correct ones."""
    return judged.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), F.count_if("evaluated").alias("evaluated"),
                                     F.count_if("correct").alias("correct"))


def partition_counts(status: DataFrame) -> DataFrame:
    """Per partition: messages, ok and quarantined."""
    return status.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("bigint").alias("ok"),
        F.sum(F.when(F.col("status") != "ok", 1).otherwise(0)).cast("bigint").alias("quarantined"))


def prediction_counts(scored: DataFrame) -> DataFrame:
    """Rows per predicted class (null included)."""
    return scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
