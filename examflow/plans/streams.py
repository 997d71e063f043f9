"""Streaming jobs over the exam topic, and their drained results.

``source`` is the topic log: a Kafka bootstrap list (``fmt="kafka"``) or a
folder / glob of envelope files. Each ``run_*`` function starts one query
with one checkpoint and, by default, drains what is available
(``availableNow``); pass another trigger to keep it running. The
``(spark, tables_dir)`` jobs read the ``exam_messages`` table as the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examflow.operators.models import LinearModel
from examflow.operators.summary import log_summary
from examflow.plans.records import train_on_landed
from examflow.session import work_dir
from examflow.sinks.files import write_predictions
from examflow.sources.files import read_landed_csv, read_log_lines
from examflow.sources.fs import folder_names, path_exists
from examflow.sources.tables import read_table
from examflow.spec import DEFAULT_TOPIC, RECORD_FIELDS
from examflow.streaming import jobs
from examflow.streaming.topics import topic_stream


def table_log(tables_dir: str, name: str = "exam_messages") -> str:
    """A file-source path that streams exactly one table file."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


# ---- streaming queries -------------------------------------------------------

def run_replay(spark: SparkSession, source: str, output_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
               fmt: str = "parquet", trigger: dict | None = None,
               source_options: dict | None = None) -> StreamingQuery:
    """Raw envelopes of the topic from its first message, each position once."""
    env = topic_stream(spark, source, topic, "earliest", checkpoint, fmt, options=source_options)
    return jobs.start_file_sink(jobs.once_per_position(jobs.envelope_text(env), fmt), output_path, checkpoint, trigger=trigger)


def run_follow(spark: SparkSession, source: str, output_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
               fmt: str = "parquet", trigger: dict | None = None,
               source_options: dict | None = None) -> StreamingQuery:
    """Raw envelopes published after this checkpoint's first start."""
    env = topic_stream(spark, source, topic, "latest", checkpoint, fmt, options=source_options)
    return jobs.start_file_sink(jobs.once_per_position(jobs.envelope_text(env), fmt), output_path, checkpoint, trigger=trigger)


def run_landing(spark: SparkSession, source: str, output_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                fmt: str = "parquet", sink_format: str = "parquet", trigger: dict | None = None,
                source_options: dict | None = None) -> StreamingQuery:
    """Parse every message of the topic from the earliest offset into the
    14 typed fields and land it once per position (unparsable messages
    land as all-null rows). Restarting with the same checkpoint continues
    where the last run stopped."""
    env = topic_stream(spark, source, topic, "earliest", checkpoint, fmt, options=source_options)
    landed = jobs.once_per_position(jobs.parsed_records(env), fmt)
    return jobs.start_file_sink(landed, output_path, checkpoint, fmt=sink_format, trigger=trigger)


def run_scoring(spark: SparkSession, source: str, model: LinearModel, table_path: str, log_path: str,
                checkpoint: str, topic: str = DEFAULT_TOPIC, fmt: str = "parquet", starting: str = "latest",
                console: bool = True, trigger: dict | None = None,
               source_options: dict | None = None) -> StreamingQuery:
    """Score messages published after the first start; one foreachBatch
    feeds the console, the prediction table and the batch-keyed log from
    a single scoring of each micro-batch and a single checkpoint."""
    env = topic_stream(spark, source, topic, starting, checkpoint, fmt, options=source_options)
    scored = jobs.once_per_position(jobs.scored_records(env, model), fmt).withColumn(
        "model_id", F.lit(model.model_id))
    return (scored.writeStream.foreachBatch(jobs.fan_out_writer(table_path, log_path, checkpoint, console))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def run_console(spark: SparkSession, source: str, model: LinearModel, checkpoint: str, topic: str = DEFAULT_TOPIC,
                fmt: str = "parquet", starting: str = "latest", trigger: dict | None = None,
                source_options: dict | None = None) -> StreamingQuery:
    """Each micro-batch's predictions on the console: every class with its messages."""
    env = topic_stream(spark, source, topic, starting, checkpoint, fmt, options=source_options)
    return (jobs.once_per_position(jobs.scored_records(env, model), fmt).writeStream
            .foreachBatch(lambda batch, _: jobs.show_class_counts(batch)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_parse_counts(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                     topic: str = DEFAULT_TOPIC, fmt: str = "parquet", trigger: dict | None = None,
                     source_options: dict | None = None) -> StreamingQuery:
    """Running messages / ok / quarantined per partition in checkpointed
    state; each micro-batch publishes the updated counts."""
    env = topic_stream(spark, source, topic, "earliest", checkpoint, fmt, options=source_options)
    counts = jobs.partition_counts(jobs.once_per_position(jobs.parse_status(env), fmt))
    return (counts.writeStream.outputMode("complete").foreachBatch(jobs.snapshot_writer(output_path, checkpoint))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def run_class_counts(spark: SparkSession, source: str, model: LinearModel, output_path: str, checkpoint: str,
                     topic: str = DEFAULT_TOPIC, fmt: str = "parquet", trigger: dict | None = None,
                     source_options: dict | None = None) -> StreamingQuery:
    """Running counts of predicted classes (null included) in checkpointed state."""
    env = topic_stream(spark, source, topic, "earliest", checkpoint, fmt, options=source_options)
    counts = jobs.prediction_counts(jobs.once_per_position(jobs.scored_records(env, model), fmt))
    return (counts.writeStream.outputMode("complete").foreachBatch(jobs.snapshot_writer(output_path, checkpoint))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def run_day_accuracy(spark: SparkSession, source: str, model: LinearModel, output_path: str, checkpoint: str,
                     topic: str = DEFAULT_TOPIC, fmt: str = "parquet", trigger: dict | None = None,
                     source_options: dict | None = None) -> StreamingQuery:
    """Running counts of right predictions per day of the messages' own time,
    in checkpointed state. Days stay open, so a message counts however late it
    is; each micro-batch publishes the days that it changes."""
    env = topic_stream(spark, source, topic, "earliest", checkpoint, fmt, options=source_options)
    counts = jobs.day_counts(jobs.once_per_position(jobs.judged_records(env, model), fmt))
    return (counts.writeStream.outputMode("update").foreachBatch(jobs.snapshot_writer(output_path, checkpoint))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def run_measured_landing(spark: SparkSession, source: str, output_path: str, figures_path: str, checkpoint: str,
                         topic: str = DEFAULT_TOPIC, fmt: str = "parquet", trigger: dict | None = None,
                         source_options: dict | None = None) -> StreamingQuery:
    """Lands the topic as ``run_landing`` does, with each message's timestamp,
    and records figures of each micro-batch as it lands."""
    env = topic_stream(spark, source, topic, "earliest", checkpoint, fmt, options=source_options)
    landed = jobs.once_per_position(jobs.parsed_records(env, keep=("partition", "offset", "timestamp")), fmt)
    return (landed.writeStream.foreachBatch(jobs.landing_writer(output_path, figures_path, checkpoint))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def published_batches(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """All that the query with this checkpoint has published, with ``batch_id``."""
    return spark.read.parquet(jobs.batch_folder(path, checkpoint, spark, 0).rpartition("/")[0])


def accuracy_by_day(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """The latest published counts of each day, and the share of evaluated messages predicted right."""
    newest = F.max_by(F.struct("messages", "evaluated", "correct"), "batch_id").alias("c")
    days = published_batches(spark, path, checkpoint).groupBy("day").agg(newest).select("day", "c.*")
    return days.withColumn("accuracy", F.coalesce(F.try_divide("correct", "evaluated"), F.lit(0.0)))


def landing_figures(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Per landed micro-batch: messages, oldest and newest timestamp, and the seconds between them."""
    return published_batches(spark, path, checkpoint).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "messages", F.timestamp_micros("oldest").alias("oldest"),
        F.timestamp_micros("newest").alias("newest"), ((F.col("newest") - F.col("oldest")) / 1e6).alias("spread_seconds"))


def latest_snapshot(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """The counts that the query with this checkpoint published last."""
    first = jobs.batch_folder(path, checkpoint, spark, 0)
    done = [int(name.removeprefix("batch_id=")) for name in folder_names(spark, first.rpartition("/")[0])
            if path_exists(spark, f"{first.rpartition('/')[0]}/{name}/_SUCCESS")]
    return spark.read.parquet(jobs.batch_folder(path, checkpoint, spark, max(done)))


def drain(query: StreamingQuery) -> None:
    """Wait for a query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---- drained jobs over the exam_messages table --------------------------------

def replay_topic_earliest(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic's envelopes from its first message, each position once, drained."""
    out = work_dir(spark, "replay")
    drain(run_replay(spark, table_log(tables_dir), f"{out}/data", f"{out}/checkpoint", topic))
    return spark.read.parquet(f"{out}/data").select("partition", "offset", "timestamp", "key", "value_text")


def land_exam_stream(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The topic landed as typed records from its first message, each position once, drained."""
    out = work_dir(spark, "landing")
    drain(run_landing(spark, table_log(tables_dir), f"{out}/data", f"{out}/checkpoint", topic))
    return spark.read.parquet(f"{out}/data").select("partition", "offset", *RECORD_FIELDS)


def stream_parse_counts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Running per-partition counts of messages, usable records and quarantined messages, drained."""
    out = work_dir(spark, "parse_counts")
    drain(run_parse_counts(spark, table_log(tables_dir), f"{out}/counts", f"{out}/checkpoint", topic))
    return latest_snapshot(spark, f"{out}/counts", f"{out}/checkpoint").select("partition", "messages", "ok", "quarantined")


def stream_class_counts(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_l2_v2",
                        topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Running counts of a stored model's predicted classes over the topic, drained."""
    model = LinearModel.from_weights(read_table(spark, tables_dir, "model_weights"), model_id)
    out = work_dir(spark, "class_counts")
    drain(run_class_counts(spark, table_log(tables_dir), model, f"{out}/counts", f"{out}/checkpoint", topic))
    return latest_snapshot(spark, f"{out}/counts", f"{out}/checkpoint").select("prediction", "n")


def stream_accuracy_by_day(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_l2_v2",
                           topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A stored model's accuracy per day on the messages that carry their label, drained."""
    model = LinearModel.from_weights(read_table(spark, tables_dir, "model_weights"), model_id)
    out = work_dir(spark, "day_accuracy")
    drain(run_day_accuracy(spark, table_log(tables_dir), model, f"{out}/counts", f"{out}/checkpoint", topic))
    return accuracy_by_day(spark, f"{out}/counts", f"{out}/checkpoint")


def summarize_scored_stream(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_l2_v2",
                            topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Scores the whole topic as a stream, logs the predictions, and reports
    each class's lines and share from the log folder."""
    model = LinearModel.from_weights(read_table(spark, tables_dir, "model_weights"), model_id)
    out = work_dir(spark, "summarized_stream")
    drain(run_scoring(spark, table_log(tables_dir), model, f"{out}/table", f"{out}/log", f"{out}/checkpoint", topic,
                      starting="earliest"))
    return log_summary(read_log_lines(spark, f"{out}/log"))


def land_train_score(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Lands the topic as CSV, trains and saves a model on the landed folder,
    and writes and returns the saved model's predictions for all of it."""
    out = work_dir(spark, "land_train_score")
    drain(run_landing(spark, table_log(tables_dir), f"{out}/landed", f"{out}/checkpoint", topic, sink_format="csv"))
    scored = train_on_landed(read_landed_csv(spark, f"{out}/landed"), ["partition", "offset"], f"{out}/model")
    write_predictions(scored, f"{out}/predictions")
    return scored


def landed_vs_published_reconciliation(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Land the topic with the streaming landing job, then reconcile it with
    the topic: per partition, positions published, rows landed, positions
    missing, doubled, or landed without being published. A landing that is
    exactly once shows zeros in the last three columns."""
    from examflow.operators.messages import reconcile_positions
    landed = land_exam_stream(spark, tables_dir, topic)
    published = read_table(spark, tables_dir, "exam_messages").where(F.col("topic") == F.lit(topic))
    return reconcile_positions(published, landed)


RECONCILIATION_SQL = (
    'SELECT "partition", count(*) AS published, count(*) AS landed, CAST(0 AS BIGINT) AS missing, '
    "CAST(0 AS BIGINT) AS doubled, CAST(0 AS BIGINT) AS unknown "
    "FROM (SELECT DISTINCT \"partition\", \"offset\" FROM exam_messages WHERE topic = 'exams.v1') "
    'GROUP BY "partition"'
)
