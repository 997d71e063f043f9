"""Starting positions for topic streams.

Kafka handles ``earliest`` / ``latest`` itself. For a file log, ``latest``
means: the log end per partition at the very first start, saved beside the
checkpoint and honoured by every later start, so messages published while
the query was stopped are still delivered after a restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.sources.fs import folder_names, path_exists
from examflow.sources.topic import log_end_offsets, read_topic_stream
from examflow.spec import DEFAULT_TOPIC


def first_start_offsets(spark: SparkSession, source: str, topic: str, checkpoint: str,
                        fmt: str = "parquet") -> dict[int, int]:
    """The per-partition start saved at the first start, or the current log
    end (then saved) when this checkpoint has never started. A start that
    ended while saving left no finished attempt, and no message was read."""
    saved = checkpoint.rstrip("/") + "_start_offsets"
    done = [f"{saved}/{name}" for name in folder_names(spark, saved) if path_exists(spark, f"{saved}/{name}/_SUCCESS")]
    if done:
        rows = spark.read.schema("partition int, offset bigint").json(min(done)).collect()
        return {int(r["partition"]): int(r["offset"]) for r in rows}
    ends = log_end_offsets(spark, source, topic, fmt)
    spark.createDataFrame(sorted(ends.items()), "partition int, offset bigint").coalesce(1).write.json(
        f"{saved}/attempt-{uuid.uuid4().hex}")
    return ends


def topic_stream(spark: SparkSession, source: str, topic: str = DEFAULT_TOPIC, starting: str = "earliest",
                 checkpoint: str | None = None, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Envelopes of ``topic`` from ``earliest`` or from ``latest`` (the log
    end at this checkpoint's first start). ``options`` pass to the source,
    e.g. ``maxOffsetsPerTrigger`` or ``minPartitions`` for Kafka."""
    if fmt == "kafka":
        return read_topic_stream(spark, source, topic, starting, fmt, options=options)
    stream = read_topic_stream(spark, source, topic, fmt=fmt, max_files_per_trigger=max_files_per_trigger,
                               options=options)
    if starting == "latest":
        if checkpoint is None:
            raise ValueError("a latest start needs the query's checkpoint")
        ends = first_start_offsets(spark, source, topic, checkpoint, fmt)
        if ends:
            start = F.create_map(*[x for p, o in ends.items() for x in (F.lit(p), F.lit(o))])
            stream = stream.where(F.col("offset") > F.coalesce(F.element_at(start, F.col("partition")), F.lit(-1)))
    return stream
