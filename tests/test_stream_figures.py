"""Daily accuracy and landing figures on a small topic log. All messages are made up."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from examflow.operators.models import LinearModel
from examflow.plans import streams
from examflow.spec import ENVELOPE_SCHEMA, FEATURES
from examflow.streaming import jobs

#: Predicts 1 for people over 50, else 0.
MODEL = LinearModel("m", (0, 1), (0.0, -50.0), (tuple([0.0] * 13), tuple([1.0] + [0.0] * 12)))


class Topic:
    def __init__(self, spark, name):
        base = tempfile.mkdtemp(prefix="run-")
        self.spark, self.log = spark, os.path.join(base, "log")
        self.out, self.figures, self.checkpoint = (os.path.join(base, name, x) for x in ("out", "figures", "checkpoint"))

    def send(self, *messages):
        """Each message: offset, day of March, age, target (None: no label; age None: not JSON)."""
        rows = []
        for offset, day, age, target in messages:
            record = {f: 0 for f in FEATURES} | {"age": age, "oldpeak": 0.5} | ({} if target is None else {"target": target})
            value = str(record).replace("'", '"') if age is not None else "junk"
            rows.append((offset, "exams.v1", 0, dt.datetime(2026, 3, day, 23, 59, offset), 0, None, value.encode()))
        self.spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)


def test_days_stay_open_for_late_messages_and_restarts(spark):
    topic = Topic(spark, "accuracy")

    def follow():
        streams.drain(streams.run_day_accuracy(spark, topic.log, MODEL, topic.out, topic.checkpoint))
        return {r["day"].day: tuple(r)[1:] for r in streams.accuracy_by_day(spark, topic.out, topic.checkpoint).collect()}
    topic.send((0, 1, 60, 1), (1, 1, 40, 1), (2, 1, 60, None), (3, 5, None, None))
    assert follow() == {1: (3, 2, 1, 0.5), 5: (1, 0, 0, 0.0)}
    topic.send((4, 9, 60, 1), (1, 1, 40, 1), (5, 1, 40, 0), (6, 1, 40, 0))  # offset 1 again, and two that are eight days late
    expected = {1: (5, 4, 3, 0.75), 5: (1, 0, 0, 0.0), 9: (1, 1, 1, 1.0)}
    assert follow() == expected and follow() == expected
    last = streams.published_batches(spark, topic.out, topic.checkpoint).where("batch_id = 1")
    assert sorted(r["day"].day for r in last.collect()) == [1, 9]  # only the changed days


def test_each_landed_batch_has_one_row_of_figures(spark, monkeypatch):
    topic = Topic(spark, "landing")
    single = jobs.landing_writer

    def retried(*paths):
        write = single(*paths)
        return lambda batch, batch_id: [write(batch, batch_id) for _ in range(2)]  # every batch runs twice
    monkeypatch.setattr(jobs, "landing_writer", retried)

    def land():
        streams.drain(streams.run_measured_landing(spark, topic.log, topic.out, topic.figures, topic.checkpoint))
        found = streams.landing_figures(spark, topic.figures, topic.checkpoint).orderBy("batch_id").collect()
        return [(r["batch_id"], r["messages"], r["spread_seconds"]) for r in found]
    topic.send((0, 2, 60, 1), (1, 1, None, None), (1, 1, None, None), (5, 1, 40, 0))
    assert land() == [(0, 3, 86399.0)]
    topic.send((9, 4, 60, 1))
    assert land() == land() == [(0, 3, 86399.0), (1, 1, 0.0)]
    landed = streams.published_batches(spark, topic.out, topic.checkpoint)
    assert sorted(r["offset"] for r in landed.collect()) == [0, 1, 5, 9]
    assert landed.where(F.col("age").isNull()).count() == 1
