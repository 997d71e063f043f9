"""Streaming laws on a small topic log built in the test: each position
lands once across restarts, a latest start sees only later messages, and a
retried batch id replaces its own log lines."""

import os
import tempfile

from pyspark.sql import functions as F

from examflow.operators.models import LinearModel
from examflow.plans import streams
from examflow.sinks.files import prediction_lines
from examflow.spec import ENVELOPE_SCHEMA
from examflow.streaming.jobs import write_batch_log

GOOD = ('{"age":47,"sex":1,"cp":3,"trestbps":133,"chol":241,"fbs":0,"restecg":0,"thalach":151,'
        '"exang":1,"oldpeak":1.3,"slope":1,"ca":0,"thal":-1,"target":2}')


def envelopes(spark, offsets, topic="exams.v1", value=GOOD):
    rows = [(o, topic, o % 3, None, 0, None, value.encode() if value else None) for o in offsets]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_landing_is_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "landed")
    # Made-up messages: the second write repeats offsets 3 and 4 (a redelivery).
    envelopes(spark, range(0, 5)).write.mode("append").parquet(log)
    streams.drain(streams.run_landing(spark, log, f"{out}/data", f"{out}/ck"))
    envelopes(spark, range(3, 9)).unionByName(envelopes(spark, [100], "other.topic")).write.mode("append").parquet(log)
    streams.drain(streams.run_landing(spark, log, f"{out}/data", f"{out}/ck"))
    streams.drain(streams.run_landing(spark, log, f"{out}/data", f"{out}/ck"))
    landed = spark.read.parquet(f"{out}/data")
    assert sorted(r["offset"] for r in landed.collect()) == list(range(0, 9))
    assert landed.where(F.col("age") != 47).count() == 0


def test_latest_start_and_resume(spark):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "follow")
    envelopes(spark, range(0, 5)).write.mode("append").parquet(log)
    streams.drain(streams.run_follow(spark, log, f"{out}/data", f"{out}/ck"))
    envelopes(spark, range(5, 8)).write.mode("append").parquet(log)
    streams.drain(streams.run_follow(spark, log, f"{out}/data", f"{out}/ck"))
    envelopes(spark, range(8, 10)).write.mode("append").parquet(log)
    streams.drain(streams.run_follow(spark, log, f"{out}/data", f"{out}/ck"))
    got = sorted(r["offset"] for r in spark.read.parquet(f"{out}/data").collect())
    assert got == list(range(5, 10))


def test_scoring_fan_out_outputs_agree(spark):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "score")
    model = LinearModel("m", (0, 1), (0.0, -1.0), (tuple([0.0] * 13), tuple([0.01] + [0.0] * 12)))
    envelopes(spark, range(0, 3)).write.mode("append").parquet(log)
    streams.drain(streams.run_scoring(spark, log, model, f"{out}/t", f"{out}/l", f"{out}/ck", console=False))
    envelopes(spark, range(3, 6)).unionByName(envelopes(spark, [6], value="junk")).write.mode("append").parquet(log)
    streams.drain(streams.run_scoring(spark, log, model, f"{out}/t", f"{out}/l", f"{out}/ck", console=False))
    table = spark.read.parquet(f"{out}/t")
    assert sorted(r["offset"] for r in table.collect()) == [3, 4, 5, 6]
    lines = sorted(int(r[0]) for r in spark.read.text(f"{out}/l").collect())
    assert lines == sorted(r["prediction"] for r in table.collect() if r["prediction"] is not None)


def test_retried_batch_replaces_its_lines(spark):
    base = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1.0,), (0.0,), (None,), (2.5,)], "prediction double")
    write_batch_log(df, 0, base + "/log")
    write_batch_log(df, 0, base + "/log")
    write_batch_log(df.limit(1), 1, base + "/log")
    lines = sorted(r[0] for r in spark.read.text(base + "/log").collect())
    assert lines == ["0", "1", "1"]
    assert [r[0] for r in prediction_lines(df).collect()] == ["1", "0"]


def test_failed_output_stops_query_and_restart_repairs(spark):
    from examflow.streaming import jobs
    from examflow.streaming.topics import topic_stream
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "fan")
    model = LinearModel("m", (0, 1), (0.0, -1.0), (tuple([0.0] * 13), tuple([0.01] + [0.0] * 12)))
    envelopes(spark, range(0, 4)).write.mode("append").parquet(log)

    def start(writer):
        env = topic_stream(spark, log, "exams.v1", "earliest", f"{out}/ck")
        return (jobs.once_per_position(jobs.scored_records(env, model)).writeStream.foreachBatch(writer)
                .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start())

    good = jobs.fan_out_writer(f"{out}/t", f"{out}/l", f"{out}/ck")

    def failing(batch, batch_id):
        batch.write.mode("overwrite").parquet(jobs.batch_folder(f"{out}/t", f"{out}/ck", spark, batch_id))
        raise RuntimeError("log output unavailable")  # made up for the test: the second output fails

    q = start(failing)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None
    streams.drain(start(good))
    table = spark.read.parquet(f"{out}/t")
    assert sorted(r["offset"] for r in table.collect()) == [0, 1, 2, 3]
    lines = sorted(int(r[0]) for r in spark.read.text(f"{out}/l").collect())
    assert lines == sorted(r["prediction"] for r in table.collect())


def test_running_counts_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "counts")
    # Made-up messages; one payload is junk so it is counted as quarantined.
    envelopes(spark, range(0, 6)).write.mode("append").parquet(log)
    streams.drain(streams.run_parse_counts(spark, log, f"{out}/c", f"{out}/ck"))
    envelopes(spark, range(4, 9)).unionByName(envelopes(spark, [9], value="junk")).write.mode("append").parquet(log)
    streams.drain(streams.run_parse_counts(spark, log, f"{out}/c", f"{out}/ck"))
    got = {r["partition"]: (r["messages"], r["ok"], r["quarantined"])
           for r in streams.latest_snapshot(spark, f"{out}/c", f"{out}/ck").collect()}
    assert got == {0: (4, 3, 1), 1: (3, 3, 0), 2: (3, 3, 0)}


def test_kafka_columns_map_to_the_envelope(spark):
    from examflow.sources.topic import ENVELOPE_COLUMNS, _from_kafka
    # The column layout Spark's Kafka source yields (made-up values; no broker here).
    kafka = spark.createDataFrame(
        [(b"k", b"v", "exams.v1", 3, 42, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    env = _from_kafka(kafka)
    assert env.columns == ENVELOPE_COLUMNS
    assert [f.dataType for f in env.schema.fields] == [f.dataType for f in ENVELOPE_SCHEMA.fields]


def test_only_file_logs_need_deduplication(spark):
    from examflow.streaming.jobs import once_per_position
    # Made-up envelopes: offset 1 is delivered twice.
    df = envelopes(spark, [0, 1, 1, 2])
    assert once_per_position(df, "parquet").count() == 3
    assert once_per_position(df, "kafka").count() == 4


def test_console_view_accounts_for_every_later_message(spark, capfd):
    base = tempfile.mkdtemp(prefix="run-")
    log, ck = os.path.join(base, "log"), os.path.join(base, "ck")
    model = LinearModel("m", (0, 1), (0.0, -1.0), (tuple([0.0] * 13), tuple([0.01] + [0.0] * 12)))
    envelopes(spark, range(0, 4)).write.mode("append").parquet(log)
    streams.drain(streams.run_console(spark, log, model, ck))
    envelopes(spark, range(4, 5004)).unionByName(envelopes(spark, [9000], value="junk")).write.mode("append").parquet(log)
    capfd.readouterr()
    streams.drain(streams.run_console(spark, log, model, ck))
    shown = [x.split("|")[1:3] for x in capfd.readouterr().out.splitlines() if x.startswith("|")][1:]
    assert {a.strip(): int(b) for a, b in shown} == {"0": 5000, "NULL": 1}


def test_second_checkpoint_keeps_earlier_predictions(spark):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "score")
    first = LinearModel("old", (0, 1), (0.0, -1.0), (tuple([0.0] * 13), tuple([0.01] + [0.0] * 12)))
    second = LinearModel("new", (0, 1), (0.0, 1.0), (tuple([0.0] * 13), tuple([0.01] + [0.0] * 12)))
    envelopes(spark, range(0, 4)).write.mode("append").parquet(log)
    streams.drain(streams.run_scoring(spark, log, first, f"{out}/t", f"{out}/l", f"{out}/ck1", starting="earliest"))
    streams.drain(streams.run_scoring(spark, log, second, f"{out}/t", f"{out}/l", f"{out}/ck2"))
    envelopes(spark, range(4, 9)).write.mode("append").parquet(log)
    streams.drain(streams.run_scoring(spark, log, second, f"{out}/t", f"{out}/l", f"{out}/ck2"))
    table = sorted((r["offset"], r["model_id"], r["prediction"]) for r in spark.read.parquet(f"{out}/t").collect())
    assert table == [(i, "old", 0) for i in range(4)] + [(i, "new", 1) for i in range(4, 9)]
    assert sorted(r[0] for r in spark.read.text(f"{out}/l").collect()) == ["0"] * 4 + ["1"] * 5


def test_interrupted_first_start_never_delivers_older_messages(spark):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "follow")
    envelopes(spark, range(0, 5)).write.mode("append").parquet(log)
    os.makedirs(f"{out}/ck_start_offsets/attempt-0")  # a start that died while saving
    streams.drain(streams.run_follow(spark, log, f"{out}/data", f"{out}/ck"))
    envelopes(spark, range(5, 7)).write.mode("append").parquet(log)
    streams.drain(streams.run_follow(spark, log, f"{out}/data", f"{out}/ck"))
    assert sorted(r["offset"] for r in spark.read.parquet(f"{out}/data").collect()) == [5, 6]


def test_very_late_message_is_delivered(spark):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "log"), os.path.join(base, "late")
    envelopes(spark, [0]).write.mode("append").parquet(log)
    streams.drain(streams.run_replay(spark, log, f"{out}/data", f"{out}/ck"))
    old = envelopes(spark, [1]).withColumn("timestamp", F.expr("timestamp - interval 3 days"))
    old.write.mode("append").parquet(log)
    streams.drain(streams.run_replay(spark, log, f"{out}/data", f"{out}/ck"))
    assert spark.read.parquet(f"{out}/data").count() == 2


def test_landed_csv_trains_and_scores_the_same_rows(spark, tables_dir):
    scored = streams.land_train_score(spark, tables_dir)
    landed = spark.read.parquet(f"{tables_dir}/exam_messages.parquet").where("topic = 'exams.v1'")
    assert scored.count() == landed.select("partition", "offset").distinct().count()
    split = {r["split"]: r["count"] for r in scored.groupBy("split").count().collect()}
    assert 0.75 < split["train"] / (split["train"] + split["test"]) < 0.85
