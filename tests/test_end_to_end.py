"""Raw export -> encode -> publish -> stream landing: nothing is lost or changed."""

import os
import tempfile

from examflow.operators.encoding import encode_records
from examflow.plans import streams
from examflow.sinks.topic import publish, to_messages
from examflow.spec import RECORD_FIELDS
from tests.helpers import bag


def test_published_records_land_unchanged(spark, tables_dir):
    base = tempfile.mkdtemp(prefix="run-")
    log, out = os.path.join(base, "topic"), os.path.join(base, "landed")
    raw = spark.read.parquet(f"{tables_dir}/exam_raw.parquet")
    encoded = encode_records(raw)
    publish(to_messages(encoded), log)
    streams.drain(streams.run_landing(spark, log, f"{out}/data", f"{out}/ck"))
    landed = spark.read.parquet(f"{out}/data").select(*RECORD_FIELDS)
    assert landed.count() == raw.count()
    assert bag(landed.collect()) == bag(encoded.collect())


def test_publish_returns_one_parsable_message_per_raw_row(spark, tables_dir):
    import json
    from examflow.plans.exams import encode_exam_records, publish_exam_messages
    sent = publish_exam_messages(spark, tables_dir, target=tempfile.mkdtemp(prefix="run-") + "/topic").collect()
    encoded = encode_exam_records(spark, tables_dir).collect()
    assert len(sent) == len(encoded)
    assert all(r["topic"] == "exams.v1" for r in sent)
    parsed = [(r["exam_id"], *[json.loads(r["value_text"])[f] for f in RECORD_FIELDS]) for r in sent]
    assert bag(parsed) == bag(encoded)
    assert all(list(json.loads(r["value_text"])) == RECORD_FIELDS for r in sent)


def test_publishing_twice_continues_offsets(spark, tables_dir):
    log = os.path.join(tempfile.mkdtemp(prefix="run-"), "topic")
    encoded = encode_records(spark.read.parquet(f"{tables_dir}/exam_raw.parquet"))
    publish(to_messages(encoded), log)
    first_end = spark.read.parquet(log).agg({"offset": "max"}).first()[0]
    publish(to_messages(encoded.limit(10)), log)
    env = spark.read.parquet(log)
    n = encoded.count()
    assert env.count() == n + 10
    assert env.select("partition", "offset").distinct().count() == n + 10
    assert env.where(f"offset > {first_end}").count() == 10
