"""Session construction and the shared folder for durable job outputs.

Durable outputs (checkpoints, landed tables, logs, saved models) go under
the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "examflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs rely on: AQE with partition
    coalescing and skew-join splitting, UTC, no UI server, RocksDB state
    (with changelog checkpointing) for streaming aggregates and
    de-duplication."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session. A local session that
    has none gets a new scratch folder; a cluster session must name one."""
    conf_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if conf_dir:
        if not jdir.isDefined():  # set as a runtime conf only: let checkpoint() use it too
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)  # later calls find it on the context
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


def work_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's durable output under the shared folder; a new
    one per run unless ``fresh`` is false."""
    base = f"{checkpoint_root(spark)}/examflow/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
