"""The command line lists the jobs and runs one into a folder."""

import os
import tempfile

from examflow import cli


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "shares")
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["run", "predicted_class_shares", "--tables", tables, "--out", out,
                     "--param", "model_id=exam_lr_v1"]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["prediction", "n", "share"] and got.count() > 0


def test_stream_command_lands_a_log(spark):
    from examflow.plans.streams import table_log
    base = tempfile.mkdtemp(prefix="run-")
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["stream", "landing", "--source", table_log(tables), "--out", f"{base}/landed",
                     "--checkpoint", f"{base}/ck"]) == 0
    landed = spark.read.parquet(f"{base}/landed")
    expected = (spark.read.parquet(f"{tables}/exam_messages.parquet").where("topic = 'exams.v1'")
                .select("partition", "offset").distinct().count())
    assert landed.count() == expected


def test_checkpoint_folder_from_runtime_conf(spark):
    from examflow.session import checkpoint_root
    folder = checkpoint_root(spark)
    assert folder and spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()
    assert spark.range(3).checkpoint(eager=True).count() == 3


class _Opt:
    def __init__(self, value):
        self.value = value

    def isDefined(self):
        return self.value is not None

    def get(self):
        return self.value


class _Session:
    """A stand-in session (made up for the test) with a settable checkpoint state."""

    def __init__(self, conf_dir, ctx_dir, master):
        outer = self
        self.ctx_dir = ctx_dir

        class Conf:
            def get(self, key, default=None):
                return conf_dir if conf_dir is not None else default

        class Ctx:
            def __init__(self):
                self.master = master
                self._jsc = self

            def sc(self):
                return self

            def getCheckpointDir(self):
                return _Opt(outer.ctx_dir)

            def setCheckpointDir(self, d):
                outer.ctx_dir = d

        self.conf = Conf()
        self.sparkContext = Ctx()


def test_checkpoint_root_fallbacks():
    import pytest
    from examflow.session import checkpoint_root
    s = _Session("/shared/ck", None, "yarn")
    assert checkpoint_root(s) == "/shared/ck" and s.ctx_dir == "/shared/ck"
    s = _Session(None, "/ctx/ck/", "yarn")
    assert checkpoint_root(s) == "/ctx/ck"
    s = _Session(None, None, "local[2]")
    root = checkpoint_root(s)
    assert root and s.ctx_dir == root and checkpoint_root(s) == root
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, None, "yarn"))
