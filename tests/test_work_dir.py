"""Where stored tables go: the session's checkpoint folder, or a fresh local one only in local mode."""

import os

import pytest

from postingkit.sinks.tables import work_dir


class FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class FakeContext:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class FakeSession:
    """A stand-in with just the parts of a session that ``work_dir`` reads."""

    def __init__(self, conf, context):
        self.conf = FakeConf(conf)
        self.sparkContext = context


def test_configured_folder_wins():
    s = FakeSession({"spark.checkpoint.dir": "hdfs:///shared/work/"}, FakeContext("yarn"))
    assert work_dir(s) == "hdfs:///shared/work"


def test_context_checkpoint_folder_is_used():
    s = FakeSession({}, FakeContext("spark://m:7077", "s3a://bucket/ck/abc"))
    assert work_dir(s) == "s3a://bucket/ck/abc"


def test_local_session_gets_its_own_folder_once():
    ctx = FakeContext("local[2]")
    s = FakeSession({}, ctx)
    first = work_dir(s)
    assert os.path.isdir(first) and ctx.checkpoint == first
    assert work_dir(s) == first


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(FakeSession({}, FakeContext("yarn")))
