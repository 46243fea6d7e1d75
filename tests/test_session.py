"""Session helpers: the shared folder comes from the session, never from a local default."""

import pytest

from trendloom.session import run_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, conf=None, context_folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(context_folder)


def test_shared_dir_reads_the_session_setting():
    assert shared_dir(_Session({"spark.checkpoint.dir": "hdfs://nn/ckpt/"})) == "hdfs://nn/ckpt"
    assert shared_dir(_Session(context_folder="s3a://bucket/ckpt")) == "s3a://bucket/ckpt"


def test_shared_dir_refuses_to_guess():
    with pytest.raises(RuntimeError):
        shared_dir(_Session())


def test_run_dirs_are_fresh_and_below_the_shared_folder():
    session = _Session({"spark.checkpoint.dir": "hdfs://nn/ckpt"})
    first, second = run_dir(session, "job"), run_dir(session, "job")
    assert first != second
    assert first.startswith("hdfs://nn/ckpt/trendloom/job/")
