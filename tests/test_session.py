"""Where jobs store data: the shared folder comes from the session's settings."""

from __future__ import annotations

import pytest

from hirelake.session import lake_root, run_folder, shared_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master, self.checkpoint = master, checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = f"file:{folder}/run"


class _Session:
    """A stand-in session exposing only the settings the folder logic reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_checkpoint_setting_names_the_shared_folder():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/ck/"})
    assert shared_folder(s) == "hdfs://nn/ck"
    assert lake_root(s) == "hdfs://nn/ck/hirelake-lake"
    assert run_folder(s, "job").startswith("hdfs://nn/ck/hirelake-lake/job-")


def test_lake_root_setting_wins():
    s = _Session("spark://cluster:7077", {"spark.hirelake.lakeRoot": "s3a://lake/", "spark.checkpoint.dir": "hdfs://nn/ck"})
    assert lake_root(s) == "s3a://lake"


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_folder(_Session("spark://cluster:7077"))


def test_local_session_without_settings_gets_its_own_checkpoint_folder():
    s = _Session("local[2]")
    first = shared_folder(s)
    assert first.startswith("file:") and shared_folder(s) == first
