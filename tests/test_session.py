"""The shared checkpoint folder is taken from the session and never invented
on a cluster."""

import pytest

from classlens.session import checkpoint_root

# The sessions below are stand-ins; masters and folder names are made up for the test.


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf, checkpoint_dir=None):
        self.master = master
        self._conf = _Conf(conf)
        self._dir = checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.sparkContext = _Context(master, conf or {}, checkpoint_dir)


def test_setting_wins():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert checkpoint_root(s) == "hdfs://shared/ckpt"


def test_context_checkpoint_dir_is_used():
    s = _Session("yarn", checkpoint_dir="s3a://bucket/ckpt")
    assert checkpoint_root(s) == "s3a://bucket/ckpt"


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError):
        checkpoint_root(_Session("yarn"))


def test_local_without_setting_gets_a_fresh_folder():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
