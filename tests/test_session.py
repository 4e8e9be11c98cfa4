"""Where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import pytest

from tessera.session import shared_folder


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default

    def set(self, key, value):
        raise AssertionError("the session's settings must not be changed")


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path + "/run"


class _Session:
    def __init__(self, master, setting=None, checkpoint=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master, checkpoint)


def test_setting_is_used():
    s = _Session("spark://cluster:7077", setting="hdfs://shared/ckpt/")
    assert shared_folder(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.checkpoint == "hdfs://shared/ckpt//run"


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        shared_folder(_Session("yarn"))


def test_local_falls_back_without_changing_settings():
    s = _Session("local[2]", checkpoint="/tmp/existing")
    assert shared_folder(s) == "/tmp/existing"
    with pytest.raises(RuntimeError):
        shared_folder(_Session("local[2]"))
