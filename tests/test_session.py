"""Where jobs put their work folders."""

from __future__ import annotations

import pytest

from incidentlens.session import checkpoint_root, new_work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder


class _Session:
    """Stands in for a session: only the settings the folder lookup reads."""

    def __init__(self, master, conf=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master)


def test_the_session_setting_wins():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/ck"})
    assert checkpoint_root(session) == "hdfs://shared/ck"
    assert new_work_dir(session, "store").startswith("hdfs://shared/ck/store-")


def test_a_local_session_without_it_gets_one_folder():
    session = _Session("local[2]")
    first = checkpoint_root(session)
    assert first.startswith("file:") and checkpoint_root(session) == first


def test_a_cluster_session_without_it_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
