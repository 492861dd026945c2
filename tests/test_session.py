"""The shared folder comes from the session; a local session without one gets its own."""

import pytest

from campusflow import session


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "local[2]"

    def __init__(self):
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/sub"


class _Session:
    def __init__(self, master="local[2]"):
        self.conf = _Conf()
        self.sparkContext = _Context()
        self.sparkContext.master = master


def test_local_session_without_setting_gets_a_stable_folder():
    s = _Session()
    first = session.shared_dir(s)
    assert first.startswith("file:") and session.shared_dir(s) == first
    assert session.run_dir(s, "job") != session.run_dir(s, "job")


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session(master="yarn"))


def test_configured_folder_is_used(spark):
    assert session.shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_configured_folder_without_a_local_context():
    class Configured(_Conf):
        def get(self, key, default=None):
            return "hdfs:///shared/campus/"

    class Remote:
        conf = Configured()

        @property
        def sparkContext(self):
            raise RuntimeError("no local context")

    assert session.shared_dir(Remote()) == "hdfs:///shared/campus"
