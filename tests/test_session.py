"""Where the library keeps its state."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from legaudit.session import checkpoint_root


def session(master: str, **settings: str) -> SimpleNamespace:
    conf = SimpleNamespace(get=lambda key, default=None: settings.get(key.replace(".", "_"), default),
                           set=lambda key, value: None)
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master, getConf=lambda: conf))


def test_a_cluster_must_name_a_shared_folder():
    assert checkpoint_root(session("yarn", spark_checkpoint_dir="hdfs:///state/")) == "hdfs:///state"
    assert checkpoint_root(session("local[4]"))
    for master in ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session(master))
