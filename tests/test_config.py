from pathlib import Path
from types import SimpleNamespace

import pytest
from placekin.scratch import get_checkpoint_dir

MINIMAL_CONFIG = "[source]\npath = in\n[output]\npath = out\n"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/a"}, sparkContext=spark_context
            )
        )
        == "hdfs:/a"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
