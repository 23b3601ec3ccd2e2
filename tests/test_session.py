from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dayloom.session import (
    map_in_parallel,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert not Path(urlparse(file).path).parent.exists()
    assert outer_df.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_map_in_parallel_preserves_order_and_propagates_errors(spark):
    assert map_in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(spark, lambda n: 1 / n, [1, 0])
