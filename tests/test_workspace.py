"""Jobs must write their files to the shared folder and restore the caller's session config."""

from types import SimpleNamespace

import pytest

from tarry.session import overridden
from tarry.settings import StreamSettings
from tarry.workspace import SharedPath, materialize, get_shared_folder, write_once


def test_intermediate_tables_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:") in folder
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_once_is_atomic_and_does_not_overwrite(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path / "copy"))

    def fail_after_partial_write(staging):
        (staging / "file").write_text("half")
        raise OSError("the machine is gone")

    with pytest.raises(OSError, match="gone"):
        write_once(folder, fail_after_partial_write)
    write_once(folder, lambda staging: (staging / "file").write_text("first"))
    write_once(folder, lambda staging: (staging / "file").write_text("second"))
    assert (folder / "file").read_text() == "first"


def test_overridden_config_is_restored(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tarry.rowsPerLane": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "settings",
    [
        {"gap_ms": 0},
        {"retention_ms": -1},
        {"key_groups": 0},
        {"idle_ttl_ms": 1},
        {"rows_per_trigger": 0},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        StreamSettings(**settings)
