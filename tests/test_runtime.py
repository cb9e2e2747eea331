"""Tests for scratch table storage and cleanup, and for shuffle partition tuning."""

import pytest

from wagecraft import runtime, session


@pytest.fixture
def shared(setting, tmp_path):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    setting("spark.checkpoint.dir", tmp_path)
    (tmp_path / "theirs.txt").write_text("keep me")
    return tmp_path


def test_scratch_tables_persist_in_checkpoint_dir_until_dropped(spark, shared):
    retained_table, dropped_table = (
        runtime.ScratchTable(spark.range(n_rows)) for n_rows in (3, 5)
    )
    assert len(list(shared.glob("scratch-*/*"))) == 2
    dropped_table.drop()
    assert len(list(shared.glob("scratch-*/*"))) == 1
    assert retained_table.rows.count() == 3


def test_clear_scratch_preserves_other_files(spark, shared):
    runtime.materialize(spark.range(3)).write.parquet(
        runtime.fresh_folder(spark, "output")
    )
    runtime.clear_scratch(spark)
    assert sorted(path.name[:6] for path in shared.iterdir()) == ["output", "theirs"]


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(spark)


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, setting, monkeypatch, tmp_path
):
    conf_key = "spark.sql.shuffle.partitions"
    (tmp_path / "input").write_bytes(bytes(3_000))
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 3)
    setting(conf_key, 5)
    session.tune_shuffle_partitions(spark, [str(tmp_path)])
    assert spark.conf.get(conf_key) == "5"
    spark.conf.unset(conf_key)
    session.tune_shuffle_partitions(spark, [str(tmp_path), str(tmp_path / "absent")])
    assert spark.conf.get(conf_key) == "1000"
