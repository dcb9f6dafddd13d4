"""Test output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from halfstar.session import run_concurrently, defaults
from halfstar.sources import files, scratch, tables
from halfstar.sources.outputs import Outputs
from halfstar.sources.scratch import (
    IterationCheckpoint,
    checkpoint_dir,
    materialize,
    scratch_scope,
)
from halfstar.sources.tables import Table
from tests.support import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda id_range, value: spark.range(*id_range, numPartitions=1).withColumn(
        "value", F.lit(value)
    )


def make_fake_session(master, configured_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": configured_dir}, sparkContext=context
    )


def test_failed_write_leaves_table_unchanged(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((0, 2), "old"))
    with pytest.raises(Exception, match="interrupted"):
        table.replace(pairs((0, 9), F.raise_error("interrupted").cast("string")))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (0, "old"),
        (1, "old"),
    ]


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        Table(spark, str(tmp_path)).read()


def test_replayed_batch_is_ignored(spark, pairs, tmp_path):
    for batch_id in (0, 1, 1, 0):
        Table(spark, str(tmp_path)).append(pairs((0, 1), batch_id), batch_id)
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(0, 0), (0, 1)]


def test_latest_upsert_wins_before_and_after_compaction(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_CHANGES", 2)
    table = Table(spark, str(tmp_path), key=["id"])
    expected = {}
    for step in range(5):
        table.upsert(pairs((step, step + 3), step))
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == sorted(
            expected.items()
        )
    assert len(list(tmp_path.glob("rows-*"))) == 2


def test_writer_deletes_only_its_own_files(spark, pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    Table(spark, str(tmp_path)).replace(pairs((0, 1), -1))
    existing_paths = set(tmp_path.iterdir())
    table = Table(spark, str(tmp_path))
    for step in range(4):
        table.replace(pairs((0, 1), step))
    assert existing_paths < set(tmp_path.iterdir())
    assert len(set(tmp_path.iterdir()) - existing_paths) == 2


def test_rejects_upsert_without_key_and_append_with_key(spark, pairs, tmp_path):
    with pytest.raises(ValueError, match="key"):
        Table(spark, str(tmp_path)).upsert(pairs((0, 1), 0))
    with pytest.raises(ValueError, match="key"):
        Table(spark, str(tmp_path), key=["id"]).append(pairs((0, 1), 0))


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text_atomically(spark, str(tmp_path), "1.json", "é")
    with pytest.raises(FileExistsError):
        files.create_text_atomically(spark, str(tmp_path), "1.json", "other")
    assert files.read_text(spark, str(tmp_path / "1.json")) == "é"


def test_stage_writes_only_missing_tables(spark, pairs, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("a", pairs((0, 1), "first run"))
    outputs.stage(["a", "b"], lambda: dict.fromkeys("ab", pairs((0, 1), "second run")))
    stored_dfs = outputs.stage(
        ["a", "b"], lambda: pytest.fail("a finished stage was redone")
    )
    assert [df.first().value for df in stored_dfs] == ["first run", "second run"]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(
        urlparse(checkpoint_dir(spark)).path
    )


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = IterationCheckpoint(spark)
    first_df = checkpoint.store(spark.range(1, numPartitions=1))
    (file,) = first_df.inputFiles()
    assert collect_sorted_rows(
        checkpoint.store(first_df.withColumn("id", F.col("id") + 1))
    ) == [(1,)]
    assert not Path(urlparse(file).path).exists()


def test_scratch_scope_deletes_files_written_inside_it_by_any_thread(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(unscoped_df).inputFiles()
        )
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert unscoped_df.count() == 1


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert (
        checkpoint_dir(make_fake_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    assert Path(checkpoint_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(make_fake_session("yarn"))


def test_cluster_rejects_checkpoint_dir_unreadable_by_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "checkpoint_dir", lambda _: str(tmp_path / "mounted"))
    assert materialize(spark.range(3)).count() == 3

    def delete_file_after_listing(reader, paths):
        df = original_read_text(reader, paths)
        Path(paths[0]).unlink()
        return df

    original_read_text = DataFrameReader.text
    monkeypatch.setattr(DataFrameReader, "text", delete_file_after_listing)
    monkeypatch.setattr(scratch, "checkpoint_dir", lambda _: str(tmp_path / "private"))
    with pytest.raises(RuntimeError, match="executors cannot read"):
        materialize(spark.range(3))


def test_small_upserts_do_not_rewrite_large_table(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    table.replace(pairs((0, 50_000), -1))
    base_files = set(table.read().inputFiles())
    for step in range(20):
        table.upsert(pairs((step, step + 2), step))
    assert base_files < set(table.read().inputFiles())
    assert len(table.read().inputFiles()) <= tables.MAX_PENDING_CHANGES + 1
    assert collect_sorted_rows(table.read(materialize(spark.range(19, 22)))) == [
        (19, 19),
        (20, 19),
        (21, -1),
    ]


def test_appends_are_compacted_into_few_files(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path))
    for step in range(20):
        table.append(pairs((0, 1), step), step)
    assert collect_sorted_rows(table.read()) == [(0, step) for step in range(20)]
    assert len(table.read().inputFiles()) <= tables.MAX_PENDING_CHANGES + 1


def test_version_log_expires_only_its_own_old_versions(spark, tmp_path):
    tables.VersionLog(spark, str(tmp_path)).add({"step": -1})
    version_log = tables.VersionLog(spark, str(tmp_path))
    for step in range(1000):
        version_log.add({"step": step})
    assert version_log.latest() == {"step": 999}
    assert {file.stem for file in tmp_path.glob("_versions/*.json")} == {
        "1",
        "999",
        "1000",
        "1001",
    }


def test_defaults_last_until_outermost_exit_and_do_not_override_session_conf(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with defaults(spark, {"halfstar.test": "on", conf_key: "99"}):
        with defaults(spark, {"halfstar.test": "on"}):
            assert spark.conf.get(conf_key) != "99"
        assert spark.conf.get("halfstar.test") == "on"
    assert spark.conf.get("halfstar.test", None) is None
