"""Tests that tables never expose partial writes or lose committed versions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, desc, lit

from patronkit.storage import keyed, tables
from patronkit.storage.keyed import KeyedTable
from patronkit.storage.tables import AppendLog, Table, TableGroup
from patronkit.storage.workspace import (
    materialize,
    materialize_with_cleanup,
    get_checkpoint_root,
    temporary_steps,
)
from tests.support import bag, rows_scanned


def create_failing_df(spark):
    return spark.range(8).where(assert_true(col("id") < 7).isNull())


def test_readers_keep_their_snapshot_when_new_version_is_published(spark, out):
    table = Table(spark, out)
    table.publish(spark.range(2))
    snapshot_df = table.read()
    table.publish(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (2, 5)


def test_uncommitted_version_is_not_visible(spark, out):
    table = Table(spark, out)
    with pytest.raises(KeyboardInterrupt), table.writing() as version_dir:
        spark.range(3).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_group_publishes_atomically(spark, out):
    group = TableGroup(spark, out)
    group.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        group.publish({"a": spark.range(9), "b": create_failing_df(spark)})
    assert [df.count() for df in group.read("a", "b").values()] == [1, 1]


def test_append_log_ignores_duplicate_batch_id(spark, out):
    log = AppendLog(spark, out, "id long")
    assert log.read().isEmpty()
    log.append(spark.range(2), 4)
    log.append(spark.range(9), 4)
    log.append(spark.range(1))
    assert bag(AppendLog(spark, out).read()) == bag([(0,), (1,), (0,)])
    assert list(log.complete()) == [4, 5]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, out):
    snapshots = [{}]
    for version in range(7):
        rows = [(version % 3, version, False), (3 + version % 2, None, version % 4 > 1)]
        changes = spark.createDataFrame(rows, "key long, value long, gone boolean")
        KeyedTable(spark, out, "key", fold_every=3).upsert(changes, delete_if="gone")
        merged = snapshots[-1] | {
            key: (value, is_deleted) for key, value, is_deleted in rows
        }
        snapshots.append({key: entry for key, entry in merged.items() if not entry[1]})

    table = KeyedTable(spark, out, "key", fold_every=3)
    for cutoff in (2, 3, 4, 7):
        assert bag(table.read(cutoff)) == bag(
            (k, entry[0]) for k, entry in snapshots[cutoff].items()
        )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_compaction_rewrites_only_recent_upserts_and_keeps_tombstones(spark, out):
    table = KeyedTable(spark, out, "id", fold_every=2)
    table.upsert(spark.range(1_000).withColumn("gone", lit(False)), delete_if="gone")
    for key in range(5):
        table.upsert(
            spark.range(key, key + 1).withColumn("gone", lit(True)), delete_if="gone"
        )
    input_dirs = {path.rpartition("/")[0] for path in table.read().inputFiles()}
    assert sorted(
        spark.read.parquet(input_dir).count() for input_dir in input_dirs
    ) == [2, 997]
    for reader in (table, KeyedTable(spark, out, "id", fold_every=3)):
        assert bag(reader.read()) == bag((key,) for key in range(5, 1_000))


def test_upserts_are_visible_when_compaction_was_skipped(spark, out):
    table = KeyedTable(spark, out, "id", fold_every=2)
    versions = [0, 1, 2, 5, 8, 11, 12]
    for version in versions:
        table.upsert(spark.range(version, version + 1), version)
    for cutoff in (4, 6, 12, 99):
        assert bag(table.read(cutoff)) == bag((n,) for n in versions if n < cutoff)


def test_lookup_scans_small_fraction_of_large_table(
    spark, as_on_large_tables, out, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LISTED_ZONES", 500)
    hash_clustered = KeyedTable(spark, f"{out}/hash", "id")
    range_clustered = KeyedTable(spark, f"{out}/range", "id", zone=col("id"))
    for table in (hash_clustered, range_clustered):
        table.upsert(spark.range(0, 400_000, numPartitions=2))
    for table, ids in [
        (hash_clustered, [7, 300_000]),
        (range_clustered, [*range(100, 300), 399_999]),
        (range_clustered, range(5_000, 6_000)),
    ]:
        matched_df = table.lookup(spark.createDataFrame([(n,) for n in ids], "id long"))
        num_scanned = sum(rows_scanned(matched_df))
        assert bag(matched_df) == bag((n,) for n in ids) and 0 < num_scanned < 20_000


def test_versions_are_found_across_subdirectories(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_SHELF", 3)
    log = AppendLog(spark, out)
    for version in (None, None, 4, None, 11):
        with log.writing(version):
            pass
    assert list(log.complete()) == [0, 1, 4, 5, 11] and list(log.complete(5)) == [5, 11]
    assert (
        log.find(11) == log.latest() and log.find(3) is None and log.next_number() == 12
    )
    assert len(list(Path(out).iterdir())) == 4


def test_keyed_table_deduplicates_by_custom_ordering(spark, out):
    table = KeyedTable(spark, out, "key", prefer=[desc("seq")])
    for row in [(1, 9), (1, 2)]:
        table.upsert(spark.createDataFrame([row], "key long, seq long"))
    assert bag(table.read()) == bag([(1, 9)])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_steps_removes_only_checkpoints_created_in_scope(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(get_checkpoint_root(spark)).glob("patronkit/step-*"))

    existing_df = materialize(spark.range(3))
    initial_checkpoints = list_checkpoints()
    with temporary_steps(spark):
        result_df = materialize_with_cleanup(
            spark, lambda: materialize(existing_df).union(existing_df)
        )
        assert (
            result_df.count() == 6
            and len(list_checkpoints() - initial_checkpoints) == 1
        )
    assert list_checkpoints() == initial_checkpoints


def test_checkpoint_dir_is_required_outside_local_mode():
    def create_unconfigured_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_checkpoint_root(create_unconfigured_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(create_unconfigured_session("yarn"))
