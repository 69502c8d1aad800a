from __future__ import annotations

import pytest

from crashlens import storage
from crashlens.jobs.ingest import apply_updates
from crashlens.operators.updates import upsert_accidents
from crashlens.plans import stored_tables, stored_tables_sql
from crashlens.sources.tables import create_local_table, table
from crashlens.sources.versioned import VersionedTable
from crashlens.sources.year_store import YearPartitionedStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    sorted_rows,
)


def test_rerun_overwrites_only_its_own_output(spark, tiny_dir, awkward_dir, tmp_path):
    (tmp_path / "notes.txt").touch()
    stored_tables.yearly_sink(spark, awkward_dir, str(tmp_path))
    rerun_df = stored_tables.yearly_sink(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(rerun_df, stored_tables_sql.YEARLY_RECONCILIATION, tiny_dir)
    assert (tmp_path / "notes.txt").exists()


def test_replace_years_overwrites_only_matching_partitions(spark, tmp_path):
    store = YearPartitionedStore(spark, str(tmp_path))
    store.replace_years(
        create_local_table(spark, [(1, 2023), (2, 2024)], "n int, year_source int")
    )
    mtimes_before = get_file_mtimes(tmp_path / "year_source=2023")
    store.replace_years(
        create_local_table(spark, [(2024, 3), (2025, 4)], "year_source int, n int")
    )
    assert sorted_rows(store.read()) == [(1, 2023), (3, 2024), (4, 2025)]
    assert get_file_mtimes(tmp_path / "year_source=2023") == mtimes_before

    with pytest.raises(
        ValueError, match=r"missing \['n:int'\], unexpected \['n:string'\]"
    ):
        store.replace_years(
            create_local_table(spark, [("5", 2025)], "n string, year_source int")
        )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    versioned = VersionedTable(spark, str(tmp_path))
    versioned.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        versioned.replace(
            versioned.read().selectExpr("if(id < 2, id, raise_error('stopped')) id")
        )
    assert sorted_rows(versioned.read()) == [(0,), (1,), (2,)]
    versioned.replace(versioned.read().where("id > 0"))
    assert sorted_rows(versioned.read()) == [(1,), (2,)]


def test_upserts_are_idempotent_and_compacted(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    for run_versions in ((0,), (0, 1, 2, 3, 3, 4, 5)):
        versioned = VersionedTable(spark, str(tmp_path), sum_by_key, max_changes=1)
        for n in run_versions:
            versioned.upsert(
                create_local_table(spark, [("a", 10**n)], "key string, n bigint"), n
            )
    assert sorted_rows(versioned.read()) == [("a", 111_111)]

    # Versions 0 and 1 are both obsolete, but only version 1 was written by the last run.
    remaining = [name[11:] for name in storage.children(spark, str(tmp_path))]
    assert remaining == ["0-full", "2-full", "3-changes", "4-full", "5-changes"]


def test_apply_updates_handles_replayed_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    accidents = table(spark, awkward_dir, "accidents")
    updates = table(spark, awkward_dir, "accident_updates")
    for predicate in ("update_id % 2 = 0", "true", "update_id % 2 != 0"):
        merged = apply_updates(accidents, updates.where(predicate), str(tmp_path))
    assert_same_rows(merged, upsert_accidents(accidents, updates))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantined, updates.where("accident_id IS NULL").distinct())


def test_small_incremental_batch_writes_only_its_own_rows(spark, tiny_dir, tmp_path):
    accidents, updates = (
        table(spark, tiny_dir, n) for n in ("accidents", "accident_updates")
    )
    apply_updates(accidents, updates.where("update_id % 50 != 0"), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "accidents")
    second_batch = updates.where("update_id % 50 = 0")
    merged = apply_updates(accidents, second_batch, str(tmp_path))
    assert_same_rows(merged, upsert_accidents(accidents, updates))

    mtimes_after = get_file_mtimes(tmp_path / "accidents")
    assert mtimes_before.items() <= mtimes_after.items()
    new_files = [
        str(file)
        for file in mtimes_after.keys() - mtimes_before.keys()
        if file.suffix == ".parquet"
    ]
    assert 0 < spark.read.parquet(*new_files).count() <= second_batch.count()


def test_temp_paths_are_unique_and_under_checkpoint_root(spark):
    root = storage.get_checkpoint_root(spark)
    assert root == spark.conf.get(storage.CHECKPOINT_CONF_KEY, root)
    temp_paths = {storage.generate_temp_path(spark, "trial") for _ in range(2)}
    assert len(temp_paths) == 2
    assert all(path.startswith(root) for path in temp_paths)
