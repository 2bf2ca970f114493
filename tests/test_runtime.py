"""Test that cleanup of the shared directory deletes only working tables that are no longer needed."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from funnelcast.runtime import (
    run_concurrently,
    session_setting,
    stored,
    stored_together,
    stores_result,
    working_tables,
)


def folder_of(table) -> Path:
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_nested_operators_retain_only_input_and_final_result(spark):
    intermediate_dirs = []

    @stores_result
    def double_ids(df, times):
        df = double_ids(df, times - 1) if times > 1 else stored(df)
        intermediate_dirs.append(folder_of(df))
        assert [
            table_dir for table_dir in intermediate_dirs if table_dir.exists()
        ] == intermediate_dirs[-1:]
        return df.selectExpr("2 * id AS id")

    input_df = stored(spark.range(3))
    result_df = double_ids(input_df, 3)
    assert len(intermediate_dirs) == 3 and not any(
        table_dir.exists() for table_dir in intermediate_dirs
    )
    assert (
        sorted(row.id for row in result_df.collect()) == [0, 8, 16]
        and input_df.count() == 3
    )


def test_error_cleans_up_working_tables_without_affecting_later_tables(spark):
    with pytest.raises(RuntimeError, match="stopped"), working_tables(spark):
        table_dir = folder_of(stored(spark.range(3)))
        raise RuntimeError("stopped")
    assert stored(spark.range(2)).count() == 2 and not table_dir.parent.exists()


def test_stored_together_uses_caller_cleanup_scope(spark):
    with working_tables(spark):
        tables = stored_together(spark.range(2), spark.range(3))
        assert [table.count() for table in tables] == [2, 3]
        table_dirs = list(map(folder_of, tables))
    assert not any(table_dir.exists() for table_dir in table_dirs)


def test_cleanup_preserves_tables_from_other_threads(spark):
    with working_tables(spark):
        (table,) = run_concurrently(lambda: stored(spark.range(3)))
    assert table.count() == 3


def test_shuffle_files_are_deleted_after_working_table_is_written(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with working_tables(spark):
        table = stored(spark.range(10_000).repartition(3, "id"))
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert (
            not list_shuffle_files() - files_before and len(table.collect()) == 10_000
        )


@pytest.mark.parametrize("before", [None, "own"])
def test_session_setting_is_restored_when_last_overlapping_context_exits(spark, before):
    key = f"spark.funnelcast.trial.{before}"
    if before:
        spark.conf.set(key, before)
    first_context = session_setting(spark, key, "held")
    second_context = session_setting(spark, key, "held")
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "held"
    assert spark.conf.get(key, None) == before
