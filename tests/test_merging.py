"""The incremental merge matches a full recompute, regardless of how or when rows arrive."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from funnelcast.plans.merging import incremental_activity_merge
from funnelcast.settings import Settings
from funnelcast.sources.logs import KeyedTable
from tests.comparing import assert_same_rows, run_reference_sql
from tests.sample_tables import write_copy


def with_created_date(tasks: pa.Table, created_date: datetime | None) -> pa.Table:
    index = tasks.schema.get_field_index("created_date")
    return tasks.set_column(
        index,
        tasks.field(index),
        pa.array([created_date] * len(tasks), tasks.field(index).type),
    )


def test_merge_matches_full_recompute_after_late_future_and_undated_rows_and_interruption(
    spark, small_tables, tmp_path
):
    settings = Settings(output_dir=str(tmp_path / "output"))

    def merge_and_verify(input_dir, settings, **options):
        merged_df = incremental_activity_merge(spark, input_dir, settings, **options)
        assert_same_rows(
            merged_df.toArrow(),
            run_reference_sql(input_dir, "incremental_activity_merge"),
        )
        return {
            path.name for path in (tmp_path / "output" / "stage_task_totals").iterdir()
        }

    incomplete_dir = write_copy(
        small_tables,
        tmp_path / "incomplete",
        tasks=lambda tasks: pa.concat_tables(
            [tasks[::2], with_created_date(tasks[:1], datetime(2099, 1, 1))]
        ),
    )
    merge_and_verify(
        incomplete_dir,
        replace(settings, today=date(2026, 10, 12)),
        first_month=date(2026, 9, 1),
    )

    original_upsert = KeyedTable.upsert
    allowed_calls = iter(range(2))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda *args: (next(allowed_calls), original_upsert(*args)),
        )
        incremental_activity_merge(spark, small_tables, settings)
    batches = merge_and_verify(small_tables, settings)
    assert merge_and_verify(small_tables, settings) == batches

    undated_dir = write_copy(
        small_tables,
        tmp_path / "undated",
        tasks=lambda tasks: pa.concat_tables(
            [tasks, with_created_date(tasks[::9], None)]
        ),
    )
    (new_batch,) = merge_and_verify(undated_dir, settings) - batches
    assert "first-to-2026-09-01" in new_batch

    corrected_dir = write_copy(
        small_tables,
        tmp_path / "corrected",
        stage_history=lambda table: table.filter(pc.field("stage_number") != 2),
    )
    merge_and_verify(corrected_dir, replace(settings, today=date(2026, 12, 3)))
