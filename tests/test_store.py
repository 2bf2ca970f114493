"""Tests that the CRM store preserves source rows, avoids shuffles and salts skewed accounts."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from funnelcast.errors import DataQualityError, MissingColumnsError, MissingInputError
from funnelcast.operators.history import get_tracked_deals
from funnelcast.operators.idleness import get_deal_spans, compute_idle_times
from funnelcast.plans.extraction import stage_activity_counts
from funnelcast.plans.run import Run
from funnelcast.plans.storing import build_crm_store, crm_store_idle_times
from funnelcast.settings import Settings
from funnelcast.sources.store import (
    SALT_COLUMN,
    STORE_TABLES,
    ingest_delivery,
    get_current_store,
    open_table,
    list_segments,
    update_store,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.sample_tables import write_copy


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    return Settings(store_dir=str(tmp_path_factory.mktemp("crm store")))


@pytest.fixture(scope="module")
def layout(spark, rough_tables, settings, like_a_cluster):
    """Build the store and return its summary by table, dropping its catalog entries to simulate a new session."""
    rows = build_crm_store(spark, rough_tables, settings).collect()
    for table in spark.sql("SHOW TABLES LIKE 'funnelcast_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return {row.table_name: row for row in rows}


@pytest.mark.parametrize("name", STORE_TABLES)
def test_store_rows_match_source(spark, rough_tables, settings, layout, name):
    source = Run(spark, rough_tables, Settings()).table(name).toArrow()
    assert_same_rows(Run(spark, "no sources", settings).table(name).toArrow(), source)
    assert layout[name].n_rows == len(source)


def test_skewed_account_is_salted_across_buckets(layout):
    for stats in (layout["tasks"], layout["meetings"]):
        assert (
            stats.split_accounts >= 1 and stats.largest_bucket_rows < stats.n_rows / 4
        )


def test_deal_history_join_avoids_shuffle(spark, rough_tables, settings, layout):
    def get_physical_plan(run_settings: Settings) -> str:
        deals_df, history_df = Run(spark, rough_tables, run_settings).tables(
            "opportunities", "stage_history"
        )
        return (
            get_tracked_deals(deals_df, history_df, run_settings.crm)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "Exchange" in get_physical_plan(
        Settings()
    ) and "Exchange" not in get_physical_plan(settings)


@pytest.mark.parametrize("job", [stage_activity_counts, crm_store_idle_times])
def test_jobs_run_from_store_without_source_tables(
    spark, rough_tables, settings, layout, job
):
    assert_same_rows(
        job(spark, "no sources", settings).toArrow(),
        run_reference_sql(rough_tables, job.__name__),
    )


def test_store_is_rebuilt_only_when_sources_change(
    spark, rough_tables, settings, layout, tmp_path
):
    initial_store = get_current_store(spark, settings.store_dir)
    assert (
        update_store(spark, rough_tables, settings.store_dir, settings) == initial_store
    )
    with pytest.raises(MissingInputError, match="CRM store"):
        crm_store_idle_times(
            spark, rough_tables, replace(settings, store_dir=str(tmp_path))
        )

    transforms = {
        "meetings": lambda table: table[:0],
        "tasks": lambda table: table.append_column(
            "call notes", pa.repeat("kept", len(table))
        ),
    }
    data_dir = write_copy(rough_tables, tmp_path / "tables", **transforms)
    store_dir = str(tmp_path / "store")
    store = update_store(spark, data_dir, store_dir, settings)
    assert open_table(spark, store, "tasks").columns[-2:] == ["call notes", SALT_COLUMN]
    assert open_table(spark, store, "meetings").isEmpty()
    spark.read.parquet(f"{rough_tables}/meetings.parquet").write.mode("append").parquet(
        f"{data_dir}/meetings.parquet"
    )
    store = update_store(spark, data_dir, store_dir, settings)
    assert (
        store.number == 2
        and open_table(spark, store, "meetings").count() == layout["meetings"].n_rows
    )


def test_incremental_ingest_matches_full_rebuild_without_rewriting_activity(
    spark, rough_tables, layout, tmp_path
):
    store_dir = str(tmp_path)
    source_dfs = Run(spark, rough_tables, Settings()).tables(*STORE_TABLES)
    deals_df, history_df, tasks_df, meetings_df = source_dfs
    task_batches = [tasks_df.filter(f"pmod(hash(task_id), 3) = {i}") for i in range(3)]
    is_changed = "pmod(hash(opportunity_id), 5) = 0"
    stale_history_df = history_df.filter(f"NOT {is_changed} OR stage_number = 1")
    first_delivery = dict(
        zip(
            STORE_TABLES,
            [
                deals_df.filter(f"NOT {is_changed} OR amount > 5000"),
                stale_history_df,
                task_batches[0],
                meetings_df,
            ],
        )
    )
    initial_store = ingest_delivery(spark, first_delivery, store_dir, "first")
    second_delivery = {
        "opportunities": deals_df.filter(is_changed),
        "stage_history": history_df.filter(is_changed),
        "tasks": task_batches[1],
    }
    ingest_delivery(spark, second_delivery, store_dir, "second")
    store = ingest_delivery(
        spark,
        {"tasks": task_batches[2], "meetings": meetings_df.limit(0)},
        store_dir,
        "third",
    )
    assert (
        ingest_delivery(spark, second_delivery, store_dir, "second")
        == store
        == get_current_store(spark, store_dir)
    )
    assert [len(list_segments(store, name)) for name in STORE_TABLES] == [1, 1, 3, 2]
    assert list_segments(store, "tasks")[0] == f"{initial_store.path}/tasks"

    store_dfs = Run(spark, "no sources", Settings(store_dir=store_dir)).tables(
        *STORE_TABLES
    )
    for actual_df, expected_df in zip(store_dfs, source_dfs):
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    salted_counts_df = (
        open_table(spark, store, "tasks").groupBy("account_id", SALT_COLUMN).count()
    )
    for df in (salted_counts_df, get_tracked_deals(*store_dfs[:2], Settings().crm)):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()

    compacted_store = ingest_delivery(
        spark, {"tasks": tasks_df.limit(0)}, store_dir, "fourth", max_segments=3
    )
    (segment,) = list_segments(compacted_store, "tasks")
    assert (
        len(list(Path(segment).glob("*.parquet")))
        <= compacted_store.notes["tasks"]["buckets"]
    )
    assert_same_rows(
        open_table(spark, compacted_store, "tasks").drop(SALT_COLUMN).toArrow(),
        tasks_df.toArrow(),
    )


def test_ingest_is_idempotent_and_invalid_delivery_leaves_store_unchanged(
    spark, rough_tables, layout, tmp_path
):
    settings = Settings(store_dir=str(tmp_path / "store"))
    delivery_dir = str(tmp_path / "delivery")
    tasks_df = spark.read.parquet(f"{rough_tables}/tasks.parquet")
    with pytest.raises(MissingInputError, match="none of"):
        build_crm_store(spark, "no sources", settings, delivery_dir)
    tasks_df.write.parquet(f"{delivery_dir}/tasks.parquet")
    with pytest.raises(MissingInputError, match="CRM store"):
        build_crm_store(spark, "no sources", settings, delivery_dir)

    store = update_store(spark, rough_tables, settings.store_dir, settings)
    for error, invalid_df in (
        (MissingColumnsError, tasks_df.drop("status")),
        (DataQualityError, tasks_df.selectExpr("*", "1 x")),
    ):
        with pytest.raises(error):
            ingest_delivery(spark, {"tasks": invalid_df}, settings.store_dir, "odd")
    assert get_current_store(spark, settings.store_dir) == store

    build_crm_store(spark, "no sources", settings, delivery_dir)
    stats = (
        build_crm_store(spark, "no sources", settings, delivery_dir)
        .filter("table_name = 'tasks'")
        .first()
    )
    assert (stats.n_segments, stats.n_rows) == (2, 2 * layout["tasks"].n_rows)
    assert stats.largest_bucket_rows < stats.n_rows / 4


def test_idle_times_match_hand_computed_values(frame):
    def march_timestamp(day):
        return day and datetime(2026, 3, day, 15)

    deals = [
        (1, 7, 1, 20, 1),
        (2, 7, 5, None, None),
        (3, 7, 6, 9, 0),
        (4, None, 1, 4, 0),
        (5, 8, 10, 10, 1),
    ]
    deals += [(6, 7, 10, 10, 0), (7, 7, 9, 8, 1), (8, 7, 1, 31, 1)]
    tracked_df = frame(
        """opportunity_id bigint, account_id bigint, true_cycle_start timestamp_ntz, true_close_date timestamp_ntz,
        label_won int, close_row_count int, max_stage_reached int""",
        [
            (
                deal_id,
                account_id,
                march_timestamp(start),
                march_timestamp(end),
                won,
                int(bool(end)),
                2,
            )
            for deal_id, account_id, start, end, won in deals
        ],
    )
    events = [(7, 5), (7, 5), (7, 10), (7, 12), (7, 25), (7, None), (None, 2)]
    activity_df = frame(
        "account_id bigint, moment timestamp_ntz",
        [(account_id, march_timestamp(day)) for account_id, day in events],
    )
    actual_df = compute_idle_times(
        get_deal_spans(tracked_df, date(2026, 3, 31)), activity_df
    ).drop("account_id", "max_stage_reached")
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, "won", 3, 8, 8),
        (2, "open", 4, 13, 6),
        (3, "lost", 0, 3, 3),
        (4, "lost", 0, 3, 3),
        (5, "won", 0, 0, 0),
        (6, "lost", 1, 0, 0),
    ]
