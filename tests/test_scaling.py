"""Test that skew-resistant operators return the same results as naive implementations."""

from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelcast.operators.activity import count_tasks_by_visit_overlap
from funnelcast.operators.intervals import (
    has_busy_key,
    aggregate_as_of,
    aggregate_over_intervals,
)
from funnelcast.operators.joins import join_lookup
from funnelcast.operators.ordering import (
    with_neighbours,
    with_rank,
    with_running_totals,
)
from funnelcast.operators.quantiles import MEDIAN, with_value_ranks
from funnelcast.plans import extraction, reasons
from funnelcast.plans.run import Run
from funnelcast.runtime import stored_together
from funnelcast.settings import Settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def grouped(spark):
    """3,000 unsorted, skewed rows: two thirds in one group, the rest in small groups and a null-key group."""
    team_expr = "IF(id % 3 > 0, 0, nullif(id % 11, 4))"
    return spark.range(3000).selectExpr(
        f"{team_expr} AS team", "id * 37 % 3001 AS place", "id"
    )


def test_running_totals_continue_across_blocks(grouped):
    actual = with_running_totals(
        grouped, ["team"], ["place DESC"], {"so_far": "id"}, {"size": "1"}
    ).toPandas()
    actual = actual.sort_values("place", ascending=False)
    ids_by_team = actual.groupby("team", dropna=False).id
    assert len(actual) == 3000 and (actual.so_far == ids_by_team.cumsum()).all()
    assert (actual["size"] == ids_by_team.transform("size")).all()


def test_large_group_is_distributed_across_partitions(grouped):
    totals_df = with_running_totals(
        grouped.where("team = 0"), ["team"], ["place"], {"so_far": "1"}
    )
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("so_far").alias("rows"))
        .toPandas()
    )
    assert partition_counts.rows.max() < 0.2 * partition_counts.rows.sum()


def test_ranks_are_consecutive_and_match_stored_order(grouped):
    ranked = with_rank(grouped.fillna(0), ["team DESC", "place"]).toPandas()
    assert ranked["rank"].tolist() == list(range(1, 3001))
    pd.testing.assert_frame_equal(
        ranked, ranked.sort_values(["team", "place"], ascending=[False, True])
    )


def test_ordering_operators_handle_empty_input(grouped):
    empty_df = grouped.where("id < 0")
    assert (
        with_rank(empty_df, ["place"]).isEmpty()
        and with_running_totals(empty_df, [], ["place"], {"n": "1"}).isEmpty()
    )


def test_neighbours_are_found_across_tiles(grouped):
    actual = with_neighbours(
        grouped, ["team"], ["place"], "place", reach=3, tile_rows=5
    ).toPandas()
    assert len(actual) == 3000
    for _, team in actual.sort_values("place").groupby("team", dropna=False):
        places = team.place.tolist()
        assert list(map(sorted, team.neighbours)) == [
            places[max(i - 3, 0) : i] + places[i + 1 : i + 4]
            for i in range(len(places))
        ]


def test_median_is_exact(frame):
    rng = np.random.default_rng(3)
    groups = {
        size: rng.integers(-5, size + 2, size).astype(float).tolist()
        for size in (1, 2, 3, 10, 501, 800)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ] + [(0, None)]
    counts_df = (
        frame("size int, value double", rows)
        .groupBy("size", "value")
        .agg(F.count("*").alias("n"))
    )
    medians = dict(
        with_value_ranks(counts_df, ["size"])
        .groupBy("size")
        .agg(F.expr(MEDIAN))
        .collect()
    )
    assert medians == {0: None} | {
        size: np.median(values) for size, values in groups.items()
    }


def test_interval_aggregates_match_brute_force_range_join(frame):
    rng = np.random.default_rng(5)
    midnights = [datetime(2026, 9, 25) + timedelta(days=day) for day in range(5)]
    offsets = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 0, 1)] + [
        timedelta(hours=2, minutes=30)
    ]
    timestamps = [
        None,
        *(midnight + offset for midnight in midnights for offset in offsets),
    ]
    keys = [1, 1, 1, 2, 3, None]
    events = [
        (rng.choice(keys), rng.choice(timestamps), int(rng.integers(4)))
        for _ in range(300)
    ]
    intervals = [
        (
            number,
            rng.choice([*keys, 9]),
            rng.choice(timestamps[1:]),
            rng.choice(timestamps),
            1 + number % 2,
        )
        for number in range(400)
    ]
    events_df = frame("key int, moment timestamp_ntz, n int", events).selectExpr(
        "*", "moment AS last"
    )
    intervals_df = frame(
        "number int, key int, span_start timestamp_ntz, span_end timestamp_ntz, visits int",
        intervals,
    )

    expected = {}
    for number, key, start, end, visits in intervals:
        matches = [
            (ts, n)
            for event_key, ts, n in events
            if key and end and ts and event_key == key and start <= ts <= end
        ]
        expected[number] = (
            visits,
            visits * sum(n for _, n in matches),
            max((ts for ts, _ in matches), default=None),
        )
    actual = aggregate_over_intervals(
        events_df, intervals_df, ["key"], ["number"], ["n"], ["last"]
    ).collect()
    assert {row.number: row[1:] for row in actual} == expected


def test_as_of_aggregate_is_zero_for_null_key_or_timestamp(frame):
    noon = datetime(2026, 3, 1, 12)
    events_df = frame(
        "key int, moment timestamp_ntz, n int",
        [(1, noon, 5), (None, noon, 7), (1, None, 9)],
    )
    probes_df = frame(
        "key int, moment timestamp_ntz", [(1, noon), (1, None), (None, noon)]
    )
    actual = aggregate_as_of(events_df, probes_df, ["key"], ["n"]).collect()
    assert set(map(tuple, actual)) == {(1, noon, 5), (1, None, 0), (None, noon, 0)}


@pytest.mark.parametrize("busy", [[], ["a"], ["a", "b", "c"]])
def test_task_overlap_counts_with_nulls_and_duplicates_are_independent_of_hot_keys(
    frame, busy
):
    start, noon, end, after_end = (
        datetime(2026, 3, day, hour) for day, hour in ((1, 0), (2, 12), (4, 0), (4, 1))
    )
    visits_df = frame(
        "account_id string, span_start timestamp_ntz, span_end timestamp_ntz, visits bigint",
        [
            ("a", start, noon, 1),
            ("a", noon, end, 2),
            ("a", start, None, 1),
            ("a", end, start, 1),
        ]
        + [("b", start, end, 1), (None, start, end, 1)],
    )
    account_a_tasks = [
        (1, start),
        (2, start),
        (1, start),
        (3, noon),
        (3, end),
        (4, after_end),
        (5, None),
        (5, None),
        (None, noon),
    ]
    tasks_df = frame(
        "account_id string, task_id bigint, moment timestamp_ntz",
        [
            *(("a", *task) for task in account_a_tasks),
            ("b", None, noon),
            ("c", 1, noon),
            (None, 6, noon),
        ],
    )
    with patch(
        "funnelcast.operators.activity.has_busy_key",
        lambda _, key: F.col(key).isin(busy),
    ):
        actual = sorted(count_tasks_by_visit_overlap(visits_df, tasks_df).collect())
    assert actual == [
        ("a", 6, 2, 2, 2, 7, 3),
        ("b", 0, 0, 0, 0, 0, 1),
        ("c", 1, 1, 0, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def visits_and_tasks(spark):
    """2,000 accounts with one visit and ten daily tasks each, plus a hot account with 5,000 tasks at one timestamp."""
    start_expr = "TIMESTAMP_NTZ '2026-01-01 00:00:00'"
    visits_df = spark.range(2000).selectExpr(
        "string(id) AS account_id",
        f"{start_expr} AS span_start",
        f"{start_expr} + INTERVAL 2 DAYS AS span_end",
        "1L AS visits",
    )
    tasks_df = spark.range(25_000).selectExpr(
        "id AS task_id",
        "IF(id < 20000, string(id % 2000), 'house') AS account_id",
        f"{start_expr} + make_dt_interval(int(least(id DIV 2000, 10))) AS moment",
    )
    return visits_df, tasks_df


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_regular_tasks_are_shuffled_once_and_hot_key_tasks_are_preaggregated(
    visits_and_tasks,
):
    counts_df = count_tasks_by_visit_overlap(*visits_and_tasks)
    assert {row[1:] for row in counts_df.collect()} == {
        (10, 7, 3, 0, 3, 1),
        (5000, 5000, 0, 0, 0, 0),
    }
    min_shuffled_rows = (
        20_000 + 4000 + 2001
    )  # Regular tasks + visit boundaries + accounts
    assert (
        1
        <= count_shuffled_rows(counts_df._jdf.queryExecution().executedPlan())
        / min_shuffled_rows
        < 1.15
    )


def test_hot_keys_are_bounded_and_include_skewed_account(visits_and_tasks):
    _, tasks_df = visits_and_tasks
    hot_keys = {
        row.account_id
        for row in tasks_df.where(has_busy_key(tasks_df, "account_id")).collect()
    }
    assert "house" in hot_keys and len(hot_keys) <= 80


def test_task_overlap_counts_handle_empty_input(visits_and_tasks):
    visits_df, tasks_df = visits_and_tasks
    assert count_tasks_by_visit_overlap(visits_df.limit(0), tasks_df.limit(0)).isEmpty()
    assert count_tasks_by_visit_overlap(
        visits_df.limit(0), tasks_df.where("task_id = 7")
    ).collect() == [("7", 1, 1, 0, 0, 0, 0)]


def test_hot_key_is_split_when_joined_to_an_aggregate(spark, configured, capsys):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS account", "id"
    )
    lookup_df = spark.range(5000).groupBy(F.expr("id % 1000 AS account")).count()
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(skew_join_conf):
        joined_df = (
            join_lookup(skewed_df, lookup_df, ["account"])
            .groupBy("account")
            .agg(F.sum("count"), F.max("id"))
        )
        assert sum(row[1] for row in joined_df.collect()) == 5 * 200_000
    assert "skew=true" in explain_plan(joined_df, capsys)


def test_activities_are_read_once_and_never_joined_to_visits(
    spark, small_tables, configured, capsys
):
    with (
        configured({"spark.sql.maxMetadataStringLength": "1000"}),
        patch(
            "funnelcast.operators.intervals.stored_together", wraps=stored_together
        ) as stored_together_spy,
    ):
        counts_df = extraction.stage_activity_counts(spark, small_tables)
        per_timestamp_df, _ = stored_together_spy.call_args.args
        plan = explain_plan(per_timestamp_df, capsys) + explain_plan(counts_df, capsys)
    assert "Join" not in plan
    assert (
        plan.count("EqualTo(event_status,Attended)") == plan.count("tasks.parquet") == 1
        and "task_id" not in plan
    )


def test_deal_attributions_avoid_shuffle_with_few_duplicate_ids(
    spark, small_tables, configured, capsys
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = explain_plan(reasons.deal_attributions(spark, small_tables), capsys)
    assert (
        " Exchange " not in plan
        and plan.count("MapInArrow") == 1
        and "EvalPython" not in plan
    )


def test_period_label_and_stage_filters_are_pushed_down_to_export_scan(
    spark, small_tables, configured, capsys
):
    eval_df = Run(spark, small_tables, Settings(models=("prospect_plus",))).model_rows(
        "eval"
    )
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = explain_plan(eval_df.select("vertical"), capsys)
    pushed_filters = [
        "GreaterThanOrEqual(true_close_date",
        "In(label_won",
        "GreaterThanOrEqual(max_stage_reached,2)",
    ]
    assert (
        all(predicate in plan for predicate in pushed_filters)
        and "acct_call_count_stage1" not in plan
    )
