"""Streaming jobs that update their output incrementally.

Each call processes the rows that arrived since the last call with the same ``output_dir`` and returns the
current output. The result is independent of arrival order, micro-batch boundaries and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import MEETING, MODELS
from funnelcast.functions.deals import is_closed_stage, model_route, is_owner_inactive
from funnelcast.functions.numeric import double
from funnelcast.functions.sql import quote
from funnelcast.models.scoring import score
from funnelcast.operators import activity, history, score_reports
from funnelcast.operators.attributes import get_owner_status
from funnelcast.operators.cleaning import prepare_open_deals
from funnelcast.operators.monitoring import ENTRY_ORDER
from funnelcast.runtime import (
    run_concurrently,
    map_concurrently,
    stored,
    temporary_folder,
    union_all,
    working_tables,
)
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.logs import AppendLog, KeyedTable
from funnelcast.streaming.feeds import NO_PREALLOCATION_CONF, StreamRun


def stream_score_open_deals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score incoming open deal exports. Appends scores to ``prediction_log`` and gated rows to ``gated_deals``.

    Rows are not deduplicated: an id may reappear in a later batch, so every occurrence is scored. Returns only
    the rows logged by this stream, excluding those that batch runs wrote to the same log.
    """
    run = StreamRun(spark, data_dir, settings)
    bundles, exports = run_concurrently(
        lambda: run.available_bundles(MODELS),
        lambda: run.feed(
            "deal_exports", {"export_kind": "string", **run.export_schema("open")}
        ),
    )
    deals = prepare_open_deals(
        exports.filter("export_kind = 'open'"), settings.snapshots, settings.own_columns
    )
    scored = score(
        deals.filter("NOT is_gated"),
        bundles,
        ["opportunity_id", "current_stage_name", "max_stage_reached"],
    )
    gated_log = AppendLog(spark, run.path("gated_deals"))
    query_name = "streamed-scores"
    run_concurrently(
        lambda: run.catch_up(
            query_name,
            score_reports.build_log_rows(scored, settings.today),
            run.prediction_log.append,
        ),
        lambda: run.catch_up(
            "gated-deals",
            score_reports.build_alerts(deals, settings.today),
            gated_log.append,
        ),
    )
    return run.prediction_log.read(prefix=f"{query_name}-")


def stream_reassignment_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append an alert to ``owner_alerts`` for each incoming open deal whose owner is inactive."""
    run = StreamRun(spark, data_dir, settings)
    deals, users = run_concurrently(
        lambda: run.feed("opportunities"), lambda: run.table("crm_users")
    )
    inactive_owners = get_owner_status(users).filter(is_owner_inactive())
    columns = [
        "opportunity_id",
        "account_id",
        "owner_id",
        "owner_name",
        "stage_name",
        "amount",
    ]
    orphaned_deals = deals.filter(~is_closed_stage(settings.crm)).join(
        inactive_owners, "owner_id", "left_semi"
    )
    alerts = AppendLog(spark, run.path("owner_alerts"))
    run.catch_up(
        "owner-alerts",
        orphaned_deals.selectExpr(*columns, f"DATE '{settings.today}' AS alert_date"),
        alerts.append,
    )
    return alerts.read()


def stream_stage_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each deal's stage progress into ``stage_progress`` and return it with the model route.

    Both max aggregates compare the cycle start first, so the latest cycle takes precedence in any arrival order.
    """
    run = StreamRun(spark, data_dir, settings)
    slices = history.get_funnel_slices(run.feed("stage_history")).selectExpr(
        "opportunity_id",
        "struct(true_cycle_start, stage_number) AS furthest",
        "struct(true_cycle_start, slice_start, stage_number) AS latest",
    )
    table = KeyedTable(
        spark,
        run.path("stage_progress"),
        ["opportunity_id"],
        {"furthest": "max", "latest": "max"},
    )
    run.catch_up("stage-progress", slices, table.upsert)
    progress = table.read().selectExpr(
        "opportunity_id",
        "latest.true_cycle_start",
        "furthest.stage_number AS max_stage_reached",
        "latest.stage_number AS current_stage",
        "latest.slice_start AS last_stage_start",
        "datediff(latest.slice_start, latest.true_cycle_start) AS cycle_length_days",
    )
    return progress.withColumn("model_route", model_route())


def stream_stage_task_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match deduplicated incoming tasks to stage visits and upsert the counts into ``stage_task_counts``."""
    run = StreamRun(spark, data_dir, settings)

    def materialize_visits() -> DataFrame:
        deals, stages = run.tables("opportunities", "stage_history")
        return stored(
            activity.build_stage_visits(deals, stages, settings.crm, settings.today)
        )

    tasks, visits = run_concurrently(
        lambda: _deduplicate_completed_tasks(run.feed("tasks"), settings),
        materialize_visits,
    )
    key_columns = ["opportunity_id", "stage_number", "subtype"]
    table = KeyedTable(
        spark,
        run.path("stage_task_counts"),
        key_columns,
        {"n_tasks": "sum", "last_activity": "max"},
    )

    def upsert_task_counts(batch: DataFrame, batch_name: str) -> bool:
        # Materialize the batch: the timeline reads it twice and needs AQE, which stateful queries do not support.
        with temporary_folder(spark, "batch") as staging_dir, working_tables(spark):
            batch.write.parquet(staging_dir)
            task_counts = activity.aggregate_tasks_by_stage(
                visits, spark.read.schema(batch.schema).parquet(staging_dir)
            )
            return table.upsert(
                task_counts.selectExpr("*", "inline(by_subtype)").filter("n_tasks > 0"),
                batch_name,
            )

    run.catch_up("stage-task-counts", tasks, upsert_task_counts)
    return table.read()


def stream_weekly_account_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert weekly counts per account into ``weekly_activity`` and return them with call and meeting shares."""
    run = StreamRun(spark, data_dir, settings)
    tasks, meetings = map_concurrently(["tasks", "meetings"], run.feed).values()
    activities = union_all(
        _deduplicate_completed_tasks(tasks, settings),
        _filter_valid_activities(
            activity.get_attended_meetings(meetings, settings.crm)
        ),
    )
    weekly = activities.selectExpr(
        "account_id",
        "trunc(date(moment), 'WEEK') AS week_start",
        "1L AS total_activity",
        "bigint(activity_kind = 'Call') AS call_count",
        f"bigint(activity_kind = {quote(MEETING)}) AS meet_count",
    )
    aggregations = dict.fromkeys(("total_activity", "call_count", "meet_count"), "sum")
    table = KeyedTable(
        spark, run.path("weekly_activity"), ["account_id", "week_start"], aggregations
    )
    run.catch_up("weekly-activity", weekly, table.upsert)
    return table.read().selectExpr(
        "*",
        "call_count / total_activity AS call_share",
        "meet_count / total_activity AS meet_share",
    )


def stream_latest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each deal's latest score from the prediction log into ``latest_scores``."""
    run = StreamRun(spark, data_dir, settings)
    updates = run.feed("prediction_log").selectExpr(
        "opportunity_id",
        f"struct(scored_at, {', '.join(ENTRY_ORDER)}) AS latest",
        "scored_at AS first_scored_at",
        "1L AS log_rows",
    )
    aggregations = {"latest": "max", "first_scored_at": "min", "log_rows": "sum"}
    table = KeyedTable(
        spark, run.path("latest_scores"), ["opportunity_id"], aggregations
    )
    run.catch_up("latest-scores", updates, table.upsert)
    latest_fields = [
        "scored_at",
        "model_used",
        "model_trained_at",
        "win_probability",
        "raw_score",
    ]
    return table.read().select(
        "opportunity_id",
        *(f"latest.{name}" for name in latest_fields),
        "first_scored_at",
        "log_rows",
    )


def stream_prediction_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, lanes: int = 4
) -> DataFrame:
    """Join predictions to later close events, in any arrival order. Appends to ``prediction_outcomes``.

    To avoid skew from deals with many predictions, predictions are salted into ``lanes`` buckets and each close
    event is replicated to every bucket. ``lanes`` must not change while the stream's state is retained.
    Duplicate predictions get the same salt, so deduplication and the join share one shuffle.
    """
    run = StreamRun(spark, data_dir, settings, NO_PREALLOCATION_CONF)
    log, stages = map_concurrently(
        ["prediction_log", "stage_history"], run.feed
    ).values()
    predictions = log.select(
        "opportunity_id",
        "scored_at",
        "model_used",
        "model_trained_at",
        "win_probability",
    )
    outcomes = history.get_close_rows(stages, settings.crm).filter(
        "close_time IS NOT NULL"
    )
    replicated_outcomes = outcomes.dropDuplicates().selectExpr(
        "*", f"explode(sequence(0, {lanes - 1})) AS lane"
    )
    salted_predictions = predictions.selectExpr(
        "*", f"pmod(hash(scored_at, win_probability), {lanes}) AS lane"
    )
    query_name = "prediction-outcomes"
    join_keys = ["opportunity_id", "lane"]
    if n_partitions := run.pin_partitions(query_name):
        distinct_predictions = salted_predictions.repartition(
            n_partitions, *join_keys
        ).dropDuplicates()
    else:
        distinct_predictions = salted_predictions.dropDuplicates(predictions.columns)
    prediction_outcomes = (
        distinct_predictions.join(replicated_outcomes, join_keys)
        .selectExpr(
            "* EXCEPT (lane)",
            "datediff(close_time, scored_at) AS lead_days",
            f"(win_probability > {double(settings.thresholds.win_probability)}) = (label_won = 1) AS is_correct",
        )
        .filter("lead_days >= 1")
    )
    output = AppendLog(spark, run.path("prediction_outcomes"))
    run.catch_up(query_name, prediction_outcomes, output.append)
    return output.read()


def _filter_valid_activities(activities: DataFrame) -> DataFrame:
    return activities.filter("account_id IS NOT NULL AND moment IS NOT NULL").drop(
        "created_date"
    )


def _deduplicate_completed_tasks(tasks: DataFrame, settings: Settings) -> DataFrame:
    """Return completed tasks with a non-null account and timestamp, keeping the first arrival per ``task_id``."""
    return (
        _filter_valid_activities(activity.get_completed_tasks(tasks, settings.crm))
        .dropDuplicates(["task_id"])
        .drop("task_id")
    )
