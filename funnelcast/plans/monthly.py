"""Jobs that process the CRM history by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.dates import month_start, month_starts
from funnelcast.operators import activity
from funnelcast.operators.backfill import monthly_states
from funnelcast.operators.history import get_tracked_deals
from funnelcast.plans.run import Run
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.tables import overwrite_partitions


def point_in_time_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Backfill a snapshot of each open deal as of the start of each month, for training without look-ahead bias.

    Defaults to the last twelve months. Writes ``monthly_states``, overwriting only those months' partitions.
    """
    run = Run(spark, data_dir, settings)
    last_month = last_month or settings.today
    months = month_starts(first_month or month_start(last_month, -11), last_month)
    deals, stages, tasks, meetings = run.tables(
        "opportunities", "stage_history", "tasks", "meetings"
    )
    tracked_deals = get_tracked_deals(deals, stages, settings.crm)
    snapshots = monthly_states(
        tracked_deals,
        stages,
        activity.union_activities(tasks, meetings, settings.crm),
        months[0],
        months[-1],
    )
    return overwrite_partitions(snapshots, run.path("monthly_states"), "as_of", months)
