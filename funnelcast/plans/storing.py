"""Jobs that build and query the CRM store, which buckets the large CRM tables by deal and by account."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.sql import aliased_columns, quote
from funnelcast.operators.activity import union_activities
from funnelcast.operators.history import get_tracked_deals
from funnelcast.operators.idleness import get_deal_spans, compute_idle_times
from funnelcast.plans.run import Run
from funnelcast.runtime import union_all
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.store import (
    SALT_COLUMN,
    STORE_TABLES,
    add_delivered_sources,
    open_table,
    list_segments,
    update_store,
)


def build_crm_store(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    delivery: str = "",
) -> DataFrame:
    """Bucket deals and history by deal, and tasks and meetings by account, and report bucket skew.

    Writes ``store``, or ``--store-dir`` if set, unless it is already up to date with the sources. Any job that is
    given that directory reads the four tables from it.

    With ``delivery``, the tables in that directory are loaded incrementally and the sources are not read. A delivery
    contains new tasks and meetings, plus the row and full history of each changed deal. Loading it is idempotent.
    """
    store_dir = settings.store_dir or Run(spark, data_dir, settings).path("store")
    store = (add_delivered_sources if delivery else update_store)(
        spark, delivery or data_dir, store_dir, settings
    )

    def compute_bucket_stats(table_name: str) -> DataFrame:
        df, (bucket_keys, _), n_buckets = (
            open_table(spark, store, table_name),
            STORE_TABLES[table_name],
            store.notes[table_name]["buckets"],
        )
        salted_account_expr = (
            f"IF({SALT_COLUMN} > 0, account_id, NULL)"
            if SALT_COLUMN in df.columns
            else "bigint(NULL)"
        )
        bucket_aggs = aliased_columns(
            n="count(*)", split=f"collect_set({salted_account_expr})"
        )
        return (
            df.groupBy(
                *aliased_columns(
                    bucket=f"pmod(hash({', '.join(bucket_keys)}), {n_buckets})"
                )
            )
            .agg(*bucket_aggs)
            .selectExpr(
                f"{quote(table_name)} AS table_name",
                f"{n_buckets} AS n_buckets",
                f"{len(list_segments(store, table_name))} AS n_segments",
                "coalesce(sum(n), 0) AS n_rows",
                "coalesce(max(n), 0) AS largest_bucket_rows",
                "size(array_distinct(flatten(collect_list(split)))) AS split_accounts",
            )
        )

    return union_all(*map(compute_bucket_stats, STORE_TABLES))


def crm_store_idle_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report from the CRM store how long each open or closed deal went without a completed task or a meeting.

    Reads the store at ``--store-dir`` without updating it. If that is not set, refreshes ``store`` first.
    """
    if not settings.store_dir:
        settings = replace(
            settings, store_dir=Run(spark, data_dir, settings).path("store")
        )
        update_store(spark, data_dir, settings.store_dir, settings)
    deals, history, tasks, meetings = Run(spark, data_dir, settings).tables(
        *STORE_TABLES
    )
    spans = get_deal_spans(
        get_tracked_deals(deals, history, settings.crm), settings.today
    )
    return compute_idle_times(spans, union_activities(tasks, meetings, settings.crm))
