"""Jobs that extract deal features from the CRM tables."""

from pyspark.sql import DataFrame, SparkSession

from funnelcast.columns import COUNT_COLUMNS, NUMERIC_COLUMNS, STRING_COLUMNS
from funnelcast.functions.deals import is_owner_inactive
from funnelcast.functions.sql import array_of, quote, quote_all
from funnelcast.functions.states import state_code
from funnelcast.operators import activity, attributes, extracts, history
from funnelcast.operators.audits import audit_source_integrity
from funnelcast.plans.run import Run, extract_releases
from funnelcast.runtime import checkpoint, run_concurrently, map_concurrently, stored
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.csv_files import write_csv
from funnelcast.sources.schemas import CRM_SOURCES, EXPORT_METADATA
from funnelcast.sources.tables import read_source, write_table


def load_crm_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the nine CRM sources as typed tables and report duplicate rows and orphaned foreign keys.

    Preserves all rows and any extra columns. Writes ``sources/<table>.parquet``.
    """
    run = Run(spark, data_dir, settings)
    sources = map_concurrently(
        CRM_SOURCES,
        lambda name: read_source(spark, data_dir, name, settings, keep_extra=True),
    )
    ingested = map_concurrently(
        sources,
        lambda name: write_table(sources[name], run.path("sources", f"{name}.parquet")),
    )
    return audit_source_integrity(ingested)


def closed_deal_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the labelled feature table of closed deals used for training.

    Publishes all 64 columns, as Parquet and as CSV, in a release of ``extracts/closed``. Deals with an inconsistent
    history go to ``quarantine/closed_extract``. The result packs the string and count columns into two arrays.
    """
    return _pack_extract(
        publish_extract(Run(spark, data_dir, settings), "closed"), "closed"
    )


def open_deal_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature table of open deals, with the owner data needed for gating and routing.

    Publishes all 64 columns, as Parquet and as CSV, in a release of ``extracts/open``. Deals with an inconsistent
    history go to ``quarantine/open_extract``. The result packs the string and count columns into two arrays.
    """
    return _pack_extract(
        publish_extract(Run(spark, data_dir, settings), "open"), "open"
    )


def publish_extract(run: Run, kind: str) -> DataFrame:
    """Publish the 'closed' or 'open' extract and return it as written. On failure, the previous release stays current."""
    rules, today, status_col = run.settings.crm, run.settings.today, f"{kind}_status"
    table_names = [
        name for name in CRM_SOURCES if kind == "open" or name != "crm_users"
    ]
    crm = dict(zip(table_names, run.tables(*table_names)))
    eligibility = extracts.classify_deal_eligibility(
        crm["opportunities"], crm["stage_history"], rules, today
    )
    candidates = stored(
        eligibility.filter(
            f"{status_col} IN ({quote_all([extracts.INCLUDED, *extracts.INCONSISTENT_STATUSES])})"
        )
    )
    is_included = f"{status_col} = {quote(extracts.INCLUDED)}"
    inconsistent_deals = candidates.filter(f"NOT {is_included}").selectExpr(
        "opportunity_id", f"{status_col} AS reason"
    )
    build_extract = (
        extracts.closed_extract if kind == "closed" else extracts.open_extract
    )
    extract = None

    def write_release(release_dir: str) -> None:
        nonlocal extract
        extract, _ = run_concurrently(
            lambda: write_table(
                build_extract(candidates.filter(is_included), crm, rules, today),
                f"{release_dir}/deals",
            ),
            lambda: write_table(
                inconsistent_deals, run.path("quarantine", f"{kind}_extract")
            ),
        )
        write_csv(extract, f"{release_dir}/{kind}.csv")

    extract_releases(run.spark, run.path(), kind).publish(write_release)
    return extract


def deal_close_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label every settled deal with its close time, outcome and fiscal period, derived from the stage history."""
    deals, stages = Run(spark, data_dir, settings).tables(
        "opportunities", "stage_history"
    )
    settled_deals = deals.join(
        history.get_settled_outcomes(stages, settings.crm, settings.today),
        "opportunity_id",
    )
    return history.with_outcome_labels(
        history.with_close_details(settled_deals, settings.crm)
    ).select(
        "opportunity_id",
        "true_close_date",
        "label_won",
        "is_auto_closed",
        "outcome_type",
        "true_close_fy",
        "true_close_quarter_num",
        "fy_quarter",
    )


def deal_stage_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each tracked deal's sales cycle: furthest stage, last stage, first exit and backward moves."""
    stages, transitions = Run(spark, data_dir, settings).tables(
        "stage_history", "stage_transitions"
    )
    progress = history.summarize_history(stages, settings.crm).filter("is_tracked")
    columns = [
        "true_cycle_start",
        "max_stage_reached",
        "last_stage_start",
        "first_left_suspect",
        "cycle_length_days",
    ]
    return history.with_backward_moves(
        progress.select("opportunity_id", *columns), transitions
    )


def deal_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each deal with a single record type, its billing state, remote-owner flag and amount bucket."""
    deals, details, accounts = Run(spark, data_dir, settings).tables(
        "opportunities", "record_details", "accounts"
    )
    deal_columns = [
        "opportunity_id",
        "account_id",
        "vertical",
        "sector",
        "initiative",
        "headcount",
        "amount",
    ]
    enriched = attributes.with_attributes(
        deals, details, attributes.get_billing_states(accounts), settings.crm
    )
    return enriched.select(
        *deal_columns,
        "record_type_name",
        "billing_state",
        "is_remote_geo",
        "amount_bucket",
    )


def deal_owner_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each deal's owner is a queue or a person, and whether the owner is still active."""
    deals, users = Run(spark, data_dir, settings).tables("opportunities", "crm_users")
    flags = [
        "is_dead_queue",
        "is_prospect_desk",
        "owner_is_active",
        "owner_is_non_human",
    ]
    flagged = attributes.with_owner_flags(deals, users, settings.crm)
    return flagged.select(
        "opportunity_id",
        "owner_name",
        *flags,
        is_owner_inactive().alias("is_inactive_human"),
    )


def prior_account_wins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each tracked deal, count its account's wins before the deal started."""
    deals, stages = Run(spark, data_dir, settings).tables(
        "opportunities", "stage_history"
    )
    tracked_deals = history.get_tracked_deals(deals, stages, settings.crm)
    deal_starts = checkpoint(
        tracked_deals.select(
            "opportunity_id", "account_id", "true_cycle_start", "own_earlier_wins"
        )
    )
    return activity.count_prior_wins(deal_starts, deals, stages, settings.crm)


def stage_activity_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the account's completed tasks and attended meetings during each stage that a deal visited."""
    run = Run(spark, data_dir, settings)
    deals, stages, tasks, meetings = run.tables(
        "opportunities", "stage_history", "tasks", "meetings"
    )
    visits = activity.build_stage_visits(deals, stages, settings.crm, settings.today)
    return activity.count_activity_by_stage(
        visits, activity.union_activities(tasks, meetings, settings.crm)
    )


def account_contact_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each account's active contacts: count, reachability, roles and main lead source."""
    return attributes.build_contact_profile(
        Run(spark, data_dir, settings).table("contacts"), settings.crm
    )


def normalize_billing_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalise each account's free-text billing state to a US state code, 'OTHER' or 'Unknown'."""
    return (
        Run(spark, data_dir, settings)
        .table("accounts")
        .withColumn("state", state_code("billing_state"))
    )


def _pack_extract(extract: DataFrame, kind: str) -> DataFrame:
    array_exprs = [
        f"{array_of(STRING_COLUMNS, 'STRING')} AS texts",
        f"{array_of(COUNT_COLUMNS, 'BIGINT')} AS counts",
    ]
    return extract.selectExpr(*EXPORT_METADATA[kind], *NUMERIC_COLUMNS, *array_exprs)
