"""Enrich deals with attributes from their CRM record, account contacts and owner."""

from pyspark.sql import DataFrame

from funnelcast.columns import CONTACT_ROLES, ROLE_COUNT_COLUMNS
from funnelcast.functions.deals import amount_bucket, contains_flag, equals_flag
from funnelcast.functions.sql import aliased_columns, quote, quote_all, sums
from funnelcast.functions.text import parse_boolean_flag
from funnelcast.operators.joins import join_lookup
from funnelcast.settings import CrmRules


def get_billing_states(accounts: DataFrame) -> DataFrame:
    """Return each account's billing state, trimmed and uppercased."""
    return accounts.selectExpr(
        "account_id", "upper(trim(billing_state)) AS billing_state"
    )


def with_attributes(
    deals: DataFrame,
    record_details: DataFrame,
    account_attributes: DataFrame,
    rules: CrmRules,
) -> DataFrame:
    """Add a single record type, the remote-owner flag, the amount bucket and the ``account_attributes`` columns."""
    record_types = record_details.groupBy("opportunity_id").agg(
        *aliased_columns(record_type_name="min(record_type_name)")
    )
    return (
        join_lookup(deals, account_attributes, ["account_id"])
        .join(record_types, "opportunity_id", "left")
        .withColumns(
            {
                "is_remote_geo": equals_flag("owner_name", rules.remote_owner),
                "amount_bucket": amount_bucket(),
            }
        )
    )


def get_owner_status(users: DataFrame) -> DataFrame:
    """Return the active and non-human (queue) flags per ``owner_id`` as 1 or 0, or null if unparseable."""
    return users.select(
        *aliased_columns(owner_id="user_id"),
        parse_boolean_flag("is_active").alias("owner_is_active"),
        parse_boolean_flag("is_non_human_user").alias("owner_is_non_human"),
    )


def with_owner_flags(deals: DataFrame, users: DataFrame, rules: CrmRules) -> DataFrame:
    """Add the owner's status and the dead-queue and prospect-desk flags used in reports."""
    return join_lookup(deals, get_owner_status(users), ["owner_id"]).withColumns(
        {
            "is_dead_queue": equals_flag("owner_name", rules.dead_queue_owner),
            "is_prospect_desk": contains_flag("owner_name", rules.prospect_desk_owner),
        }
    )


def build_contact_profile(contacts: DataFrame, rules: CrmRules) -> DataFrame:
    """Summarize active contacts per account: count, reachable share, role counts and most frequent lead source.

    Pre-aggregating by lead source lets the mode be computed with simple aggregates whose state does not
    grow with account size. Ties go to the source that sorts first.
    """
    known_categories = [
        category for categories in CONTACT_ROLES.values() for category in categories
    ]
    role_conditions = [
        f"job_category IN ({quote_all(categories)})"
        for categories in CONTACT_ROLES.values()
    ]
    role_conditions.append(
        f"job_category IS NULL OR job_category NOT IN ({quote_all(known_categories)})"
    )
    return (
        contacts.filter(
            f"account_id IS NOT NULL AND status = {quote(rules.active_contact_status)}"
        )
        .groupBy("account_id", "lead_source")
        .agg(
            *aliased_columns(
                n="count(*)",
                reachable="count_if(coalesce(email, phone) IS NOT NULL AND do_not_contact IS NOT TRUE)",
                **{
                    name: f"count_if({condition})"
                    for name, condition in zip(ROLE_COUNT_COLUMNS, role_conditions)
                },
            )
        )
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                active_contact_count="sum(n)",
                pct_contacts_can_contact="sum(reachable) / sum(n)",
            ),
            *sums(*ROLE_COUNT_COLUMNS),
            *aliased_columns(
                dominant_lead_source="min_by(lead_source, struct(lead_source IS NULL, -n, lead_source))"
            ),
        )
    )
