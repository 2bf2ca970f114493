"""Incrementally maintain task counts per deal and stage, one delivery at a time.

A delivery is the set of tasks created in a period. Rows can arrive late for periods that are already merged, so the
table records a checksum of each delivery's inputs, and per-delivery counts are stored separately. When a checksum
changes, only that delivery is recomputed and the delta is merged. The table always matches a full recomputation.
"""

import hashlib
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.dates import midnight_literal, month_start, month_starts
from funnelcast.functions.sql import aliased_columns, quote
from funnelcast.operators import activity
from funnelcast.plans.run import Run
from funnelcast.runtime import map_concurrently, stored, union_all
from funnelcast.settings import DEFAULTS, Settings
from funnelcast.sources.logs import AppendLog, KeyedTable

_MERGE_KEY = ["opportunity_id", "stage_number"]
_TOTAL_COLUMNS = ("task_total", "call_total", "merged_total")
_WITHDRAWN = "withdrawn"


class _Delivery(NamedTuple):
    """Tasks created in ``[start, end)``. The initial load has no start and includes tasks with a null creation date."""

    start: date | None
    end: date | None

    @property
    def name(self) -> str:
        return f"{self.start or 'first'}-to-{self.end or 'last'}"


class _MergeBatch(NamedTuple):
    """The metadata encoded in a merge batch's name."""

    delivery: str
    checksum: str
    number: str

    @property
    def name(self) -> str:
        return "_".join(self)


def incremental_activity_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_month: date | None = None,
) -> DataFrame:
    """Update task counts per deal and stage by merging deliveries instead of recomputing the full history.

    Tasks are grouped by creation time: an initial load of everything before ``first_month``, then each complete
    month, then all later tasks. A new table starts two months back, and later runs reuse its first month.
    Only new and changed deliveries are merged into ``stage_task_totals``, so reruns are idempotent and
    an interrupted run resumes where it stopped. Per-delivery counts are stored in ``stage_task_deliveries``.
    """
    run = Run(spark, data_dir, settings)
    totals = _MergedTotals(run)
    months = month_starts(
        first_month or totals.first_month() or month_start(settings.today, -2),
        settings.today,
    )
    deliveries = {
        delivery.name: delivery
        for delivery in map(_Delivery._make, pairwise([None, *months, None]))
    }
    deals, stages, tasks = run.tables("opportunities", "stage_history", "tasks")
    visits = stored(
        activity.build_stage_visits(deals, stages, settings.crm, settings.today)
    )
    completed_tasks = activity.get_completed_tasks(tasks, settings.crm)

    def count_delivery_tasks(name: str) -> DataFrame:
        stage_counts = activity.aggregate_tasks_by_stage(
            visits, completed_tasks.filter(_delivery_predicate(deliveries[name]))
        )
        merged_total_expr = "task_total" if deliveries[name].start else "0L"
        return stage_counts.selectExpr(
            "* EXCEPT (by_subtype)", f"{merged_total_expr} AS merged_total"
        )

    pending_batches = totals.due(
        _compute_checksums(list(deliveries.values()), completed_tasks, visits)
    )
    batches_to_count = [
        batch for batch in pending_batches if batch.checksum != _WITHDRAWN
    ]
    map_concurrently(
        batches_to_count,
        lambda batch: totals.contributions.append(
            count_delivery_tasks(batch.delivery), batch.name
        ),
    )
    # Submit the last complete month a second time to simulate a sender retrying after a timeout.
    retried_batches = [
        batch
        for batch in batches_to_count
        if deliveries[batch.delivery].end == months[-1]
    ]
    for batch in pending_batches + retried_batches:
        totals.apply(batch)
    return totals.table.read().filter("task_total > 0")


class _MergedTotals:
    """The merged totals table and the log of each delivery's contribution to it."""

    def __init__(self, run: Run) -> None:
        self.table = KeyedTable(
            run.spark,
            run.path("stage_task_totals"),
            _MERGE_KEY,
            dict.fromkeys(_TOTAL_COLUMNS, "sum"),
        )
        self.contributions = AppendLog(run.spark, run.path("stage_task_deliveries"))

    def in_force(self) -> dict[str, _MergeBatch]:
        """Return the latest merged batch for each delivery, excluding withdrawn deliveries."""
        batches = (
            _MergeBatch(*batch_name.split("_")) for batch_name in self.table.batches()
        )
        latest = {batch.delivery: batch for batch in batches}
        return {
            name: batch
            for name, batch in latest.items()
            if batch.checksum != _WITHDRAWN
        }

    def first_month(self) -> date | None:
        """Return the end date of the table's initial load, if there is one."""
        end_dates = (
            name.removeprefix("first-to-")
            for name in self.in_force()
            if name.startswith("first-to-")
        )
        return min(map(date.fromisoformat, end_dates), default=None)

    def due(self, checksums: dict[str, str]) -> list[_MergeBatch]:
        """Return the batches needed to match ``checksums``. A delivery that has since been split is withdrawn."""
        current_checksums = {
            name: batch.checksum for name, batch in self.in_force().items()
        }
        target_checksums = dict.fromkeys(current_checksums, _WITHDRAWN) | checksums
        changes = [
            (name, checksum)
            for name, checksum in target_checksums.items()
            if checksum != current_checksums.get(name)
        ]
        return [
            _MergeBatch(*change, f"{number:09d}")
            for number, change in enumerate(changes, len(self.table.batches()))
        ]

    def apply(self, batch: _MergeBatch) -> None:
        """Subtract the delivery's previous contribution and add its new counts in a single upsert."""
        deltas = (
            []
            if batch.checksum == _WITHDRAWN
            else [self.contributions.read(batch.name)]
        )
        if previous_batch := self.in_force().get(batch.delivery):
            negated_totals = (f"-{name} AS {name}" for name in _TOTAL_COLUMNS)
            deltas.append(
                self.contributions.read(previous_batch.name).selectExpr(
                    *_MERGE_KEY, *negated_totals
                )
            )
        self.table.upsert(union_all(*deltas), batch.name)


def _delivery_predicate(delivery: _Delivery) -> str:
    before_end = (
        f"created_date < {midnight_literal(delivery.end)}" if delivery.end else "true"
    )
    if delivery.start:
        return f"created_date >= {midnight_literal(delivery.start)} AND {before_end}"
    return f"created_date IS NULL OR {before_end}"


def _compute_checksums(
    deliveries: list[_Delivery], tasks: DataFrame, visits: DataFrame
) -> dict[str, str]:
    """Compute an order-independent checksum of each delivery's tasks and the stage visits clipped to their time range."""
    cases = " ".join(
        f"WHEN {_delivery_predicate(delivery)} THEN {quote(delivery.name)}"
        for delivery in deliveries
    )
    summaries = tasks.groupBy(*aliased_columns(delivery=f"CASE {cases} END")).agg(
        *aliased_columns(
            n="count(*)",
            hashes=_hash_sum_expr("account_id, activity_kind, moment"),
            earliest="string(min(moment))",
            newest="string(max(moment))",
        )
    )
    task_summaries = {
        row.delivery: row for row in summaries.filter("earliest IS NOT NULL").collect()
    }
    visit_hash_exprs = {}
    for name, row in task_summaries.items():
        start = f"greatest(span_start, TIMESTAMP_NTZ '{row.earliest}')"
        end = f"least(span_end, TIMESTAMP_NTZ '{row.newest}')"
        hash_sum = _hash_sum_expr(
            f"{', '.join(_MERGE_KEY)}, account_id, visits, {start}, {end}"
        )
        visit_hash_exprs[name] = (
            f"{hash_sum} FILTER (WHERE span_end IS NOT NULL AND {start} <= {end})"
        )
    visit_hashes = (
        visits.agg(*aliased_columns(**visit_hash_exprs)).first().asDict()
        if visit_hash_exprs
        else {}
    )
    payloads = {
        delivery.name: (
            task_summaries.get(delivery.name),
            visit_hashes.get(delivery.name),
        )
        for delivery in deliveries
    }
    return {
        name: hashlib.sha256(repr(payload).encode()).hexdigest()[:20]
        for name, payload in payloads.items()
    }


def _hash_sum_expr(columns: str) -> str:
    return f"sum(CAST(xxhash64({columns}) AS DECIMAL(28, 0)))"
