"""Helpers for writing modified copies of the sample tables and reading published job output."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from funnelcast.columns import COUNT_COLUMNS, STRING_COLUMNS
from funnelcast.sources.reports import Report
from funnelcast.sources.schemas import TABLES

ALL_TABLES = (*TABLES, "deal_exports", "saved_models")

_UNIQUE_KEY_TABLES = ("opportunities", "accounts", "crm_users", "contacts", "meetings")
_NON_NULL_COLUMNS = (
    "export_kind",
    "model_used",
    "model_trained_at",
    "raw_score",
    "win_probability",
    "scored_at",
)

# Synthetic values used to deliberately corrupt the test data.
_EDGE_CASE_COUNTS = [
    "1e999",
    "1f",
    "0x10",
    "-1e1",
    "\t2",
    "2\n",
    ".5",
    "7.",
    "+3",
    "-0",
    "Infinity",
    "\N{SUPERSCRIPT TWO}",
]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "N/A",
    "ALL",
    'it\'s "so", \\ or\nnot',
    "\N{EM SPACE}Civic\xa0",
    "${x}",
    "\U0001f600",
]


def write_copy(
    source: str, target: Path, **transforms: Callable[[pa.Table], pa.Table]
) -> str:
    """Copy each table to a directory of three Parquet files, applying any transform given under its name."""
    for name in ALL_TABLES:
        table = transforms.get(name, lambda x: x)(
            pq.read_table(Path(source, f"{name}.parquet"))
        )
        (target / f"{name}.parquet").mkdir(parents=True)
        for part_index, row_indices in enumerate(
            np.array_split(np.arange(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                target / f"{name}.parquet" / f"part-{part_index}.parquet",
            )
    return str(target)


def write_dirty_copy(source: str, target: Path) -> str:
    """Write a shuffled copy with extra nulls, NaNs, bad values, duplicates and skew (1/3 of rows on one account)."""
    rng = np.random.default_rng(7)
    hot_account_id = pq.read_table(Path(source, "accounts.parquet"))["account_id"][
        0
    ].as_py()

    def inject_values(
        column: pa.ChunkedArray, fraction: float, values: list
    ) -> pa.ChunkedArray:
        replacements = pa.array(values, column.type).take(
            rng.integers(len(values), size=len(column))
        )
        return pc.if_else(rng.random(len(column)) < fraction, replacements, column)

    def corrupt_table(name: str, table: pa.Table) -> pa.Table:
        columns = {table.column_names[0]: table.column(0)}
        for field, column in zip(table.column_names[1:], table.columns[1:]):
            if field == "account_id":
                column = inject_values(column, 1 / 3, [hot_account_id])
            elif field in ("amount", "headcount"):
                column = inject_values(
                    column, 0.06, [float("nan"), -3.0, 0.0, 5000.0, 1e12]
                )
            elif field in COUNT_COLUMNS:
                column = inject_values(column, 0.02, _EDGE_CASE_COUNTS)
            elif field in (*STRING_COLUMNS, "initiative"):
                column = inject_values(column, 0.05, _EDGE_CASE_TEXTS)
            columns[field] = (
                column
                if field in _NON_NULL_COLUMNS
                else inject_values(column, 0.02, [None])
            )
        row_indices = np.arange(len(table))
        if name == "tasks":
            # Rows sharing a task_id must remain exact duplicates, so reuse the first corrupted row for each id.
            _, first_indices, inverse = np.unique(
                table["task_id"].to_numpy(), return_index=True, return_inverse=True
            )
            row_indices = first_indices[inverse]
        duplicate_indices = (
            row_indices[:0]
            if name in _UNIQUE_KEY_TABLES
            else rng.choice(row_indices, len(row_indices) // 25)
        )
        return pa.table(columns).take(
            rng.permutation(np.r_[row_indices, duplicate_indices])
        )

    transforms = {
        name: lambda table, name=name: corrupt_table(name, table)
        for name in (*TABLES, "deal_exports")
    }
    return write_copy(source, target, **transforms)


def report_partition_paths(output_dir: Path, name: str) -> dict[str, Path]:
    """Return the current directory for each partition of the named report."""
    partitions = Report(
        SparkSession.active(), str(output_dir / "reports" / name)
    ).parts()
    return {partition: Path(path) for partition, path in partitions.items()}


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read a CSV report as strings, preserving file and row order."""
    parts = [
        pd.read_csv(path, dtype=str, keep_default_na=False)
        for path in sorted(report_dir.glob("*.csv"))
    ]
    return pd.concat(parts, ignore_index=True)
