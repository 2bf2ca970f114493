"""CSV I/O in the dialect used by spreadsheets and warehouses: a header row, doubled quotes and multiline fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.sql import quote_all
from funnelcast.sources import files
from funnelcast.sources.schemas import Schema, identifier, require_columns

# Field values that are read as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}

# Multiline CSV files are not splittable, so each file must be small enough for a single task to read.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write rows as CSV in their current order, partitioned by the ``by`` columns. Overwrites previous output."""
    writer = rows.write.mode("overwrite").options(
        **_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.partitionBy(*by).csv(
        files.require_safe_to_overwrite(rows.sparkSession, folder)
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema, keep_extra: bool = False
) -> DataFrame:
    """Read a CSV file or directory by header name. Values that cannot be cast to their declared type become null.

    Header matching ignores case, underscores and the custom-field suffix: ``ACCOUNTID`` matches ``account_id``
    and ``INITIATIVE__C`` matches ``initiative``.
    """
    raw_df = spark.read.options(**READ_OPTIONS).csv(
        files.require_path(spark, path, "CSV input")
    )
    return typed_cells(raw_df, schema, path, keep_extra)


def typed_cells(
    cells: DataFrame, schema: Schema, path: str, keep_extra: bool = False
) -> DataFrame:
    """Select and cast the ``schema`` columns of a batch or streaming DataFrame of strings read with ``READ_OPTIONS``."""
    header_to_column = {_normalize_header(name): name for name in schema}
    column_names = [
        header_to_column.get(_normalize_header(header), header)
        for header in cells.columns
    ]
    require_columns(column_names, schema, path)
    extra_cols = [
        identifier(name) for name in column_names if keep_extra and name not in schema
    ]
    cast_exprs = [
        f"{_cast_column_expr(identifier(name), data_type)} AS {identifier(name)}"
        for name, data_type in schema.items()
    ]
    return cells.toDF(*column_names).selectExpr(*cast_exprs, *extra_cols)


def _normalize_header(header: str) -> str:
    return (
        header.strip(' "\N{BYTE ORDER MARK}')
        .lower()
        .removesuffix("__c")
        .replace("_", "")
    )


def _cast_column_expr(name: str, data_type: str) -> str:
    if data_type == "string":
        return f"IF({name} IN ({quote_all(NULL_VALUES)}), NULL, {name})"
    cast_expr = f"try_cast({name} AS {data_type})"
    if data_type == "double":
        return f"nanvl({cast_expr}, NULL)"
    if data_type in ("int", "bigint"):
        # Spreadsheets write integers as "3.0" in any column that has missing values.
        return f"IF(endswith({name}, '.0'), try_cast(left({name}, length({name}) - 2) AS {data_type}), {cast_expr})"
    return cast_expr
