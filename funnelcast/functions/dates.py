"""Date and fiscal period helpers. All timestamps are timezone-naive, so the session time zone does not affect results."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelcast.errors import SettingsError

FISCAL_YEAR_FIRST_MONTH = 2


def midnight_literal(day: date) -> str:
    """Return the SQL timestamp literal for the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"


def fiscal_year(column: str) -> Column:
    """Return a timestamp's fiscal year, identified by the calendar year in which it starts."""
    return F.expr(f"year(add_months({column}, {1 - FISCAL_YEAR_FIRST_MONTH}))")


def fiscal_quarter(column: str) -> Column:
    """Return a timestamp's fiscal quarter (1 to 4)."""
    return F.expr(f"quarter(add_months({column}, {1 - FISCAL_YEAR_FIRST_MONTH}))")


def quarter_label(year: str, quarter: str) -> Column:
    """Return a label such as 'FY26Q2', or null if the year or quarter is null."""
    return F.expr(f"concat('FY', right(string({year}), 2), 'Q', string({quarter}))")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` to that of ``end``, inclusive."""
    months_between = (end.year - start.year) * 12 + end.month - start.month
    if months_between < 0:
        raise SettingsError(
            f"the first month, {start:%Y-%m}, lies after the last, {end:%Y-%m}"
        )
    return [month_start(start, offset) for offset in range(months_between + 1)]


def quarter_start(day: date, quarter_offset: int = 0) -> date:
    """Return the first day of the fiscal quarter containing ``day``, shifted by ``quarter_offset`` quarters."""
    return month_start(
        day, 3 * quarter_offset - (day.month - FISCAL_YEAR_FIRST_MONTH) % 3
    )


def quarter_name(day: date) -> str:
    """Return the fiscal quarter label for a Python date, in the same format as ``quarter_label``."""
    shifted = month_start(day, 1 - FISCAL_YEAR_FIRST_MONTH)
    return f"FY{shifted:%y}Q{(shifted.month + 2) // 3}"
