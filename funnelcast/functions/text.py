"""Cleaning and parsing of loosely typed string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelcast.columns import NO_INITIATIVE, UNKNOWN
from funnelcast.functions.sql import quote, quote_all

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def strip_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.expr(f"btrim({column}, {quote(WHITESPACE)})")


def clean_category(column: str) -> Column:
    """Strip surrounding whitespace and replace null with 'Unknown'."""
    return strip_whitespace(f"coalesce({column}, {quote(UNKNOWN)})")


def initiative_label(column: str = "initiative") -> Column:
    """Return the initiative's reporting label. Deals without an initiative form a separate segment."""
    return F.expr(f"coalesce({column}, {quote(NO_INITIATIVE)})")


def parse_boolean_flag(column: str) -> Column:
    """Parse a boolean string (case-insensitive) as 1 or 0, or null if unrecognized."""
    return F.expr(
        f"CASE WHEN lower({column}) IN ({quote_all(TRUE_VALUES)}) THEN 1"
        f" WHEN lower({column}) IN ({quote_all(FALSE_VALUES)}) THEN 0 END"
    )


def parse_counts(columns: list[str]) -> Column:
    """Parse string columns into an array of doubles, using 0 for anything but a finite decimal number.

    Nearly all counts are one digit, so a fast path looks up their position in '123456789'. Only longer strings
    run the regex, which rejects values that a plain cast would accept, such as 'NaN', '1f' and hexadecimals.
    """
    return F.expr(f"""transform(array({", ".join(columns)}), text -> CASE
            WHEN octet_length(text) = 1 THEN double(instr('123456789', text))
            WHEN text RLIKE {quote(_DECIMAL_PATTERN)} AND abs(double(text)) < double('inf') THEN double(text)
            ELSE 0D END)""")
