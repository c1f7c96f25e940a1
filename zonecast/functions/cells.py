"""Parse raw text cells into typed values. Unparseable cells become null instead of raising.

The `*_cell` functions take a string column name or a SQL expression that returns a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace, when

from zonecast.functions.text import first_match

# Tokens that represent missing values in CSV exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A\s*+[+-]?+{_DECIMAL}(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST = r"\A([0-9]{1,2})([/-])([0-9]{1,2})\2(?!0000)([0-9]{4})\z"
_DAY_FIRST_SHORT = r"\A([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{2})\z"


def text_cell(cell: str) -> Column:
    """Return the cell unchanged, or null if it is one of `NULL_TOKENS`."""
    return expr(f"if({cell} IN {NULL_TOKENS}, NULL, {cell})")


def decimal_cell(cell: str) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding whitespace.

    Spark's cast alone is too lenient: it also accepts '1d', '0x1p3' and 'Infinity'. No such value
    both starts with 1-9 and ends in a digit, so most cells take a fast path that skips the regex.
    """
    can_skip_regex = (
        f"{cell} >= '1' AND {cell} < ':' AND contains('0123456789', substr({cell}, -1))"
    )
    may_be_number = f"{can_skip_regex} OR {cell} RLIKE r'{_NUMBER}'"
    return expr(f"try_cast(if({may_be_number}, {cell}, NULL) AS double)")


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)


def number_cell(cell: str) -> Column:
    """Parse a number with `decimal_cell`, returning null on overflow, such as '1e999'."""
    return finite_or_null(decimal_cell(cell))


def date_cell(cell: str) -> Column:
    """Parse an ISO or day-first date, detecting the format per value. Two-digit years are 20xx."""
    year_first = f"""CASE
        WHEN {cell} RLIKE r'{_ISO_DATE}' THEN {cell}
        WHEN {cell} RLIKE r'{_DAY_FIRST}'
            THEN regexp_replace({cell}, r'{_DAY_FIRST}', '$4-$3-$1')
        WHEN {cell} RLIKE r'{_DAY_FIRST_SHORT}'
            THEN regexp_replace({cell}, r'{_DAY_FIRST_SHORT}', '20$4-$3-$1')
    END"""
    return expr(f"try_cast({year_first} AS date)")


def loose_number(text: Column) -> Column:
    """Parse a number after stripping everything except digits, periods and minus signs.

    This handles '₹5,690' and '4.5%', but misparses 'Rs. 500' as 0.5.
    """
    cleaned = regexp_replace(text, r"[^0-9.\-]+", "")
    # Validate before casting, since each failed cast incurs the cost of an exception.
    return first_match(cleaned, rf"\A-?{_DECIMAL}\z", 0).try_cast("double")
