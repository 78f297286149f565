"""Column expressions that turn delivered CSV text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalake.schemas import NUMBER_SQL

# Characters stripped from both ends of a number or date before coercion.
EDGE_CHARS = " \t\r"

# A whole or decimal number with optional sign ("-2.5", "000123"), and the same with an exponent ("1e3").
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NUMBER_WITH_EXPONENT = PLAIN_NUMBER.removesuffix(r"\z") + r"[eE][+-]?[0-9]+\z"

# ISO calendar date text.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove spaces, tabs and carriage returns at both ends."""
    return F.trim(_col(c), F.lit(EDGE_CHARS))


def coerce_number(c) -> Column:
    """Text to decimal(38,0), rounding half away from zero; NULL when it does not coerce.

    Empty text, thousands separators, words such as N/A and values beyond 38
    digits all give NULL.
    """
    t = strip_edges(c)
    # A negative exponent beyond the text's length leaves less than half: no need to expand the number.
    # Only texts with such an exponent reach the cast to int, as a cast that fails is slow.
    shift = F.regexp_extract(t, r"[eE]-0*([0-9]+)\z", 1)
    vanishes = F.when(shift != "", (F.length(shift) > 9) | (shift.try_cast("int") > F.length(t))).otherwise(False)
    return (F.when(t.rlike(PLAIN_NUMBER), t.try_cast(NUMBER_SQL))
            .when(t.rlike(NUMBER_WITH_EXPONENT),
                  F.when(vanishes, F.lit(0).cast(NUMBER_SQL)).otherwise(t.try_cast(NUMBER_SQL))))


def coerce_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; NULL for any other form or an impossible day."""
    t = strip_edges(c)
    # The pattern fixes the form, so a cast does, which is much faster than a date format.
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def number_fails(c) -> Column:
    """True when the text is NULL or does not coerce to a number."""
    return coerce_number(c).isNull()


def date_fails(c) -> Column:
    """True when the text is NULL or does not coerce to a date."""
    return coerce_date(c).isNull()


def trim_space(c) -> Column:
    """Remove white space (including tabs and line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_code(c) -> Column:
    """Codes such as country and status: trimmed and upper-cased; empty stays empty."""
    return F.upper(trim_space(c))


def normalize_email(c) -> Column:
    """Mailbox key: trimmed and lower-cased."""
    return F.lower(trim_space(c))


def email_domain(c) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without '@' or when nothing follows."""
    e = _col(c)
    tail = F.substring_index(e, "@", -1)
    dom = F.lower(trim_space(tail))
    return F.when(F.instr(e, "@") > 0, F.when(dom != "", dom))


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")
