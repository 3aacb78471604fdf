"""Text-to-type rules for landed values.

Landing tables carry dates and numbers as text exactly as the source
exported them.  These helpers turn that text into typed columns without
ever failing the job: anything that does not follow the rule becomes NULL.
All of them are plain Catalyst expressions, so they stay inside
whole-stage code generation and can be pushed below joins and unions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written yyyy-MM-dd, optionally followed by one blank and a
# time of day (hh:mm, hh:mm:ss or hh:mm:ss.fraction).
DATE_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"

# A decimal number with optional sign, fraction and exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _sql_string(text: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_rule_sql(expr: str) -> str:
    """The date rule as Spark SQL over the text expression ``expr``."""
    return (f"CASE WHEN trim({expr}) RLIKE {_sql_string(DATE_TEXT_PATTERN)} "
            f"THEN try_cast(substring(trim({expr}), 1, 10) AS DATE) END")


def number_rule_sql(expr: str) -> str:
    """The number rule as Spark SQL over the text expression ``expr``."""
    return (f"CASE WHEN trim({expr}) RLIKE {_sql_string(NUMBER_TEXT_PATTERN)} "
            f"THEN try_cast(trim({expr}) AS DOUBLE) END")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Date rule: trimmed ``yyyy-MM-dd`` (plus an optional time of day) that is
    a real calendar date; anything else, such as ``0000-00-00``,
    ``dd.MM.yyyy`` or empty text, is NULL.  One pattern test guards a cast
    of the first ten characters; the cast rejects impossible days."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def parse_number(c: Column | str) -> Column:
    """Number rule: trimmed decimal text with optional sign, fraction and
    exponent becomes a double; ``n/a``, empty text, a decimal comma or
    Java-only forms such as ``NaN`` or ``1.5d`` are NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_TEXT_PATTERN), text.try_cast("double"))


def is_bad_date(c: Column | str) -> Column:
    """True for non-NULL text that the date rule cannot read (empty text is bad)."""
    col = _col(c)
    return col.isNotNull() & parse_date(col).isNull()


def is_bad_number(c: Column | str) -> Column:
    """True for non-NULL text that the number rule cannot read (empty text is bad)."""
    col = _col(c)
    return col.isNotNull() & parse_number(col).isNull()


def flag_to_boolean(c: Column | str) -> Column:
    """Integer flag: 0 is false, any other integer true, NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(col != 0)


def normalise_label(c: Column | str) -> Column:
    """Label compared ignoring case and outer blanks."""
    return F.lower(F.trim(_col(c)))
