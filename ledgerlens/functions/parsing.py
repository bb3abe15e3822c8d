"""Column expressions that parse printed statement values.

Builders take the input as a column name or SQL expression text and return
one Spark SQL expression, parsed on the JVM in a single call. All of them are
built-in expressions (regular expressions, ``try_*`` casts), so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as banks print them, in calendar order.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Two-digit years from this value up mean 19xx; below it 20xx.
TWO_DIGIT_YEAR_PIVOT = 69

# The whole (trimmed) text must have one of the date shapes: day, then
# '/m/' or '-m-' or ' b ' (white space runs) or '-b-', then the year.
DATE_SHAPE = (r"(?U)^[0-9]{1,2}(?:/[0-9]{1,2}/|-[0-9]{1,2}-|\s+[A-Za-z]{3}\s+|-[A-Za-z]{3}-)"
              r"(?:[0-9]{4}|[0-9]{2})$")
DATE_SEPARATORS = r"(?U)[/\s-]+"
DATE_LEAD = r"(?U)^\s*[0-9]"
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"


def sql_string(s: str | None) -> str:
    """A Spark SQL string literal holding exactly ``s`` (NULL for None)."""
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_of(c: str) -> str:
    """SQL text of an input: a column name or an SQL expression."""
    if isinstance(c, Column):
        raise TypeError("pass a column name or SQL expression text")
    return c


def strip_ws_sql(x: str) -> str:
    return f"regexp_replace({sql_of(x)}, {sql_string(OUTER_WHITE_SPACE)}, '')"


def strip_ws(x: str) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.expr(strip_ws_sql(x))


def parse_date_sql(x: str) -> str:
    x = sql_of(x)
    t = strip_ws_sql(x)
    parts = f"split({t}, {sql_string(DATE_SEPARATORS)})"
    months = ", ".join(f"'{m}', {i + 1}" for i, m in enumerate(MONTH_ABBREVIATIONS))
    day = f"try_cast(try_element_at({parts}, 1) AS INT)"
    month_text = f"try_element_at({parts}, 2)"
    month = f"coalesce(try_cast({month_text} AS INT), try_element_at(map({months}), lower({month_text})))"
    year_text = f"try_element_at({parts}, 3)"
    y = f"try_cast({year_text} AS INT)"
    year = (f"CASE WHEN length({year_text}) = 2 THEN CASE WHEN {y} >= {TWO_DIGIT_YEAR_PIVOT} THEN {y} + 1900 "
            f"ELSE {y} + 2000 END ELSE {y} END")
    return (f"CASE WHEN {x} RLIKE {sql_string(DATE_LEAD)} AND {t} RLIKE {sql_string(DATE_SHAPE)} "
            f"AND {year} >= 1 THEN try_to_date(format_string('%04d-%02d-%02d', {year}, {month}, {day}), "
            f"'yyyy-MM-dd') END")


def parse_date(x: str) -> Column:
    """Parse a day-first statement date; NULL when no format matches.

    Formats, first match wins after trimming: d/m/Y, d-m-Y, d/m/y, d-m-y,
    'd b Y', 'd b y' (one or more spaces), d-b-Y, d-b-y. Day and month have one
    or two digits, Y four digits, y two digits (69-99 mean 19xx, 00-68 mean
    20xx), b an English month abbreviation in any case. Impossible calendar
    dates give NULL.

    One regular-expression test of the whole shape, then one split into
    day, month and year; texts that do not start with a digit are rejected
    before the shape test runs.
    """
    return F.expr(parse_date_sql(x))


def parse_amount_sql(x: str) -> str:
    digits = f"regexp_replace(coalesce({sql_of(x)}, ''), '[^0-9.]', '')"
    number = sql_string(r"^[0-9]*\.?[0-9]*$")
    return (f"coalesce(try_cast(round(try_cast(CASE WHEN {digits} RLIKE {number} AND {digits} RLIKE '[0-9]' "
            f"THEN {digits} END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))")


def parse_amount(x: str) -> Column:
    """Parse a printed amount into a non-negative DECIMAL(18,2).

    Only digits and dots are kept, so signs, grouping commas, currency marks
    and 'Cr'/'Dr' suffixes are lost. An empty result, NULL, or text that is not
    a number (two dots, a lone dot) gives 0; otherwise the value is rounded
    half up to two decimals.
    """
    return F.expr(parse_amount_sql(x))


def to_money(c: Column | str) -> Column:
    """A stored amount (double or decimal) as DECIMAL(18,2)."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("decimal(18,2)")
