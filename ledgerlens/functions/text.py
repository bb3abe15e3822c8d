"""Merchant names derived from narrations, and letter-run title casing.

Builders take a column name or SQL expression text and return one Spark SQL
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import sql_of, sql_string, strip_ws_sql

# A run of cased letters, or a run of anything else.
LETTER_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"

# Report-side merchant patterns, case-insensitive, tried in this order:
# a leading UPI payee, a POS merchant anywhere, a NEFT/IMPS/RTGS payee anywhere.
REPORT_UPI = r"(?i)^UPI-([A-Z0-9 &']+?)(?:-[A-Z0-9@]{4,}|-[0-9]|$)"
REPORT_POS = r"(?i)POS\s+([A-Z][A-Z0-9 &']+)"
REPORT_TRANSFER = r"(?i)(?:NEFT|IMPS|RTGS)[-/: ]+\S+[-/: ]+([A-Z][A-Z0-9 ]+)"
REPORT_MERCHANT_MAX_CHARS = 40

# Warehouse-side merchant patterns, applied to the upper-cased narration and
# all anchored at the start.
WAREHOUSE_UPI = r"^UPI-([A-Z0-9 &']+?)-"
WAREHOUSE_POS = r"^POS\s+([A-Z][A-Z0-9 &']+)"
WAREHOUSE_TRANSFER = r"^(?:NEFT|IMPS|RTGS)[-/ :]+\S+[-/ :]+([A-Z][A-Z0-9 ]+)"


def title_case_sql(x: str) -> str:
    x = sql_of(x)
    return (f"CASE WHEN {x} IS NOT NULL THEN array_join(transform(regexp_extract_all({x}, "
            f"{sql_string(LETTER_RUNS)}, 1), p -> concat(upper(substring(p, 1, 1)), lower(substring(p, 2)))), '') END")


def title_case(x: str) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest."""
    return F.expr(title_case_sql(x))


def _first_capture(text: str, *patterns: str) -> str:
    return "coalesce(" + ", ".join(f"nullif(regexp_extract({text}, {sql_string(p)}, 1), '')"
                                   for p in patterns) + ")"


def merchant_report_sql(narration: str) -> str:
    s = strip_ws_sql(narration)
    name = _first_capture(s, REPORT_UPI, REPORT_POS, REPORT_TRANSFER)
    n = REPORT_MERCHANT_MAX_CHARS
    return (f"CASE WHEN {name} IS NOT NULL THEN substring({title_case_sql(strip_ws_sql(name))}, 1, {n}) "
            f"ELSE substring({s}, 1, {n}) END")


def merchant_report(narration: str) -> Column:
    """Merchant name as the statement report shows it.

    The first matching payee pattern gives the name, trimmed, title-cased and
    cut to 40 characters; without a match the stripped narration's first 40
    characters are used unchanged.
    """
    return F.expr(merchant_report_sql(narration))


def merchant_warehouse_sql(narration: str) -> str:
    u = f"upper({sql_of(narration)})"
    name = _first_capture(u, WAREHOUSE_UPI, WAREHOUSE_POS, WAREHOUSE_TRANSFER)
    return title_case_sql(f"coalesce({name}, {u})")


def merchant_warehouse(narration: str) -> Column:
    """Merchant name as the warehouse stores it.

    Patterns run on the upper-cased, untrimmed narration; the fallback is the
    whole narration. The result is title-cased, never trimmed or cut.
    """
    return F.expr(merchant_warehouse_sql(narration))
