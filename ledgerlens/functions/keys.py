"""Surrogate keys: lower-case hex MD5 of field texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def _text(c: Column, kind: str) -> Column:
    if kind == "money":
        c = c.try_cast("decimal(18,2)").cast("string")
    elif kind == "date":
        c = F.date_format(c, "yyyy-MM-dd")
    return F.coalesce(c.cast("string"), F.lit(""))


def surrogate_key(*fields: tuple[Column, str]) -> Column:
    """MD5 of the fields' texts joined by '|', NULL as ''.

    Each field is ``(column, kind)`` with kind 'text', 'date' (yyyy-MM-dd) or
    'money' (two decimals, no grouping).
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[_text(c, k) for c, k in fields]))


def transaction_id(account_id: Column, txn_date: Column, narration: Column,
                   debit: Column, credit: Column) -> Column:
    """Stable transaction id: account, date, untrimmed narration, debit, credit."""
    return surrogate_key((account_id, "text"), (txn_date, "date"), (narration, "text"),
                         (debit, "money"), (credit, "money"))


def name_key(c: Column) -> Column:
    """Dimension key of a name (merchant or category); NULL hashes as ''."""
    return F.md5(F.coalesce(c, F.lit("")))
