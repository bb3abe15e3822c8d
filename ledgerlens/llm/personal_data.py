"""Find personal data by expanding anchors with small local parsers."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.common import map_texts

KINDS = ("email", "ip", "card", "phone", "url", "account")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]+){3}")
RUN = re.compile(r"[0-9]+")
LETTERS = re.compile(r"[A-Za-z]*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
URL = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
ADDRESS = re.compile(r"://[^\s<>\"']*[^\s<>\"'.,;:!?)\]}]")
ACCOUNT = re.compile(r"[A-Za-z]*[\x20:=#.]{1,4}(?:(?:no|number|nr)[\x20:=#.]{1,4})?([A-Za-z]{0,4}[0-9](?:[\x20-]?[A-Za-z0-9]*[0-9])+)", re.I)
# Words after which an account or identity number is expected.
CUES = ("account", "acct", "iban", "passport", "ssn", "customer id")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """Where anything of interest can begin: signs, digits and identifier cues."""
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        found.add_word(sign, (len(sign), "digit" if sign.isdigit() else sign))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, (len(form), "cue"))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in ``text``, by start, then kind.

    Each kind is read from left to right without overlaps: what a parser has taken,
    valid or not, isn't read again for that kind.
    """
    found, past = [], dict.fromkeys(KINDS, 0)

    def take(kind, match, start, valid):
        past[kind] = match.end()
        if valid(match[0]):
            found.append((start, match.end(), kind))

    digits = lambda s: re.sub(r"[^0-9]", "", s)
    for last, (length, anchor) in anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= past["ip"]:
                if m := IP.match(text, at):
                    take("ip", m, at, lambda s: all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in s.split(".")))
                else:  # nor can an address begin later in this run of digits
                    past["ip"] = RUN.match(text, at).end()
            if at >= past["card"] and (m := CARD.match(text, at)):
                take("card", m, at, lambda s: 12 <= len(digits(s)) <= 19 and passes_luhn(digits(s)))
        elif anchor == "+":
            if at >= past["phone"] and (m := PHONE.match(text, at)):
                take("phone", m, at, lambda s: 9 <= len(digits(s)) <= 15)
        elif anchor == "@":
            start = at
            while start > past["email"] and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", m, start, bool)
        elif anchor == "://":
            scheme = URL.search(text, max(past["url"], at - 16), at)
            if scheme and (m := ADDRESS.match(text, at)):
                take("url", m, scheme.start(), bool)
        elif at >= past["account"]:
            m = ACCOUNT.match(text, last + 1)
            # Without a number after this run of letters, cues later in the run have none either.
            past["account"] = m.end() if m else LETTERS.match(text, last + 1).end()
            if m and 6 <= len(digits(m[1])) <= 34:
                found.append((m.start(1), m.end(1), "account"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans, an array of (start, end, kind) in characters, for every document.

    Kinds: email, ip, card and phone numbers, url, and account numbers after a cue
    such as 'account' or 'IBAN'. A null or empty text has no spans. Repeated rows
    give repeated results.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def read(batches):
        for batch in batches:
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").transform(
        map_texts, read, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")
