"""Decoder of text-based statement PDFs: positioned words and ruled-table cells.

Reads bodies whose page streams are uncompressed. A string is shown by
``x y Tm (text) Tj``, in UTF-8, where a backslash protects the next byte; tables, their
rows and their cells are enclosed by ``/Table BMC``, ``/TR BMC`` and ``/TD BMC``, each up
to its own ``EMC``. For other PDFs, pass a decoder of your own to
:func:`~ledgerlens.sources.files.decode_files`.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# A string is matched whole, so marks that its text spells out are not taken for marks.
TOKEN = re.compile(rb"/MediaBox\s*\[\s*\S+\s+\S+\s+\S+\s+(?P<height>[-+.\d]+)\s*\]"
                   rb"|(?P<x>[-+.\d]+)\s+(?P<y>[-+.\d]+)\s+Tm\s*\((?P<text>(?:[^\\)]|\\.)*+)\)\s*Tj"
                   rb"|/(?P<mark>\w+)\s+BMC\b|\b(?P<end>EMC)\b", re.DOTALL)


class Page(NamedTuple):
    """One page: all its strings joined by spaces, the words outside tables with their place
    in points from the top left, and the tables as rows of cell texts."""

    text: str
    words: list[tuple[str, float, float]]
    tables: list[list[list[str]]]


def read_pdf(body: bytes) -> list[Page]:
    """Pages of a statement in file order; ValueError for a body that was cut off.

    A cell's strings are its lines, joined by newlines. A page without text, such as a
    scan, has neither words nor tables.
    """
    if b"%%EOF" not in body:
        raise ValueError("the file ends too early")
    pages: list[tuple[float, list[str], Page]] = []
    open_marks: list[str] = []
    for token in TOKEN.finditer(body):
        if token["height"]:
            pages.append((float(token["height"]), [], Page("", [], [])))
            open_marks.clear()
            continue
        if not pages:
            continue
        height, strings, page = pages[-1]
        if token["end"]:
            if open_marks:
                open_marks.pop()
        elif token["mark"]:
            mark = token["mark"].decode()
            open_marks.append(mark)
            if mark == "Table":
                page.tables.append([])
            elif mark == "TR" and page.tables:
                page.tables[-1].append([])
            elif mark == "TD" and page.tables and page.tables[-1]:
                page.tables[-1][-1].append(None)
        else:
            text = re.sub(rb"\\(.)", rb"\1", token["text"], flags=re.DOTALL).decode("utf-8", "replace")
            strings.append(text)
            if "Table" not in open_marks:
                page.words.append((text, float(token["x"]), round(height - float(token["y"]), 1)))
            elif "TD" in open_marks and page.tables[-1] and page.tables[-1][-1]:
                row = page.tables[-1][-1]
                row[-1] = text if row[-1] is None else f"{row[-1]}\n{text}"
    return [Page(" ".join(strings), page.words, [[[cell or "" for cell in row] for row in table] for table in page.tables])
            for _, strings, page in pages]
