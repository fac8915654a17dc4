"""Finds personal data in texts.

Regular expressions propose spans, checksums (Luhn for payment cards, mod 97 for
bank accounts) and range checks confirm them, and words nearby adjust each
span's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far around a span, in characters, context words count.
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.35

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Kind(NamedTuple):
    """A kind of personal data: its score before context, and words that make it likelier."""

    name: str
    score: float
    context: re.Pattern


def _context(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.ASCII | re.IGNORECASE)


#: In the order in which spans are listed. The first four need no context.
KINDS = (
    Kind("email", 0.9, _context("e-?mail|contact|write|reply")),
    Kind("ip", 0.6, _context("ip|address|host|server|login")),
    Kind("card", 0.8, _context("card|visa|mastercard|credit|payment")),
    Kind("phone", 0.6, _context("phone|tel|call|mobile|fax")),
    Kind("iban", 0.8, _context("iban|bank|account")),
    Kind("national_id", 0.3, _context("ssn|social security|national id|tax id")),
)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


# Possessive quantifiers keep each search linear in the length of the text.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
#: Characters of an international bank account number by country, from the public registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TN": 24,
    "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
_ACCOUNT = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


def _proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of every confirmed span, by kind, then start."""
    for start, end in _emails(text):
        yield 0, start, end
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            yield 1, *m.span()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield 2, *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield 3, *m.span()
    for country in _IBAN.finditer(text):
        length = IBAN_LENGTHS.get(country[1])
        m = length and _ACCOUNT[length].match(text, country.start())
        if m and mod_97(m[0].replace(" ", "")):
            yield 4, *m.span()
    for m in _NATIONAL_ID.finditer(text):
        yield 5, *m.span()


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all proposals, in characters, end exclusive."""
    found = []
    for kind, start, end in _proposals(text):
        near = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
        bonus = CONTEXT_BONUS if any(map(KINDS[kind].context.search, near)) else 0.0
        found.append((KINDS[kind].name, start, end, min(1.0, KINDS[kind].score + bonus)))
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """The personal data of each whole text.

    Returns ``doc_id`` and ``found``, an array of (kind, start, end, score)
    ordered by kind as in ``KINDS``, then start; positions count characters. One
    row comes back per input row, repeated rows and null ids included. A null or
    empty text has an empty array. Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [dict(zip(("kind", "start", "end", "score"), x, strict=True)) for x in personal_spans(text.as_py() or "") if x[3] >= min_score]
                for text in batch.column(1)
            ]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(kind))], ["doc_id", "found"])

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(scan, f"doc_id {id_type}, found array<struct<kind string, start long, end long, score double>>")
