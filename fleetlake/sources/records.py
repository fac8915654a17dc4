"""Where the records of a dump text end.

A record ends with its line, unless a quoted field is still open there. Whether
one is depends only on the line and on whether a field was open before it, so
lines are looked at once, however long a field grows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

# Closed fields and separators, then a field that a quote opens and nothing
# closes. A field that goes on behind its closing quote is plain text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_OPENS = rf'(?:{_QUOTED}"(?=;)|{_QUOTED}"(?!;)[^;]*+|;|(?<![^;])[^";][^;]*+)*+{_QUOTED}'
_FROM_START = re.compile(_OPENS)
_FROM_INSIDE = re.compile(rf'[^"]*+(?:""[^"]*+)*+(?:"(?=;){_OPENS})?')


def field_stays_open(line: str, was_open: bool) -> bool:
    """Whether a quoted field is open behind ``line``, given whether one was before it."""
    if '"' not in line:
        return was_open
    return bool((_FROM_INSIDE if was_open else _FROM_START).fullmatch(line))


def split_records(lines: Iterable[str]) -> Iterator[str]:
    """Records of a dump text, without their line ends. A line break inside a
    quoted field belongs to the field; a field that never closes takes the
    rest of the text."""
    parts: list[str] = []
    is_open = False
    for line in lines:
        parts.append(line)
        is_open = field_stays_open(line, is_open)
        if not is_open:
            yield without_line_end("".join(parts))
            parts = []
    if parts:
        yield without_line_end("".join(parts))


def without_line_end(record: str) -> str:
    return record.removesuffix("\n").removesuffix("\r")
