"""Matching rules as data.

Two presets exist. ``AS_WRITTEN`` reproduces the established fleet pipeline
exactly, quirks included, and is the default everywhere. ``CORRECTED`` fixes the
known defects: compound model names are rewritten only as whole tokens and keep
their own keys, fuel keywords ignore accents and match ``EV``/``alcool`` as
whole words, and alias targets are normalised so hyphenated brands meet the
catalog.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

# Raw brand prefixes that mark an imported vehicle; the brand is then the first
# word after the slash.
IMPORT_MARKERS = ("I", "IMP", "IMPORT")

# Leading words that form a two-word model key with the word that follows them.
TWO_TOKEN_LEADS = ("GRAND", "NEW", "GREAT", "PT")

# Ordered compound-name rewrites of the established pipeline: each pass replaces
# any of its texts with one key, anywhere in the normalised string.
COMPOUND_PASSES_AS_WRITTEN = (
    (("CR V", "HR V", "WR V", "ZR V"), "CRV"),
    (("T CROSS", "HB 20"), "TCROSS"),
)

# Whole-token compound rewrites of the corrected rules: each name keeps its key.
COMPOUND_TOKENS_CORRECTED = (
    ("CR V", "CRV"),
    ("HR V", "HRV"),
    ("WR V", "WRV"),
    ("ZR V", "ZRV"),
    ("T CROSS", "TCROSS"),
    ("HB 20", "HB20"),
)


@dataclass(frozen=True)
class Keyword:
    """A fuel keyword: matched as a substring, or as a whole word."""

    text: str
    whole_word: bool = False


# Fuel labels in priority order; the first rule with a matching keyword wins.
FUEL_RULES_AS_WRITTEN = (
    ("Diesel", (Keyword("diesel"), Keyword("tdi"), Keyword("crdi"), Keyword("dci"))),
    ("Eletrico", (Keyword("eletric"), Keyword("100%"))),
    ("Hibrido", (Keyword("hybrid"), Keyword("hibrid"))),
    ("Flex", (Keyword("flex"),)),
    ("Gasolina", (Keyword("gasolina"), Keyword("gas."))),
    ("Alcool", (Keyword("etanol"),)),
)

FUEL_RULES_CORRECTED = (
    ("Diesel", (Keyword("diesel"), Keyword("tdi"), Keyword("crdi"), Keyword("dci"))),
    ("Eletrico", (Keyword("eletric"), Keyword("ev", whole_word=True), Keyword("100%"))),
    ("Hibrido", (Keyword("hybrid"), Keyword("hibrid"))),
    ("Flex", (Keyword("flex"),)),
    ("Gasolina", (Keyword("gasolina"), Keyword("gas."))),
    ("Alcool", (Keyword("alcool", whole_word=True), Keyword("etanol"))),
)


@dataclass(frozen=True)
class RuleSet:
    """Everything that differs between the two presets."""

    name: str
    whole_token_compounds: bool
    fuel_rules: tuple
    unaccent_fuel_text: bool
    normalize_alias_targets: bool


AS_WRITTEN = RuleSet(
    name="as_written",
    whole_token_compounds=False,
    fuel_rules=FUEL_RULES_AS_WRITTEN,
    unaccent_fuel_text=False,
    normalize_alias_targets=False,
)

CORRECTED = RuleSet(
    name="corrected",
    whole_token_compounds=True,
    fuel_rules=FUEL_RULES_CORRECTED,
    unaccent_fuel_text=True,
    normalize_alias_targets=True,
)

PRESETS = {AS_WRITTEN.name: AS_WRITTEN, CORRECTED.name: CORRECTED}


def preset(rules: RuleSet | str | None) -> RuleSet:
    """Resolve a preset given by name or object; None means ``AS_WRITTEN``."""
    if rules is None:
        return AS_WRITTEN
    if isinstance(rules, RuleSet):
        return rules
    return PRESETS[rules]


def _accent_pairs() -> tuple[str, str]:
    """Latin letters with diacritics and their plain A-Z/a-z base letters.

    Built by rule from Unicode decompositions over Latin-1 Supplement, Latin
    Extended-A/B and Latin Extended Additional: a letter qualifies when its canonical decomposition is one
    ASCII letter followed only by combining marks.
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base, marks = decomposed[0], decomposed[1:]
        if (
            len(decomposed) > 1
            and base.isascii()
            and base.isalpha()
            and all(unicodedata.combining(m) for m in marks)
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED_LETTERS, PLAIN_LETTERS = _accent_pairs()

# Unicode White_Space characters, as a regex character class usable by both
# Java regexes (Spark) and RE2 (DuckDB).
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
