"""Typed values from text: year, quantity, and specs read from version names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.rules import RuleSet, preset
from fleetlake.functions.text import as_column, unaccent

YEAR_MIN = 1900
YEAR_MAX = 2027


def parse_year(c: Column | str, lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """Integer year when the text is only ASCII digits and lies in [lo, hi].

    Anything else, including values too large for 32 bits, gives NULL.
    """
    c = as_column(c)
    value = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
    return F.when(value.between(lo, hi), value).cast("int")


def parse_quantity(c: Column | str) -> Column:
    """Whole vehicle count from text such as ' 7.0', halves away from zero.

    Surrounding spaces are removed and '' gives NULL. Only a plain decimal
    (optional sign, digits, optional '.' and digits) is accepted; other text
    gives NULL rather than an error. Rounding looks at the first fractional
    digit only, so it is exact for any number of fractional digits.
    """
    s = F.trim(as_column(c))
    plain = s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    whole = F.substring_index(s, ".", 1).try_cast("long")
    first_fraction = F.substring(F.substring_index(s, ".", -1), 1, 1)
    round_up = (F.instr(s, ".") > 0) & (first_fraction >= F.lit("5"))
    negative = F.startswith(s, F.lit("-"))
    away = F.when(negative, F.try_subtract(whole, F.lit(1))).otherwise(F.try_add(whole, F.lit(1)))
    return F.when(plain, F.when(round_up, away).otherwise(whole)).cast("long")


def extract_engine(c: Column | str) -> Column:
    """First digit-dot-digit run of the raw version name, as text; no left
    anchor, so '10.5' gives '0.5'."""
    return F.regexp_substr(as_column(c), F.lit(r"[0-9]\.[0-9]"))


def extract_power(c: Column | str) -> Column:
    """Power in metric hp: the 2-3 digits of the leftmost '<digits> cv' match,
    case-insensitive, optional white space before 'cv'."""
    digits = F.regexp_extract(as_column(c), r"(?i)([0-9]{2,3})[ \t\n\x0B\f\r]*cv", 1)
    return F.nullif(digits, F.lit("")).cast("int")


def _keyword_pattern(keyword) -> str:
    text = "".join("\\" + ch if not ch.isalnum() else ch for ch in keyword.text)
    if keyword.whole_word:
        return rf"(^|[^\p{{L}}\p{{Nd}}_]){text}([^\p{{L}}\p{{Nd}}_]|\z)"
    return text


def fuel_patterns(rules: RuleSet | str | None = None) -> list[tuple[str, str]]:
    """(label, Java regex) per fuel rule, in priority order."""
    rules = preset(rules)
    return [
        (label, "(?i)" + "|".join(_keyword_pattern(k) for k in keywords))
        for label, keywords in rules.fuel_rules
    ]


def classify_fuel(c: Column | str, rules: RuleSet | str | None = None) -> Column:
    """Fuel label of a version name: the first rule with a keyword found in the
    text, ignoring ASCII case; NULL when none matches. The corrected rules strip
    accents first and match 'ev' and 'alcool' as whole words."""
    rules = preset(rules)
    text = as_column(c)
    if rules.unaccent_fuel_text:
        text = unaccent(text)
    label = None
    for name, pattern in fuel_patterns(rules):
        hit = text.rlike(pattern)
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
    return label
