"""Free-text keys: normalisation, brand/model split and the model key.

Every function maps Columns to a Column with built-in Spark expressions only, so
the work stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.rules import (
    ACCENTED_LETTERS,
    COMPOUND_PASSES_AS_WRITTEN,
    COMPOUND_TOKENS_CORRECTED,
    IMPORT_MARKERS,
    PLAIN_LETTERS,
    TWO_TOKEN_LEADS,
    WHITE_SPACE_CLASS,
    RuleSet,
    preset,
)


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unaccent(c: Column | str) -> Column:
    """Replace Latin letters with diacritics by their base letter; drop
    combining marks. Other characters are unchanged; NULL stays NULL."""
    c = as_column(c)
    return F.regexp_replace(
        F.translate(c, ACCENTED_LETTERS, PLAIN_LETTERS), r"\p{Mn}+", ""
    )


def normalize_text(c: Column | str) -> Column:
    """Join key of free text: no accents, upper case, and every run of
    characters outside A-Z/0-9 collapsed to one space, trimmed.

    Idempotent; text without letters or digits gives ''; NULL stays NULL.
    """
    squeezed = F.regexp_replace(F.upper(unaccent(c)), "[^A-Z0-9]+", " ")
    return F.trim(squeezed)


def strip_white_space(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; '' becomes NULL."""
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z"
    return F.nullif(F.regexp_replace(as_column(c), pattern, ""), F.lit(""))


def split_brand_model(c: Column | str) -> tuple[Column, Column]:
    """Normalised text before and after the first '/'.

    Without a slash both halves are the whole normalised value.
    """
    c = as_column(c)
    before = F.substring_index(c, "/", 1)
    # instr is 0 without a slash, so the remainder is then the whole string.
    after = F.substring(c, F.instr(c, "/") + 1, F.lit(2147483647))
    return normalize_text(before), normalize_text(after)


def resolve_import_prefix(prefix: Column | str, rest: Column | str) -> tuple[Column, Column]:
    """Raw brand and normalised model from the two halves of a brand/model text.

    After an import marker the brand is the first word of the remainder and the
    model is what follows its first space (NULL when nothing follows).
    """
    prefix, rest = as_column(prefix), as_column(rest)
    imported = prefix.isin(*IMPORT_MARKERS)
    space = F.instr(rest, " ")
    brand = F.when(imported, F.substring_index(rest, " ", 1)).otherwise(prefix)
    model = F.when(
        imported,
        F.when(space > 0, F.substring(rest, space + 1, F.lit(2147483647))),
    ).otherwise(rest)
    return brand, model


def _java_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def rewrite_compounds(c: Column | str, rules: RuleSet | str | None = None, *, normalized: bool = False) -> Column:
    """Compound model names rewritten to one token, after normalisation.

    As written: any occurrence of CR V/HR V/WR V/ZR V becomes CRV, then any of
    T CROSS/HB 20 becomes TCROSS, inside longer tokens too. Corrected: each
    name becomes its own key, and only as whole space-bounded tokens.
    """
    rules = preset(rules)
    text = as_column(c) if normalized else normalize_text(c)
    if not rules.whole_token_compounds:
        for sources, target in COMPOUND_PASSES_AS_WRITTEN:
            pattern = "|".join(_java_quote(s) for s in sources)
            text = F.regexp_replace(text, pattern, target)
        return text
    for source, target in COMPOUND_TOKENS_CORRECTED:
        pattern = f"(?<![^ ]){_java_quote(source)}(?![^ ])"
        text = F.regexp_replace(text, pattern, target)
    return text


def model_key_pattern() -> str:
    """Matches the model key at the start of a rewritten name."""
    leads = "|".join(TWO_TOKEN_LEADS)
    # A lead word, a space and a second word of 3+ characters not starting
    # with a digit; otherwise just the first word.
    return f"^(?:(?:{leads}) [^0-9 ][^ ]{{2,}}|[^ ]*)"


def model_base(c: Column | str, rules: RuleSet | str | None = None, *, normalized: bool = False) -> Column:
    """One- or two-token model key shared by fleet and catalog.

    The first word of the rewritten name, or its first two words when the first
    is a two-word lead (GRAND, NEW, GREAT, PT) and the second is longer than two
    characters and does not start with a digit. One regex over the rewritten
    name, so the name is referenced once.
    """
    rewritten = rewrite_compounds(c, rules, normalized=normalized)
    return F.regexp_extract(rewritten, model_key_pattern(), 0)
