"""Finds secrets in texts through an inverted index of trigrams.

Each rule is a regular expression. A text can only match if it holds certain
trigrams, so a Boolean query over trigrams is derived from the expression. The
postings of the trigrams that rules ask for are intersected, and a rule then
runs only over its candidates. A rule without a mandatory trigram runs over
every text. All of it is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as regex_tree
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: Secrets that start at the same place are listed in this order.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("github", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: A query is a conjunction of clauses, a clause a choice of trigram sets.
Query = list[frozenset[frozenset[str]]]
_MOST_STRINGS = 16


def _clause(strings: set[str]) -> Query:
    choices = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
    return [] if frozenset() in choices else [choices]


def _strings(op, value) -> tuple[set[str] | None, Query]:
    """The strings one part of an expression can match, or None if they are
    many; and the query of what it must hold besides."""
    kind = str(op)
    if kind == "LITERAL":
        return {chr(value).lower()}, []
    if kind == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}, []
    if kind == "SUBPATTERN":
        return _derive(value[-1])
    if kind == "BRANCH":
        parts = [_derive(part)[0] for part in value[1]]
        return (None if None in parts else set().union(*parts)), []
    if kind == "MAX_REPEAT":
        least, most, part = value
        strings, query = _derive(part)
        if (least, most) == (0, 1):
            return (None if strings is None else strings | {""}), []
        return None, query + _clause(strings or {""}) if least else []
    return None, []


def _derive(tree) -> tuple[set[str] | None, Query]:
    """As ``_strings``, for a sequence of parts."""
    run, query, few = {""}, [], True
    for op, value in tree:
        strings, more = _strings(op, value)
        query += more
        joined = {a + b for a, b in product(run, strings or ())}
        if strings is None or len(joined) > _MOST_STRINGS:
            query += _clause(run)
            run, few = strings or {""}, False
        else:
            run = joined
    return (run, query) if few else (None, query + _clause(run))


def trigram_query(pattern: str) -> Query:
    """What trigrams a lower-cased text must hold for ``pattern`` to match."""
    strings, query = _derive(regex_tree.parse(pattern))
    return query + _clause(strings or {""})


def trigram_postings(docs: DataFrame, grams: Sequence[str]) -> DataFrame:
    """The inverted index: one row (``gram``, ``doc_id``) for each of ``grams``
    that a document's lower-cased text holds."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.col("text").contains(g), F.lit(g)) for g in grams)))
    return lowered.select("doc_id", F.explode(held).alias("gram"))


def rule_candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Intersects postings: ``doc_id`` and ``rules``, the kinds whose trigram query it meets."""

    def met(query: Query) -> Column:
        clauses = ([reduce(and_, (F.array_contains("grams", g) for g in sorted(c))) for c in clause] for clause in query)
        return reduce(and_, (reduce(or_, choices) for choices in clauses))

    kinds = F.array_compact(F.array(*(F.when(met(trigram_query(r.pattern)), F.lit(r.kind)) for r in rules)))
    found = postings.groupBy("doc_id").agg(F.collect_set("gram").alias("grams")).select("doc_id", kinds.alias("rules"))
    return found.where(F.size("rules") > 0)


def _spans(order: int, rule: Rule) -> Column:
    """(start, order, kind, end) of a rule's secrets in ``text``: the lengths of
    the matches and of the pieces between them add up to positions."""
    pieces = F.transform(F.split("text", rule.pattern, -1), F.length)
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    steps = F.arrays_zip(pieces.alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(begin.cast("long").alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.cast("long").alias("end"))
        secret = F.length(F.regexp_extract(step["match"], rule.pattern, rule.group)) >= rule.min_chars
        return F.struct(end.alias("at"), F.when(secret, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(steps, start, add, lambda done: done["spans"])


_SPANS = "array<struct<start: bigint, order: int, kind: string, end: bigint>>"


def with_secrets(docs: DataFrame, id_col: str, text_col: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``text`` and ``found``, its secrets."""
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    grams = sorted({g for r in indexed for clause in trigram_query(r.pattern) for choice in clause for g in choice})
    candidates = rule_candidates(trigram_postings(packed.select("doc_id", "text"), grams), indexed)
    joined = packed.join(candidates.withColumnRenamed("doc_id", "found_id"), F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    none = F.array().cast(_SPANS)
    parts = []
    for order, rule in enumerate(rules):
        tried = F.array_contains("rules", rule.kind) if rule in indexed else F.lit(True)
        parts.append(F.when(tried & F.col("text").rlike(rule.pattern), _spans(order, rule)).otherwise(none))
    found = F.transform(F.array_sort(F.concat(*parts)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return joined.select("row", "doc_id", "text", found.alias("found"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets of each whole text.

    Returns ``doc_id`` and ``found``, an array of (kind, start, end) ordered by
    start, then by the order of ``rules``; positions count characters. One row
    comes back per input row, repeated rows and null ids included. A null or
    empty text has an empty array. Other columns are not read.
    """
    return with_secrets(docs.select(id_col, text_col), id_col, text_col, rules).select("doc_id", "found")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; secrets
    that overlap become one mask. Null texts stay null."""
    scanned = with_secrets(docs, id_col, text_col)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def piece(begin: Column, length: Column) -> Column:
        return F.substring(F.col("text"), (begin + 1).cast("int"), length.cast("int"))

    def cut(done: Column, span: Column) -> Column:
        text = F.concat(done["text"], piece(done["at"], span["start"] - done["at"]), F.lit(mask))
        text = F.when(span["start"] >= done["at"], text).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    masked = F.aggregate("found", start, cut, lambda done: F.concat(done["text"], piece(done["at"], F.length("text"))))
    masked = F.when(F.size("found") > 0, masked).otherwise(F.col("row")[text_col])
    return scanned.select(*(masked.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
