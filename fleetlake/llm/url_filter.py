"""Judges URLs by allow and block rules, and those that no rule fits by how
they are written.

Two variable-order character models are learned from the URLs that the rules
accept and reject. A URL's score is the log-likelihood difference of the two
models per character; URLs below a limit found on other ruled URLs are
blocked. Everything is built from Spark's own functions. The models become one
table over all strings of three symbols, whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.sources.storage import stored

SYMBOLS = 32
#: A character is predicted from at most ``ORDER - 1`` before it.
ORDER = 3
#: One in this many ruled URLs sets the limit instead of teaching the models.
CALIBRATION_FOLDS = 4


class Rule(NamedTuple):
    """Fits a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url)))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), capitals, capitals.lower())
    path = F.regexp_extract(rest, "^[^/?#]*+([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _by_rule(rules: Sequence[Rule], value) -> Column:
    """``value`` of the longest rule that fits columns ``host`` and ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), "host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _windows(url: str) -> Column:
    """Each character of a URL with the ones before it, as one number.

    A URL is lower-cased; runs of digits count as one symbol, and so do all
    characters but a-z, ``/``, ``.`` and ``-``. Each symbol is written as a
    character whose last five bits no other symbol has.
    """
    text = F.regexp_replace(F.regexp_replace(F.lower(url), "[0-9]+", "`"), "[^a-z`/.-]", "_")
    text = F.concat(F.lit("^" * (ORDER - 1)), F.translate(text, "/.-", "[\\]"))
    symbols = F.transform(F.split(text, ""), lambda c: F.ascii(c).bitwiseAND(SYMBOLS - 1))
    count = F.size(symbols) - (ORDER - 1)
    windows = F.slice(symbols, 1, count)
    for k in range(1, ORDER):
        windows = F.zip_with(windows, F.slice(symbols, k + 1, count), lambda before, symbol: before * SYMBOLS + symbol)
    return windows


def _log_ratios(ruled: DataFrame) -> DataFrame:
    """Log-likelihood ratio of accepted to rejected URLs for a symbol after up
    to ``ORDER - 1`` others, for every string of ``ORDER`` symbols.

    A context's estimate leans on that of the context without its first
    symbol, the more so the more kinds of symbols have followed it.
    """
    spark = ruled.sparkSession
    kinds = ("accepted", "rejected")
    seen = ruled.select("ruled", F.explode("windows").alias("gram")).groupBy("gram")
    seen = stored(seen.agg(*(F.count_if(F.col("ruled") == v).alias(k) for v, k in zip(("allow", "block"), kinds, strict=True))), "url_grams")
    shorter = spark.range(1).select(F.col("id").alias("suffix"), *(F.lit(1 / SYMBOLS).alias(f"shorter_{k}") for k in kinds))
    for order in range(1, ORDER + 1):
        size = SYMBOLS**order
        counts = seen.groupBy(F.col("gram") % size).agg(*(F.sum(k).alias(k) for k in kinds)).toDF("id", *kinds)
        grams = spark.range(size).join(counts, "id", "left").fillna(0)
        grams = grams.withColumn("suffix", F.col("id") % (size // SYMBOLS)).join(shorter, "suffix")
        context = Window.partitionBy(F.floor(F.col("id") / SYMBOLS))

        def smoothed(kind: str) -> Column:
            followed = F.count_if(F.col(kind) > 0).over(context)
            total = F.sum(kind).over(context) + followed
            short = F.col(f"shorter_{kind}")
            return F.when(total > 0, (F.col(kind) + followed * short) / total).otherwise(short)

        shorter = grams.select(F.col("id").alias("suffix"), *(smoothed(k).alias(f"shorter_{k}") for k in kinds))
    ratio = F.log(F.col("shorter_accepted") / F.col("shorter_rejected"))
    return shorter.select(F.col("suffix").alias("gram"), ratio.alias("ratio"))


def _scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``row`` and ``score``, the mean ratio of its windows, for each of ``urls``.
    A URL's windows meet again within their task, so one row per URL is shuffled."""
    grams = urls.select("row", F.explode("windows").alias("gram"))
    # The table of ratios has SYMBOLS ** ORDER rows, whatever the data.
    return grams.join(F.broadcast(ratios), "gram").groupBy("row").agg(F.avg("ratio").alias("score"))


def _limit(scored: DataFrame) -> float:
    """The score from which on URLs are accepted: the one that tells accepted
    from rejected URLs best, each kind counting as much as the other, halfway
    between the scores on both sides; without URLs of both kinds, no score is
    too low."""
    step = F.least(F.greatest(F.round("score", 2), F.lit(-20.0)), F.lit(20.0))
    steps = scored.groupBy(step.alias("at")).agg(
        F.count_if(F.col("ruled") == "allow").alias("accepted"), F.count_if(F.col("ruled") == "block").alias("rejected")
    )
    below = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    right = F.coalesce(F.sum("rejected").over(below), F.lit(0)) / F.nullif(F.sum("rejected").over(everything), F.lit(0))
    wrong = F.coalesce(F.sum("accepted").over(below), F.lit(0)) / F.nullif(F.sum("accepted").over(everything), F.lit(0))
    middle = (F.col("at") + F.coalesce(F.lag("at").over(Window.orderBy("at")), "at")) / 2
    best = steps.select(middle.alias("at"), (right - wrong).alias("gain")).where("gain is not null").orderBy(F.desc("gain"), F.abs("at"), "at").first()
    return best["at"] if best else float("-inf")


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The verdict on each page's URL: ``allow`` or ``block``.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that decided (null if
    none fits), ``verdict`` and ``score``, the models' log-likelihood
    difference per character. The longest fitting rule decides, else the
    score.

    One row comes back per input row, also for repeated and null ids. A null
    or empty URL has no host, path or score and is allowed. If the
    URLs held back to set the limit are not of both kinds, every URL that no
    rule fits is allowed. Other columns are not read.
    """
    host, path = host_and_path("url")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    rows = rows.select("page_id", "url", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.select("*", _by_rule(rules, lambda r: r.host + r.path).alias("rule"), _by_rule(rules, lambda r: r.verdict).alias("ruled")), "urls")
    held_back = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    windows = rows.select("row", "ruled", held_back.alias("held_back"), _windows("url").alias("windows"))
    ratios = stored(_log_ratios(windows.where("ruled is not null and not held_back")), "url_models")
    scores = stored(_scores(windows, ratios), "url_scores")
    scored = rows.join(scores, "row", "left")
    limit = _limit(scored.where(F.col("ruled").isNotNull() & held_back))
    learned = F.when(F.col("score") < limit, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "score")
