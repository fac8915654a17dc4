"""URL rules against plain string operations, and what the character models learn.

All URLs are invented for the tests.
"""

import math
import random

from pyspark.sql import functions as F

from fleetlake.llm.url_filter import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def split(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    path = rest[end:].split("?", 1)[0].split("#", 1)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path


def rule_of(host, path):
    fitting = []
    for rule in RULES:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fitting.append(rule)
    return max(fitting, key=len, default=None)


def urls():
    draw = random.Random(2)
    out = [
        None, "", "no scheme", "://", "http://", "HTTP://Sub.EXAMPLE.Net/en/x?y=://", "a://example.net", "b://example.net/en", "c://net/",
        "d://xnet/", "e://xexample.com/de/", "f://example.com/de/#a", "g://example.org/fr/a\nb", "h://ÉXAMPLE.ORG/fr/", "i://x.org?u=/fr/",
        "j://example.com/" + "a/" * 50_000,
    ]
    for _ in range(400):
        # Rejected hosts are written with digits and hyphens, accepted ones with vowels.
        good = draw.random() < 0.5
        name = "".join(draw.choices("aeioulmnr" if good else "xqz-kj7", k=12))
        out.append(f"https://{name}.{draw.choice(['org/fr', 'com/x'] if good else ['net/x', 'com/x'])}/{name}")
    return out


def test_rules_and_learned_verdicts(spark):
    rows = [(i, url, "x", 1) for i, url in enumerate(urls())] + [(None, "k://a.net/", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, score int")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(found) == len(rows)
    learned = []
    for i, url, *_ in rows:
        row = found[i]
        assert (row.host, row.path) == split(url), url
        assert row.rule == rule_of(row.host, row.path), url
        if row.rule:
            assert row.verdict == RULES[row.rule]
        elif i > 15:
            learned.append((row.verdict == "allow") == (row.host[:12].strip("aeioulmnr") == ""))
    assert [found[i].verdict for i in (0, 1)] == ["allow", "allow"] and found[0].score is found[1].score is None
    assert len(learned) > 100 and sum(learned) >= 0.95 * len(learned)


def test_scores_are_smoothed_likelihood_ratios(spark):
    """One context at a time by the definition, from the windows of all ruled URLs."""
    rows = [(i, u) for i, u in enumerate(urls()) if i > 15]
    found = {r.page_id: r.score for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    fold = {r.url: r.fold for r in spark.createDataFrame(rows, "page_id long, url string").select("url", F.expr("pmod(xxhash64(url), 4)").alias("fold")).collect()}

    def symbols(url):
        text = ""
        for c in url.lower():
            c = "0" if c.isdigit() else c if c.isalpha() or c in "/.-" else "_"
            text += "" if c == text[-1:] == "0" else c
        return "^^" + text

    counts = {"allow": {}, "block": {}}
    for _, url in rows:
        rule = rule_of(*split(url))
        if rule and fold[url]:
            text = symbols(url)
            for i in range(2, len(text)):
                for k in range(3):
                    followers = counts[RULES[rule]].setdefault(text[i - k : i], {})
                    followers[text[i]] = followers.get(text[i], 0) + 1

    def chance(kind, context, c):
        below = chance(kind, context[1:], c) if context else 1 / 32
        followers = counts[kind].get(context, {})
        return (followers.get(c, 0) + len(followers) * below) / (sum(followers.values()) + len(followers)) if followers else below

    for i, url in rows[:40]:
        text = symbols(url)
        ratios = [math.log(chance("allow", text[k - 2 : k], text[k]) / chance("block", text[k - 2 : k], text[k])) for k in range(2, len(text))]
        assert math.isclose(found[i], sum(ratios) / len(ratios), abs_tol=1e-5)


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://a.net/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages).collect()} == {1: "allow", 2: "block"}
    assert judge_urls(pages.limit(0)).count() == 0
