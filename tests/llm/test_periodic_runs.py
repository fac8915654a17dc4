"""Periodic runs against brute force, on random texts made up for the tests."""

import random

import numpy as np

from fleetlake.llm.periodic_runs import Extensions, collapse_runs
from fleetlake.llm.queries import repeated_words


def brute_force(words):
    """Every (start, length, period) with the smallest period, by definition."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words, runs):
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    draw = random.Random(5)
    rows = []
    for i in range(250):
        words = []
        while len(words) < draw.randint(1, 80):
            loop = draw.choices("abcB", k=draw.randint(1, 9))
            words += (loop * draw.randint(1, 9))[: draw.randint(1, 60)]
        rows.append((i, words))
    rows.append((250, ["x"] * 3000))
    rows.append((251, (["new"] + ["x"] * 40) * 30))
    return rows


def test_common_extensions_match_plain_comparison():
    draw = np.random.default_rng(3)
    words = np.concatenate([draw.integers(0, 2, 300), [2]])
    i, j = (draw.integers(0, 300, 2000) for _ in "ij")
    i, j = i[i != j], j[i != j]
    expected = [next(k for k in range(301) if words[a + k : a + k + 1].tolist() != words[b + k : b + k + 1].tolist()) for a, b in zip(i, j, strict=True)]
    assert Extensions(words)(i, j).tolist() == expected


def test_runs_match_brute_force(spark):
    rows = texts()
    odd = [(None, "a a a a a a"), (900, None), (901, ""), (902, " \n ")]
    schema = "doc_id long, text string, runs string, start long"
    docs = spark.createDataFrame([*((i, "\t ".join(w), "x", 1) for i, w in rows), *((*r, None, None) for r in odd)], schema)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    assert found.pop(None) == ([(0, 6, 1)], "a")
    assert [found.pop(i) for i in (900, 901, 902)] == [([], "")] * 3
    for i, words in rows:
        expected = brute_force(words)
        assert found[i] == (expected, collapsed(words, expected)), words


def test_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b"), (2, "no repeats here")], "doc_id long, text string")
    first, second = repeated_words(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 6, 9, 2, 4500)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0
