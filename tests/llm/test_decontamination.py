"""Benchmark tiling against a plain search for the longest free run, and unusual items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.decontamination import benchmark_matches, drop_contaminated, tile


def tiled_by_search(item: list[int], text: list[int], shortest: int) -> int:
    """Marks the longest free common run again and again, trying every pair of starts."""
    free_item, free_text = [True] * len(item), [True] * len(text)

    def run(i: int, j: int) -> int:
        k = 0
        while i + k < len(text) and j + k < len(item) and text[i + k] == item[j + k] and free_text[i + k] and free_item[j + k]:
            k += 1
        return k

    covered = 0
    while True:
        length, i, j = max(((run(i, j), -i, -j) for i in range(len(text)) for j in range(len(item))), default=(0, 0, 0))
        if length < shortest:
            return covered
        covered += length
        free_text[-i : length - i] = free_item[-j : length - j] = [False] * length


words = st.lists(st.integers(0, 2), max_size=14)


@settings(max_examples=300, deadline=None)
@given(words, words, st.integers(1, 4))
def test_tiling_equals_plain_search(item, text, shortest):
    codes = np.array([11, 5_000_000_007, 2**63 + 9], np.uint64)
    found = tile(codes[np.array(item, int)], codes[np.array(text, int)], shortest)
    assert found == tiled_by_search(item, text, shortest)


ITEMS = [
    (1, "ha " * 60),
    (2, "今天天气很好我们去公园"),
    (3, "what is it"),
    (4, "a b"),
    (5, None),
    (6, "one two three four five six seven eight nine ten"),
]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ha " * 300_000, [(1, 60)]),
        ("昨天说。今天天气很好,我们去公园玩", [(2, 11)]),
        ("so WHAT is, it now", [(3, 3)]),
        ("a b", []),
        ("six seven eight nine ten and one two three four five", [(6, 10)]),
        ("one two three four, six seven eight nine", []),
        ("", []),
        (None, []),
    ],
)
def test_repetitive_unspaced_short_and_reordered_items(spark, text, expected):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(1, text), (2, "clean words about something else")], "doc_id long, text string")
    assert [(r.item_id, r.matched_words) for r in benchmark_matches(docs, benchmark).collect()] == expected
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == ([2] if expected else [1, 2])
