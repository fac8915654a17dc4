"""Collocations against plain counting, on random texts made up for the tests."""

import random
import re
from collections import Counter

from fleetlake.llm.collocations import find_collocations


def brute_force(rows, least, most, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, most + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            inside = (q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * frequent[q] >= 80 * a for q in inside):
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    draw = random.Random(4)
    words = ["the", "The", "new", "york", "é", "São", "x"]
    rows = [(None, "en"), ("", "en"), ("...", None), ("word", "de")]
    for _ in range(400):
        parts = []
        for _ in range(draw.randint(1, 30)):
            parts += [draw.choice([*words, "new york times", "a b c d"]), draw.choice([" ", " ", " ", "\t ", ", ", "\n", ".", "\r\n"])]
        rows.append(("".join(parts), draw.choice(["en", "fr", None, "und"])))
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, n int")
    for top in (5, 2000):
        found = find_collocations(docs.repartition(3), least=12, top=top).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, 12, 4, top)
    assert find_collocations(docs.limit(0)).count() == 0
