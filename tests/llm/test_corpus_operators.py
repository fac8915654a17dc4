"""Corpus operators against brute force, on small rows made up for the tests.

The personal data, passwords and keys in these texts are invented.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import language_id, toxicity
from fleetlake.llm.decontamination import benchmark_matches, drop_contaminated, tile
from fleetlake.llm.license_scan import find_licenses
from fleetlake.llm.personal_data import find_personal_data, personal_spans
from fleetlake.llm.quality_resampling import kth_largest, resample
from fleetlake.llm.search import build_index, search
from fleetlake.llm.secret_scan import find_secrets, mask_secrets
from fleetlake.llm.shingle_join import shingle_components
from fleetlake.llm.source_mixing import balance, mix_sources

#: Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, found string, row string"


def docs(spark, rows):
    """(id, text[, lang, source]) rows, then a null text, an empty text and a null id."""
    odd = [(9_001, None), (9_002, ""), (None, "x")]
    return spark.createDataFrame([(*r, *[None] * (7 - len(r))) for r in [*rows, *odd]], SCHEMA)


def text_of(draw, words, most):
    return " ".join(draw.choices(words, k=draw.randint(1, most)))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    # A third of the texts open with the same passage, so some are similar through it alone.
    passage = draw.choices(words, k=60)
    rows = []
    for i in range(60):
        base = passage * (i % 3 == 0) + draw.choices(words, k=draw.randint(1, 80))
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = draw.choice(words).upper()
            rows.append((len(rows), draw.choice([" ", "\n"]).join(copy)))
    sets = {}
    for i, text in rows:
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or {tuple(w)}
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if before == component:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(docs(spark, rows)).collect()}
    assert found.pop(None) == (1, None)
    assert [found.pop(i) for i in (9_001, 9_002)] == [(0, 9_001), (0, 9_002)]
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_personal_data_matches_plain_patterns(spark):
    def plain(text):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        found += [("ip", *m.span()) for m in ips if all(int(x) <= 255 for x in m[0].split("."))]
        phones = re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
        return found + [("phone", *m.span()) for m in phones if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]

    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices("a@.-1 +2é(", k=draw.randint(0, 40)))
        assert [s[:3] for s in personal_spans(text) if s[0] in ("email", "ip", "phone")] == plain(text)
    text = "é card 4111 1111 1111 1111, not 4111 1111 1111 1112; IBAN GB82 WEST 1234 5698 7654 32"
    found = {r.doc_id: [s.kind for s in r.found] for r in find_personal_data(docs(spark, [(1, text)])).collect()}
    assert found == {1: ["card", "iban"], 9_001: [], 9_002: [], None: []}


def test_secrets_match_plain_patterns(spark):
    def plain(text):
        assign = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [(kind, start, end) for start, _, kind, end in sorted(found)]

    draw = random.Random(3)
    parts = ["token", "=", ":", " ", '"', "abcdef", "x1", "é", "Secret", "AKIA", "ABCDEFGH12345678", "0123456789abcdef01234567", "api_key", "😀"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(0, 12)))) for i in range(2_000)]
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_secrets(docs(spark, rows)).collect()}
    assert found == {i: plain(t) for i, t in rows} | {9_001: [], 9_002: [], None: []}
    masked = mask_secrets(docs(spark, [(1, "é token=abcdefgh end")]))
    assert masked.columns == docs(spark, []).columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "é [SECRET] end", 9_001: None, 9_002: "", None: "x"}


def test_reordered_benchmark_passages_are_found(spark):
    words = [f"word{chr(97 + i)}" for i in range(20)]
    item, moved = " ".join(words), "Intro. " + " ".join(words[10:]).upper() + "! and; " + ", ".join(words[:10])
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    rows = docs(spark, [(1, moved), (2, " ".join(words[:6])), (3, "a clean text of some other words")])
    found = benchmark_matches(rows, benchmark).collect()
    assert [tuple(r) for r in found] == [(1, 7, 20, 20, 1.0)]
    kept = {r.doc_id for r in drop_contaminated(rows, benchmark).collect()}
    assert kept == {2, 3, 9_001, 9_002, None}
    assert tile([1, 2, 3, 4, 5, 6], [1, 2, 3, 9, 3, 4, 5, 6], 3) == 4


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(4)
    rows = [(i, text_of(draw, ["a", "b"], 200), None, draw.choice("xxxyz")) for i in range(3_000)]
    first, again = (mix_sources(docs(spark, rows)).toPandas() for _ in range(2))
    assert sorted(first["taken"]) == sorted(again["taken"]) and len(first) == 3_003
    assert (first["taken"] <= 2 * first["size"]).all()
    by_source = first.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 200).all()  # one document
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["source_size"].sum())
    sizes, shares = np.arange(1, 101.0), np.full(100, 0.3)
    values = balance(shares, sizes, 1)
    assert (values @ sizes, values.sum()) == pytest.approx((shares @ sizes, 30))


def test_languages_fall_back_to_character_runs(spark):
    rows = [(i, "the house and the garden", "en") for i in range(20)] + [(i, "das haus und der garten", "de") for i in range(20, 40)]
    model = language_id.train(docs(spark, rows))
    asked = docs(spark, [(1, "the house"), (2, "gartenhaus"), (3, "123 !")])
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, model).collect()}
    assert {k: found[k] for k in (1, 2, 3, 9_001, 9_002)} == {1: "en", 2: "de", 3: "und", 9_001: "und", 9_002: "und"}
    empty = language_id.train(docs(spark, []))
    assert {r.lang_pred for r in language_id.identify_languages(asked, empty).collect()} == {"und"}


def test_toxicity_learns_words_anywhere_in_a_text(spark):
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "bdfglmn" for b in ("ana", "oro", "ilu", "esta")]
    texts = [text_of(draw, words, 90).split() for _ in range(400)]
    labels = [i % 2 for i in range(400)]
    for text, label in zip(texts, labels, strict=True):
        if label:
            text.insert(draw.randrange(len(text) + 1), "idiot")
    joined = [" ".join(t) for t in texts]
    network = toxicity.fit(joined[:300], labels[:300])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs(spark, list(enumerate(joined))[300:]), network).collect()}
    assert np.mean([(scores[i] >= 0.5) == labels[i] for i in range(300, 400)]) > 0.9
    assert scores[9_001] == scores[9_002] == 0


def test_search_is_exact(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(draw.choices(words, [1 / (j + 1) for j in range(200)], k=draw.randint(1, 50)))) for i in range(500)]
    table = docs(spark, rows)
    found = search(build_index(table.repartition(3)), table.where("doc_id % 100 = 0"), k=5, id_col="doc_id").collect()
    counts = {i: Counter(t.split()) for i, t in [*rows, (9_001, ""), (9_002, "")]}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    seen_in = Counter(w for c in counts.values() for w in c)

    def score(query, doc):
        long = 1.2 * (0.25 + 0.75 * sum(counts[doc].values()) / mean)
        parts = ((counts[doc][w], seen_in[w]) for w in counts[query] if w in counts[doc])
        return sum(math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * c * 2.2 / (c + long) for c, n in parts)

    for query in range(0, 500, 100):
        best = sorted((-round(score(query, i), 9), i) for i in counts)[:5]
        mine = sorted((r.rank, r.doc_id, r.score) for r in found if r.query_id == query)
        assert [r[2] for r in mine] == pytest.approx([-s for s, _ in best], abs=1e-6)


def test_licences_and_quality(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "licensed under  CC by-nc 4.0"), (3, "permission to publish software")]
    found = {(r.doc_id, r.license) for r in find_licenses(docs(spark, rows)).collect()}
    assert found == {(1, "MIT"), (2, "CC-BY-NC-4.0")}
    rows = [(i, "good words read well " * 9 if i % 4 else "zz qq zz " * 9) for i in range(200)]
    target = spark.createDataFrame([(i,) for i in range(1, 200, 4)], "doc_id long")
    drawn = resample(docs(spark, rows), target, share=0.7).collect()
    assert sum(r.selected for r in drawn) == 142 and all(r.doc_id % 4 or r.doc_id > 9_000 for r in drawn if r.selected and r.doc_id)
    numbers = spark.createDataFrame([(float(hashlib.sha256(bytes([i])).digest()[0]),) for i in range(99)], "x double")
    ordered = sorted((r.x for r in numbers.collect()), reverse=True)
    assert [kth_largest(numbers, "x", k) for k in (1, 40, 99, 100)] == [ordered[0], ordered[39], ordered[98], None]


def test_licence_notices_inside_longer_texts(spark):
    filler = "Some other words stand here. " * 30
    bsd = """Copyright (c) 2020, Example. All rights reserved.

    Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:

    1. Redistributions of source code must retain the above copyright notice, this
       list of conditions and the following disclaimer.
    """
    share_alike = "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    rows = [
        (1, "This project is released under the MIT License."),
        (2, f"{filler}It is licensed under the Apache License, Version 2.0. {filler}"),
        (3, bsd),
        (4, filler + share_alike + filler),
        (5, f"{filler}All the rights are reserved to the software license."),
        (6, "rights reserved"),
    ]
    found = {(r.doc_id, r.license) for r in find_licenses(docs(spark, rows)).collect()}
    assert found == {(1, "MIT"), (2, "Apache-2.0"), (3, "BSD-2-Clause"), (3, "All-Rights-Reserved"), (4, "CC-BY-SA-4.0")}


def test_versions_and_clauses_tell_licences_apart(spark):
    shared = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    third = (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    )
    gpl = "This work is licensed under the GNU General Public License, version"
    rows = [
        (1, f"{gpl} 2."),
        (2, f"{gpl} 3."),
        (3, f"{gpl} 1."),
        (4, shared),
        (5, f"{shared}\n\n{third}"),
        (6, "Licensed under CC BY-NC-SA 4.0."),
        (7, "Licensed under CC BY-SA 4.0."),
        (8, "Licensed under CC BY-NC 3.0."),
        (9, "Licensed under the Mozilla Public License, version 2.0."),
    ]
    found = {(r.doc_id, r.license) for r in find_licenses(docs(spark, rows)).collect()}
    assert found == {
        (1, "GPL-2.0"), (2, "GPL-3.0"), (4, "BSD-2-Clause"), (5, "BSD-3-Clause"),
        (6, "CC-BY-NC-SA-4.0"), (7, "CC-BY-SA-4.0"), (9, "MPL-2.0"),
    }


def test_pipeline_decides_per_row_when_ids_repeat_or_are_missing(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(20)) for w in "abc")
    rows = [(2, one), (1, one), (1, one), (1, other), (None, one), (None, third), (None, third), (3, other)]
    table = docs(spark, [(*r, None, "web") for r in rows])
    kept = corpus_pipeline.distinct(spark, table, "")
    assert kept.columns == table.columns
    expected = Counter([(1, one), (1, other), (None, third), (9_001, None), (9_002, ""), (None, "x")])
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == expected
    # Every source is raised above its size here, so each row is in the mix, once.
    mix = corpus_pipeline.mixed(spark, table, "")
    assert mix.columns == [*table.columns, "copies", "taken"]
    found = mix.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in table.collect())
    assert all(r.taken == r.copies * len((r.text or "").split()) for r in found)


def test_empty_tables(spark):
    empty = docs(spark, []).where(F.lit(False))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        shingle_components(empty), mix_sources(empty), find_secrets(empty), find_personal_data(empty), benchmark_matches(empty, benchmark),
        find_licenses(empty), resample(empty, empty.select("doc_id")), search(build_index(empty), empty, id_col="doc_id"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
