"""Many edited copies of one text are grouped without comparing them all with each other."""

import random

from fleetlake.llm import shingle_join


def test_edited_copies_meet_in_the_least_edited_one(spark, monkeypatch):
    compared = []

    def stored(df, name, **options):
        table = store(df, name, **options)
        if name == "shingle_pairs":
            compared.append(table.count())
        return table

    store = shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", stored)
    # Made-up texts: three words of each are replaced, so that most are similar
    # enough to the original, which comes last, but not to each other.
    dice, copies = random.Random(5), 300
    texts = []
    for i in range(copies):
        words = [f"w{k}" for k in range(150)]
        for at in dice.sample(range(5, 145), 3):
            words[at] = f"edit{i}x{at}"
        texts.append((i, " ".join(words)))
    texts.append((copies, " ".join(f"w{k}" for k in range(150))))
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    found = shingle_join.shingle_components(docs).collect()
    assert len(found) == copies + 1 and {row.component_id for row in found} == {0}
    assert sum(compared) <= 2 * copies
