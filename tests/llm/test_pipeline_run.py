"""All stages over a few documents made up for the test; the password is invented."""

import corpus_pipeline
from fleetlake.sources.storage import read_table

ENGLISH = "the old house by the river was sold to a family from the north who wanted a garden"
GERMAN = "das alte haus am fluss wurde an eine familie aus dem norden verkauft die einen garten wollte"
LEAK = "which of these planets has the shortest year when measured in days on earth"


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    rows = [(i, f"{ENGLISH} number{i} " + " ".join(f"word{i}x{k}" for k in range(30)), "en", "web") for i in range(20)]
    rows += [(i, f"{GERMAN} nummer{i} " + " ".join(f"wort{i}x{k}" for k in range(30)), "de", "books") for i in range(20, 40)]
    rows += [(100, rows[3][1], "en", "web"), (101, "12345 67890", None, "web"), (102, None, None, None)]
    rows += [(103, f"{ENGLISH} and then: {LEAK}", "en", "web"), (104, f"{ENGLISH} but the password=hunter2hunter2 was kept", "en", "web")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    current, gone = read_table(spark, str(tmp_path), "documents"), []
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in current.select("doc_id").collect()}
        stage(spark, current, str(tmp_path)).write.parquet(str(tmp_path / str(step)))
        current = spark.read.parquet(str(tmp_path / str(step)))
        gone.append(before - {r.doc_id for r in current.select("doc_id").collect()})
        if name == "mask secrets":
            text = {r.doc_id: (r.text, r.n_chars) for r in current.collect()}
            assert "hunter2" not in text[104][0] and text[104][1] == len(text[104][0])
            assert text[5][0] == rows[5][1]
    assert gone[:4] == [{101, 102}, {100}, {103}, set()]
    assert current.columns == [*docs.columns, "copies", "taken"]
