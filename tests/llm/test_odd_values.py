"""Texts and ids that once broke an operator. The account number is a published example."""

from functools import partial

from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import search as search_module
from fleetlake.llm.personal_data import personal_spans
from fleetlake.llm.search import build_index, search
from fleetlake.llm.source_mixing import mix_sources


def test_long_numbers_and_accounts_within_sentences():
    assert [s[:3] for s in personal_spans("0" * 5000 + ".1.1.1")] == [("ip", 0, 5006)]
    assert personal_spans("9" * 5000 + ".1.1.1") == []
    text = "Pay to GB82 WEST 1234 5698 7654 32 OR CALL"
    assert [text[s[1] : s[2]] for s in personal_spans(text)] == ["GB82 WEST 1234 5698 7654 32"]


def test_large_ids_survive_beside_a_null_id(spark):
    ids = [2**53 + 1, 2**53 + 3, None]
    docs = spark.createDataFrame([(i, "a few words", "x") for i in ids], "doc_id long, text string, source string")
    assert {r.doc_id for r in mix_sources(docs).collect()} == set(ids)


def test_a_query_without_any_known_word(spark, monkeypatch):
    monkeypatch.setattr(search_module, "SHARD_BYTES", 10)
    docs = spark.createDataFrame([(i, f"alpha beta{i} gamma") for i in range(8)], "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame([(1, "omega"), (2, "beta3"), (3, None)], "query_id long, text string")
    assert [(r.query_id, r.rank, r.doc_id) for r in search(build_index(docs), asked).collect()] == [(2, 1, 3)]


def test_index_files_stay_small_and_copies_rank_by_id(spark, monkeypatch):
    monkeypatch.setattr(search_module, "SHARD_BYTES", 10)
    monkeypatch.setattr(search_module, "BLOCK_DOCS", 2)
    monkeypatch.setattr(search_module, "slices", partial(search_module.slices, limit=40))
    docs = spark.createDataFrame([(i, "same words here") for i in range(40, 0, -1)], "doc_id long, text string").coalesce(1)
    index = build_index(docs)
    per_file = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) > max(per_file) and max(per_file) <= search_module.SHARDS_PER_FILE
    found = search(index, docs.where("doc_id = 7").withColumnRenamed("doc_id", "query_id"), k=3)
    assert sorted((r.rank, r.doc_id) for r in found.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_one_row_of_each_group_of_copies_stays(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(3, text), (2, text), (2, text), (None, text), (5, "alone"), (6, None)], "doc_id long, text string")
    kept = corpus_pipeline.distinct(spark, docs, "").groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    assert {r.doc_id: r.n for r in kept} == {2: 1, 5: 1, 6: 1}
