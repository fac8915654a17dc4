"""Jobs whose results SQL cannot state exactly, checked another way."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetlake.plans import jobs


def test_read_catalog_round_trips_the_json(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    got = {r.fetch_id: r for r in jobs.read_catalog(spark, path).collect()}
    docs = pq.read_table(os.path.join(path, "catalog_docs.parquet")).to_pylist()
    assert set(got) == {d["fetch_id"] for d in docs}
    for doc in docs:
        body = json.loads(doc["body"])
        row = got[doc["fetch_id"]]
        assert [(b.codigo, b.nome) for b in row.marcas] == [(b["codigo"], b["nome"]) for b in body["marcas"]]
        assert set(row.modelos) == set(body["modelos"])
        for code, versions in body["modelos"].items():
            assert [(v.codigo, v.nome) for v in row.modelos[code]] == [(str(v["codigo"]), v["nome"]) for v in versions]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    approx = {r.mes_referencia: r for r in jobs.profile_distinct_approx(spark, path).collect()}
    fleet = spark.read.parquet(os.path.join(path, "fleet_records.parquet"))
    exact = fleet.groupBy("mes_referencia").agg(
        *[F.count_distinct(c).alias(c) for c in ("uf", "municipio", "marca_modelo")]
    ).collect()
    assert {r.mes_referencia for r in exact} == set(approx)
    for r in exact:
        for c in ("uf", "municipio", "marca_modelo"):
            estimate = getattr(approx[r.mes_referencia], f"n_{c}")
            assert abs(estimate - r[c]) <= 0.05 * r[c], (c, estimate, r[c])


def test_publish_layers_exposes_views_and_tables(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    published = {r.layer: r for r in jobs.publish_layers(spark, path).collect()}
    assert {r.kind for r in published.values()} == {"view", "table"}
    mart = spark.sql(f"SELECT sum(qtd_veiculos) AS v FROM {published['consolidated_mart'].sql_name}").first().v
    cars = spark.sql(f"SELECT sum(qtd_veiculos) AS v FROM {published['select_cars'].sql_name}").first().v
    assert mart == cars > 0
    assert spark.table(published["stage_fleet"].sql_name).count() == spark.read.parquet(
        os.path.join(path, "fleet_records.parquet")
    ).count()


def test_explore_dump_agrees_with_its_parts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    report = jobs.explore_dump(spark, path)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"summary", "top_state", "non_numeric_year", "sample"}
    summary = {(r.mes_referencia, r.item): r.value for r in report.where("section = 'summary'").collect()}
    for r in jobs.profile_summary(spark, path).collect():
        assert summary[(r.mes_referencia, "n_records")] == str(r.n_records)
