"""A refreshed mart against one built from scratch, step by step.

All rows below are made up for the test.
"""

from fleetlake.plans.incremental import refresh_mart
from fleetlake.plans.layers import Layers

FLEET = "uf string, municipio string, marca_modelo string, ano_fabricacao string, qtd_veiculos string, mes_referencia string"


def test_only_what_changed_is_computed(spark, tmp_path):
    aliases = spark.createDataFrame([("FIAT", "FIAT")], "marca_bruta string, marca_padrao string")

    def refresh(months, names):
        """Months as {month: {model: vehicles}}; returns the computed rows."""
        rows = [("SP", "X", f"FIAT/{m}", "2020", str(n), month) for month, fleet in months.items() for m, n in fleet.items()]
        fleet = spark.createDataFrame(rows, FLEET)
        versions = spark.createDataFrame([("1", "Fiat", "1", n) for n in names], "marca_codigo string, marca_nome string, modelo_codigo string, modelo_nome string")
        found = refresh_mart(fleet, versions, aliases, str(tmp_path)).collect()
        assert sorted(tuple(r)[:-1] for r in found) == sorted(map(tuple, Layers(fleet, versions, aliases).consolidated.collect()))
        return {(r.mes_referencia, r.modelo_base) for r in found if r.refreshed}

    names = ["Uno 1.0 Flex 70cv", "Palio 1.4 Flex 80cv"]
    months = {"marco_2026": {"UNO": 1, "PALIO": 2, "ARGO": 3}, "abril_2026": {"UNO": 4, "ARGO": 5}}
    assert len(refresh(months, names)) == 3
    assert refresh(months, names) == set()
    # A new model appears in every month.
    assert refresh(months, [*names, "Argo 1.3 Flex 100cv"]) == {("marco_2026", "ARGO"), ("abril_2026", "ARGO")}
    # A redelivered month is computed whole, and a vanished model leaves the others.
    months["abril_2026"] = {"UNO": 4, "PALIO": 1}
    assert refresh(months, [names[1], "Argo 1.3 Flex 100cv"]) == {("abril_2026", "PALIO")}
    assert refresh(months, [names[1], "Argo 1.3 Flex 101cv"]) == {("marco_2026", "ARGO")}
    # A month without records loses its rows.
    del months["marco_2026"]
    assert refresh(months, [names[1], "Argo 1.3 Flex 101cv"]) == set()
