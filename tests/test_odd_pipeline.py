"""The whole pipeline on the odd tables (NULLs, repeated rows, repeated keys).

The odd alias table maps one spelling to two brands, which stops every
alias-dependent job. Here the conflicting keys are removed first, in both
Spark and DuckDB, so the rest of the pipeline can be compared on odd rows.
"""

import os

import pytest

from compare import compare, duckdb_tables
from fleetlake.functions.text import normalize_text
from fleetlake.plans.layers import Layers
from fleetlake.sources.aliases import AliasConflictError, alias_conflicts
from fleetlake.sources.storage import read_table


def test_odd_aliases_conflict(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    layers = Layers(read_table(spark, path, "fleet_records"), read_table(spark, path, "catalog_versions"),
                    read_table(spark, path, "brand_aliases"))
    with pytest.raises(AliasConflictError):
        layers.stage_fleet
