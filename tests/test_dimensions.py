"""Registry dimensions: one row per member, and the register-based members match SQL."""

import os

import pytest
from pyspark.sql import functions as F

from caresight.plans import dimensions as d
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_members_unique_and_register_part_matches(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = d.registry_dimensions(spark, root)
    assert out.count() == out.select("dimension", "code").distinct().count()
    assert set(r.dimension for r in out.select("dimension").distinct().collect()) == {
        "INSURER", "MUNICIPALITY", "SITE", "SERVICE"}
    register = out.filter(F.col("dimension").isin("INSURER", "MUNICIPALITY"))
    assert_same(register, root, d.REGISTRY_DIMENSIONS_SQL)
