"""Disease registry compared with its SQL statement."""

import os

import pytest

from caresight.plans import registries as rg
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(rg.disease_registries(spark, root), root, rg.DISEASE_REGISTRIES_SQL)
