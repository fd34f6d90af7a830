"""Clinical jobs compared with their SQL statements over the small test tables."""

import pytest

from caresight.plans import clinical as c
from oracle import assert_same

CASES = [
    (c.clinical_facts, c.CLINICAL_FACTS_SQL),
    (c.clinical_notes, c.CLINICAL_NOTES_SQL),
    (c.encounter_diagnoses, c.ENCOUNTER_DIAGNOSES_SQL),
    (c.resolve_duplicates, c.RESOLVE_DUPLICATES_SQL),
    (c.observation_facts, c.OBSERVATION_FACTS_SQL),
    (c.people_dimensions, c.PEOPLE_DIMENSIONS_SQL),
    (c.catalog_dimensions, c.CATALOG_DIMENSIONS_SQL),
    (c.role_join, c.ROLE_JOIN_SQL),
    (c.asof_join, c.ASOF_JOIN_SQL),
    (c.count_after, c.COUNT_AFTER_SQL),
    (c.homecare_census, c.HOMECARE_CENSUS_SQL),
    (c.drop_incomplete, c.DROP_INCOMPLETE_SQL),
    (c.split_once, c.SPLIT_ONCE_SQL),
    (c.age_band, c.AGE_BAND_SQL),
    (c.number_rows, c.NUMBER_ROWS_SQL),
    (c.keep_earliest, c.KEEP_EARLIEST_SQL),
    (c.shift_date, c.SHIFT_DATE_SQL),
    (c.clip_text, c.CLIP_TEXT_SQL),
    (c.join_text_names, c.JOIN_TEXT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_statement(spark, data_root, fn, sql):
    assert_same(fn(spark, data_root), data_root, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_statement_on_odd_rows(spark, fn, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), odd, sql)
