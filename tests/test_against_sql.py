"""Every job with reference SQL agrees with it, on the regular and the irregular table sets."""

import pytest

from arenalytics.plans import reference_sql
from arenalytics.plans.jobs import JOBS
from oracle import compare, data_dir, odd_dir

NAMES = [n for n in reference_sql.available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, name):
    tables = data_dir("sf0.01")
    problems = compare(JOBS[name](spark, tables), reference_sql.load(name), tables)
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_irregular_tables(spark, name):
    tables = odd_dir()
    problems = compare(JOBS[name](spark, tables), reference_sql.load(name), tables)
    assert not problems, problems
