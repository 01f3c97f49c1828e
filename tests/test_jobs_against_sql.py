"""Tests comparing each job expressible in SQL with its DuckDB reference query."""

import pytest

from matchlake.jobs import JOBS
from tests.support import EXPECTED_SQL, assert_matches_sql


@pytest.mark.parametrize("inputs", ["medium", "rough", "empty"])
@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_query(spark, tables, outcome, job, inputs):
    result = outcome(lambda job, inputs: JOBS[job](spark, tables[inputs]).toArrow())
    assert_matches_sql(result, job, tables[inputs])
    assert len(result) or inputs == "empty"


@pytest.mark.parametrize("job", sorted(JOBS.keys() - EXPECTED_SQL.keys()))
def test_job_without_reference_query_returns_no_rows_for_empty_input(
    spark, tables, outcome, job
):
    assert outcome(lambda job: JOBS[job](spark, tables["empty"]).count()) == 0


def test_every_reference_query_has_registered_job():
    assert EXPECTED_SQL.keys() <= JOBS.keys()
