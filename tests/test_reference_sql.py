"""Every job with a reference query returns exactly the reference rows, on clean and odd data."""

import pytest

from tests.compare import REFERENCE_QUERIES, duck, same_rows
from totewise.plans import jobs, reference_sql


@pytest.fixture(scope="module")
def cons(sf_small, odd_dir):
    return {"sf0.001": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(REFERENCE_QUERIES))
def test_job_matches_reference(spark, cons, job, data):
    folder, con = cons[data]
    ok, message = same_rows(getattr(jobs, job)(spark, folder), con,
                            getattr(reference_sql, REFERENCE_QUERIES[job]))
    assert ok, message
