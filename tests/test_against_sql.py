"""Compare each deterministic job with its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymart.plans.bank import ingest, planning, reports, statements
from tallymart.plans.bank import star as bank_star
from tallymart.plans.company import ledger, subscriptions, supply, warehouse
from tallymart.plans.gym import star as gym_star
from tests.cases import REFERENCE_QUERIES, name_of
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, location, request):
    """Return a future for each selected job. Jobs run concurrently because query planning dominates on small data."""
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, location).toArrow())
            for job in jobs
        }


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=name_of)
def test_job_matches_its_sql(job, location, results):
    assert_tables_equal(
        results[job].result(), run_sql(REFERENCE_QUERIES[job], location)
    )


@pytest.mark.parametrize(
    "job",
    [
        bank_star.load_star,
        gym_star.load_star,
        ingest.ingest_budget,
        ledger.latest_period_flags,
        ledger.opex_by_department,
        planning.export_budget,
        reports.regional_pl,
        statements.budget_variance,
        subscriptions.mrr_by_segment,
        supply.otif_summary,
        warehouse.load_customers,
    ],
    ids=name_of,
)
def test_job_matches_its_sql_without_broadcast_joins(spark, job, awkward, nothing_fits):
    assert_tables_equal(job(spark, awkward), run_sql(REFERENCE_QUERIES[job], awkward))
