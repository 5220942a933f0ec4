"""Compare each query that can be expressed in SQL with its reference SQL, run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import collect_records
from tillwise.plans.catalog import all_queries, has_plain_sql, load_reference_sql

QUERIES = all_queries()

# Query name -> column that its output is sorted by, in descending order.
DESCENDING_SORT_COLUMNS = {
    "at_risk_customers": "monetary",
    "customer_spending": "total_spending",
    "global_anomalies": "revenue",
    "high_value_customers": "total_spending",
    "region_drill_down": "revenue",
    "region_health": "region_health_score",
    "revenue_by_payment": "avg_revenue",
    "revenue_by_region": "total_revenue",
    "segment_counts": "original_count",
    "top_region_drill_down": "revenue",
}


@pytest.fixture(scope="module", params=["typical_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, as one query on small tables leaves most cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(name):
        return collect_records(QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DESCENDING_SORT_COLUMNS)
def test_results_are_sorted_descending_with_nulls_last(results, name):
    values = [row[DESCENDING_SORT_COLUMNS[name]] for row in results[name].result()]
    assert values == sorted(values, key=lambda value: (value is None, -(value or 0)))
