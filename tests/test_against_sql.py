"""Verify that each deterministic query matches its reference SQL in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from frostdock.operators.skew import ROWS_PER_KEY_SETTING
from frostdock.plans.costing import sql as costing
from frostdock.plans.ewm import sql as ewm
from frostdock.plans.images import sql as images
from frostdock.plans.ledger import sql as ledger
from frostdock.plans.loads import sql as loads
from frostdock.plans.publishing import sql as publishing
from frostdock.plans.stock import sql as stock
from frostdock.plans.wms import sql as wms
from frostdock.plans.workforce import sql as workforce
from frostdock.queries import discover_queries
from frostdock.streaming import sql as streams
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()

# Each reference SQL constant is named after its query in upper case, unless mapped explicitly here.
STATEMENTS = {
    "approx_task_duration_quantiles": workforce.TASK_DURATION_QUANTILES,
    "load_order_history": loads.ORDER_HISTORY,
    "load_location_history": loads.LOCATION_HISTORY,
    "rebuild_order_history": loads.ORDER_HISTORY,
    "rebuild_location_history": loads.LOCATION_HISTORY,
    "stream_order_history_upsert": loads.ORDER_HISTORY,
    "stream_location_history_upsert": loads.LOCATION_HISTORY,
    "stream_monthly_net_hours": wms.WMS_NET_HOURS,
    "stream_pallet_positions": streams.PALLET_POSITIONS,
    "stream_hourly_throughput": streams.HOURLY_THROUGHPUT,
    "stream_work_sessions": streams.WORK_SESSIONS,
    "stream_task_line_match": streams.TASK_LINE_MATCHES,
    "stream_image_acceptance": streams.IMAGE_ACCEPTANCE_WINDOWS,
} | {
    name: getattr(module, name.upper())
    for module in (
        wms,
        ewm,
        costing,
        loads,
        workforce,
        stock,
        ledger,
        images,
        publishing,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Approximate and ML queries are tested for accuracy in test_estimates.py.
ESTIMATES = {
    "approx_distinct_pallets",
    "image_acceptance_model",
    "task_duration_model",
    "worker_activity_clusters",
}

MAIN_JOBS = [
    "wms_customer_costing",
    "ewm_employee_costing",
    "load_location_history",
    "reconcile_location",
    "reconcile_inventory",
    "plant_daily_activity",
    "expense_by_month",
    "image_match_shares",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir, sample_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    low_skew_threshold_session = spark.newSession()
    low_skew_threshold_session.conf.set(ROWS_PER_KEY_SETTING, "4")
    inputs_by_test = {
        test_on_rough_tables: (low_skew_threshold_session, rough_dir),
        test_on_sample_tables: (spark, sample_dir),
    }

    def compare_with_sql(name, session, data_dir):
        return assert_matches_sql(
            QUERIES[name](session, data_dir), STATEMENTS[name], data_dir
        )

    # Run streaming queries sequentially, because the first must start the Python callback server.
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as streaming_pool:
        futures = {}
        for item in request.session.items:
            if item.function in inputs_by_test:
                name = item.callspec.params["name"]
                pool = streaming_pool if name.startswith("stream") else batch_pool
                futures[item] = pool.submit(
                    compare_with_sql, name, *inputs_by_test[item.function]
                )
        yield futures


def test_all_queries_are_covered():
    assert STATEMENTS.keys() | ESTIMATES == QUERIES.keys()


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_rough_tables(request, comparisons, name):
    assert comparisons[request.node].result() > 0


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_on_sample_tables(request, comparisons, name):
    assert comparisons[request.node].result() > 0
