import pytest

from tablegate.plans import analytics as plans
from tests.conftest import assert_matches_sql

CASES = [
    (plans.status_by_hub, plans.STATUS_BY_HUB_SQL),
    (plans.worst_delay_routes, plans.WORST_DELAY_ROUTES_SQL),
    (plans.load_factor, plans.LOAD_FACTOR_SQL),
    (plans.loyalty_engagement, plans.LOYALTY_ENGAGEMENT_SQL),
    (plans.on_time_performance, plans.ON_TIME_PERFORMANCE_SQL),
    (plans.on_time_performance_by_arrival, plans.ON_TIME_PERFORMANCE_BY_ARRIVAL_SQL),
    (plans.flight_analytics, plans.FLIGHT_ANALYTICS_SQL),
    (plans.ancillary_yield, plans.ANCILLARY_YIELD_SQL),
    (plans.hub_loyalty_revenue, plans.HUB_LOYALTY_REVENUE_SQL),
    (plans.disruption_impact, plans.DISRUPTION_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)
