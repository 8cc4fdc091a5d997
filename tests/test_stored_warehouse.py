"""Views and plans return the same rows from a loaded warehouse as from its source export."""

import pytest

from tests.support import assert_matches_definition
from tillhouse import Warehouse, catalog, workflow
from tillhouse.plans import get_all_plans, views
from tillhouse.plans.shop import REPORT_DATE, RUN_TIME, open_shop

VIEWS = [
    name for name, plan in get_all_plans().items() if plan.__module__ == views.__name__
]
REPORTS = [
    "customer_360",
    "anomaly_monitor",
    "layer_reconciliation",
    "win_back_list",
    "fact_orders_canonical_keys",
]


@pytest.fixture(scope="module")
def work(spark, exports):
    warehouse = Warehouse(spark)
    workflow.backfill_raw(warehouse, open_shop(spark, exports["odd"]).raw_tables())
    workflow.refresh_layers(warehouse, RUN_TIME)
    published_views = {
        name: view
        for (_, name), view in catalog.publish_views(warehouse, REPORT_DATE).items()
    }

    def read_result(name, is_view):
        return (
            published_views[name]
            if is_view
            else get_all_plans()[name](spark, warehouse.root)
        ).toArrow()

    return read_result


@pytest.mark.parametrize(
    ("name", "is_view"),
    [*((name, True) for name in VIEWS), *((name, False) for name in REPORTS)],
)
def test_stored_layers_match_sql_definition(exports, outcome, name, is_view):
    assert_matches_definition(outcome, name, exports["odd"])
