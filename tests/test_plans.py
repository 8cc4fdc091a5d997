"""Check every plan that has an exact result against its SQL definition."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_definition,
    expected_inventory,
    physical_plan,
    collect_sorted_rows,
)
from tillhouse.plans import get_all_plans, estimates, models, operations, views

# Like the estimates, models and operations, these plans have no single-query SQL definition and are tested separately.
PLANS_WITHOUT_SQL = (
    "retail_end_to_end",
    "star_integrity_checks",
    "anomaly_sigma_clipping",
)
PLANS_WITH_SQL = [
    name
    for name, plan in get_all_plans().items()
    if name not in PLANS_WITHOUT_SQL
    and plan.__module__
    not in (estimates.__name__, models.__name__, operations.__name__)
]

pytestmark = pytest.mark.parametrize("shop", ["odd", "sample", "empty"])


def assert_is_distributed(plan):
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.fixture(scope="module")
def work(spark, exports):
    original_write = DataFrameWriter.parquet

    # A job that persists its output returns only a scan, so also check the physical plan of each write.
    def check_and_write(writer, *args, **kwargs):
        assert_is_distributed(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_plan(name, shop):
        result = get_all_plans()[name](spark, exports[shop])
        return result.toArrow(), physical_plan(result)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield run_plan


@pytest.mark.parametrize("name", ["retail_end_to_end"])
def test_all_tables_and_views_match_sql_definitions(
    exports, tmp_path, outcome, name, shop
):
    assert collect_sorted_rows(outcome[0]) == expected_inventory(
        exports[shop], tmp_path
    )


@pytest.mark.parametrize("name", ["star_integrity_checks"])
def test_no_constraint_violations_after_two_runs(outcome, name, shop):
    assert set(collect_sorted_rows(outcome[0], "violations")) == {(0,)}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_definition(spark, exports, outcome, name, shop):
    result, plan = outcome
    assert_matches_definition(result, name, exports[shop])
    assert result.num_rows > 0 or shop == "empty"

    assert_is_distributed(plan)
    if get_all_plans()[name].__module__ == views.__name__:
        assert spark.table(name).columns == result.column_names
