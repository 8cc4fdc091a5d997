"""Per-load validation shuffles each row only once, unless that would concentrate a hot key in one partition."""

import re
from datetime import datetime

import pytest

from tests.support import create_raw_df, collect_sorted_rows
from tillhouse import workflow
from tillhouse.feeds import FEEDS, PRODUCTS

# Synthetic cases: an ID with an invalid first load, an ID whose valid row loses the dedup tie-break, and a null ID.
PRODUCT_ROWS = [
    ("late", "a", None, -1, "2024-01-01"),
    ("late", "a", None, 2, "2024-01-02"),
    ("late", "a", None, 3, "2024-01-02"),
    ("late", "a", None, 4, "2024-01-03"),
    ("hidden", "a", None, 5, "2024-01-01"),
    ("hidden", "b", None, 0, "2024-01-01"),
    (None, "a", None, 6, "2024-01-01"),
]


@pytest.mark.parametrize("copies, gathers", [(1, True), (10_000, False)])
def test_deduplicates_once_for_validated_table_and_exception_log(
    spark, warehouse, write_plans, copies, gathers
):
    rows = PRODUCT_ROWS + [("copied", "a", None, 7, "2024-01-01")] * copies
    workflow.backfill_raw(
        warehouse,
        {
            feed: create_raw_df(spark, feed, rows if feed is PRODUCTS else [])
            for feed in FEEDS
        },
    )
    workflow.validate(warehouse, datetime(2025, 1, 1), by_load=True)

    assert collect_sorted_rows(
        warehouse.validated(PRODUCTS).read(), "product_id", "price"
    ) == [("copied", 7), ("late", 3)]
    assert collect_sorted_rows(warehouse.dq_exception_log.read(), "business_key") == [
        (None,),
        ("hidden",),
        ("late",),
    ]
    stats = warehouse.validation_history.read().filter("source_table = 'raw_products'")
    assert collect_sorted_rows(
        stats, "rows_read", "rows_chosen", "rows_valid", "rows_inserted"
    ) == [(len(rows), 5, 3, 2)]
    assert "partial_max(struct" not in write_plans("dq_exception_log")
    assert (
        bool(
            re.search(
                r"hashpartitioning\(product_id.*REPARTITION_BY_COL", write_plans()
            )
        )
        == gathers
    )
