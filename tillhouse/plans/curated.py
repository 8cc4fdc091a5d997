"""Jobs that load and query the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import workflow
from tillhouse.feeds import CUSTOMERS, FEEDS, LOADED_AT, PRODUCTS, STAR_FEEDS, Feed
from tillhouse.functions.times import moment
from tillhouse.layers import dimensions
from tillhouse.layers.star import load_star, with_change_type
from tillhouse.layers.validation import insert_all_unseen, get_valid_rows
from tillhouse.operators.history import get_versions_as_of
from tillhouse.plans.shop import (
    RUN_TIME,
    SECOND_RUN_FROM,
    open_shop,
    find_existing_warehouse,
)
from tillhouse.reports.integrity import run_integrity_checks
from tillhouse.shop import Shop
from tillhouse.warehouse import Warehouse

QUARTER_STARTS = tuple(
    datetime(2023 + months // 12, months % 12 + 1, 1) for months in range(3, 25, 3)
)


def load_curated_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Validate the feeds, load both dimensions, then load and return the order fact table."""
    if warehouse := find_existing_warehouse(spark, warehouse_dir):
        workflow.validate(warehouse, run_time)
        workflow.curate(warehouse, run_time)
        return warehouse.fact_orders.read()
    shop, warehouse = open_shop(spark, data_dir), Warehouse(spark, warehouse_dir)
    run = max(warehouse.validated(feed).next_run() for feed in STAR_FEEDS)
    insert_all_unseen(
        warehouse, run, {feed: shop.validated(feed) for feed in STAR_FEEDS}
    )
    load_star(warehouse, run, run_time)
    return warehouse.fact_orders.read()


def fact_orders_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split_at: datetime = SECOND_RUN_FROM,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the star schema in two runs and return the fact rows with their change type.

    The second run is incremental and rewrites only the affected orders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _load_in_two_runs(warehouse, open_shop(spark, data_dir), split_at, run_time)
    fact_table = warehouse.fact_orders
    return with_change_type(fact_table.read(), fact_table.read(through=1)).drop(
        "customer_sk", "product_sk"
    )


def star_integrity_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count key, SCD history and referential integrity violations in a warehouse.

    If ``data_dir`` is an export, it is first loaded into a warehouse in two runs.
    """
    warehouse = Warehouse.open(spark, data_dir)
    if not warehouse.is_loaded():
        warehouse = Warehouse(spark, warehouse_dir)
        _load_in_two_runs(
            warehouse, open_shop(spark, data_dir), SECOND_RUN_FROM, RUN_TIME, FEEDS
        )
    return run_integrity_checks(warehouse)


def fact_orders_canonical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table after normalizing IDs exported as decimals, so that more foreign keys match."""
    return open_shop(spark, data_dir).with_repaired_ids().fact


def dim_customers_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split_at: datetime = SECOND_RUN_FROM,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge two customer batches into the SCD Type 2 dimension, expiring changed versions and inserting new ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    batches = open_shop(spark, data_dir).two_batches(CUSTOMERS, split_at)
    warehouse.record_input("dim_customers_scd2_merge", batches.values())
    dimension = warehouse.dim_customers
    for run, batch_time in enumerate((split_at, run_time), start=1):
        dimension.write(
            run,
            dimensions.customer_changes(
                dimension.read(), get_valid_rows(batches[run], CUSTOMERS), batch_time
            ),
        )
    return dimension.read()


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer history from all loads, with version numbers and contiguous validity intervals."""
    return dimensions.customer_history(open_shop(spark, data_dir).raw(CUSTOMERS))


def customers_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = QUARTER_STARTS
) -> DataFrame:
    """Return a point-in-time snapshot of the customer dimension for each timestamp in ``moments``."""
    versions_df = get_versions_as_of(dim_customers_history(spark, data_dir), moments)
    return versions_df.select(
        "as_of", "customer_id", "version_no", *CUSTOMERS.attributes
    )


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's name and city as of the order date."""
    orders_df = open_shop(spark, data_dir).orders.drop(LOADED_AT)
    return dimensions.with_customer_version(
        orders_df, dim_customers_history(spark, data_dir)
    )


def dim_products_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split_at: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Upsert two product batches into the dimension and return each product with the second batch's merge action."""
    warehouse = Warehouse(spark, warehouse_dir)
    batches = open_shop(spark, data_dir).two_batches(PRODUCTS, split_at)
    warehouse.record_input("dim_products_upsert", batches.values())
    dimension = warehouse.dim_products
    for run, batch_df in batches.items():
        dimension.write(
            run,
            dimensions.product_changes(
                dimension.read(), get_valid_rows(batch_df, PRODUCTS)
            ),
        )
    merge_action = (
        F.when(F.col("last_loaded") < moment(split_at), "UNTOUCHED")
        .when(F.col("first_loaded") < moment(split_at), "UPDATED")
        .otherwise("INSERTED")
    )
    return dimension.read().select(
        "product_sk", *PRODUCTS.columns, merge_action.alias("last_action")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build list price history with validity intervals, which the product dimension does not retain."""
    return dimensions.price_history(open_shop(spark, data_dir).raw(PRODUCTS))


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension with a calendar spanning all order dates."""
    table = Warehouse(spark, warehouse_dir).dim_date
    table.replace(
        table.next_run(),
        dimensions.build_date_dimension(open_shop(spark, data_dir).orders),
    )
    return table.read()


def _load_in_two_runs(
    warehouse: Warehouse,
    shop: Shop,
    split_at: datetime,
    run_time: datetime,
    feeds: Sequence[Feed] = STAR_FEEDS,
) -> None:
    warehouse.record_input(
        "star_in_two_runs", shop.raw_tables(feeds).values(), split_at
    )
    batches_by_feed = {feed: shop.two_batches(feed, split_at) for feed in feeds}
    for run, batch_time in enumerate((split_at, run_time), start=1):
        insert_all_unseen(
            warehouse,
            run,
            {
                feed: get_valid_rows(batches[run], feed)
                for feed, batches in batches_by_feed.items()
            },
        )
        load_star(warehouse, run, batch_time)
