"""A shop's data layers as DataFrames, either computed from raw rows or read from a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.detection import logged_order_anomalies
from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.functions.times import moment
from tillhouse.layers import analytics, marts
from tillhouse.layers.anomalies import DETECTION_COLUMNS, find_order_anomalies
from tillhouse.layers.dimensions import open_versions
from tillhouse.layers.star import order_fact
from tillhouse.layers.validation import (
    prepare_raw_rows,
    get_valid_rows,
    with_repaired_ids,
)
from tillhouse.operators.history import START
from tillhouse.operators.joins import has_hot_key, filter_by_keys
from tillhouse.operators.merge import with_surrogate_keys
from tillhouse.options import Options
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse


class Shop:
    """The layers produced by a single run over each feed's ``raw`` rows, computed without writing to a warehouse.

    Reports access only the layers they need, and Catalyst prunes unused columns and joins.
    """

    options = Options()

    def __init__(self, raw: Callable[[Feed], DataFrame], run_time: datetime) -> None:
        self.raw = raw
        self.run_time = run_time

    def with_repaired_ids(self) -> Shop:
        """Return a shop built from the same rows with normalized ids, e.g. '7.0' becomes '7'."""
        return Shop(lambda feed: with_repaired_ids(self.raw(feed), feed), self.run_time)

    def raw_tables(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in feeds}

    def two_batches(self, feed: Feed, split_at: datetime) -> dict[int, DataFrame]:
        """Split raw rows into batches keyed by run number: 1 for rows loaded before ``split_at``, 2 for the rest."""
        df = self.raw(feed)
        is_before_split = F.col(LOADED_AT) < moment(split_at)
        return {1: df.filter(is_before_split), 2: df.filter(~is_before_split)}

    def validated(self, feed: Feed) -> DataFrame:
        return get_valid_rows(self.raw(feed), feed)

    def reusable(self, fact_subset: DataFrame) -> DataFrame:
        """Materialize a subset of the fact table so that repeated reads are cheap."""
        return materialize(fact_subset)

    def findings(self, materialized_fact: DataFrame | None = None) -> DataFrame:
        """Return the anomalies in the fact table. Pass ``materialized_fact`` to reuse an existing copy of the table."""
        return find_order_anomalies(
            materialize(self.fact.select(*DETECTION_COLUMNS))
            if materialized_fact is None
            else materialized_fact
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self.validated(CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.validated(PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.validated(ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.validated(ORDER_ITEMS)

    @cached_property
    def activity(self) -> DataFrame:
        return self.validated(USER_ACTIVITY)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return with_surrogate_keys(
            open_versions(self.customers, self.run_time),
            "customer_sk",
            ["customer_id", START],
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return with_surrogate_keys(self.products, "product_sk", ["product_id"])

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table with business keys only. Surrogate keys are meaningful only with persisted dimensions."""
        has_order_skew = has_hot_key(self.raw(ORDER_ITEMS), "order_id")
        fact = order_fact(
            self.orders,
            self.items,
            self.dim_customers,
            self.dim_products,
            has_order_skew,
        )
        return fact.drop("customer_sk", "product_sk")

    @cached_property
    def weighted_orders(self) -> DataFrame:
        """All orders, each weighted by its number of fact rows."""
        return marts.weighted_by_items(self.orders, self.items, "left")

    @cached_property
    def customer_mart(self) -> DataFrame:
        return marts.customer_mart(self.dim_customers)

    @cached_property
    def order_mart(self) -> DataFrame:
        return marts.order_mart(self.fact)

    @cached_property
    def sales(self) -> DataFrame:
        """Orders with at least one known product, weighted by the number of such items. The customer may be unknown."""
        return marts.weighted_by_items(
            self.orders,
            filter_by_keys(self.items, self.products, "product_id"),
            "inner",
        )

    @cached_property
    def customer_totals(self) -> DataFrame:
        return analytics.customer_totals(self.customer_mart, self.sales)


class StoredShop(Shop):
    """Layers read from a loaded warehouse, so reports do not repeat validation or the fact table joins."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(partial(stored_raw, warehouse), datetime.now())
        self.warehouse = warehouse
        self.options = warehouse.options
        fact = warehouse.fact_orders.read()
        count_orders_once = warehouse.options.count_orders_once
        self.dim_customers = warehouse.dim_customers.read()
        self.dim_products = warehouse.dim_products.read()
        self.fact = fact.drop("customer_sk", "product_sk")
        self.weighted_orders = marts.weighted_orders(fact, count_orders_once)
        self.sales = marts.weighted_orders(
            self.fact.filter("product_id IS NOT NULL"), count_orders_once
        )

    def reusable(self, fact_subset: DataFrame) -> DataFrame:
        return fact_subset

    def validated(self, feed: Feed) -> DataFrame:
        return self.warehouse.validated(feed).read()

    def findings(self, materialized_fact: DataFrame | None = None) -> DataFrame:
        return logged_order_anomalies(self.warehouse)


def stored_raw(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's raw rows and prepare them for validation using the warehouse's options."""
    return prepare_raw_rows(warehouse.raw(feed).read(), feed, warehouse.options)
