"""Interval join of the order and order item streams on order ID and load time.

Spark's built-in stream-stream join would keep all items of an order in a single state partition, and would not emit
unmatched orders until later rows advance the watermark. This job buffers rows that can still match in state tables
instead, so the join can split a skewed order across tasks and pending orders can be queried at any time.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import LOADED_AT, ORDER_ITEMS, ORDERS, Feed
from tillhouse.functions.times import moment, time_bucket
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.sources.run_table import RunTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runner import union_raw_streams, start_job
from tillhouse.warehouse import Warehouse

_ORDER_COLUMNS = [*ORDERS.columns, "order_loaded"]
_ITEM_COLUMNS = [*ORDER_ITEMS.columns, "item_loaded"]
_ORDER_SCHEMA = ORDERS.schema.replace(LOADED_AT, "order_loaded")
_ITEM_SCHEMA = "order_item_id string, product_id string, quantity bigint, item_loaded timestamp_ntz"


class OrderMatchingJob:
    """A streaming join of orders to items loaded at most ``within`` apart, with its output and state tables."""

    def __init__(
        self, warehouse: Warehouse, within: timedelta = timedelta(hours=24)
    ) -> None:
        self.warehouse = warehouse
        self.within = within
        self.pairs = warehouse.table(
            "live/order_item_pairs", f"{_ORDER_SCHEMA}, {_ITEM_SCHEMA}"
        )
        self.overdue_orders = warehouse.table(
            "live/orders_without_items", _ORDER_SCHEMA
        )
        self.open_orders = warehouse.state(
            "state/open_orders", f"{_ORDER_SCHEMA}, is_matched boolean"
        )
        self.open_items = warehouse.state(
            "state/open_items", f"order_id string, {_ITEM_SCHEMA}"
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        stream_df = union_raw_streams(self.warehouse, [ORDERS, ORDER_ITEMS])
        output_tables = [
            self.pairs,
            self.overdue_orders,
            self.open_orders,
            self.open_items,
        ]
        return start_job(
            self.warehouse,
            "order_matching",
            stream_df,
            self._match,
            output_tables,
            every,
        )

    def result(self) -> DataFrame:
        """Return all matched pairs so far, plus unmatched orders (overdue or pending) with null item columns."""
        pending_df = self.open_orders.read().filter("NOT is_matched").drop("is_matched")
        return union_all([self.pairs.read(), self.overdue_orders.read(), pending_df])

    def _match(self, rows: DataFrame, run: int) -> None:
        spark = self.warehouse.spark
        join_sides = [
            (ORDERS, _ORDER_COLUMNS, self.open_orders),
            (ORDER_ITEMS, _ITEM_COLUMNS, self.open_items),
        ]
        orders_df, items_df = run_concurrently(
            spark,
            (
                partial(_merge_pending_and_new_rows, rows, run, *side)
                for side in join_sides
            ),
        )
        self.pairs.write(run, self._new_pairs(orders_df, items_df))

        matched_df = self.pairs.written(run - 1, run).select(
            *_ORDER_COLUMNS, F.lit(True).alias("is_matched")
        )
        match_flags_df = union_all(
            [
                orders_df.withColumn("is_matched", F.lit(False)),
                self.open_orders.read(run - 1),
                matched_df,
            ]
        )
        match_status_df = match_flags_df.groupBy(*_ORDER_COLUMNS).agg(
            F.bool_or("is_matched").alias("is_matched")
        )

        # The slower stream drives state eviction: it may still deliver rows at or after its latest load time.
        max_load_times = tuple(
            union_all([orders_df, items_df])
            .agg(F.max("order_loaded"), F.max("item_loaded"))
            .first()
        )
        watermark = (
            None
            if None in max_load_times
            else moment(min(max_load_times)) - F.lit(self.within)
        )
        order_is_open, item_is_open = (
            F.lit(True) if watermark is None else F.col(time_col) >= watermark
            for time_col in ("order_loaded", "item_loaded")
        )
        write_tasks = [
            partial(
                self.overdue_orders.write,
                run,
                match_status_df.filter(~order_is_open & ~F.col("is_matched")),
            ),
            partial(
                self.open_orders.replace, run, match_status_df.filter(order_is_open)
            ),
            partial(self.open_items.replace, run, items_df.filter(item_is_open)),
        ]
        run_concurrently(spark, write_tasks)

    def _new_pairs(self, orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return new order-item matches. A time bucket in the join key limits fan-out for frequently resent orders."""
        bucket_width = 2 * self.within
        first_bucket = time_bucket("earliest_item", bucket_width)
        order_buckets_df = orders_df.withColumn(
            "earliest_item", F.col("order_loaded") - F.lit(self.within)
        ).select(
            *_ORDER_COLUMNS,
            F.col("is_new").alias("order_is_new"),
            F.explode(F.array(first_bucket, first_bucket + 1)).alias("slot"),
        )
        candidates_df = skew_join(
            items_df.withColumn("slot", time_bucket("item_loaded", bucket_width)),
            order_buckets_df,
            ["order_id", "slot"],
        )
        load_time_diff = F.abs(F.col("order_loaded") - F.col("item_loaded"))
        return candidates_df.filter("is_new OR order_is_new").filter(
            load_time_diff <= F.lit(self.within)
        )


def _merge_pending_and_new_rows(
    rows: DataFrame, run: int, feed: Feed, columns: list[str], waiting: RunTable
) -> DataFrame:
    """Union and deduplicate a feed's pending and valid incoming rows. ``is_new`` is false for rows already pending."""
    valid_df = rows.filter(
        (F.col("feed") == feed.name) & F.col(feed.key).isNotNull() & feed.rule.passes
    )
    incoming_df = valid_df.select(*feed.columns, LOADED_AT, F.lit(True)).toDF(
        *columns, "is_new"
    )
    pending_df = waiting.read(run - 1).select(*columns, F.lit(False).alias("is_new"))
    return materialize(
        incoming_df.unionByName(pending_df)
        .groupBy(*columns)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
