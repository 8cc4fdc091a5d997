"""Test query plans on skewed data (one key has a third of the rows), with Spark's size thresholds scaled down to match."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan
from tillhouse.feeds import ORDER_ITEMS, ORDERS
from tillhouse.layers.star import order_fact
from tillhouse.layers.validation import get_valid_rows
from tillhouse.operators.joins import prune_by_batch_keys, skew_join
from tillhouse.operators.merge import get_rows_to_insert
from tillhouse.plans import quality
from tillhouse.plans.shop import SECOND_RUN_FROM, open_shop
from tillhouse.reports.outliers import compute_value_deciles
from tillhouse.sources.scratch import materialize

NUM_ROWS = 60_000
HOT_KEY = "string(if(id % 3 = 0, 0, id))"


@pytest.fixture
def rows(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    return spark.range(0, NUM_ROWS, numPartitions=8)


def max_partition_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    counts = [
        count
        for _, count in materialize(df).groupBy("_metadata.file_name").count().collect()
    ]
    return max(counts) / sum(counts)


def test_skew_join_splits_hot_key_against_aggregated_table(rows):
    events = rows.selectExpr(f"{HOT_KEY} AS key", "md5(string(id)) AS payload")
    keys = rows.selectExpr("string(id) AS key").distinct()
    assert max_partition_share(events.join(keys, "key")) > 1 / 3
    assert max_partition_share(skew_join(events, keys, "key")) < 1 / 8


def test_order_fact_distributes_skewed_order_across_tasks(rows):
    orders = rows.selectExpr("string(id)", HOT_KEY, "date(NULL)", "1").toDF(
        *ORDERS.columns
    )
    items = rows.selectExpr("md5(string(id))", HOT_KEY, HOT_KEY, "1").toDF(
        *ORDER_ITEMS.columns
    )
    customers = rows.selectExpr(
        "id AS customer_sk", "string(id) AS customer_id", "true AS is_current"
    )
    products = rows.selectExpr("id AS product_sk", "string(id) AS product_id")
    assert max_partition_share(order_fact(orders, items, customers, products)) < 1 / 8


def test_value_deciles_distribute_skewed_amount_across_tasks(rows):
    orders = rows.selectExpr(
        "string(id) AS order_id", f"cast({HOT_KEY} AS decimal(10,2)) AS total_amount"
    )
    partition_sizes = compute_value_deciles(orders).groupBy(F.input_file_name()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 8


def test_small_batch_prunes_large_table_before_shuffle(spark):
    plan = physical_plan(get_rows_to_insert(spark.range(10**12), spark.range(10), "id"))
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Range \(0, 1000000000000", plan
    )


def test_small_batch_keys_are_pushed_down_to_scan(spark):
    table = materialize(spark.range(1000))
    pruned = prune_by_batch_keys(table, spark.range(0, 2000, 50), "id")
    assert re.search(r"PushedFilters: \[Or\(.*In\(id", physical_plan(pruned))
    assert sorted(row.id for row in pruned.collect()) == list(range(0, 1000, 50))
    assert [
        prune_by_batch_keys(table, spark.range(size), "id").count()
        for size in (0, 200, 201)
    ] == [0, 200, 1000]


def test_deduplication_aggregates_before_shuffle_and_pushes_down_batch_filter(
    spark, exports
):
    batch = open_shop(spark, exports["odd"]).two_batches(ORDERS, SECOND_RUN_FROM)[2]
    plan = physical_plan(get_valid_rows(batch, ORDERS))
    assert (
        re.search(r"Exchange hashpartitioning\(order_id.*\n.*partial_max", plan)
        and plan.count("Exchange") == 1
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(_load_timestamp", plan)


def test_report_prunes_unused_columns(spark, exports):
    assert re.findall(
        "ReadSchema: (.*)", physical_plan(quality.feed_lateness(spark, exports["odd"]))
    ) == [
        "struct<order_date:date,_load_timestamp:timestamp_ntz>",
        "struct<activity_time:timestamp_ntz,_load_timestamp:timestamp_ntz>",
    ]
