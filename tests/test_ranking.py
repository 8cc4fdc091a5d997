"""Compare the distributed ranking operators with Spark's window functions, which need all rows in one partition."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse.operators.ranking import (
    overall_top_with_ties,
    ntile_from_row_number,
    build_top_ntile_filter,
    top_with_ties,
    with_row_number,
    with_running_totals,
)


@pytest.fixture
def amounts(spark, configure):
    """Return amounts with a third tied near the top. Disable coalescing so these few rows span several range partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(1003).selectExpr(
        "string(id div 2) AS id",
        "if(id % 2 = 0, NULL, 'x') AS part",
        "if(id % 5 = 0, NULL, id % 4) AS group",
        "cast(if(id % 3 = 0, 95, hash(id) % 100) AS decimal(10,2)) AS amount",
    )


def test_row_numbers_and_running_totals(amounts):
    order_by = [F.desc("amount"), "id", "part"]
    numbered, row_count = with_row_number(amounts, order_by, "place")
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        amounts.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
    assert row_count == 1003

    running_totals, grand_totals = with_running_totals(
        amounts, order_by, {"so_far": "amount"}
    )
    assert collect_sorted_rows(running_totals) == collect_sorted_rows(
        amounts.withColumn("so_far", F.sum("amount").over(Window.orderBy(*order_by)))
    )
    assert grand_totals == {"so_far": amounts.agg(F.sum("amount")).first()[0]}


@pytest.mark.parametrize("count", [1, 9, 10, 11, 29, 100])
def test_ntile_from_row_number_matches_spark_ntile(spark, count):
    df = spark.range(1, count + 1).withColumn(
        "ntile", F.ntile(10).over(Window.orderBy("id"))
    )
    assert df.filter(
        ntile_from_row_number(F.col("id"), count, 10) != F.col("ntile")
    ).isEmpty()


@pytest.mark.parametrize("few_rows", [0, 10_000])
def test_top_ntile_filter_breaks_ties_at_boundary(amounts, few_rows):
    deciles = amounts.withColumn(
        "tile", F.ntile(10).over(Window.orderBy(F.desc("amount"), "id", "part"))
    )
    is_top_decile, min_amount = build_top_ntile_filter(
        amounts, 10, "amount", ["id", "part"], few_rows
    )
    assert collect_sorted_rows(amounts.filter(is_top_decile)) == collect_sorted_rows(
        deciles.filter("tile = 1").drop("tile")
    )
    assert (min_amount,) == min(
        collect_sorted_rows(amounts.filter(is_top_decile), "amount")
    )


@pytest.mark.parametrize("k", [1, 5])
def test_top_k_includes_ties(amounts, k):
    ranked = amounts.withColumn(
        "rank", F.rank().over(Window.partitionBy("group").orderBy(F.desc("amount")))
    )
    assert collect_sorted_rows(
        top_with_ties(amounts, k, "amount", ["group"], "rank")
    ) == collect_sorted_rows(ranked.filter(F.col("rank") <= k))

    ranked = amounts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("amount"))))
    assert collect_sorted_rows(
        overall_top_with_ties(amounts, k, "amount")
    ) == collect_sorted_rows(ranked.filter(f"rank <= {k}").drop("rank"))
