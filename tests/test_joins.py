import pytest
from pyspark.sql import functions as F

from tests.support import create_df, physical_plan, collect_sorted_rows
from tillhouse.operators.joins import (
    has_hot_key,
    cross_join_choices,
    skew_join,
    left_join_children,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], id="string", x="int"
    )
    right_df = create_df(
        spark, [("a", 4), ("a", 5), ("c", 6), (None, 7)], id="string", y="int"
    )
    assert collect_sorted_rows(
        skew_join(left_df, right_df, "id", how)
    ) == collect_sorted_rows(left_df.join(right_df, "id", how))


@pytest.mark.parametrize("hot_parents", [False, True])
def test_left_join_children_keeps_all_parents_and_drops_orphans(spark, hot_parents):
    parents_df = create_df(spark, [("a", 1), ("b", 2)], id="string", x="int")
    children_df = create_df(
        spark, [("a", 4), ("a", 4), ("c", 6), (None, 7)], id="string", y="int"
    )
    assert collect_sorted_rows(
        left_join_children(parents_df, children_df, "id", hot_parents)
    ) == [("a", 1, 4), ("a", 1, 4), ("b", 2, None)]


def test_has_hot_key_detects_skew_and_ignores_nulls(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS hot", "if(id % 3 = 0, NULL, id) AS sparse"
    )
    assert has_hot_key(df, "hot")
    assert not has_hot_key(df, "sparse")
    assert not has_hot_key(df.limit(0), "hot")


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_broadcast"), [(1 << 20, True), (10, False)]
)
def test_cross_join_broadcasts_choices_only_below_size_threshold(
    spark, configure, broadcast_bytes, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = cross_join_choices(
        spark.range(3),
        spark.range(7).select(F.col("id").alias("choice")),
        broadcast_bytes,
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id, choice) for row_id in range(3) for choice in range(7)
    ]
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
