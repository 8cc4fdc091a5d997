from tests.support import create_df, collect_sorted_rows
from tillhouse.operators.dedup import get_max_row_per_key, get_min_row_per_key
from tillhouse.operators.merge import (
    get_rows_to_insert,
    get_rows_to_upsert,
    with_surrogate_keys,
)


def test_dedup_breaks_ties_on_remaining_columns_with_nulls_first_and_code_point_order(
    spark,
):
    rows = [
        ("a", "z", 1),
        ("a", None, 2),
        ("a", "", 2),
        ("b", "～", 1),
        ("b", "\U0001f600", 1),
        (None, "x", 1),
    ]
    df = create_df(spark, rows * 2, id="string", text="string", load="int").repartition(
        3
    )
    assert collect_sorted_rows(get_max_row_per_key(df, ["id"], ["load"])) == [
        rows[5],
        rows[2],
        rows[4],
    ]
    assert collect_sorted_rows(get_min_row_per_key(df, ["id"], ["load"])) == [
        rows[5],
        rows[0],
        rows[3],
    ]


def test_insert_only_merge_skips_existing_keys_and_inserts_null_keys(spark):
    target_df = create_df(spark, [("a", 1), (None, 1), ("c", 1)], id="string", n="int")
    source_df = create_df(spark, [("a", 2), ("A", 2), (None, 2)], id="string", n="int")
    assert collect_sorted_rows(get_rows_to_insert(target_df, source_df, "id")) == [
        (None, 2),
        ("A", 2),
    ]


def test_upsert_preserves_surrogate_keys_and_overwrites_with_nulls(spark):
    target_df = create_df(
        spark,
        [(5, "a", "old", 1), (9, "b", "old", 1)],
        sk="bigint",
        id="string",
        text="string",
        born="int",
    )
    source_df = create_df(
        spark, [("a", None, 2), ("c", "new", 2)], id="string", text="string", born="int"
    )
    updated, inserted = collect_sorted_rows(
        get_rows_to_upsert(target_df, source_df, "id", "sk", keep=["born"]),
        "id",
        "text",
        "born",
        "sk",
    )
    assert updated == ("a", None, 1, 5)
    assert inserted[:3] == ("c", "new", 2) and inserted[3] > 9


def test_surrogate_keys_are_unique_and_do_not_depend_on_partitioning(spark):
    ids_df = spark.range(30_000)
    keyed_rows = collect_sorted_rows(with_surrogate_keys(ids_df, "sk", ["id"]))
    assert keyed_rows == collect_sorted_rows(
        with_surrogate_keys(ids_df.repartition(5), "sk", ["id"])
    )
    surrogate_keys = {key for _, key in keyed_rows}
    assert len(surrogate_keys) == 30_000 and min(surrogate_keys) > 0
