"""Tests for reading a keyed table after large runs that update only a few existing rows."""

from dataclasses import replace

import pytest

from tests.support import physical_plan, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.mark.parametrize("month_of", [None, "day"])
def test_keyed_table_read_does_not_shuffle_rows(spark, warehouse, configure, month_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    table = replace(
        warehouse.table("keyed", "key string, version int, day date", ("key",)),
        month_of=month_of,
    )
    id_ranges = {
        1: (0, NUM_ROWS),
        2: (NUM_ROWS - 3, 2 * NUM_ROWS),
        3: (NUM_ROWS - 1, NUM_ROWS + 1),
        4: (2 * NUM_ROWS - 5, 3 * NUM_ROWS),
    }
    for run_id, id_range in id_ranges.items():
        column_exprs = (
            "md5(string(id)) AS key",
            f"{run_id} AS version",
            f"make_date(2024, {run_id}, 1) AS day",
        )
        table.write(run_id, spark.range(*id_range).selectExpr(*column_exprs))

    for df in (table.read(), spark.sql(table.as_sql())):
        assert collect_sorted_rows(df.groupBy("version").count()) == [
            (1, NUM_ROWS - 3),
            (2, NUM_ROWS - 4),
            (3, 2),
            (4, NUM_ROWS + 5),
        ]
    assert collect_sorted_rows(table.read(2).groupBy("version").count()) == [
        (1, NUM_ROWS - 3),
        (2, NUM_ROWS + 3),
    ]
    assert "BroadcastHashJoin" in physical_plan(table.read())
