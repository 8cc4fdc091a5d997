import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import formatted_plan
from tillhouse.llm import parking


@pytest.mark.parametrize("n_rows, block_bits", [(0, 16), (500, 3), (140_000, 16)])
def test_joins_each_staged_row_to_its_result(spark, monkeypatch, n_rows, block_bits):
    monkeypatch.setattr(parking, "_BLOCK_BITS", block_bits)
    staged = parking.stage_rows(spark.range(0, n_rows, numPartitions=2))
    results = staged.select((-F.col("id")).alias("negated"), "row_no").repartition(5)
    joined = parking.join_results(staged, results)
    assert tuple(
        joined.agg(F.count("*"), F.expr("count_if(result.negated = -id)")).first()
    ) == (n_rows, n_rows)


def test_wide_columns_are_not_shuffled_and_no_staging_tables_remain(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    staged = parking.stage_rows(
        spark.range(1000).withColumn("payload", F.md5(F.hex("id")))
    )
    joined = parking.join_results(staged, staged.select("row_no", "id").repartition(3))
    assert joined.toArrow().num_rows == 1000
    shuffle_inputs = re.findall(r"Exchange\nInput .*", formatted_plan(joined))
    assert shuffle_inputs and not any(
        "payload" in columns for columns in shuffle_inputs
    )
    assert spark.sql("SHOW TABLES LIKE 'tillhouse_parked*'").isEmpty()
