"""The weighted Misra-Gries summary, which finds heavy hitters in bounded memory without shuffling the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_heavy_hitters(
    df: DataFrame, key: str, weight_col: str, counters: int
) -> DataFrame:
    """Estimate the sum of ``weight_col`` per non-null ``key``. The row with a null key holds the exact grand total.

    Estimates never overcount, and undercount by at most the total divided by ``counters + 1``; an omitted key has
    an estimate of 0. Each task emits at most ``counters`` keys, and the partial summaries are merged by summing.
    """

    def summarize_partition(batches):
        import pandas as pd

        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            total += int(batch[weight_col].sum())
            summary = (
                pd.concat([summary, batch.set_index(key)[weight_col]])
                .groupby(level=0, sort=False)
                .sum()
            )
            if len(summary) > counters:
                summary -= summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > 0]
        yield pd.DataFrame({key: [*summary.index, None], weight_col: [*summary, total]})

    weighted = df.select(key, F.col(weight_col).cast("bigint")).dropna()
    schema = ", ".join(f"{name} {dtype}" for name, dtype in weighted.dtypes)
    return (
        weighted.mapInPandas(summarize_partition, schema)
        .groupBy(key)
        .agg(F.sum(weight_col).alias(weight_col))
    )
