"""Size-limited sampling for training the small models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(
    df: DataFrame, max_rows: int, key_columns: Sequence[str], seed: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, ordered by an added ``draw`` hash of ``key_columns``.

    Rows are prefiltered to about twice that size, so the final sort stays small regardless of the upstream task count.
    """
    modulus = max(df.count() // (2 * max_rows), 1)
    hashed = df.withColumn("draw", F.xxhash64(F.lit(seed), *key_columns))
    return hashed.filter(F.col("draw") % modulus == 0).orderBy("draw").limit(max_rows)
