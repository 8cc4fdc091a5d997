"""ORC storage for token ids, supporting stripe-level reads and document lookups without a full scan."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts, to_list_array
from tillhouse.llm.columns import doc_id, text_or_empty
from tillhouse.llm.tokens import encode

SCHEMA = "doc_id long, text_hash long, token_ids array<int>"
# Global sort order, both within each file and across files in file name order.
SORT_COLUMNS = ("doc_id", "text_hash")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
    bloom_filter_fpp: float = 0.01,
) -> None:
    """Tokenize each text, append ``end_id`` and write one row per document to the new directory ``path``.

    Each file holds one sorted ``doc_id`` range, split into stripes of about ``stripe_bytes`` that tasks read
    independently. Each group of ``row_index_stride`` documents (minimum 1,000) has an index entry with min/max
    statistics and a Bloom filter on ``doc_id``.

    Null or empty texts are stored as just ``end_id``, and long texts are not truncated. Null ids sort first. Rows with
    duplicate ids are all stored, ordered by text hash. Other columns are ignored. Empty input gives an empty store.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(SORT_COLUMNS).append_column(
            "token_ids", to_list_array(*encode(batch["text"], tokenizer_path, end_id))
        )

    # Sorting samples its input in a separate pass, so sort first to avoid running the expensive tokenization twice.
    sorted_docs = (
        docs.select(doc_id(), text_or_empty())
        .withColumn("text_hash", F.xxhash64("text"))
        .sort(*SORT_COLUMNS)
    )
    orc_options = {
        # This format version supports integer RLEv2, with bit packing and delta encoding.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": "true",
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_filter_fpp,
    }
    map_texts(sorted_docs, encode_batch, SCHEMA).write.options(**orc_options).orc(
        path, compression="zstd"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents, optionally filtered to ``doc_ids``.

    Predicates on ``doc_id`` are pushed down to the ORC reader, which skips non-matching files, stripes and row groups.
    """
    df = spark.read.schema(SCHEMA).orc(path)
    return df if doc_ids is None else df.filter(F.col("doc_id").isin(list(doc_ids)))
