"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its
output is written as Parquet to shared storage and read back as the next stage's ``docs``. All stages but the last
preserve their input columns, including extra ones, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_chunks
from tillhouse.llm.personal_data import find_personal_data, redact
from tillhouse.llm.quality import keep_good_documents
from tillhouse.llm.queries import (
    SEQUENCE_TOKENS,
    read_documents,
    build_standard_mix,
    build_training_chunks,
)
from tillhouse.sources.scratch import scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule or come from a rejected source.

    Null and empty texts are dropped as too short. Duplicate rows get the same verdict; a null id or source is allowed.
    """
    return keep_good_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of five-word shingles, keeping the smallest id per group.

    Rows with the same id are reduced to one. Rows with no words or a null id belong to no group and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders such as ``[EMAIL]``, and recompute ``n_chars`` if that column exists.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    redacted = redact(docs, find_personal_data(docs))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Copies keep their original ``doc_id``.

    Texts with no words contribute nothing to the mix and are dropped. A null source or id is treated as a normal value.
    """
    return build_standard_mix(docs).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids``, ``sequence_id`` and ``offset`` in that sequence.

    Every copy is packed. A null or empty text yields only the EOS token. Only texts longer than a sequence are split.
    """
    return pack_chunks(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass ``documents.parquet`` through all stages. A stage's intermediate files go once its result is written."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_folder(spark, name) as path, scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
