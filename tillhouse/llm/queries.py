"""Corpus queries that run the operators with production settings. Each query takes ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, source), ``embeddings.parquet`` (vec_id, embedding) and
``labels.parquet`` (doc_id, quality, toxic). For operators with large outputs, the query returns lengths and
checksums that can be used to compare two runs or two copies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import sharding, token_store
from tillhouse.llm.batches import flatten_lists
from tillhouse.llm.columns import doc_id, text_or_empty
from tillhouse.llm.domain_fit import cross_entropy_difference
from tillhouse.llm.licences import scan_licences, train_licence_model
from tillhouse.llm.lookup import only_listed
from tillhouse.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.packing import tokenize_and_chunk, pack_chunks
from tillhouse.llm.personal_data import (
    SEED_KINDS,
    find_personal_data,
    collect_spans_per_document,
)
from tillhouse.llm.quality import evaluate_documents
from tillhouse.llm.tokens import resolve_tokenizer_path
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.scratch import materialize, scratch_folder

SEQUENCE_TOKENS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full document corpus."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents with EOS id 1, split them into chunks that fit a sequence and checksum each chunk."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(), end_id=1, capacity=SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses per document, with its source's size and target."""
    return build_standard_mix(read_documents(spark, data_dir)).usage()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return collect_spans_per_document(docs, find_personal_data(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cosine neighbours, excluding itself, of each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, with its likely licence notice paragraphs as JSON."""
    docs = read_documents(spark, data_dir)
    return scan_licences(docs, train_licence_model(docs)).withColumn(
        "notices", F.to_json("notices")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store with EOS id 2, then read back each document's offset, length and checksum."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_lists(batch["token_ids"])
            checksums = [
                zlib.crc32(tokens)
                for tokens in np.split(ids.to_numpy().astype("<u4"), offsets[1:-1])
            ]
            digest = batch.select(token_store.SORT_COLUMNS).append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield digest.append_column("ids_crc32", pa.array(checksums, pa.int64()))

    with scratch_folder(spark, "tokens") as path:
        token_store.write_token_store(
            read_documents(spark, data_dir), path, resolve_tokenizer_path(), end_id=2
        )
    schema = "doc_id long, text_hash long, n_tokens long, ids_crc32 long"
    digests = materialize(
        token_store.read_token_store(spark, path).mapInArrow(compute_digests, schema)
    )
    with_offsets, _ = with_running_totals(
        digests, token_store.SORT_COLUMNS, {"end": "n_tokens"}
    )
    return with_offsets.select(
        "doc_id",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def domain_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic. Lower scores mean a closer match."""
    docs = read_documents(spark, data_dir)
    target_ids = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    return cross_entropy_difference(
        docs, only_listed(docs, doc_id(), target_ids), resolve_tokenizer_path()
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return each chunk's position."""
    return pack_chunks(
        build_training_chunks(read_documents(spark, data_dir)).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and keep/drop decision, using its source as the host."""
    return evaluate_documents(read_documents(spark, data_dir)).drop("row_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement on eight shards (four racks, two regions) and its shard after adding a ninth.

    ``law`` names the guarantee: placement depends only on key and tree, and documents move only to the new shard.
    """
    content = text_or_empty().cast("binary")
    size = (F.length(content).cast("long") + 1).alias("size")
    digests = materialize(
        read_documents(spark, data_dir).select(
            doc_id(), size, F.crc32(content).alias("text_crc32")
        )
    )
    tree = sharding.build_balanced_tree(8)
    shard_after_expansion = sharding.compute_placement(
        doc_id(), sharding.add_shard(tree, region=1, rack=3)
    )["shard"]
    return sharding.assign_shards(digests, tree).select(
        *digests.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_expansion.alias("grown_shard"),
        "region",
        "rack",
    )
