"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Chunks are sorted by length and assigned round-robin to fixed-size pools, so every pool has the length distribution of
the whole corpus. Each pool is packed by several islands of a grouping genetic algorithm, one Spark group per island.
After each epoch a shuffle migrates every island's best packing to the next island of its pool. The search uses only
lengths; the token ids stay in their staging files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    ensure_importable_on_workers,
    map_texts,
    repartition_for_compute,
)
from tillhouse.llm.columns import doc_id, get_column_refs, text_or_empty
from tillhouse.llm.evolution import Island
from tillhouse.llm.parking import stage_rows, join_results
from tillhouse.llm.tokens import encode
from tillhouse.operators.ranking import with_row_number

_PACKINGS_SCHEMA = (
    "pool long, island long, lengths array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search settings. Each pool wastes half a sequence on average, however well it is packed."""

    pool_size: int = 8192
    islands: int = 3
    epochs: int = 3
    generations: int = 30
    population: int = 5
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``token_ids`` as little-endian 32-bit integers.
    A null or empty text yields one chunk containing ``end_id``. Duplicate rows and null ids are chunked like any other
    row. Other columns are ignored. Empty input returns no rows.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_offsets = encode(batch["text"], tokenizer, end_id)
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_chunks)[doc_idx]
        chunk_offsets = np.append(
            doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": np.diff(chunk_offsets),
            "token_ids": to_binary_array(token_ids.astype("<u4"), chunk_offsets),
        }
        return pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_texts(docs.select(doc_id(), text_or_empty()), chunk_batch, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    tiebreakers: Sequence[str] = ("doc_id", "piece"),
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Bin-pack ``chunks`` by ``length``, adding a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    No pool needs more sequences than best-fit decreasing would. Chunks of equal length are ordered by ``tiebreakers``
    and the search is seeded, so reruns and task retries are deterministic. Duplicate rows are packed separately.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others kept. Empty input returns no rows. A
    chunk whose length is null, negative or above ``capacity`` cannot be packed and gets nulls.
    """
    length = F.when(
        F.col("length").between(0, capacity), F.col("length").cast("int")
    ).alias("length")
    staged = stage_rows(
        chunks.select(
            length, F.struct(*tiebreakers).alias("ties"), F.struct("*").alias("row")
        )
    )
    lengths = staged.select("row_no", "length", "ties").dropna(subset="length")
    ranked, n_chunks = with_row_number(
        lengths, [F.desc("length"), "ties", "row_no"], "rank"
    )

    n_pools = max(-(-n_chunks // search.pool_size), 1)
    pools = ranked.groupBy(((F.col("rank") - 1) % n_pools).alias("pool"))
    pools = pools.agg(
        F.sort_array(F.collect_list("length"), asc=False).alias("lengths")
    )
    assignments = _find_best_packings(pools, capacity, search).select(
        "pool", F.posexplode("bins").alias("item", "bin")
    )
    assignments = assignments.select(
        (F.col("item").cast("long") * n_pools + F.col("pool") + 1).alias("rank"),
        (F.col("pool") * search.pool_size + F.col("bin")).alias("sequence_id"),
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("rank")
    ) - F.col("length")
    positions = ranked.join(assignments, "rank").select(
        "row_no", "sequence_id", offset.alias("offset")
    )
    unassigned = staged.filter("length IS NULL").select("row_no")
    joined = join_results(
        staged, positions.unionByName(unassigned, allowMissingColumns=True)
    )
    return joined.select(
        *get_column_refs(chunks, ("sequence_id", "offset"), "row"),
        "result.sequence_id",
        "result.offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus the ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, search: GeneticSearchConfig
) -> DataFrame:
    ensure_importable_on_workers(pools.sparkSession)
    island = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(search.islands - 1))
    ).alias("island")
    packings = pools.select(
        "pool", island, "lengths", F.lit(None).cast("array<int>").alias("bins")
    )
    for epoch in range(search.epochs):
        packings = _evolve_epoch(packings, capacity, search, epoch)
    return packings.groupBy("pool").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )


def _evolve_epoch(
    packings: DataFrame, capacity: int, search: GeneticSearchConfig, epoch: int
) -> DataFrame:
    """Evolve each island's population for one epoch and migrate a copy of its best packing to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values
        island = Island(
            lengths.to_numpy(), capacity, (search.seed, pool_id, island_id, epoch)
        )
        initial_population = sorted(
            (bins.values.to_numpy() for bins in group["bins"].drop_null()),
            key=np.ndarray.tobytes,
        )
        population = island.evolve(
            initial_population, search.population, search.generations
        )
        keyed_packings = [(island_id, bins) for bins in population] + [
            ((island_id + 1) % search.islands, population[0])
        ]
        columns = {
            "pool": [pool_id] * len(keyed_packings),
            "island": [target_island for target_island, _ in keyed_packings],
            "lengths": pa.array(
                [island.lengths] * len(keyed_packings), pa.list_(pa.int32())
            ),
            "bins": pa.array(
                [bins for _, bins in keyed_packings], pa.list_(pa.int32())
            ),
            "cost": [list(island.cost(bins)) for _, bins in keyed_packings],
        }
        return pa.table(columns)

    return (
        repartition_for_compute(packings, "pool", "island")
        .groupBy("pool", "island")
        .applyInArrow(evolve_island, _PACKINGS_SCHEMA)
    )
