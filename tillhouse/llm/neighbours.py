"""Approximate nearest neighbour search by cosine similarity, using an IVF index and an adaptive dimension scan.

Every vector is rotated and assigned to the inverted list of its nearest centroid. A query probes its nearest list first
to get a pruning threshold, and then the next nearest lists. The vectors and queries of a skewed list are split into
blocks, so a task never holds more than one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    ensure_importable_on_workers,
    to_list_array,
    repartition_for_compute,
)
from tillhouse.llm.dimension_scan import DimensionScan, cosine_similarities
from tillhouse.llm.sampling import sample_rows
from tillhouse.sources.scratch import materialize

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 8
_MATMUL_BATCH_ROWS = 2048


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing and search accuracy settings.

    Centroids are fitted on at most ``sample_size`` rows, which also caps their number at ``sample_size / 16``. The
    number of lists to probe is calibrated to reach ``list_recall`` against the brute-force neighbours of
    ``trial_queries`` sampled queries. A block holds about ``block_rows`` vectors or queries.
    """

    sample_size: int = 32_768
    trial_queries: int = 256
    list_recall: float = 0.98
    block_rows: int = 2048
    scan: DimensionScan = DimensionScan()
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tuning: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. The score is the cosine
    similarity of the original vectors in double precision; ties go to the smaller id. A query gets fewer than ``k``
    rows only if there are no more candidates.

    Rows are dropped if their id is null, if their vector is null, empty or zero or has a null or non-finite component,
    or if its dimension is not the most common one. Duplicate ids are deduplicated, keeping the smallest vector.
    Other columns are ignored. The result is empty if either input is empty.
    """
    ensure_importable_on_workers(vectors.sparkSession)
    vectors, queries = _prepare_search_inputs(vectors, queries)
    # Keep k + 1 copies of identical vectors: only the first k can be returned, and one copy may be the query itself.
    vectors = materialize(
        _top_k_per_group(
            vectors, k + 1, Window.partitionBy("vector").orderBy("vec_id")
        ).drop("rank")
    )
    if vectors.isEmpty() or queries.isEmpty():
        return _rank_hits(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), k)

    index = _IVFIndex(vectors, k, tuning)
    n_probes = index.probes_needed(queries)
    initial_hits = materialize(
        _rank_hits(index.scan(queries.withColumn("to_beat", F.lit(-math.inf)), 0, 1), k)
    )
    thresholds = initial_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS to_beat"
    )
    bounded_queries = queries.join(thresholds, "vec_id", "left").fillna(
        {"to_beat": -math.inf}
    )
    hits = materialize(
        _rank_hits(
            initial_hits.drop("rank").union(index.scan(bounded_queries, 1, n_probes)), k
        )
    )

    complete_ids = hits.filter(F.col("rank") == k).selectExpr("query_id AS vec_id")
    incomplete = bounded_queries.join(complete_ids, "vec_id", "left_anti")
    return (
        hits
        if incomplete.isEmpty()
        else _rank_hits(
            hits.drop("rank").union(index.scan(incomplete, n_probes, None)), k
        )
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, max_queries: int = 2048
) -> DataFrame:
    """Compute brute-force ground truth for :func:`nearest_neighbours` on up to ``max_queries`` random queries."""
    ensure_importable_on_workers(vectors.sparkSession)
    vectors, queries = _prepare_search_inputs(vectors, queries)
    return _brute_force_search(vectors, _sample(queries, max_queries, seed=0), k)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    joined = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    n_hits, n_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


@dataclass(frozen=True)
class _CoarseQuantizer:
    """A random rotation and the centroids of the inverted lists in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, seed: int) -> _CoarseQuantizer:
        """Fit centroids with spherical k-means. ``sample`` must be in random order."""
        dimensions = sample.shape[1]
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        points = (_l2_normalize(sample) @ rotation).astype(np.float32)
        quantizer = cls(rotation, points[:n_lists])
        for _ in range(_KMEANS_ITERATIONS):
            # Give the previous centroid a small weight so that an empty cluster keeps its position.
            sums = 1e-3 * quantizer.centroids
            np.add.at(sums, quantizer.lists_by_nearness(points, 0, 1)[:, 0], points)
            quantizer = cls(rotation, _l2_normalize(sums))
        return quantizer

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return (_l2_normalize(vectors) @ self.rotation).astype(np.float32)

    def lists_by_nearness(
        self, rotated: np.ndarray, start: int, stop: int | None
    ) -> np.ndarray:
        """Return each vector's list ids, ordered by descending centroid similarity and sliced to ``[start:stop]``."""
        parts = []
        for offset in range(0, len(rotated), _MATMUL_BATCH_ROWS):
            similarity = (
                rotated[offset : offset + _MATMUL_BATCH_ROWS].astype(np.float64)
                @ self.centroids.T
            )
            order = (
                similarity.argmax(axis=1)[:, None]
                if stop == 1
                else np.argsort(-similarity, axis=1, kind="stable")
            )
            parts.append(order[:, start:stop].astype(np.int32))
        return np.concatenate(parts)

    def located(self, df: DataFrame, start: int, stop: int | None) -> DataFrame:
        """Add the ``rotated`` vector and explode to one row per ``list`` in its nearest lists ``[start:stop]``."""

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rotated = self.rotated(_lists_to_matrix(batch["vector"]))
                list_ids = self.lists_by_nearness(rotated, start, stop)
                yield batch.append_column(
                    "rotated", _matrix_to_lists(rotated)
                ).append_column("lists", _matrix_to_lists(list_ids))

        assigned = df.mapInArrow(
            assign_lists, f"{df.schema.toDDL()}, rotated array<float>, lists array<int>"
        )
        return (
            materialize(assigned).withColumn("list", F.explode("lists")).drop("lists")
        )


class _IVFIndex:
    """An inverted file index that assigns each vector to the list of its nearest centroid."""

    def __init__(self, vectors: DataFrame, k: int, tuning: IndexConfig) -> None:
        self._k, self._tuning = k, tuning
        sample = _lists_to_matrix(
            _sample(vectors, tuning.sample_size, tuning.seed)["vector"]
        )
        n_lists = max(
            min(math.isqrt(vectors.count()), len(sample) // _SAMPLE_ROWS_PER_LIST), 1
        )
        self._space = _CoarseQuantizer.fit(sample, n_lists, tuning.seed)
        self._entries = self._space.located(vectors, 0, 1)

    def probes_needed(self, queries: DataFrame) -> int:
        sample = _sample(queries, self._tuning.trial_queries, self._tuning.seed + 1)
        ground_truth = _brute_force_search(
            self._entries.select("vec_id", "vector"), sample, self._k
        )
        neighbour_lists = (
            ground_truth.join(self._entries, "vec_id")
            .select("query_id", "list")
            .collect()
        )
        probe_orders = self._space.lists_by_nearness(
            self._space.rotated(_lists_to_matrix(sample["vector"])), 0, None
        )
        list_ranks = dict(
            zip(sample["vec_id"].to_pylist(), probe_orders.argsort(axis=1))
        )
        probe_depths = [
            list_ranks[query_id][list_id] for query_id, list_id in neighbour_lists
        ] or [0]
        return (
            int(np.quantile(probe_depths, self._tuning.list_recall, method="higher"))
            + 1
        )

    def scan(self, queries: DataFrame, start: int, stop: int | None) -> DataFrame:
        """Probe each query's nearest lists ``[start:stop]`` for hits that score at least its ``to_beat`` threshold."""
        k, scan = self._k, self._tuning.scan

        def search_block(query_block: pa.Table, vec_block: pa.Table) -> pa.Table:
            if not query_block.num_rows or not vec_block.num_rows:
                return _top_k_hits(
                    np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k
                )
            allowed = (
                query_block["vec_id"].to_numpy()[:, None]
                != vec_block["vec_id"].to_numpy()
            )
            max_sq_dists = 2 - 2 * query_block["to_beat"].to_numpy()
            query_idx, vec_idx, _ = scan.survivors(
                _lists_to_matrix(query_block["rotated"]),
                _lists_to_matrix(vec_block["rotated"]),
                allowed,
                max_sq_dists,
                k,
            )
            return _score_pairs(query_block, vec_block, query_idx, vec_idx, k)

        probes = self._space.located(queries, start, stop)
        # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
        block_counts = F.broadcast(
            self._n_blocks(probes, "query").join(
                self._n_blocks(self._entries, "vector"), "list"
            )
        )
        keys = ("list", "query_block", "vector_block")
        query_blocks = repartition_for_compute(
            _replicate_for_block_join(
                probes.join(block_counts, "list"), "query", "vector"
            ),
            *keys,
        )
        vec_blocks = repartition_for_compute(
            _replicate_for_block_join(
                self._entries.join(block_counts, "list"), "vector", "query"
            ),
            *keys,
        )
        return (
            query_blocks.groupBy(*keys)
            .cogroup(vec_blocks.groupBy(*keys))
            .applyInArrow(search_block, _HITS_SCHEMA)
        )

    def _n_blocks(self, df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / self._tuning.block_rows).alias(f"{side}_blocks")
        )


def _replicate_for_block_join(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row into one block of ``side`` and replicate it for every ``other_side`` block in the same list."""
    own_block = F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_blocks")).alias(
        f"{side}_block"
    )
    other_blocks = F.explode(
        F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
    ).alias(f"{other_side}_block")
    return df.select("*", own_block, other_blocks).drop("query_blocks", "vector_blocks")


def _prepare_search_inputs(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid, deduplicated rows of both inputs as ``vec_id`` and ``vector``."""
    vectors = materialize(_clean_vectors(vectors))
    queries = materialize(_clean_vectors(queries))
    dimensions = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    has_expected_size = F.size("vector") == F.lit(dimensions)
    return vectors.filter(has_expected_size), queries.filter(has_expected_size)


def _clean_vectors(df: DataFrame) -> DataFrame:
    def add_square(acc: Column, component: Column) -> Column:
        return acc + component.cast("double") * component

    # A null component makes the sum null, and Spark sorts NaN above infinity, so the range check rejects both.
    squared_norm = F.aggregate("embedding", F.lit(0.0), add_square)
    valid = df.filter(
        F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def _brute_force_search(
    vectors: DataFrame, query_sample: pa.Table, k: int
) -> DataFrame:
    if not query_sample.num_rows:
        return _rank_hits(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), k)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = query_sample["vec_id"].to_numpy()
        unit_queries = _l2_normalize(_lists_to_matrix(query_sample["vector"]))
        for batch in batches:
            for offset in range(0, len(batch), _MATMUL_BATCH_ROWS):
                block = batch.slice(offset, _MATMUL_BATCH_ROWS)
                allowed = query_ids[:, None] != block["vec_id"].to_numpy()
                similarity = np.where(
                    allowed,
                    unit_queries @ _l2_normalize(_lists_to_matrix(block["vector"])).T,
                    -np.inf,
                )
                kth_idx = max(len(block) - k, 0)
                is_candidate = (
                    similarity
                    >= np.partition(similarity, kth_idx, axis=1)[:, [kth_idx]] - 1e-9
                )
                yield from _score_pairs(
                    query_sample, block, *np.nonzero(is_candidate & allowed), k
                ).to_batches()

    return _rank_hits(vectors.mapInArrow(search_batches, _HITS_SCHEMA), k)


def _score_pairs(
    queries: pa.Table,
    vectors: pa.Table,
    query_idx: np.ndarray,
    vec_idx: np.ndarray,
    k: int,
) -> pa.Table:
    matrices = (
        _lists_to_matrix(table["vector"]).astype(np.float64)
        for table in (queries, vectors)
    )
    scores = cosine_similarities(*matrices, query_idx, vec_idx)
    return _top_k_hits(
        queries["vec_id"].to_numpy()[query_idx],
        vectors["vec_id"].to_numpy()[vec_idx],
        scores,
        k,
    )


def _top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring pairs for each query."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[top_idx],
            "vec_id": vec_ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return _top_k_per_group(hits, k, score_window).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k_per_group(df: DataFrame, k: int, window: Window) -> DataFrame:
    """Return the first ``k`` rows of each group. Spark applies the limit in every task, before the shuffle."""
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def _sample(df: DataFrame, size: int, seed: int) -> pa.Table:
    return sample_rows(df, size, ["vec_id"], seed).toArrow()


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
