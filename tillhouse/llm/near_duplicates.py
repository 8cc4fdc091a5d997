"""Cluster near-duplicate documents using MinHash LSH buckets with star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes whose signatures match in a band share a bucket. Each is compared only with the bucket's centre, so a bucket
   of n nodes yields n - 1 candidate pairs. Pairs are verified on their full shingle sets and grouped into connected
   components.
3. Two nodes can be similar to each other but not to their centre. Where a bucket's non-centre nodes still span
   several components, an exact prefix filter finds the edges between those components.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.columns import doc_id, get_column_refs, text_or_empty
from tillhouse.llm.lookup import only_listed, prefilter_by_keys, without_listed
from tillhouse.llm.minhash import band_keys, required_band_count, shingle_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import filter_by_keys, skew_join
from tillhouse.sources.scratch import materialize

# Below this similarity, thousands of eight-bin bands would be required.
_MIN_SIMILARITY = 0.7


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    Two documents match if the Jaccard similarity of their word shingle sets is at least ``similarity``. Matching is
    ASCII case-insensitive, and shingles are compared by 64-bit hash. A pair exactly at the threshold shares no bucket
    with a probability of about ``false_negative_rate``; more similar pairs are missed far less often.

    Text shorter than a shingle counts as one shingle. Null or empty text has no shingles and matches nothing. Long
    text is not truncated. Rows sharing an id are treated as one document with the matches of all its texts, and each
    produces an output row. Rows with null ids match nothing and are kept. Other columns are ignored. Empty input
    gives empty output.
    """
    if not _MIN_SIMILARITY <= similarity <= 1:
        raise ValueError(f"similarity must lie between {_MIN_SIMILARITY} and 1")
    limit = Fraction(similarity).limit_denominator(10_000)
    texts = docs.select(doc_id(), text_or_empty())
    sketches = materialize(
        _compute_sketches(
            texts, shingle_words, required_band_count(similarity, false_negative_rate)
        )
    )
    by_fingerprint = sketches.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint"
    )
    sketch_aggs = (F.first(name).alias(name) for name in ("size", "buckets"))
    nodes = materialize(by_fingerprint.agg(F.min("doc_id").alias("node"), *sketch_aggs))

    star_edges = materialize(_assign_bucket_centres(nodes))
    candidate_nodes = star_edges.select(
        F.explode(F.array("node", "centre")).alias("node")
    )
    sets = materialize(
        _compute_shingle_sets(
            only_listed(texts, F.col("doc_id"), candidate_nodes), shingle_words
        )
    )
    star_components = materialize(
        connected_components(
            _confirmed(_star_candidate_pairs(star_edges, limit), sets, limit)
        ).drop("size")
    )
    merged_components = connected_components(
        _find_cross_component_edges(star_edges, star_components, sets, limit)
    )

    doc_nodes = skew_join(
        sketches.drop("buckets"),
        nodes.select("fingerprint", "node"),
        "fingerprint",
        "left",
    )
    doc_nodes = doc_nodes.withColumn(
        "node", F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id"))
    )
    doc_nodes = materialize(
        _map_nodes_to_components(
            _map_nodes_to_components(doc_nodes, star_components), merged_components
        ).select("doc_id", "size", "node")
    )
    doc_nodes = _map_nodes_to_components(
        doc_nodes, connected_components(_find_shared_id_edges(doc_nodes))
    )
    return doc_nodes.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "node AS component_id",
        "doc_id <=> node AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` to one row, with all columns, per cluster found by :func:`find_near_duplicates`.

    The row with the smallest id is kept, with ties broken by the smallest content hash.
    """
    clustered = find_near_duplicates(docs, shingle_words, similarity).dropna(
        subset="doc_id"
    )
    duplicate_ids = materialize(
        clustered.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = without_listed(docs, doc_id(), duplicate_ids.select("doc_id"))
    tied_ids = duplicate_ids.filter("kept").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = only_listed(docs, doc_id(), tied_ids).select(
        doc_id(), F.struct("*").alias("row")
    )
    deduplicated = tied_docs.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select(get_column_refs(docs, within="row")))


def _compute_sketches(texts: DataFrame, shingle_words: int, n_bands: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], shingle_words)
        columns = {
            "doc_id": batch["doc_id"],
            "size": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.array(
                [band_keys(shingles, n_bands) for shingles in sets],
                pa.list_(pa.int64()),
            ),
        }
        return pa.record_batch(columns)

    return map_texts(
        texts,
        sketch_batch,
        "doc_id long, size long, fingerprint binary, buckets array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [
            shingles.view("int64")
            for shingles in shingle_sets(batch["text"], shingle_words)
        ]
        return pa.record_batch(
            {"node": batch["doc_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))}
        )

    return map_texts(texts.distinct(), shingle_batch, "node long, shingles array<long>")


def _assign_bucket_centres(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's ``centre``, the member with the most collisions across all buckets, with its other members.

    Among edited copies, the centre is the least edited one, which is the most likely to match all the others.
    """
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    # Most entries are in singleton buckets. Filter them out map-side to avoid shuffling them again.
    candidates = prefilter_by_keys(
        entries, F.col("bucket"), shared_buckets.select("bucket")
    )
    members = materialize(skew_join(candidates, shared_buckets, "bucket"))
    collision_count = F.sum("count").over(Window.partitionBy("node"))
    centre = F.min(F.struct(-F.col("met"), "size", "node"))
    centres = members.withColumn("met", collision_count).groupBy("bucket")
    centres = centres.agg(
        centre["node"].alias("centre"), centre["size"].alias("centre_size")
    )
    return skew_join(members.drop("count"), centres, "bucket").filter("node <> centre")


def _star_candidate_pairs(star_edges: DataFrame, limit: Fraction) -> DataFrame:
    min_size = F.least("size", "centre_size")
    max_size = F.greatest("size", "centre_size")
    size_filter = min_size * limit.denominator >= max_size * limit.numerator
    return (
        star_edges.filter(size_filter).selectExpr("node AS a", "centre AS b").distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, limit: Fraction) -> DataFrame:
    """Return the node ``pairs`` (``a``, ``b``) whose full shingle sets have Jaccard similarity at least ``limit``."""
    pair_sets = skew_join(
        skew_join(pairs, sets.toDF("a", "of_a"), "a"), sets.toDF("b", "of_b"), "b"
    )
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    return pair_sets.filter(
        overlap * (limit.denominator + limit.numerator) >= total_size * limit.numerator
    ).select(pairs.columns)


def _find_cross_component_edges(
    star_edges: DataFrame, components: DataFrame, sets: DataFrame, limit: Fraction
) -> DataFrame:
    """Return edges between ``components`` connected by a match within a bucket that the star comparisons missed."""
    labelled = skew_join(star_edges, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    split_buckets = (
        labelled.groupBy("bucket")
        .agg(F.expr("min(component) < max(component) AS divided"))
        .filter("divided")
    )
    candidate_nodes = materialize(
        filter_by_keys(labelled, split_buckets, "bucket")
        .select("node", "component")
        .distinct()
    )
    sets = materialize(
        only_listed(sets, F.col("node"), candidate_nodes.select("node")).join(
            candidate_nodes, "node"
        )
    )
    verified_pairs = _confirmed(
        _prefix_candidate_pairs(sets, limit), sets.select("node", "shingles"), limit
    )
    return verified_pairs.selectExpr("a_component AS a", "b_component AS b")


def _prefix_candidate_pairs(sets: DataFrame, limit: Fraction) -> DataFrame:
    """Return the pairs of nodes from different components that pass a positional prefix filter.

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by the length of either set's
    suffix starting at their first shared shingle (Xiao et al., WWW 2008). A widely quoted passage therefore only
    pairs documents that contain little else.
    """
    size = F.size("shingles").cast("long").alias("size")
    set_id = F.xxhash64("shingles").alias("set_id")
    entries = (
        sets.select("*", size, set_id)
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shared_entries = skew_join(
        entries, entries.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node", "set_id").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    # Size of the largest set that could still meet the threshold if it contained the entire suffix.
    max_match_size = F.floor(
        F.col("left") * (limit.denominator + limit.numerator) / limit.numerator
    ) - F.col("size")
    in_prefix = F.col("left") * limit.denominator >= F.col("size") * limit.numerator
    prefixes = shared_entries.withColumn("left", suffix_length).filter(in_prefix)
    prefixes = materialize(
        prefixes.select(
            "shingle", "node", "component", "size", max_match_size.alias("reach")
        )
    )

    # Exclude each shingle's largest component from the probe side, so that it is never joined to itself.
    component_stats = prefixes.groupBy("shingle", "component")
    component_stats = component_stats.agg(
        F.count("*").alias("nodes"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    largest_component = F.max_by("component", F.struct("nodes", "component")).alias(
        "largest"
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        largest_component,
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
    )
    probes = skew_join(prefixes, shingle_stats, "shingle")
    probes = probes.filter(
        "component <> largest AND reach >= min_size AND size <= max_reach"
    ).select(prefixes.columns)
    pairs = skew_join(
        probes.toDF("shingle", "a", "a_component", "a_size", "a_reach"),
        prefixes.toDF("shingle", "b", "b_component", "b_size", "b_reach"),
        "shingle",
    )
    candidates = pairs.filter(
        "a_component <> b_component AND b_size <= a_reach AND a_size <= b_reach"
    )
    return candidates.select("a", "b", "a_component", "b_component").distinct()


def _find_shared_id_edges(doc_nodes: DataFrame) -> DataFrame:
    """Return edges between components that contain different texts with the same ``doc_id``."""
    shared_ids = (
        doc_nodes.groupBy("doc_id")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b < last")
    )
    return skew_join(doc_nodes, shared_ids, "doc_id").selectExpr("node AS a", "b")


def _map_nodes_to_components(doc_nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``node`` with its component id, leaving nodes without a component unchanged."""
    joined = skew_join(
        doc_nodes, components.select("node", "component"), "node", "left"
    )
    return joined.withColumn("node", F.coalesce("component", "node")).drop("component")
