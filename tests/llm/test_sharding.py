import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_rows, write_corpus
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    Shard,
    assign_shards,
    build_balanced_tree,
    add_shard,
    compute_placement,
    write_shards,
)

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    shard_columns = [
        compute_placement(F.col("id"), tree)["shard"].alias(name)
        for name, tree in (("old", old_tree), ("new", new_tree))
    ]
    return {
        (old, new): count
        for old, new, count in spark.range(NUM_KEYS)
        .groupBy(*shard_columns)
        .count()
        .collect()
    }


def test_placement_has_correct_digests_and_contiguous_slots(spark, tmp_path):
    rows = [(n, "é" * (n % 5), "s") for n in range(300)] + edge_case_rows()
    actual = queries.shard_placement(spark, write_corpus(tmp_path, rows)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected_digests = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in encoded
    )
    assert Counter(row[:4] for row in actual) == expected_digests
    for shard, count in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(count)
        )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert {row.shard for row in actual} == set(range(8))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}


def test_key_distribution_is_proportional_to_shard_weights(spark):
    tree = [replace(shard, weight=shard.number) for shard in build_balanced_tree(7)]
    fractions = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert fractions == pytest.approx(
        {number: number / 21 for number in range(1, 7)}, abs=0.007
    )


@pytest.mark.parametrize(
    "tree",
    [build_balanced_tree(5), add_shard(build_balanced_tree(8), region=0, rack=1)],
)
def test_adding_shard_moves_only_its_share_of_keys(spark, tree):
    moves = {
        move: count
        for move, count in count_shard_moves(spark, tree, add_shard(tree, 0, 1)).items()
        if move[0] != move[1]
    }
    assert {new for _, new in moves} == {len(tree)}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(
        1 / (len(tree) + 1), abs=0.007
    )


def test_rebalancing_is_limited_to_reweighted_subtree(spark):
    def get_moves_after_reweighting(weights):
        tree = [
            replace(shard, weight=weights.get(shard.number, 1.0))
            for shard in build_balanced_tree(8)
        ]
        return {
            move
            for move in count_shard_moves(spark, build_balanced_tree(8), tree)
            if move[0] != move[1]
        }

    assert get_moves_after_reweighting({0: 0.5, 1: 1.5}) == {(0, 1)}
    assert {
        shard
        for move in get_moves_after_reweighting({4: 0.5, 7: 1.5})
        for shard in move
    } == {4, 5, 6, 7}


def test_written_shards_contain_assigned_documents(spark, tmp_path):
    docs_df = documents(spark, edge_case_rows())
    path = str(tmp_path / "shards")
    write_shards(docs_df, build_balanced_tree(4), path)
    columns = ("doc_id", "text", "region", "rack", "shard", "row", "_tag", "`a.b`")
    written_df = spark.read.parquet(path)
    assigned_df = assign_shards(docs_df, build_balanced_tree(4))
    assert Counter(written_df.select(*columns).collect()) == Counter(
        assigned_df.select(*columns).collect()
    )
    assert assigned_df.count() == len(edge_case_rows())


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0, -1)], [Shard(0, 0, 0), Shard(0, 1, 1)]],
)
def test_invalid_tree_raises_value_error(spark, tree):
    with pytest.raises(ValueError):
        compute_placement(F.lit(1), tree)
