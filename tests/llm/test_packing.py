import random
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import (
    checksum,
    documents,
    edge_case_rows,
    generate_text,
    token_ids,
    write_corpus,
)
from tillhouse.llm import queries
from tillhouse.llm.evolution import Island
from tillhouse.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tillhouse.llm.tokens import resolve_tokenizer_path


def get_bin_loads(packed, capacity):
    loads = defaultdict(int)
    for row in sorted(packed, key=lambda row: (row.offset, row.length)):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= capacity
    return loads


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            (
                capacity
                if best_fit is None
                else free_space.pop(free_space.index(best_fit))
            )
            - length
        )
    return len(free_space)


def generate_triplet_lengths(n_bins):
    """Generate triplets of lengths that exactly fill bins of capacity 100, a hard case for greedy packing."""
    rng, lengths = random.Random(0), []
    for _ in range(n_bins):
        first = rng.randint(38, 49)
        second = rng.randint(25, (100 - first) // 2)
        lengths += [first, second, 100 - first - second]
    return lengths


def test_chunks_match_brute_force_and_pack_efficiently(spark, tmp_path):
    boundary_rows = [(n, "a " * n, "s") for n in (4094, 4095, 4096, 8191)]
    rows = (
        [(n, generate_text(n, n * 3), "s") for n in range(200)]
        + boundary_rows
        + edge_case_rows()
    )
    packed = queries.packed_sequences(spark, write_corpus(tmp_path, rows)).collect()
    expected = Counter(
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for doc_id, ids in ((doc_id, token_ids(text, 1)) for doc_id, text, _ in rows)
        for start in range(0, len(ids), 4096)
    )
    assert Counter(row[:5] for row in packed) == expected
    assert len(get_bin_loads(packed, 4096)) <= best_fit_decreasing(
        [row.length for row in packed], 4096
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    rows = [(n, generate_text(n, n % 9), "s") for n in range(100)]
    packed = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), resolve_tokenizer_path(), 1, 64),
        64,
        search=GeneticSearchConfig(pool_size=40),
    )
    restored = {}
    for sequence in assemble_sequences(packed).collect():
        chunks = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), sequence.offsets[1:]
        )
        restored |= {
            doc_id: chunk.tolist() for doc_id, chunk in zip(sequence.doc_ids, chunks)
        }
    assert restored == {doc_id: token_ids(text, 1) for doc_id, text, _ in rows}


def test_genetic_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(80)
    chunks = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    search_config = GeneticSearchConfig(pool_size=120, generations=100)
    packed, repacked = (
        pack_chunks(
            chunks.repartition(n_partitions), 100, ["doc_id"], search_config
        ).collect()
        for n_partitions in (2, 5)
    )
    assert len(get_bin_loads(packed, 100)) <= 86 < best_fit_decreasing(lengths, 100)
    assert sorted(packed) == sorted(repacked)


def test_chunks_with_invalid_lengths_are_unassigned_and_extra_columns_are_preserved(
    spark,
):
    rows = [(None, length, "old", "extra") for length in (None, -1, 11, 0, 10, 5, 5)]
    packed = pack_chunks(
        spark.createDataFrame(
            rows, "doc_id long, length int, offset string, row string"
        ),
        10,
        ["doc_id"],
    )
    assert packed.columns == ["doc_id", "length", "row", "sequence_id", "offset"]
    actual = packed.collect()
    assert {row.length for row in actual if row.sequence_id is None} == {None, -1, 11}
    assert list(
        get_bin_loads(
            [row for row in actual if row.sequence_id is not None], 10
        ).values()
    ) == [10, 10]


def test_crossover_injects_whole_bins_and_empties_conflicting_bins():
    island = Island(np.array([6, 4, 3, 3, 1]), 10, seed=[0])
    receiver = np.array([0, 1, 0, 1, 2])
    donor = np.array([0, 0, 1, 1, 1])
    child = island.crossover(receiver, donor)
    assert child.tolist() == [3, 3, -1, -1, 2]
    assert island.best_fit(child, jitter=0).tolist() == [1, 1, 0, 0, 0]
