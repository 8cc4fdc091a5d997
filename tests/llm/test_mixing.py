import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    edge_case_rows,
    generate_text,
    extract_words,
)
from tillhouse.llm.mixing import golden_ratio_stride, mix_sources
from tillhouse.llm.queries import build_standard_mix


def corpus():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "b", "c", "é", None]
    return [
        (n, generate_text(n, rng.randrange(400)), rng.choice(sources))
        for n in range(400)
    ] + edge_case_rows()


def expected_sizes_and_targets(rows):
    """Compute each source's size and target, iteratively redistributing any budget above the two-epoch cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((3, 1, 2)),
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return build_standard_mix(documents(spark, corpus()))


def test_sources_meet_targets_and_documents_are_capped_at_two_epochs(mix):
    sizes, targets = expected_sizes_and_targets(corpus())
    usage = mix.usage().collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (n, len(extract_words(t))) for n, t, _ in corpus()
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert (
            row.taken >= row.size
            if row.target >= row.source_size
            else row.taken <= row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_whole_document_sampling_approximates_targets(mix):
    _, targets = expected_sizes_and_targets(corpus())
    mixed = mix.documents().collect()
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(extract_words(row.text))
    assert all(
        abs(word_counts[source] - targets[source]) <= 300
        for source in ("hot", "a", "b", "c", "é", None)
    )
    assert {row[:3] for row in mixed} <= set(corpus()) and keeps_extra_columns(mixed)


def test_mix_is_independent_of_partitioning(spark, mix, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    repartitioned_mix = build_standard_mix(
        documents(spark, corpus()[::-1]).repartition(7)
    )
    assert Counter(repartitioned_mix.usage().collect()) == Counter(
        mix.usage().collect()
    )


def test_blocks_have_equal_size_and_every_schedule_prefix_matches_weights(spark):
    rows = [(n, generate_text(n, 37 + n % 90), "xyzw"[n % 4]) for n in range(400)]
    weights = {"x": 0.5, "y": 0.3, "z": 0.2}
    weights_df = spark.createDataFrame(
        [*weights.items(), ("absent", 9.0)], "source string, weight double"
    )
    schedule = mix_sources(
        documents(spark, rows), weights_df, budget=0.6, max_epochs=3, block_words=32
    ).schedule
    slots = defaultdict(list)
    for segment in schedule.orderBy("slot", "offset").collect():
        assert segment.offset == sum(
            previous.n_words for previous in slots[segment.slot]
        )
        slots[segment.slot].append(segment)
    assert list(slots) == list(range(len(slots)))
    assert sum(
        sum(segment.n_words for segment in segments) != 32
        for segments in slots.values()
    ) <= len(weights)
    block_counts = Counter()
    for slot, segments in slots.items():
        (source,) = {segment.source for segment in segments}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) <= 4
            for name, weight in weights.items()
        )
    assert "w" not in block_counts


@pytest.mark.parametrize("n_slots", [1, 2, 6, 30_030, 10**12])
def test_golden_ratio_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(golden_ratio_stride(n_slots), n_slots) == 1


@pytest.mark.parametrize("budget", [0.4, 2.3])
def test_document_copy_counts_match_scheduled_usage(spark, budget):
    rows = [
        (n, generate_text(n, n % 40) if n else None, (None, "a", "a", "b", "")[n % 5])
        for n in range(300)
    ]
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("a", 1.0), ("b", 9.0)], "source string, weight double"
    )
    mix = mix_sources(
        documents(spark, rows), weights_df, budget, max_epochs=4, block_words=64, seed=7
    )
    usage = mix.usage().filter("size > 0").collect()
    expected = Counter(
        {row.doc_id: (2 * row.taken + row.size) // (2 * row.size) for row in usage}
    )
    assert Counter(row.doc_id for row in mix.documents().collect()) == expected
    assert len(set(expected.values())) > 2
