import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    edge_case_rows,
    generate_text,
    extract_words,
    write_corpus,
)
from tillhouse.llm import minhash, near_duplicates, queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = extract_words((text or "").translate(LOWER))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force(rows, width, threshold_percent):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text, _ in rows]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [doc for doc in shingle_sets if doc[0] is not None and doc[1]], 2
    ):
        intersection_size = len(set_a & set_b)
        if 100 * intersection_size >= threshold_percent * (
            len(set_a) + len(set_b) - intersection_size
        ):
            low, high = sorted((component[id_a], component[id_b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return Counter(
        (doc_id, len(shingle_set), component[doc_id], doc_id == component[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def corpus():
    """Build edited copies near the similarity threshold, a chain of small edits, and texts sharing a long passage."""
    rng, texts = random.Random(0), ["One Two", "one\ttwo ", "É a", "é a", "ONE"]
    for group in range(12):
        texts += [
            apply_random_edits(generate_text(group, 120), rng.randrange(1, 4), rng)
            for _ in range(12)
        ]
    texts.append(generate_text("chain", 100))
    texts += [revision := texts[-1]] + [
        revision := apply_random_edits(revision, 1, rng) for _ in range(40)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(f'own{n}', 5 + n % 25)}"
        for n in range(80)
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [
        (9200, generate_text("bridge", 60), "s"),
        (9200, generate_text(3, 120), "s"),
        (9100, generate_text("bridge", 60), "s"),
    ]
    return (
        [(n, text, "s") for n, text in enumerate(texts)]
        + edge_case_rows()
        + duplicate_id_rows
    )


def test_groups_match_brute_force(spark, tmp_path):
    actual = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, corpus())
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(corpus(), 3, 85)


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = near_duplicates.drop_near_duplicates(
        documents(spark, corpus())
    ).collect()
    expected_ids = {
        doc_id for doc_id, _, _, is_kept in brute_force(corpus(), 5, 80) if is_kept
    }
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*expected_ids, None]
    ) and keeps_extra_columns(deduplicated)


def test_large_duplicate_groups_and_shared_passages_need_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    verify_pairs = near_duplicates._confirmed
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or verify_pairs(pairs, *args),
    )
    texts = [generate_text("copied", 200)] * 500 + [
        apply_random_edits(generate_text("copied", 200), 3, rng) for _ in range(500)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(n, 15)}" for n in range(500)
    ]
    docs = documents(spark, [(n, text, "s") for n, text in enumerate(texts)])
    assert (
        near_duplicates.find_near_duplicates(docs, 3, 0.85).filter("kept").count()
        == 501
    )
    assert sum(pair_counts) < 10 * len(texts)


@pytest.mark.parametrize("n_words", [8, 60, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    estimates = []
    for trial in range(60):
        words = [f"{trial}-{n}" for n in range(n_words * 5 // 4)]
        sets = minhash.shingle_sets(
            pa.array([" ".join(words[:n_words]), " ".join(words[-n_words:])]), 1
        )
        estimates.append(
            np.mean(
                minhash.minhash_signature(sets[0], 256)
                == minhash.minhash_signature(sets[1], 256)
            )
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.02)


def test_rejects_similarity_too_low_for_lsh_banding(spark):
    with pytest.raises(ValueError):
        near_duplicates.find_near_duplicates(documents(spark, []), similarity=0.3)
