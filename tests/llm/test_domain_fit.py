import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text, token_ids
from tests.support import sample_dir
from tillhouse.llm.domain_fit import cross_entropy_difference
from tillhouse.llm.queries import read_documents
from tillhouse.llm.tokens import resolve_tokenizer_path

BOUNDARY_TOKEN_ID = 49_408


def extract_ngrams(text, order):
    ids = [BOUNDARY_TOKEN_ID] * (order - 1) + token_ids(text, BOUNDARY_TOKEN_ID)
    return [tuple(ids[i : i + order]) for i in range(len(ids) - order + 1)]


def fit_reference_model(ngrams, target_size, smoothing):
    counts = Counter(ngram[start:] for ngram in ngrams for start in range(len(ngram)))
    context_counts = Counter(
        ngram[start:-1] for ngram in ngrams for start in range(len(ngram))
    )
    scale = target_size / len(ngrams)

    def probability(ngram):
        if not ngram:
            return 1 / (BOUNDARY_TOKEN_ID + 1)
        return (scale * counts[ngram] + smoothing * probability(ngram[1:])) / (
            scale * context_counts[ngram[:-1]] + smoothing
        )

    return lambda doc_ngrams: sum(
        -math.log2(probability(ngram)) for ngram in doc_ngrams
    ) / len(doc_ngrams)


@pytest.mark.parametrize("order", [2, 3])
def test_losses_match_brute_force(spark, order):
    rows = [
        (n, generate_text(n, 40, vocabulary=30 + n), "s") for n in range(60)
    ] + edge_case_rows()
    target = [
        (0, generate_text("target", 500, vocabulary=40), "t"),
        (0, None, None),
        (1, "only here", "t"),
    ]
    corpora = [
        [ngram for _, text, _ in corpus for ngram in extract_ngrams(text, order)]
        for corpus in (target, rows)
    ]
    target_loss, general_loss = (
        fit_reference_model(ngrams, len(corpora[0]), 5.0) for ngrams in corpora
    )
    ngrams_per_doc = [extract_ngrams(text, order) for _, text, _ in rows]
    expected = sorted(
        (
            len(doc),
            target_loss(doc),
            general_loss(doc),
            target_loss(doc) - general_loss(doc),
        )
        for doc in ngrams_per_doc
    )

    scored = cross_entropy_difference(
        documents(spark, rows),
        documents(spark, target),
        resolve_tokenizer_path(),
        order,
        5.0,
    )
    actual = scored.collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert np.array(sorted(row[1:] for row in actual)) == pytest.approx(
        np.array(expected)
    )


def test_held_out_good_documents_score_lower_than_bad_ones(spark):
    docs = read_documents(spark, sample_dir("sf0.01"))
    labels = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    target = docs.join(
        labels.where("quality = 1 AND doc_id % 3 = 0"), "doc_id", "left_semi"
    )
    held_out = cross_entropy_difference(docs, target, resolve_tokenizer_path()).join(
        labels.where("doc_id % 3 > 0"), "doc_id"
    )
    scores = held_out.toPandas()
    good_scores, bad_scores = (
        scores.score[scores.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert np.mean(good_scores[:, None] < bad_scores) > 0.8


def test_empty_target_gives_zero_scores(spark):
    scored = cross_entropy_difference(
        documents(spark, edge_case_rows()[:3]),
        documents(spark, []),
        resolve_tokenizer_path(),
    )
    assert [(row.n_tokens, row.score) for row in scored.collect()] == [(1, 0.0)] * 3


def test_rejects_unsupported_ngram_order(spark):
    with pytest.raises(ValueError):
        cross_entropy_difference(
            documents(spark, []),
            documents(spark, []),
            resolve_tokenizer_path(),
            order=5,
        )
