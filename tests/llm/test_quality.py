import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    edge_case_rows,
    generate_text,
    extract_words,
    write_corpus,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    fit_beta_prior,
    extract_host,
    evaluate_documents,
    keep_good_documents,
)


def brute_force(doc_id, text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_signals_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    # Deliberately garbled texts.
    fragments = ["a", "b", "A", "#", "<>", "😀", " ", " ", "\n", "\r\n", "\t", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300))), "s")
        for n in range(200)
    ] + edge_case_rows()
    actual = queries.quality_verdicts(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        brute_force(*row[:2]) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).select(F.md5(F.hex("id")).alias("word"))
    buckets_df = words_df.groupBy(F.hash(F.lit("a"), F.lit("b"), "word")).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b, *_ = buckets_df.filter("size(words) > 1").first().words
    rows = [
        (0, f"a b {word_a} a b {word_b}", "s"),
        (1, f"a b {word_a} c a b {word_b} d a b {word_a}", "s"),
    ]
    assert [
        row.n_repeat_words
        for row in evaluate_documents(documents(spark, rows)).sort("doc_id").collect()
    ] == [0, 6]


def test_rules_reject_violations_and_accept_boundary_values(spark):
    repeated_text = generate_text("half", 25)
    cases = {
        generate_text(0, 50): "",
        generate_text(0, 49): "too_short",
        f"{repeated_text} {generate_text(1, 50)} {repeated_text}": "",
        f"{repeated_text} {generate_text(1, 49)} {repeated_text}": "repetitive",
        generate_text(2, 60).replace(" ", "## "): "symbols",
        "".join(
            f"homepage impressum\n{generate_text(n, 2)}\n" for n in range(20)
        ): "repeated_lines",
        generate_text(3, 60).replace(" ", "x" * 30 + " "): "word_length",
    }
    result_df = evaluate_documents(
        documents(spark, [(n, text, None) for n, text in enumerate(cases)])
    ).orderBy("doc_id")
    assert [(row.failed_rules, row.kept) for row in result_df.collect()] == [
        (rule, not rule) for rule in cases.values()
    ]


def test_low_quality_hosts_are_dropped_unless_sample_is_small(spark):
    host_counts = {f"fine{n}": (18, 2) for n in range(20)} | {
        "spam": (4, 36),
        "tiny": (1, 2),
        None: (1, 30),
    }
    doc_specs = [
        (length, host)
        for host, (good, bad) in host_counts.items()
        for length in [60] * good + [5] * bad
    ]
    rows = [
        (n, generate_text(n, length), host)
        for n, (length, host) in enumerate(doc_specs)
    ]
    kept_counts = Counter(
        row.source for row in keep_good_documents(documents(spark, rows)).collect()
    )
    assert (
        kept_counts["fine0"],
        kept_counts["spam"],
        kept_counts["tiny"],
        kept_counts[None],
    ) == (18, 0, 1, 1)


def test_beta_prior_is_recovered_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = spark.createDataFrame(
        list(zip(sizes.tolist(), failures.tolist())), "documents long, failures long"
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_rows_with_duplicate_ids_are_filtered_independently(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tillhouse.llm.lookup.BROADCAST_BYTES", broadcast_bytes)
    rows = [(doc_id, text, None) for doc_id, text, _ in edge_case_rows()]
    actual = keep_good_documents(documents(spark, rows)).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        row for row in rows if len(extract_words(row[1])) >= 50
    )
    assert keeps_extra_columns(actual)


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.news.example.com:80/",
        "no url",
        None,
    ]
    actual = (
        spark.createDataFrame([(url,) for url in urls], "url string")
        .select(extract_host(F.col("url")))
        .collect()
    )
    assert [row[0] for row in actual] == ["example.org", "news.example.com", None, None]
