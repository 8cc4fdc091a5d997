"""Document-level and host-level quality filters.

If most of a host's documents fail a rule, its remaining documents are rejected too. Failure rates are noisy for hosts
with few documents, so each host's rate is shrunk towards a beta prior fitted to all hosts.
Only native Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import WORD_PATTERN, bind_once, row_key, text_or_empty
from tillhouse.llm.lookup import without_listed
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_REGEX = "[#*$%&|<>]"
_NGRAM_SIZE = 3
_POSITION_BITS = 31
# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the smoothed failure rate above which a whole host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_dup_line_percent: int = 50
    mean_word_length: tuple[float, float] = (2, 20)
    max_host_failure_rate: float = 0.5


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its ``SIGNALS``, failed rules, host evaluation and ``kept`` flag.

    ``base_failed`` means too short or too repetitive; ``failed_rules`` lists these and any other failed rules. A
    document is kept if it passes every rule and its host is not rejected.

    A null or empty text has no words and is too short; long texts are processed in full, in ``O(n log n)`` time. A
    value exactly at a threshold passes. Documents without a host skip the host check. Duplicate rows and null ids are
    evaluated and counted like any other row. Other columns are ignored. Empty input returns no rows.
    """
    host = F.col(host) if isinstance(host, str) else host
    signals = materialize(
        docs.select(
            row_key("text", host),
            host.alias("host"),
            _compute_signals().alias("signals"),
        )
    )
    checked = signals.select("row_key", "host", "signals.*").withColumn(
        "failed_rules", _get_failed_rules(rules)
    )
    failed = F.size("failed_rules") > 0
    hosts = evaluate_hosts(
        checked.select("host", failed.alias("failed")), rules.max_host_failure_rate
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return skew_join(checked, hosts, "host", "left").select(
        "row_key.doc_id",
        *SIGNALS,
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        (~failed & ~host_rejected).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        "row_key",
    )


def keep_good_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`evaluate_documents` marks as ``kept``, preserving all columns."""
    rejected = (
        evaluate_documents(docs, host, rules).filter(~F.col("kept")).select("row_key")
    )
    return without_listed(docs, row_key("text", host), rejected)


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate (``host``, ``failed``) rows into each host's counts, smoothed failure rate and rejection flag."""
    by_host = outcomes.dropna(subset="host").groupBy("host")
    hosts = materialize(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior for the hosts' true failure rates by the method of moments (Kleinman, JASA 1973).

    Hosts are weighted equally so that a very large one cannot dominate the prior. The sampling variance expected from
    the hosts' sizes is subtracted from the observed variance.
    """
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inv_size = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if variance is None or mean in (0, 1):
        return min_strength / 2, min_strength / 2
    correlation = (
        (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
        if mean_inv_size < 1
        else 0
    )
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def _get_failed_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    min_mean_length, max_mean_length = rules.mean_word_length
    failures = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": 100 * F.col("dup_line_bytes")
        > rules.max_dup_line_percent * F.col("line_bytes"),
        "word_length": ~F.col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        ),
    }
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )


def _compute_signals() -> Column:
    text = text_or_empty()

    def build_signals(words: Column, lines: Column) -> Column:
        line_bytes = F.octet_length(F.array_join(lines, ""))
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_REGEX)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _NGRAM_SIZE, _count_repeated_ngram_words(words)
            ).otherwise(0),
            "line_bytes": line_bytes,
            "dup_line_bytes": line_bytes
            - F.octet_length(F.array_join(F.array_distinct(lines), "")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            lines_with_words, lambda lines: build_signals(words, lines)
        ),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as longs that pack a hash and a start position;
    only those that share a hash are then compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def encode_ngram(start: Column) -> Column:
        return (
            F.shiftleft(F.hash(*get_ngram(start)).cast("long"), _POSITION_BITS) + start
        )

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    encoded_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), encode_ngram
    )
    candidates = _find_duplicates(
        encoded_ngrams, lambda encoded: F.shiftright(encoded, _POSITION_BITS)
    )
    starts = _find_duplicates(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["text"]
    )["start"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + (_NGRAM_SIZE - 1)))
    )
    return F.size(F.array_distinct(covered_positions))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``values`` whose ``key`` occurs more than once. Sorting the values must also sort them by key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, idx: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, idx - 1)), key(F.get(sorted_values, idx + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_once(F.sort_array(values), filter_duplicates)
