"""Detect personal data (PII) with regexes, and bootstrap further identifiers from the contexts in which it appears.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The words around them form
context patterns, such as "reach me _". A pattern is trusted if most of the distinct identifiers it matches are known;
its other identifiers then become known too and support further patterns (after Agichtein and Gravano, "Snowball",
2000). Patterns such as "the _", which nearly always match ordinary words, are never trusted. Only native Spark
expressions are used, and only matches and counts are shuffled, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import bind_once, get_column_refs, row_key
from tillhouse.llm.lookup import join_lookup, prefilter_by_keys
from tillhouse.operators.joins import filter_by_keys, skew_join
from tillhouse.sources.scratch import materialize

SEED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"

# Possessive quantifiers and look-behinds do not affect the matches. They keep matching linear and avoid stack overflows.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Letters and digits, optionally joined by punctuation, with at least one digit, at sign or underscore.
    LEARNED_KIND: r"(?<![\p{L}\w@.+/-])(?=[\p{L}.+/-]*+[0-9@_])[\p{L}\w@.+/-]*[\p{L}\w@]",
}
_PREFILTER_REGEX = "[0-9@_]"
# Context words are taken from this many characters on each side of the identifier.
_CONTEXT_CHARS = 48
_CONTEXT_WORD_REGEX = r"\p{L}+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting context patterns.

    A pattern needs ``min_support`` known identifiers and a confidence of ``min_confidence``: the summed scores of its
    distinct identifiers divided by their count plus one. Seeds score 1, others the confidence of their best trusted
    pattern. Across the corpus, a pattern must also match ``min_specificity`` candidate identifiers per word that it
    matches. Strings under ``min_length`` characters, such as years and version numbers, are not candidates.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    min_length: int = 6
    min_specificity: float = 0.02


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``start``, ``end``, ``value``, ``confidence`` and ``row_key``.

    Offsets are in code points, 0-based and end-exclusive. Seeds of different kinds may overlap; learned identifiers
    never overlap another finding. ``seeds`` may supply additional known identifiers in a ``value`` column. Once an
    identifier is known, it is reported regardless of context.

    Null and empty texts have no findings; long ones are scanned in full, in linear time. Rows with the same id and
    text share one set of findings, and repeats of an identifier add no support. Rows with null ids are scanned like
    any other. Other columns are ignored. Empty input returns no rows.
    """
    mentions = materialize(_extract_mentions(docs, rules.min_length))
    is_seed = F.col("kind") != LEARNED_KIND
    seed_values = mentions.filter(is_seed).select("value")
    seed_values = (
        seed_values if seeds is None else seed_values.union(seeds.select("value"))
    )
    scores = _propagate_confidence(
        _build_pattern_value_edges(docs, mentions, rules), seed_values, rules
    )
    learned = skew_join(mentions.filter(~is_seed), scores, "value")
    findings = (
        mentions.filter(is_seed)
        .withColumn("confidence", F.lit(1.0))
        .unionByName(learned)
    )
    return findings.select(
        "row_key.doc_id", "kind", "start", "end", "value", "confidence", "row_key"
    )


def collect_spans_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end) for each row of ``docs``. Spans sort by kind, then start."""
    kind_no = F.array_position(F.lit(list(_PII_REGEXES)), F.col("kind")).alias(
        "kind_no"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_no, "kind", "start", "end"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("kind_no")).alias(
        "spans"
    )
    joined = skew_join(
        docs.select(row_key("text")),
        findings.groupBy("row_key").agg(spans),
        "row_key",
        "left",
    )
    return joined.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    A finding nested inside another gets no placeholder. Texts without findings, including nulls, are unchanged.
    """
    span_window = Window.partitionBy("row_key").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redactions = findings.withColumn(
        "covered", F.coalesce(prev_max_end, F.lit(0))
    ).filter("end > covered")
    doc_spans = redactions.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "covered", "kind")))
    )
    joined, spans = join_lookup(
        docs, row_key("text"), doc_spans.toDF("row_key", "spans")
    )

    # Slice a character array for constant-time indexing; each substring call would scan the text from its start.
    def redact_spans(characters: Column) -> Column:
        def build_segment(span: Column) -> Column:
            gap = F.slice(
                characters,
                span["covered"] + 1,
                F.greatest(span["start"] - span["covered"], F.lit(0)),
            )
            return F.concat(
                F.array_join(gap, ""), F.lit("["), F.upper(span["kind"]), F.lit("]")
            )

        return F.array_join(F.transform(spans, build_segment), "")

    redacted = F.concat(
        bind_once(F.split("text", ""), redact_spans),
        F.substr("text", F.element_at(spans, -1)["end"] + 1),
    )
    text = F.when(spans.isNull(), F.col("text")).otherwise(redacted)
    return joined.withColumn("text", text).select(get_column_refs(docs))


def _build_pattern_value_edges(
    docs: DataFrame, mentions: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return distinct (``pattern``, ``value``) pairs for sufficiently specific patterns that could yield new values."""
    is_candidate = (F.col("kind") == LEARNED_KIND).alias("is_open")
    occurrences = mentions.select(
        F.explode("patterns").alias("pattern"), "value", "uses", is_candidate
    )
    agg_exprs = (F.sum("uses").alias("uses"), F.max("is_open").alias("is_open"))
    edges = materialize(occurrences.groupBy("pattern", "value").agg(*agg_exprs))
    patterns = edges.groupBy("pattern").agg(F.count("*").alias("n_values"), *agg_exprs)
    candidates = materialize(
        patterns.filter(F.col("is_open") & (F.col("n_values") >= rules.min_support))
    )

    corpus_patterns = prefilter_by_keys(
        _extract_corpus_patterns(docs), F.col("pattern"), candidates.select("pattern")
    )
    pattern_counts = candidates.join(
        corpus_patterns.groupBy("pattern").count(), "pattern", "left"
    ).fillna({"count": 0})
    specific_patterns = pattern_counts.filter(
        F.col("uses") >= rules.min_specificity * F.col("count")
    )
    return materialize(
        filter_by_keys(edges, specific_patterns, "pattern").select("pattern", "value")
    )


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Iteratively propagate scores between values and patterns, and return each known ``value``'s ``confidence``."""
    scores = materialize(seeds.distinct().withColumn("confidence", F.lit(1.0)))
    # Sum as decimals so that the result does not depend on row order.
    confidence = F.sum(F.col("confidence").cast("decimal(10,9)")).cast("double") / (
        F.count("*") + 1
    )
    for _ in range(rules.iterations):
        patterns = skew_join(edges, scores, "value", "left").groupBy("pattern")
        scored = patterns.agg(
            F.count("confidence").alias("support"), confidence.alias("confidence")
        )
        trusted = scored.filter(
            (F.col("support") >= rules.min_support)
            & (F.col("confidence") >= rules.min_confidence)
        )
        new_scores = skew_join(edges, trusted, "pattern").select("value", "confidence")
        scores = materialize(
            scores.union(new_scores)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
    return scores


def _extract_mentions(docs: DataFrame, min_length: int) -> DataFrame:
    """Extract seeds and the candidate identifiers that do not overlap them, with offsets, patterns and ``uses``."""
    running_window = (
        Window.partitionBy("row_key", "kind")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int")
    # Deduplicate before repartitioning sends all of a document's matches to one task.
    matches = _find_regex_matches(docs)
    matches = (
        matches.groupBy(matches.columns)
        .agg(F.count("*").alias("uses"))
        .repartition("row_key")
    )
    spans = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )

    is_seed = F.col("kind") != LEARNED_KIND
    asc_window = Window.partitionBy("row_key").orderBy("start")
    desc_window = Window.partitionBy("row_key").orderBy(F.desc("start"))
    after_seeds = F.coalesce(
        F.max(F.when(is_seed, F.col("end"))).over(asc_window) <= F.col("start"),
        F.lit(True),
    )
    before_seeds = F.coalesce(
        F.min(F.when(is_seed, F.col("start"))).over(desc_window) >= F.col("end"),
        F.lit(True),
    )
    valid = spans.filter(_is_valid_match(min_length)).withColumn(
        "stands", is_seed | (after_seeds & before_seeds)
    )
    return valid.filter("stands").select(
        "row_key", "kind", "start", "end", "value", "patterns", "uses"
    )


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Return all matches of each PII regex, with the length of the ``gap`` since that regex's previous match."""

    def extract_matches(kind: str, regex: str) -> Column:
        def build_match(gaps: Column, value: Column, idx: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                idx.alias("match_no"),
                value.alias("value"),
                F.length(F.get(gaps, idx)).alias("gap"),
                F.lower(F.right(F.get(gaps, idx), F.lit(_CONTEXT_CHARS))).alias(
                    "before"
                ),
                F.lower(F.left(F.get(gaps, idx + 1), F.lit(_CONTEXT_CHARS))).alias(
                    "after"
                ),
            )

        def build_matches(values: Column) -> Column:
            segments = F.when(F.size(values) > 0, F.split("text", regex))
            return bind_once(
                segments,
                lambda gaps: F.transform(
                    values, lambda value, idx: build_match(gaps, value, idx)
                ),
            )

        return bind_once(F.regexp_extract_all("text", F.lit(regex), 0), build_matches)

    prefiltered = docs.select(row_key("text"), "text").filter(
        F.col("text").rlike(_PREFILTER_REGEX)
    )
    matches = prefiltered.select(
        "row_key",
        F.inline(
            F.concat(*(extract_matches(*entry) for entry in _PII_REGEXES.items()))
        ),
    )
    return matches.withColumn(
        "patterns", _extract_context_patterns(F.col("before"), F.col("after"))
    ).drop("before", "after")


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Extract context patterns from the text before and after a match."""
    left, right = (
        F.regexp_extract_all(side, F.lit(_CONTEXT_WORD_REGEX), 0)
        for side in (before, after)
    )
    far_left = F.try_element_at(left, F.lit(-2))
    near_left = F.try_element_at(left, F.lit(-1))
    return F.array_compact(
        _build_context_patterns(far_left, near_left, F.get(right, 0), F.get(right, 1))
    )


def _extract_corpus_patterns(docs: DataFrame) -> DataFrame:
    """Return one row per context ``pattern`` of every word in the corpus, treating that word as an identifier."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_CONTEXT_WORD_REGEX), 0)
    padded = docs.select(
        F.concat(F.array_repeat(F.lit(None).cast("string"), 2), words).alias("words")
    )
    shifted = (
        F.slice("words", 3 + shift, F.size("words") - 2) for shift in (-2, -1, 1, 2)
    )
    contexts = padded.select(F.inline(F.arrays_zip(*shifted)))
    return contexts.select(
        F.explode(_build_context_patterns(*map(F.col, contexts.columns))).alias(
            "pattern"
        )
    )


def _build_context_patterns(
    far_left: Column, near_left: Column, near_right: Column, far_right: Column
) -> Column:
    """Build "b _", "a b _", "b _ c" and "_ c d" from the context "a b _ c d". A pattern missing a word is null."""
    return F.array(
        F.concat(near_left, F.lit(" _")),
        F.concat(far_left, F.lit(" "), near_left, F.lit(" _")),
        F.concat(near_left, F.lit(" _ "), near_right),
        F.concat(F.lit("_ "), near_right, F.lit(" "), far_right),
    )


def _is_valid_match(min_length: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    has_valid_octets = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(
            kind == LEARNED_KIND,
            (F.length(value) >= min_length) & value.rlike(r"[\p{L}0-9]"),
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, idx: Column) -> Column:
        weighted = digit.cast("int") * (1 + idx % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), compute_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
