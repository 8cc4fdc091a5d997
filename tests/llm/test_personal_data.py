"""All addresses, numbers and handles here are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tillhouse.llm import queries
from tillhouse.llm.personal_data import BootstrapConfig, find_personal_data, redact


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
    ]
    serialized_spans = ",".join(sum(spans, []))
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def count_learned_values(spark, texts, **kwargs):
    findings = find_personal_data(
        documents(spark, [(n, text, "s") for n, text in enumerate(texts)]), **kwargs
    )
    rows = findings.filter("kind = 'identifier'").collect()
    assert all(texts[row.doc_id][row.start : row.end] == row.value for row in rows)
    return Counter(row.value for row in rows)


def test_seed_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"ab_.@-+( )😀é\n0179",
        "a@b.c",
        "10.0.0.",
        "255",
        "256",
        "0" * 12,
        "4111 1111 1111 1111",
        "+49 30 12",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80))), "s")
        for n in range(500)
    ] + edge_case_rows()
    rows.append(
        (9100, "a@b.c_d@e.f a@b.c.@d.e 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.4", "s")
    )
    actual = queries.personal_data_spans(spark, write_corpus(tmp_path, rows)).collect()
    seeds_only = Counter(
        (*row[:6], re.sub(",?identifier:.*", "", row.spans)) for row in actual
    )
    assert seeds_only == Counter(brute_force(*row[:2]) for row in rows)
    assert all(sum(row[i] for row in actual) > 10 for i in range(1, 5))


def test_bootstrapping_learns_new_patterns_from_detected_identifiers(spark):
    texts = [f"reach me via user{n}@example.org" for n in range(40)]
    texts += [f"reach me via @handle_{n}" for n in range(10)] + [
        f"ping @handle_{n}" for n in range(10)
    ]
    texts += ["ping 😀 zoë_7731!", "reach me via post", "reach me via v2.0"]
    texts += [f"invoice {700_000 + n}" for n in range(20)] + [
        "invoice user1@example.org"
    ]
    first_iteration_counts = {f"@handle_{n}": 2 for n in range(10)}
    assert (
        count_learned_values(
            spark, texts, rules=BootstrapConfig(iterations=1, min_confidence=0.6)
        )
        == first_iteration_counts
    )
    assert count_learned_values(
        spark, texts, rules=BootstrapConfig(min_confidence=0.6)
    ) == first_iteration_counts | {"zoë_7731": 1}


def test_ignores_context_words_with_low_specificity(spark):
    texts = [generate_text(n, 100).replace(" ", " the ") for n in range(40)]
    texts += [
        f"{word} {word}{n}@example.org" for word in ("the", "mail") for n in range(20)
    ]
    texts += ["the 2019-2020", "mail desk-4471"]
    assert set(count_learned_values(spark, texts)) == {"desk-4471"}
    assert set(
        count_learned_values(spark, texts, rules=BootstrapConfig(min_specificity=0))
    ) == {"desk-4471", "2019-2020"}


def test_learns_patterns_from_supplied_seeds_but_not_from_one_repeated_seed(spark):
    texts = (
        ["contact admin@example.org"] * 30
        + ["contact desk-4471"]
        + [f"patient P-{n}00417" for n in range(6)]
    )
    seeds = spark.createDataFrame([(f"P-{n}00417",) for n in range(5)], "value string")
    assert set(count_learned_values(spark, texts, seeds=seeds)) == {
        f"P-{n}00417" for n in range(6)
    }


def test_redaction_replaces_findings_and_preserves_other_data(spark):
    redactions = {
        "😀 to a@b.org, or 10.0.0.1": "😀 to [EMAIL], or [IP]",
        "+1 (202) 555-0100\nhi": "[PHONE]\nhi",
        "x@10.0.0.1 4111-1111-1111-1111.": "[EMAIL] 4111-1111-1111-1111.",
        "a@b.c4111 1111 1111 1111 paid": "[EMAIL][CARD] paid",
        "a" * 300_000 + " " + "1" * 300_000: "a" * 300_000 + " " + "1" * 300_000,
        "é 1.2.3.4, " * 20_000: "é [IP], " * 20_000,
    }
    rows = [
        (None if n == 0 else n % 2, text, "s") for n, text in enumerate(redactions)
    ] * 2 + edge_case_rows()
    docs = documents(spark, rows)
    redacted = redact(docs, find_personal_data(docs)).collect()
    assert Counter(row[:3] for row in redacted) == Counter(
        (n, redactions.get(text, text), s) for n, text, s in rows
    )
    assert keeps_extra_columns(redacted)
