"""Tests that PII spans match a Python reference and bootstrapping finds PII the regexes miss.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_documents, random_text
from tripmart.llm import pii
from tripmart.llm.spans import PII_TYPES, find_base_pii_spans, redact_spans


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *" \n.-+@_()a0é😀\ufeff٣",
    *[
        "ann@example.org",
        "b.c",
        "10.0.0.255",
        "256.",
        "007.",
        "4111 1111 1111 1111",
        "0000000",
    ],
    *[
        "+1 (555) 010-9999",
        "+49",
        "5555-5555-5555-4444",
        "000000000000000000000001.2.3.4",
    ],
]


def reference_spans(text: str | None) -> list[dict]:
    spans = [
        {"start": match.start(), "kind": kind, "end": match.end()}
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(
        spans, key=lambda span: (span["start"], PII_TYPES.index(span["kind"]))
    )


def reference_redaction(text: str | None) -> str | None:
    parts, cursor = [], 0
    for span in reference_spans(text):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return text and "".join(parts) + text[cursor:]


def test_spans_and_redactions_match_reference_on_random_texts(spark):
    rng = random.Random(7)
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(16))) for _ in range(4000)),
    ]
    docs = documents(spark, enumerate(texts)).withColumn(
        "spans", find_base_pii_spans(F.col("text"))
    )
    actual = collect_sorted(
        docs.select("doc_id", "spans", redact_spans(F.col("text"), F.col("spans")))
    )
    assert [row[1:] for row in actual] == [
        (reference_spans(t), reference_redaction(t)) for t in texts
    ]


def test_redaction_handles_edge_cases_and_pathological_inputs(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 200_000 + "a",
        "a." * 200_000 + " @",
        "+1" + "(" * 300_000,
    ]
    unchanged = [*edge_case_documents(), *enumerate(long_runs, start=20)]
    many_emails = "é ann@example.org " * 30_000
    long_domain = "ann@a" + ".a" * 200_000
    docs = documents(spark, [*unchanged, (30, many_emails), (31, long_domain)])
    redacted = pii.redact_personal_data(docs)
    assert redacted.columns == docs.columns
    expected = [*unchanged, (30, "é [EMAIL] " * 30_000), (31, "[EMAIL]")]
    assert collect_sorted(redacted, "doc_id", "text") == sort_rows(expected)


def test_adjacent_numbers_are_each_detected_once(spark):
    phone = "+1 (555) 010-9999"
    card = "4111111111111111"
    ip = "10.200.30.40"
    texts = [f"{phone} {card}", f"{card} {ip}", f"{ip} {phone} {ip}", "12 34 56 78"]
    docs = documents(spark, enumerate(texts))
    detected = pii.find_personal_data(docs)
    redacted = detected.select(
        "doc_id", F.size("spans"), redact_spans(F.col("doc.text"), F.col("spans"))
    )
    assert collect_sorted(redacted) == [
        (0, 2, "[IDENTIFIER] [IDENTIFIER]"),
        (1, 2, "[IDENTIFIER] [IP]"),
        (2, 3, "[IP] [IDENTIFIER] [IP]"),
        (3, 0, "12 34 56 78"),
    ]


def test_bootstrapping_stops_two_patterns_from_seeds(spark, large_tables):
    handles = [f"user_{name}" for name in "abcde"]
    lines = [f"Reach me at person{i}@example.org" for i in range(30)]
    lines += [f"reach me at: {handle}" for handle in handles]
    lines += [f"my handle {handle}" for handle in [*handles, "zq-77x1"]]
    lines += ["greetings to zq-77x1"]

    # Negative cases: a low-precision context, one heavily duplicated seed, and a common date.
    negatives = [f"look at 10.0.0.{i}" for i in (*range(9), *[0] * 100)]
    negatives += ["look at model-900"] + ["look at it"] * 90
    negatives += ["sent by bot@example.org"] * 30 + ["sent by mailer-3000"]
    negatives += ["reach me at 2024-05-01"] + ["2024-05-01"] * 9
    texts = [
        f"😀 {random_text(i, 5)} {line} {random_text(-i, 5)}"
        for i, line in enumerate(lines + negatives)
    ]
    docs = documents(spark, [*enumerate(texts), (None, texts[30])])

    detected = collect_sorted(
        pii.find_personal_data(docs).select("doc_id", "doc.text", "spans")
    )
    identifiers = []
    for _, text, spans in detected:
        assert [
            span for span in spans if span["kind"] != "identifier"
        ] == reference_spans(text)
        identifiers += [
            text[s["start"] : s["end"]] for s in spans if s["kind"] == "identifier"
        ]
    assert identifiers == [*handles, *handles, "zq-77x1", "zq-77x1", handles[0]]
