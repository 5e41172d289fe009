"""Test PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from dictdock.llm.pii import detect_pii, redact_spans
from dictdock.llm.queries import personal_data
from tests.llm.support import documents, get_executed_plan


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    rows = (
        detect_pii(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .select("personal_data")
        .collect()
    )
    return [row.personal_data for row in rows]


def test_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(3)
    parts = [
        *"0125.@-+ (_aé😀\n",
        "4111111111111111",
        "4111 1111",
        "10.0.0.1",
        "255",
        "256",
        "0007",
        "x@y.z",
    ]
    parts += ["+1 (555) 010"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [
            tuple(span)[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == find_reference_spans(text), text


def test_matches_require_valid_checksums(spark):
    cases = {
        "4111 1111 1111 1111": ["card"],
        "4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "GB82WEST12345698765432": ["iban"],
        "GB83WEST12345698765432": [],
        "112-233-445 95": ["snils"],
        "112-233-445 96": [],
    }
    assert [
        [span.kind for span in spans] for spans in collect_spans(spark, cases)
    ] == list(cases.values())


def test_context_adjusts_confidence_score(spark):
    texts = [
        "server 10.1.2.3",
        "see 10.1.2.3",
        "version 10.1.2.3",
        "SSN: 123-45-6789",
        "part 123-45-6789",
    ]
    texts += [f'{word} = "{"a1" * 20}"' for word in ("TOKEN", "value")]
    scores = [[span.score for span in spans] for spans in collect_spans(spark, texts)]
    assert scores == [[1.0], [0.7], [0.5], [0.6], [], [0.6], []]


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000 + " a@b.cd",
        "a" * 300_000 + "@",
        "x@" + "y." * 100_000 + "z",
        "1.1.1.1, " * 20_000,
    ]
    spans_per_doc = collect_spans(spark, texts)
    assert [len(spans) for spans in spans_per_doc] == [1, 0, 1, 20_000]
    assert spans_per_doc[3][-1].start == 9 * 19_999


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    rows = [(None, "a@b.cd"), (1, None), (2, ""), (3, "a@b.cd"), (3, "a@b.cd")]
    result = detect_pii(documents(spark, rows)).collect()
    assert [(row.doc_id, len(row.personal_data), row.score) for row in result] == [
        (doc_id, int(bool(text)), "extra") for doc_id, text in rows
    ]
    assert detect_pii(documents(spark, [])).count() == 0


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    cases = {
        "é😀 a@b.cd and 10.0.0.1.": "é😀 [email] and [ip].",
        "1.2.3.4@b.cd!": "[email]!",
        "ok": "ok",
        None: None,
    }
    detected_df = detect_pii(documents(spark, enumerate(cases)))
    redacted_df = detected_df.select(redact_spans(col("text"), col("personal_data")))
    assert [row[0] for row in redacted_df.collect()] == list(cases.values())


def test_report_matches_reference_without_python_udfs_or_shuffle(
    spark, corpus_dir, corpus
):
    report_df = personal_data(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
    rows = {row.doc_id: row for row in report_df.collect()}
    assert len(rows) == len(corpus)
    for doc in corpus:
        spans, row = find_reference_spans(doc["text"]), rows[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
