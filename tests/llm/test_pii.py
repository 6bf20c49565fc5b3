"""PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random
import re
from hashlib import sha256

import pytest

from curbline.llm import queries
from curbline.llm.pii import RECOGNIZERS, detect_pii, redact_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    rows,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def passes_luhn(text):
    total = sum(
        d if n % 2 == 0 else 2 * d - 9 * (d > 4)
        for n, d in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and total % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def get_span_scores(text):
    return {
        (kind, text[start:end]): score
        for recognizer in RECOGNIZERS
        for kind, start, end, score in recognizer.spans(text)
    }


def test_base_pii_kinds_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [*"@.. -+_(1é\U0001f600\n", "a", "b.c", "256", "0007", "10.0.0.1"]
    parts += [CARD_NUMBER, "+49 30 123456"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "a@b@c.d",
        "999.1.2.3.4",
        f"{CARD_NUMBER} 7",
    ]
    result_df = queries.personal_data(
        spark, write_data_folder(tmp_path, documents=make_document_table(texts))
    )

    for text, (_, *counts, digest, spans) in zip(texts, rows(result_df), strict=True):
        expected = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        ]
        serialized = ",".join(sum(expected, []))
        assert counts == [len(matches) for matches in expected], text
        assert digest == sha256(serialized.encode()).hexdigest() and spans.startswith(
            serialized
        )


@pytest.mark.parametrize(
    ("kind", "valid", "mistyped"),
    [
        ("card", CARD_NUMBER, "4111 1111 1111 1112"),
        ("iban", "DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 01"),
        ("iban", "GB82WEST12345698765432", "GB82WEST12345698765423"),
        ("dni", "12345678Z", "12345678A"),
        ("routing", "123456780", "123456789"),
        ("ssn", "123-45-6789", "666-45-6789"),
        ("ipv6", "2001:db8::8a2e:370:7334", "2001:db8::8a2e::7334"),
        ("local_phone", "(212) 555-0100", "555-0100"),
    ],
)
def test_recognizers_accept_valid_and_reject_mistyped_values(kind, valid, mistyped):
    assert (kind, valid) in get_span_scores(f"see {valid} NOW")
    assert kind not in {
        detected_kind for detected_kind, _ in get_span_scores(f"see {mistyped} now")
    }


def test_only_nearby_context_affects_score():
    baseline, boosted, penalized, distant = (
        get_span_scores(text)["card", CARD_NUMBER]
        for text in (
            CARD_NUMBER,
            f"Visa: {CARD_NUMBER}",
            f"{CARD_NUMBER} (order)",
            f"visa {'. ' * 40}{CARD_NUMBER}",
        )
    )
    assert 0.5 <= penalized < baseline == distant < boosted


def test_low_confidence_patterns_require_context(spark):
    texts = ["item 123-45-6789", "SSN 123-45-6789", "212-555-0100", "call 212-555-0100"]
    actual = rows(detect_pii(documents(spark, texts)), "doc_id", "spans.kind")
    assert actual == [(0, []), (1, ["ssn"]), (2, []), (3, ["local_phone"])]


def test_long_character_runs_are_fully_scanned():
    text = f"{'a' * 300_000} {'7' * 300_000} 1.{'0' * 9000}.2.3 x@example.com"
    assert {kind for kind, _ in get_span_scores(text)} == {"ip", "email"}


def test_redaction_preserves_rows_and_other_columns(spark):
    texts = [f"é {CARD_NUMBER} or 10.0.0.1@example.com.", None, "plain", "plain"]
    docs = documents(spark, texts, ids=[None, 1, 2, 2])
    redacted_df = redact_pii(docs)
    assert rows(redacted_df, "doc_id", "text") == [
        (1, ""),
        (2, "plain"),
        (2, "plain"),
        (None, "é [CARD] or [EMAIL]."),
    ]
    assert rows(redacted_df.drop("text")) == rows(docs.drop("text"))
    assert rows(detect_pii(docs), "doc_id") == [(1,), (2,), (2,), (None,)]


def test_empty_input(spark):
    assert detect_pii(documents(spark, [])).collect() == []
