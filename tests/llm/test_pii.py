"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

from frostdock.llm import pii, queries
from tests.llm.corpus import create_documents_df

CORE_KINDS = ("email", "ip", "card", "phone")


def find_core_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        luhn_terms = (
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(CORE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def scan(spark, texts):
    spans_df = pii.find_personal_data(
        create_documents_df(spark, list(enumerate(texts)))
    )
    return [row.spans for row in sorted(spans_df.collect())]


def test_core_spans_match_reference_regex_in_any_context(spark):
    rng = random.Random(2)
    fragments = "a @ . b.c - + ( ) 1 007 256 10.0 .9.9 555-0100 4111111111111111 é 🙂 order".split()
    texts = [
        "".join(rng.choices([*fragments, " "], k=rng.randrange(40)))
        for _ in range(3000)
    ]
    texts += [None, "", "a@b.c_d@e.f", "999.1.1.1.1", "a@b.cd " * 20_000]
    seen_kinds = set()
    for text, spans in zip(texts, scan(spark, texts), strict=True):
        actual = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in CORE_KINDS
        ]
        assert actual == find_core_spans(text or "")
        seen_kinds |= {span.kind for span in spans}
    assert seen_kinds >= set(CORE_KINDS)


def test_very_long_runs_are_scanned_in_linear_time(spark):
    texts = ["a" * 1_000_000 + " @", "7" * 500_000 + " 1.2", "1.2.3." + "9" * 50_000]
    texts.append("+1" + " " * 500_000)
    assert scan(spark, texts) == [[]] * 4


def test_iban_span_excludes_trailing_code_or_amount():
    (iban_recognizer,) = (
        recognizer for recognizer in pii.RECOGNIZERS if recognizer.kind == "iban"
    )
    for iban in ("BE68 5390 0754 7034", "ES9121000418450200051332"):
        for suffix in ("", " BIC", " 1200 EUR", " SWIFT"):
            text = f"to {iban}{suffix}."
            assert [
                text[span["start"] : span["end"]] for span in iban_recognizer.scan(text)
            ] == [iban]
    assert not list(iban_recognizer.scan("to BE69 5390 0754 7034 BIC."))


def test_non_core_kinds_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "amex 378282246310005": ["short_card"],
        "amex 378282246310006": [],
        "lot 378282246310005": [],
        "call (212) 555-0142": ["national_phone"],
        "call +1 (212) 555-0142": ["phone"],
        "part 212-555-0142": [],
        "it is 078-05-1120": ["ssn"],
        "invoice 078-05-1120": [],
        "routing 123456780": ["routing_number"],
        "from 2001:db8::8a2e:370:7334 at 10:30:15 in Bad::Face": ["ipv6"],
    }
    kinds = [[span.kind for span in spans] for spans in scan(spark, expected)]
    assert dict(zip(expected, kinds)) == expected


def test_context_words_adjust_confidence_score(spark):
    spans_per_text = scan(spark, ["version 10.1.2.3", "10.1.2.3", "server 10.1.2.3"])
    assert [spans[0].score for spans in spans_per_text] == [0.5, 0.8, 1.0]


def test_redaction_preserves_null_and_duplicate_rows(spark):
    rows = [
        (1, "🙂 to a@example.com or 10.0.0.1."),
        (1, "clean"),
        (None, None),
        (1, "clean"),
    ]
    redacted = pii.redact_personal_data(create_documents_df(spark, rows)).collect()
    assert list(map(tuple, redacted)) == [
        (1, "🙂 to [REDACTED] or [REDACTED]."),
        *rows[1:],
    ]
    assert scan(spark, []) == []


def test_sample_corpus_digests_and_counts_match_reference(spark, sample_dir):
    docs = sorted(queries.read_table(spark, sample_dir, "documents").collect())
    for doc, row in zip(
        docs, sorted(queries.personal_data(spark, sample_dir).collect()), strict=True
    ):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_core_spans(doc.text)
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in CORE_KINDS] == list(
            map(serialized_spans.count, CORE_KINDS)
        )
