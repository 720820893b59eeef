"""All keys and passwords in these tests are dummy values."""

import hashlib
import random
import re
import string

import pytest

from frostdock.llm import queries, secret_scan
from tests.llm.corpus import create_documents_df, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_KEY = "0123456789abcdef01234567"
IDENTIFIERS = """
    getUserAccountByIdentifier AbstractSingletonProxyFactoryBean MAX_CONNECTION_POOL_SIZE
    internationalization src/main/resources/templates read_parquet_partition_2024
    2022-10-01-12-00-00
    Donaudampfschifffahrtsgesellschaft 4000123456789010 state-of-the-art-results ------------------
""".split()


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, model) -> list[list[tuple[str, int, int]]]:
    spans_df = secret_scan.find_secrets(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    return [
        [(s.kind, s.start, s.end) for s in row.spans]
        for row in sorted(spans_df.collect())
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    return secret_scan.train_model(secret_scan.samples_from_corpus(docs_df))


def test_pattern_spans_match_reference_regex(spark, model):
    rng = random.Random(5)
    fragments = "token API_KEY Passwd apikey = : ' \" abc x.y-z AKIA ABCD1234 é 🙂 ſecret".split()
    fragments += [" ", "\n", HEX_KEY]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token:abcdefg",
        f"token={HEX_KEY}",
        f"🙂 {HEX_KEY}" * 5000,
        "a" * 300_000,
    ]
    for text, spans in zip(
        texts, collect_secret_spans(spark, texts, model), strict=True
    ):
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text or ""
        )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'🙂 Token = "{HEX_KEY}" passwd=short api_key:AKIA{"X" * 16}'
    create_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    serialized_spans = "assign:2:35,hex:11:35,assign:50:78,access:58:78"
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        2,
        1,
        1,
        serialized_spans,
    )
    assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(6)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    spans_per_text = collect_secret_spans(
        spark, [f"sée {token}." for token in keys + IDENTIFIERS], model
    )
    assert (
        sum(
            spans == [("random", 4, 4 + len(key))]
            for key, spans in zip(keys, spans_per_text)
        )
        >= 285
    )
    assert spans_per_text[len(keys) :] == [[]] * len(IDENTIFIERS)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    rows = [
        (1, f'🙂 token = "{HEX_KEY}", then {HEX_KEY}'),
        (1, None),
        (None, ""),
        (2, generate_text(1, 50)),
    ]
    docs_df = create_documents_df(spark, rows + rows[-1:])
    redacted_df = secret_scan.redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        '🙂 token = "[REDACTED]", then [REDACTED]',
        None,
        "",
        generate_text(1, 50),
        generate_text(1, 50),
    ]


def test_empty_training_set_yields_only_pattern_matches(spark):
    empty_model = secret_scan.train_model(
        secret_scan.samples_from_corpus(create_documents_df(spark, []))
    )
    assert collect_secret_spans(spark, [], empty_model) == []
    assert collect_secret_spans(
        spark, [f"q7Zp0Xw3Lk9Vb2Nm8Rt5Yh1 {HEX_KEY}"], empty_model
    ) == [[("hex", 24, 48)]]


def test_sample_corpus_scan_has_no_false_positives_or_python_udfs(spark, sample_dir):
    findings_df = queries.secret_findings(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
    docs_df = queries.read_table(spark, sample_dir, "documents")
    for doc, row in zip(
        sorted(docs_df.collect()), sorted(findings_df.collect()), strict=True
    ):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_pattern_spans(doc.text)
        )
        assert (row.spans, row.n_hex) == (
            serialized_spans,
            serialized_spans.count("hex"),
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
