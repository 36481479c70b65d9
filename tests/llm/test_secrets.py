"""All passwords, keys and tokens in this module are fake test data."""

import hashlib
import re
import string
from random import Random

import pytest
from pyspark.sql.functions import lit

from starloom.llm import queries
from starloom.llm.secret_samples import build_training_samples
from starloom.llm.secrets import SecretModel, redact_secrets, scan_secrets
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_text
from tests.support import make_df, get_physical_plan, collect_rows, write_parquet

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "APIKEY",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "é😀",
    "AKIA",
    ".",
]
FRAGMENTS += ["token=", "Q7ZX2M4", "0123abcd", "deadbeef", "hunter2hunter2", "toKen="]


def reference_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def make_mixed_rows() -> list[tuple]:
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(90))) for _ in range(150)
    ]
    repeated_secrets = "ü token: 0123456789abcdef0 " * 700
    return make_edge_case_rows() + list(
        enumerate([*random_texts, repeated_secrets, "0123456789abcdef"], 100)
    )


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    corpus_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    )
    return SecretModel.fit(build_training_samples(corpus_df))


def test_rule_based_spans_match_regex_reference(spark, model):
    rows = make_mixed_rows()
    scanned_df = scan_secrets(make_documents_df(spark, rows), model)
    for (doc_id, text), (actual_id, spans) in zip(
        rows, collect_rows(scanned_df), strict=True
    ):
        rule_spans = [
            tuple(span.values()) for span in spans if span["kind"] != "random"
        ]
        assert (actual_id, rule_spans) == (doc_id, reference_secret_spans(text))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(scanned_df))


def test_redaction_masks_exactly_the_detected_spans(spark, model):
    rows = make_mixed_rows()
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact_secrets(docs_df, model, mask="█")
    assert redacted_df.dtypes == docs_df.dtypes
    results = zip(
        rows,
        collect_rows(scan_secrets(docs_df, model)),
        collect_rows(redacted_df.select("text")),
    )
    for (_, text), (_, spans), (redacted_text,) in results:
        secret_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        expected = "".join(
            "█" if i in secret_offsets else char for i, char in enumerate(text or "")
        )
        assert redacted_text == (text and re.sub("█+", "█", expected))


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = Random(1)
    alphabets = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=32))
        for alphabet in alphabets * 50
    ]
    identifiers = """
        calculateMonthlyInterestRate MAXIMUM_RECURSION_DEPTH internationalization
        docs/getting-started/installation test_parses_nested_brackets annual-report-2023-final
        XMLHttpRequestUpload Donaudampfschifffahrt ---------------- nooooooooooooooooooo
    """.split()
    texts = [f"see {token}, then" for token in keys + identifiers]
    scanned_df = scan_secrets(make_documents_df(spark, enumerate(texts)), model)
    detected = [bool(spans) for _, spans in collect_rows(scanned_df)]
    assert sum(detected[: len(keys)]) >= 0.97 * len(keys)
    assert [
        identifier
        for identifier, flagged in zip(identifiers, detected[len(keys) :])
        if flagged
    ] == []


def test_log_ratio_sums_fitted_transition_log_ratios(spark):
    samples = [("abab", True), ("aabb", False)] * 200 + [
        (None, True),
        ("ab", None),
        ("", False),
    ]
    fitted_model = SecretModel.fit(
        make_df(spark, "sample string, is_random boolean", samples)
    )
    ratios_df = spark.range(1).select(
        [fitted_model.log_ratio(lit(text)) for text in ("baba", "aaaa")]
    )
    alternating_score, constant_score = ratios_df.first()
    bigrams = [" b", "ba", "ab", "ba"]
    assert alternating_score == pytest.approx(
        sum(map(fitted_model.log_ratios.get, bigrams)), rel=1e-4
    )
    assert alternating_score > 0 > constant_score


@pytest.mark.parametrize("rows", [make_mixed_rows(), []], ids=["mixed", "empty"])
def test_query_counts_and_hashes_rule_based_spans(spark, tmp_path, rows):
    write_parquet(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    results = queries.secret_findings(spark, str(tmp_path)).collect()
    for (_, text), row in zip(rows, results, strict=True):
        expected_spans = [
            ":".join(map(str, span))
            for span in reference_secret_spans(text, whole_matches=True)
        ]
        expected_counts = [
            sum(entry.startswith(kind) for entry in expected_spans)
            for kind, *_ in PATTERNS
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_query_starts_assignment_span_at_keyword(spark, tmp_path):
    rows = [(1, 'é😀 Token = "0123456789abcdef" password = "elevenchars"')]
    write_parquet(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    [row] = queries.secret_findings(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.spans == "assign:3:28,hex:12:28"
    assert row.base_sha256 == hashlib.sha256(b"assign:3:28,hex:12:28").hexdigest()
