"""Tests for secret scanning and redaction. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from clicktide.llm import queries
from clicktide.llm.secret_scan import (
    find_credential_matches,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import in_order, write_table
from tests.llm import samples
from tests.llm.samples import index_by_id, generate_text

FAKE_ACCESS_KEY = "AKIA" + "MADEUP2345" * 2
FAKE_TOKEN = "madeUp0123456789/BCFGHIJKLMNOQRSTVWXYZ+q"

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def run_reference_scan(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    findings = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    spans = [
        f"{kind}:{start}:{stop}"
        for kind, start, stop in sorted(findings, key=lambda f: f[1])
    ]
    return [len(matches) for matches in matches_by_kind.values()], spans


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"the value {FAKE_TOKEN} alone", []),
        ("pwd=abc12 alone", []),
        ("user=ann at https://db.example.test", []),
        (f"client_id={FAKE_TOKEN}", []),
        (f"{FAKE_ACCESS_KEY} 😀 {FAKE_TOKEN}", [FAKE_ACCESS_KEY, FAKE_TOKEN]),
        (f"{FAKE_ACCESS_KEY}\n\n{FAKE_TOKEN}", [FAKE_ACCESS_KEY]),
        (f"{FAKE_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}", [FAKE_TOKEN, FAKE_ACCESS_KEY]),
        (f"{FAKE_TOKEN}{' ' * 201}{FAKE_ACCESS_KEY}", [FAKE_ACCESS_KEY]),
        (f"{FAKE_ACCESS_KEY} {'longword' * 5}", [FAKE_ACCESS_KEY]),
        (
            "host=db.test:5432\nuser=ann\npwd=abc12",
            ["db.test:5432", "user=ann", "pwd=abc12"],
        ),
        ("postgres://ann:abc12@db.test/shop", ["ann:abc12", "db.test"]),
        ("login: ann password=madeup123", ["login: ann", "password=madeup123"]),
    ],
)
def test_weak_matches_require_a_nearby_complementary_match(text, expected):
    assert [
        text[match.start : match.stop] for match in find_credential_matches(text)
    ] == expected


def test_query_reports_all_reference_findings(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "ToKen",
        "toKen",
        "api_key",
        "=",
        " : ",
        '"',
        "abc",
        "0f" * 8,
        " ",
        "😀",
        "\n",
    ]
    parts += ["AKIA", "ABCDEF", "password=", "user=", FAKE_TOKEN]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3_000)]
    texts += [
        *samples.EDGE_CASE_TEXTS,
        f"{generate_text(1, 100_000)} {FAKE_ACCESS_KEY}",
        "f" * 200_000,
    ]
    texts += [FAKE_ACCESS_KEY + " " * 300 + "host=" * 100_000]
    write_table(
        tmp_path / "documents.parquet", list(enumerate(texts)), samples.TEXTS_SCHEMA
    )
    rows_by_id = index_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row, (expected_counts, expected_spans) = rows_by_id[doc_id], run_reference_scan(
            text or ""
        )
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        spans = row.spans.split(",") if row.spans else []
        assert [
            span for span in spans if not span.startswith("linked_")
        ] == expected_spans
        assert len(spans) == len(find_credential_matches(text or ""))


def test_redacts_overlapping_findings_once_and_preserves_other_texts(spark):
    texts = [
        f"é token={'0f' * 20} and {FAKE_ACCESS_KEY}",
        "pwd=abc12",
        *samples.EDGE_CASE_TEXTS,
    ]
    redacted_df = samples.corpus(spark, texts).select("doc_id", redact_secrets("text"))
    expected = ["é [REDACTED] and [REDACTED]", *texts[1:]]
    assert in_order(redacted_df, "doc_id") == list(enumerate(expected))


def test_handles_duplicate_rows_column_collisions_and_empty_table(spark):
    docs = samples.with_clashing_columns(
        samples.corpus(spark, [FAKE_ACCESS_KEY]), "secrets", "kind"
    )
    actual = scan_secrets(docs.union(docs)).select("secrets", "kind").collect()
    assert actual == [([("access", 0, 24)], "extra")] * 2
    assert scan_secrets(samples.corpus(spark, [])).collect() == []
