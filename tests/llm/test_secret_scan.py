"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re
import time

import pytest
from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fairday.llm import queries
from fairday.llm.assignments import TARGET_PREFILTER, iter_assignments
from fairday.llm.secret_scan import PATTERNS, find_secrets, scan_text


def find_non_pattern_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in scan_text(text, 0.5)
        if span.kind not in PATTERNS
    ]


def reference_spans(text: str) -> list[tuple[int, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    return sorted(
        spans
        + [
            (m.start(), 2, m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ]
    )


@pytest.mark.parametrize(
    "code",
    [
        "db_pass = 's3cr3t!x'",
        'const signingKey: string = "s3cr3t!x";',
        'var dbPwd string = "s3cr3t!x"',
        'static char private_key[] = "s3cr3t!x";',
        "$config['client_secret'] => 's3cr3t!x',",
        '{"user": "bob", "credentials": "s3cr3t!x"}',
        "export DB_PW=s3cr3t!x",
        "mail:\n  passphrase: s3cr3t!x\n",
        '#define MASTER_KEY "s3cr3t!x"',
        "ENV ADMIN_PWD s3cr3t!x",
        "<config><password>s3cr3t!x</password></config>",
        '<add key="SmtpPass" value="s3cr3t!x"/>',
        "- name: ACCESS_KEY\n  value: s3cr3t!x",
        'value = os.getenv("DB_PWD", "s3cr3t!x")',
        "It's simple, here's how: pwd := `s3cr3t!x`",
        'connect(host="db", pw="s3cr3t!x")',
        'source.setPassword("s3cr3t!x");',
        'String pw = new String("s3cr3t!x");',
        'signing_key = fallback = "s3cr3t!x"',
        "backup --verbose --password s3cr3t!x --user bob",
        'user, pwd = "adm1n!x", "s3cr3t!x"',
        'pwd, host := "s3cr3t!x", "db1.example"',
        'const [pwd, user] = ["s3cr3t!x", "adm1n!x"];',
        "my ($user, $pwd) = ('adm1n!x', 's3cr3t!x');",
        'var user, pwd = "s3cr3t!x";',
        "tls:\n  private_key: |-\n    s3cr3t!x\n  owner: adm1n!x\n",
        "setup: |\n  cd app\n  export DB_PW=s3cr3t!x\n",
        'url = "postgres://bob:s3cr3t!x@db.example/shop"',
    ],
)
def test_detects_secret_literals_across_syntaxes(code):
    assert find_non_pattern_secrets(code) == [("literal", "s3cr3t!x")]


def test_assign_span_starts_at_keyword_and_value_is_reported_once():
    assert [span[:3] for span in scan_text('é Token = "abc123"', 0.5)] == [
        (2, 17, "assign")
    ]
    assert [span[:3] for span in scan_text(f"secret={'ab12' * 6}", 0.5)] == [
        (0, 31, "assign"),
        (7, 31, "hex"),
    ]
    assert scan_text("password=abc12", 0.5) == []


def test_constants_propagate_through_variables_concatenation_and_interpolation():
    assert find_non_pattern_secrets(
        'a = "k9!vTz"\nb = a\nunused = "p4ss!word"\ndb_pwd = b'
    ) == [("propagated", "k9!vTz")]
    assert find_non_pattern_secrets('head = "k9!v"\npwd = head + "Tz42"') == [
        ("propagated", "k9!v"),
        ("literal", "Tz42"),
    ]
    assert find_non_pattern_secrets("RAW=k9!vTz42\nAPI_KEY=${RAW}") == [
        ("propagated", "k9!vTz42")
    ]
    assert find_non_pattern_secrets('x = "k9!v"\nx += "Tz42"\npwd = f"{x}"') == [
        ("propagated", "k9!v"),
        ("propagated", "Tz42"),
    ]
    assert find_non_pattern_secrets('pwd = (\n  "k9!v"\n  "Tz42"\n)') == [
        ("literal", "k9!v"),
        ("literal", "Tz42"),
    ]
    assert find_non_pattern_secrets('raw = "k9!vTz"\nAuthorization: Bearer ${raw}') == [
        ("propagated", "k9!vTz")
    ]
    assert find_non_pattern_secrets(
        'a, b = "k9!vTz", "adm1n!x"\na, b = b, a\npwd = b'
    ) == [("propagated", "k9!vTz")]
    assert find_non_pattern_secrets('a = "k9!vTz"\na = read()\npwd = a') == []


@pytest.mark.parametrize(
    "harmless",
    [
        'title = "s3cr3t!x"',
        'password_file = "/etc/app2/pw.txt"',
        'pwd = "changeme"',
        'pwd = "${DB_PWD}"',
        "pwd = user_input",
        "pwd = load_v2(path)",
        'if pwd == "s3cr3t!x":',
        'tokenizer = "byte-bpe-50k"',
        'window.setTitle("s3cr3t!x")',
        "Use --password instead, or --token-file v2/token.txt",
        "postgres://bob:${DB_PWD}@db.example and https://db.example:8080/@bob",
        "We took the pass: unfortunately it was closed.",
    ],
)
def test_harmless_code_and_prose_add_no_false_positives(harmless):
    assert find_non_pattern_secrets(harmless) == []


FUZZ_FRAGMENTS = [
    *"a=: \"'()\n+é",
    "pwd",
    "${a}",
    "s3cr3t!x",
    "<a>",
    "</a>",
    "getenv",
    "ENV ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_spans_are_in_bounds_and_prefilter_has_no_false_negatives(text):
    assert all(0 <= span.start < span.end <= len(text) for span in scan_text(text, 0.5))
    assert re.search(TARGET_PREFILTER, text) or not list(iter_assignments(text))


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "a=",
        "a: ",
        "pwd=pwd+pwd\n",
        'pwd += "x1"\n',
        "a=(",
        '"',
        "<a>",
        " ",
        "a=f(",
        " a: |\n",
        "a, ",
        "a, b = ",
    ],
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    scan_text('pwd = "s3cr3t!x"\n' + unit * 20_000 + "(", 0.5)
    assert time.process_time() - start_time < 3


def test_query_digests_match_regex_reference(spark, make, tables, tmp_path):
    secret_texts = [
        f'😀 Token = "{"ab12" * 8}" AKIA{"X" * 16} AKIA{"X" * 15} {"f" * 23}',
        "APIKEY:short passwd=token=abcdefgh toKen=kelvin1 pwd = 's3cr3t!x'",
    ]
    extra_documents = [
        row for row in make_edge_case_documents() if (row["doc_id"] or 0) >= 100
    ] + [make_document(0, text) for text in secret_texts]
    extra_documents = make(
        DOCUMENT_SCHEMA,
        [{**row, "doc_id": -1 - i} for i, row in enumerate(extra_documents)],
    )
    documents = spark.read.parquet(f"{tables}/documents.parquet").unionByName(
        extra_documents
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    results_by_id = {
        row.doc_id: row
        for row in queries.document_secrets(spark, str(tmp_path)).collect()
    }
    for doc_id, text in documents.select("doc_id", "text").collect():
        spans, row = reference_spans(text or ""), results_by_id[doc_id]
        serialized_spans = ",".join(
            f"{list(PATTERNS)[kind]}:{start}:{end}" for start, kind, end in spans
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[1] == kind for span in spans) for kind in range(3)
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans == serialized_spans + (
            f",literal:{len(text) - 9}:{len(text) - 1}"
            if text == secret_texts[1]
            else ""
        )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(make):
    df = with_conflicting_columns(
        make(DOCUMENT_SCHEMA, make_edge_case_documents())
    ).withColumn("secrets", F.lit(1))
    rows = find_secrets(df).collect()
    assert [row.secrets for row in rows] == [[]] * len(
        make_edge_case_documents()
    ) and preserves_conflicting_columns(rows)
    assert find_secrets(make(DOCUMENT_SCHEMA, [])).collect() == []
