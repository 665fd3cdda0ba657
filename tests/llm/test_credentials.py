"""Tests for credential scanning. All keys, passwords and addresses are fake."""

import random
import re
from hashlib import sha256

from cartilha.llm.credentials import scan_credentials
from cartilha.llm.queries import secret_scan
from tests.llm.corpus import documents, with_colliding_columns
from tests.support import rows

FAKE_ACCESS_KEY = "AKIA" + "TEST0" * 3
FAKE_SECRET = "Made/Up+4Test" * 3
FAKE_HEX_TOKEN = "0123456789abcdef" * 2


def collect_findings(spark, texts):
    results = (
        scan_credentials(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(results, texts)
    ]


def summarize_strong_findings(doc_id, text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_strong_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "secret",
        " : ",
        "abcd",
        *'="🙂\n',
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN[:16],
    ]
    records = [(n, "".join(rng.choices(fragments, k=30))) for n in range(1500)]
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(secret_scan(spark, str(tmp_path)).drop("spans")) == rows(
        [summarize_strong_findings(*row) for row in records]
    )


def test_weak_findings_require_a_complementary_match(spark):
    url = "https://db.example.invalid/main"
    texts = [
        f"{FAKE_SECRET} and pwd=abcd",
        f"user=ana at {url}",
        f"{url}/{FAKE_SECRET}",
        f"{FAKE_ACCESS_KEY} 🙂 {FAKE_SECRET}",
        "user=ana\npwd=abcd\nhost=db.example.invalid",
        f"{url} password=longenough",
        "postgres://ana:abcd@db.example.invalid",
    ]
    assert collect_findings(spark, texts) == [
        [],
        [],
        [],
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_SECRET)],
        [
            ("account", "user=ana"),
            ("password", "pwd=abcd"),
            ("host", "host=db.example.invalid"),
        ],
        [("url", url), ("assign", "password=longenough")],
        [("url", texts[-1]), ("userinfo", "//ana:abcd@")],
    ]


def test_links_findings_only_within_same_scope_and_max_distance(spark):
    gaps = [" " * 256, " " * 257, "\n", "\n \n", "\n[other]\n"]
    findings = collect_findings(
        spark,
        [f"{'x ' * 100}{FAKE_SECRET}{gap}{FAKE_ACCESS_KEY}" for gap in gaps]
        + [FAKE_SECRET, FAKE_ACCESS_KEY],
    )
    assert [len(spans) for spans in findings] == [2, 1, 2, 1, 1, 0, 1]


def test_handles_edge_case_rows(spark):
    many_credentials = "user=ana pwd=abcd\n" * 20_000
    records = [
        (1, None),
        (2, ""),
        (None, FAKE_HEX_TOKEN),
        (3, FAKE_SECRET),
        (3, FAKE_ACCESS_KEY),
        (3, FAKE_ACCESS_KEY),
        (4, many_credentials),
    ]
    result_df = scan_credentials(with_colliding_columns(documents(spark, records)))
    expected = [(1, 0), (2, 0), (None, 1), (3, 0), (3, 1), (3, 1), (4, 40_000)]
    assert rows(result_df.selectExpr("doc_id", "size(spans)")) == rows(expected)
    assert scan_credentials(documents(spark, [])).isEmpty()
