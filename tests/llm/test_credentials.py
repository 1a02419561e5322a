"""Tests for secret scanning against a Python regex reference. All keys, passwords, users and hosts are fake."""

import hashlib
import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.llm import queries
from skyledger.llm.credentials import (
    credential_report,
    find_credentials,
    redact_credentials,
)
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    documents,
    rows_by_id,
    read_document_texts,
    with_clashing_columns,
)

ACCESS = "AKIA" + "MADEUP42" * 2
BARE_KEY = "Made/Up+Key0" * 3 + "Zz19"
HEX = "0123456789abcdef" * 2

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def reference_strong_stats(text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = [
        sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(",".join(label for *_, label in spans).encode()).hexdigest(),
    )


def collect_findings(spark, texts, **options):
    findings = {text: [] for text in texts}
    for span in (
        find_credentials(documents(spark, texts), **options)
        .orderBy("start", "kind")
        .collect()
    ):
        findings[texts[span.doc_id]].append(
            f"{span.kind}={texts[span.doc_id][span.start : span.end]}"
        )
    return findings


def test_weak_candidates_require_complementary_match_in_same_scope(spark):
    expected = {
        f"\U0001f6eb {BARE_KEY} goes with {ACCESS}": [
            f"bare_key={BARE_KEY}",
            f"access={ACCESS}",
        ],
        f"{BARE_KEY} is at https://files.invalid/a": [],
        "host = db.invalid:5432\nuser: ann\npassword: hunter2": [
            "host=db.invalid:5432",
            "account=ann",
            "short_assign=hunter2",
        ],
        "password: hunter2 pwd=letmein": [],
        "user: ann host=db.invalid": [],
        "see db://ann:s3cr!t@db.invalid/main": [
            "url_user=ann",
            "url_password=s3cr!t",
            "url_host=db.invalid",
        ],
        "user: ann\n \npwd=letmein": [],
        "[one]\nuser=ann\n[two]\npwd=letmein\nlogin=bob": [
            "passphrase=letmein",
            "account=bob",
        ],
        f"endpoint=https://api.invalid Token='{HEX}'": [
            "url_host=api.invalid",
            f"assign={HEX}",
            f"hex={HEX}",
        ],
        "user=ann password=abc": [],
    }
    assert collect_findings(spark, list(expected)) == expected


def test_links_matches_within_max_gap_regardless_of_bin_boundaries(spark):
    gap_by_text = {
        " " * padding + first + " " * gap + second: gap
        for padding in range(12)
        for gap in (10, 11)
        for first, second in [(ACCESS, BARE_KEY), (BARE_KEY, ACCESS)]
    }
    findings = collect_findings(spark, list(gap_by_text), max_gap=10)
    assert {text: len(spans) for text, spans in findings.items()} == {
        text: 1 + (gap == 10) for text, gap in gap_by_text.items()
    }


def test_links_credential_component_to_nearest_secret(spark):
    spans_df = find_credentials(
        documents(
            spark, ["pwd=first" + " " * 50 + "user=ann pwd=second", f"alone {HEX}"]
        )
    )
    assert collect_by_key(spans_df, ["doc_id", "start"], "credential") == {
        (0, 4): 4,
        (0, 64): 72,
        (0, 72): 72,
        (1, 6): None,
    }


def test_reports_and_redacts_edge_case_rows(spark):
    line, redacted_line = f"é token={HEX}x user=ann;\n", "é token=# user=#;\n"
    rows = [
        (1, None),
        (2, ""),
        (3, line * 20_000),
        (4, ACCESS),
        (4, ACCESS),
        (None, ACCESS),
        (5, "clean"),
        (6, f"{HEX}{ACCESS}."),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    counts = collect_by_key(
        credential_report(corpus_df).selectExpr("doc_id", "size(spans) AS spans"),
        "doc_id",
        "spans",
    )
    assert counts == {1: 0, 2: 0, 3: 60_000, 4: 1, 5: 0, 6: 2}
    redacted_df = redact_credentials(corpus_df, marker="#")
    assert redacted_df.columns == corpus_df.columns
    assert collect_by_key(redacted_df, "doc_id", "text") == {
        1: None,
        2: "",
        3: redacted_line * 20_000,
        4: "#",
        5: "clean",
        6: "#.",
    }


def test_handles_empty_input(spark):
    assert (
        credential_report(documents(spark, [])).collect()
        == redact_credentials(documents(spark, [])).collect()
        == []
    )


def test_query_reports_every_strong_span(spark, corpus_folder, tmp_path):
    fragments = [
        "token",
        "TOKEN",
        "toKen",
        "Api_Key",
        "apikey",
        "passwd",
        "secret",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n\n",
    ]
    fragments += [
        "AKIA",
        "ABCDEFGH",
        "abcdef0123456789",
        HEX,
        "short",
        "é",
        "\U0001f6eb",
        "user=",
        "\t",
    ]
    rng = Random(1)
    texts = [
        *read_document_texts(corpus_folder).values(),
        None,
        *("".join(rng.choices(fragments, k=60)) for _ in range(2000)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    result = queries.linked_credentials(spark, str(tmp_path)).toArrow()
    expected = {
        doc_id: reference_strong_stats(text or "") for doc_id, text in enumerate(texts)
    }
    assert (
        rows_by_id(result, "n_assign", "n_access", "n_hex", "base_sha256") == expected
    )
    for spans, digest in rows_by_id(result, "spans", "base_sha256").values():
        strong_spans = [
            span for span in spans.split(",") if span.split(":")[0] in STRONG_PATTERNS
        ]
        assert hashlib.sha256(",".join(strong_spans).encode()).hexdigest() == digest


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'\U0001f6eb Token = "{HEX}" user=ann', f"secret= {ACCESS}"]
    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": texts}), tmp_path / "documents.parquet"
    )
    assert collect_by_key(
        queries.linked_credentials(spark, str(tmp_path)), "doc_id", "spans"
    ) == {
        0: "assign:2:43,hex:11:43,account:50:53",
        1: "assign:0:28,access:8:28",
    }
