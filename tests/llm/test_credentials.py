"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import re
from random import Random

from shelfrank.llm import queries
from shelfrank.llm.credentials import find_secrets, findings_per_document, redact
from shelfrank.sources.tables import read_table, create_local_dataframe, write_table
from tests.llm.support import documents, with_clashing_columns
from tests.support import rows

ACCESS = "AKIA" + "Q7ZK2M4XW9PL3TRB"
HEX = "9f3b" * 3 + "c07e51d2a864"
VENDOR = "ghp_" + "aB3dE6gH9jK2mN5pQ8sT"
FRAGMENTS = [
    ACCESS,
    HEX,
    *"AKIA Token api_key paſſword secret = : ' \" abc 12 é 😀 .".split(),
    " ",
    "\n",
]


def reference_spans(text):
    assignments = re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        text,
    )
    spans = [(m.start(), 0, "assign", m.end()) for m in assignments if len(m[2]) >= 6]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_secret_scan_matches_regex_reference(spark, data_dir, tmp_path):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500)]
    texts += [None, "", "token:token:abcdefg", "é " * 1_000_000 + ACCESS, "a" * 100_000]
    texts += [
        text for (text,) in rows(read_table(spark, data_dir, "documents"), "text")
    ]
    write_table(
        with_clashing_columns(documents(spark, texts)), str(tmp_path), "documents"
    )
    for text, actual in zip(
        texts, rows(queries.secret_scan(spark, str(tmp_path))), strict=True
    ):
        spans = reference_spans(text or "")
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert actual[1:5] == (*counts, hashlib.sha256(spans.encode()).hexdigest())
        assert (
            ",".join(
                span for span in actual[5].split(",") if not span.startswith("random")
            )
            == spans
        )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    records = [
        *[(f"key {ACCESS}", owner, "docs") for owner in ("ann", "bo", None, None)],
        *[(f"x {HEX}", "cy", f"repo{n}") for n in range(300)],
        *[("secret=Zx81-kQp", "ann" if n else "bo", f"fork{n}") for n in range(20)],
        *[(f"{VENDOR}1", owner, None) for owner in ("ann", "bo", "cy")],
        (f"{VENDOR}2 and {VENDOR}2", "dee", "app"),
        ("password = changeme1", "dee", "app"),
        (f"{VENDOR[4:] * 2} AbstractSingletonProxyFactoryBean2Impl", "dee", "app"),
    ]
    schema = "doc_id long, text string, user string, repo string"
    findings = find_secrets(
        create_local_dataframe(
            spark, [(n, *row) for n, row in enumerate(records)], schema
        ),
        "user",
        "repo",
    )
    assert rows(
        findings.groupBy("kind", "owners", "repositories", "verdict").count()
    ) == [
        ("access", 3, 3, "example", 4),
        ("assign", 1, 1, "placeholder", 1),
        ("assign", 2, 20, "example", 20),
        ("hex", 1, 300, "live", 300),
        ("random", 1, 1, "live", 1),
        ("vendor", 1, 1, "live", 2),
    ]


def test_redacts_only_live_secrets(spark):
    texts = [
        f'😀 token = "{HEX}", db://me:Zx81-kQp@host',
        "password=example123",
        "clean",
        "",
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    redacted = redact(docs, find_secrets(docs), length_column="n_chars")
    expected = '😀 token = "[SECRET]", db://me:[SECRET]@host'
    assert redacted.dtypes == docs.dtypes
    assert rows(redacted, "doc_id", "text", "n_chars")[0] == (
        0,
        expected,
        len(expected),
    )
    assert rows(redacted)[1:] == rows(docs)[1:]


def test_owner_count_classifies_random_tokens_of_any_length(spark):
    token = VENDOR[4:] * 50_000
    live_tokens = [token[:128], token[:129], token]
    shared_token = token[:200]
    non_secrets = [
        shared_token,
        shared_token,
        shared_token,
        "zQzQ" + "z" * 1_000_000,
        "zQ" * 500_000,
        f"{token}_",
    ]
    records = [
        (n, f"see {value} here", f"owner{n}")
        for n, value in enumerate(live_tokens + non_secrets)
    ]
    docs = create_local_dataframe(
        spark, records, "doc_id long, text string, source string"
    )
    findings = find_secrets(docs)
    expected = [
        (n, "random", 4, 4 + len(value), 1, "live")
        for n, value in enumerate(live_tokens)
    ]
    assert (
        rows(findings, "doc_id", "kind", "start", "end", "owners", "verdict")
        == expected
    )
    assert rows(
        redact(docs, findings).filter("text = 'see [SECRET] here'"), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_handles_empty_input_and_duplicate_or_null_ids(spark):
    docs = documents(spark, [(1, ACCESS), (1, ACCESS), (None, HEX), (2, None)])
    assert rows(findings_per_document(docs, find_secrets(docs))) == [
        (1, ((0, "access", 20, "live"),)),
        (2, ()),
    ]
    assert rows(redact(docs, find_secrets(docs)), "doc_id", "text") == [
        (1, "[SECRET]"),
        (2, None),
    ]
    assert rows(redact(docs.limit(0), find_secrets(docs.limit(0)))) == []
