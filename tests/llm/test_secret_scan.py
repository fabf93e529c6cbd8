"""The secret scan matches a Python regex reference. All credentials in these tests are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from beatbook.llm.jobs import secret_report
from beatbook.llm.secret_scan import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_sorted

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
DIGEST_COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def digest(doc_id: int | None, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(rule_index == i for _, rule_index, _ in findings) for i in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(f[2] for f in findings).encode()).hexdigest(),
    )


def test_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        "token",
        "SeCrEt",
        "api_key",
        "ſecret",
        "=",
        " = ",
        ': "',
        "'",
        " ",
        "\n",
        "é",
    ]
    fragments += [
        "\U0001f6b2",
        "AKIA",
        "Q" * 13,
        "7",
        "abcdef01",
        "0123456",
        "xyzxyzxyzxy",
        "Z",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        'token=secret: "abcdefghijklmnop"',
        "0123456789abcdef é " * 20_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    report_df = secret_report(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(report_df.select(*DIGEST_COLUMNS), [digest(*row) for row in rows])


def test_sample_corpus_matches_regex_reference(spark, sample_dir):
    expected = [digest(*row) for row in read_sample_texts(sample_dir).items()]
    assert_rows_equal(
        secret_report(spark, sample_dir).select(*DIGEST_COLUMNS), expected
    )


def test_example_verdict_depends_on_owner_count_not_repository_count(spark):
    def make_rows(text: str, *owner_repos: tuple) -> list[tuple]:
        return [(text, repository, owner) for owner, repository in owner_repos]

    rows = make_rows(
        "token=Tutorial0Key9xq", ("a", "r"), ("b", "r"), ("c", "r"), ("c", "r")
    )
    rows += make_rows(
        "token=LeakedKey7Qw3zp", *(("a", f"r{n}") for n in range(5)), (None, None)
    )
    rows += make_rows("Bearer ForkedKey5Hn2vbForked", ("a", "r"), ("b", "r"))
    rows += make_rows("ftp://me:your_password@host", ("a", "r"))
    docs_df = make_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    secrets_df = find_secrets(docs_df, owner=col("source"), repository=col("lang"))
    assert collect_sorted(
        secrets_df.groupBy("verdict", "kind", "n_owners", "n_repositories").count()
    ) == [
        ("example", "assign", 3, 3, 4),
        ("live", "assign", 1, 5, 6),
        ("placeholder", "url", 1, 1, 1),
        ("shared", "bearer", 2, 2, 2),
    ]
    assert "LeakedKey" not in str(secrets_df.collect())
