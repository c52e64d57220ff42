"""Test the secret scan against a Python regex reference. All credentials here are fake."""

import re
from hashlib import sha256
from random import Random

from fleetlens.llm.queries import secret_scan
from fleetlens.llm.secret_scan import (
    BASE_RULES,
    Rule,
    _scan_blobs,
    read_ledger,
    scan_versions,
)
from tests.comparing import (
    get_query_plan,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
HEX = "0123456789abcdef"


def reference_findings(text: str | None) -> list[tuple]:
    rules = [("assign", ASSIGNMENT_PATTERN, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18)]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in (*rules, ("hex", "[0-9a-f]+", 0, 16))
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def findings_of(row: dict) -> list[tuple]:
    return [tuple(finding.values()) for finding in row["findings"]]


def test_matches_reference_on_random_text_and_edge_cases(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "token=",
        "Secret",
        " : ",
        "'",
        'API_key"= ',
        "toKen=",
        "AKIA",
        "AKIA0123456",
    ]
    fragments += ["MADEUP7", HEX[:8], HEX[1:], "🙂", "é", " ", "\n", "=", "passwd"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [None, "", HEX, HEX, "token=secret: abcdefghijklm", f"{HEX} é" * 40_000]
    docs = make_documents(spark, texts, ids=[None, 1] * 203, findings=["old"] * 406)
    docs = with_conflicting_columns(docs.selectExpr("*", "text AS sent"))
    rows = collect_dicts(scan_versions(docs, str(tmp_path)))
    assert len(rows) == len(texts)
    assert all(findings_of(row) == reference_findings(row["sent"]) for row in rows)
    assert {kind for row in rows for kind, *_ in findings_of(row)} == {
        "assign",
        "access",
        "hex",
    }
    assert_preserves_conflicting_columns(rows)
    assert (
        scan_versions(make_documents(spark, []), str(tmp_path / "other")).count() == 0
    )


def test_detects_private_keys_tokens_and_url_passwords(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "web_token": "eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.bWFkZQ",
        "url_password": "://someone:made-up@",
        "bearer": "Bearer made.up.for.this.test.only",
    }
    scanned_df = scan_versions(
        make_documents(spark, (f"a {s} b" for s in secrets.values())), str(tmp_path)
    )
    expected = [[(kind, 2, 2 + len(secret))] for kind, secret in secrets.items()]
    assert list(map(findings_of, collect_dicts(scanned_df.sort("doc_id")))) == expected


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rules: list[Rule], *versions: tuple) -> tuple[int, list]:
        """Run a scan and return the ledger's (blob, rule) count and finding kinds per version."""
        history_df = spark.createDataFrame(
            list(versions), "path string, revision int, text string"
        )
        scanned_df = scan_versions(history_df, str(tmp_path), rules)
        pair_count = (
            read_ledger(spark, str(tmp_path)).selectExpr("explode(rules)").count()
        )
        return pair_count, collect_sorted_tuples(
            scanned_df, "path", "revision", "findings.kind"
        )

    pin_rule = Rule("pin", r"pin \d{4}")
    code_rule = Rule("code", r"code \d+")
    initial_versions = [
        ("a", 1, "pin 0000, code 1"),
        ("a", 2, "clean"),
        ("b", 1, "pin 0000, code 1"),
    ]
    assert scan([pin_rule], *initial_versions) == (
        2,
        [("a", 1, ["pin"]), ("a", 2, []), ("b", 1, ["pin"])],
    )
    new_versions = [("renamed", 3, "pin 0000, code 1"), ("new", 3, "code 22")]
    assert scan([pin_rule], *new_versions) == (
        3,
        [("new", 3, []), ("renamed", 3, ["pin"])],
    )
    assert scan([pin_rule, code_rule], *new_versions) == (
        5,
        [("new", 3, ["code"]), ("renamed", 3, ["pin", "code"])],
    )
    stricter_rule = Rule("code", r"code (\d+)", group=1, min_length=2)
    assert scan([pin_rule, stricter_rule], *new_versions) == (
        7,
        [("new", 3, ["code"]), ("renamed", 3, ["pin"])],
    )


def test_scan_plan_has_no_python_udfs(spark):
    plan = get_query_plan(
        _scan_blobs(
            spark.sql("SELECT x'00' blob, 'a' text, array('b') rules"), BASE_RULES
        )
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_matches_reference_on_sample_dataset(spark, sample_dataset):
    expected = []
    for row in read_stored_rows(sample_dataset, "documents"):
        findings = reference_findings(row["text"])
        counts = (
            sum(kind == rule.kind for kind, *_ in findings) for rule in BASE_RULES
        )
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        expected.append((row["doc_id"], *counts, sha256(spans.encode()).hexdigest()))
    assert sorted(
        collect_sorted_tuples(secret_scan(spark, sample_dataset).drop("spans"))
    ) == sorted(expected)
