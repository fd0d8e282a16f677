"""Test secret scanning against a regex reference implementation. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import explode, lit, size

from batchbook.llm.queries import secret_findings
from batchbook.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule, scan_secrets
from tests.llm.corpus import (
    preserves_clashing_columns,
    get_executed_plan,
    table,
    with_clashing_columns,
)
from tests.support import read_table, collect_records, values

VERSIONS_SCHEMA = "path string, revision int, text string"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""


def reference_scan(text: str | None) -> list[tuple[str, int, int]]:
    rules = [("assign", ASSIGNMENT_PATTERN, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18)]
    rules.append(("hex", "[0-9a-f]+", 0, 16))
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["spans"]]


def test_matches_reference_scan_without_python_udfs(spark, as_if_large, written_plans):
    rng = random.Random(1)
    fragments = [
        "Token",
        "secret",
        "api_key",
        "AKIA",
        "0123abcd",
        "ABCDEFG",
        *"=:\"' \n😀",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts += [None, "", 'token=secret= "abcdefghijklmnop"', f"é {'ab' * 8} " * 30_000]
    scanned = scan_secrets(with_clashing_columns(table(spark, enumerate(texts))))
    actual = collect_records(scanned.orderBy("doc_id"))
    assert [get_spans(row) for row in actual] == [
        reference_scan(text) for text in texts
    ]
    assert preserves_clashing_columns(actual)
    assert not re.search(
        "Python|Arrow|Pandas", " ".join([*written_plans, get_executed_plan(scanned)])
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))

    def run_scan(rows, rules):
        records = collect_records(
            scan_secrets(table(spark, rows, VERSIONS_SCHEMA), ledger.folder, rules)
        )
        n_pairs = ledger.read().select(explode("rule_versions")).count()
        return {
            (row["path"], row["revision"]): get_spans(row) for row in records
        }, n_pairs

    access_key_spans = [("access", 0, 20)]
    history = [("a", 1, ACCESS_KEY), ("a", 2, "gone"), ("b", 1, ACCESS_KEY)]
    expected = {("a", 1): access_key_spans, ("a", 2): [], ("b", 1): access_key_spans}
    assert run_scan(history, BASE_RULES) == (expected, 6)
    assert run_scan([(None, None, ACCESS_KEY)], BASE_RULES) == (
        {(None, None): access_key_spans},
        6,
    )
    assert run_scan([*history, ("b", 2, "new")], BASE_RULES) == (
        expected | {("b", 2): []},
        9,
    )

    updated_rules = [BASE_RULES[0], SecretRule("access", "gone"), BASE_RULES[2]]
    expected = {("a", 1): [], ("a", 2): [("access", 0, 4)], ("b", 1): []}
    assert run_scan(history, updated_rules) == (expected, 11)


def test_detects_additional_secret_types(spark):
    texts = {
        "github_token": "ghp_" + "X" * 36,
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
        "url_password": "://user:madeup@",
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    }
    for row in collect_records(
        scan_secrets(table(spark, texts.items(), "kind string, text string"))
    ):
        assert get_spans(row) == [(row["kind"], 0, len(texts[row["kind"]]))]


def test_handles_duplicate_rows_and_empty_table(spark):
    scanned = scan_secrets(
        table(spark, [(1, ACCESS_KEY)] * 2).withColumn("spans", lit("old"))
    )
    assert values(scanned.select(size("spans").alias("n")), "n") == [(1,), (1,)]
    assert scan_secrets(table(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    documents = read_table(sample_dir, "documents")
    expected = {row["doc_id"]: reference_scan(row["text"]) for row in documents}
    for row in collect_records(secret_findings(spark, sample_dir)):
        spans = expected.pop(row["doc_id"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["n_hex"] == serialized.count("hex")
    assert not expected
