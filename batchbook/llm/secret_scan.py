"""Incrementally scan all file versions for credentials, reading each distinct text once per rule.

A blob is a text identified by its SHA-256. A ledger on shared storage records which rule versions
have scanned each blob, along with their findings. Each run scans only the (blob, rule version)
pairs missing from the ledger, then joins the findings back to every path that contains the blob.
The scan uses only Spark SQL expressions.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from batchbook.llm.frames import (
    empty_if_null,
    pack_columns,
    materialize_and_clean_shuffle,
    unpack_columns,
)
from batchbook.operators.joins import prefilter_by_keys, salted_lookup
from batchbook.sources.folders import StorageFolder
from batchbook.sources.scratch import materialize, new_scratch_path

LEDGER_SCHEMA = """
    blob binary, rule_versions array<string>,
    findings array<struct<rule_version string, start bigint, end bigint>>"""
SPANS_TYPE = "array<struct<kind string, start bigint, end bigint>>"


class SecretRule(NamedTuple):
    """A Java regular expression whose leftmost, non-overlapping matches are reported as findings.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[\s\w+/=]*+(?:-+END[A-Z ]+-+)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
)


class BlobLedger:
    """Scan history, stored as a Parquet directory with one row per blob and run that scanned it.

    Rows are self-contained and the ledger is append-only, so interrupted or concurrent runs can at
    worst cause a blob to be rescanned. Only offsets are stored, never the secrets themselves.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "blob-ledger")

    def read(self) -> DataFrame:
        """Return all rows recorded so far."""
        if not StorageFolder(self.spark, self.folder).names():
            # Unlike createDataFrame, this builds an empty DataFrame without starting Python workers.
            return self.spark.range(0).select(
                inline(_empty_array(f"struct<{LEDGER_SCHEMA}>"))
            )
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def unseen(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each distinct ``blob`` that needs scanning, with its pending ``rule_versions``."""
        scanned = (
            self.read()
            .groupBy("blob")
            .agg(_collect_and_flatten("rule_versions").alias("seen"))
        )
        required_versions = lit([rule.version for rule in rules])
        pending_versions = array_except(
            required_versions, coalesce("seen", _empty_array("string"))
        )
        return (
            blobs.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select("blob", pending_versions.alias("rule_versions"))
            .where(size("rule_versions") > 0)
        )

    def record(self, scan_results: DataFrame) -> None:
        """Append scan results to the ledger."""
        scan_results.write.mode("append").parquet(self.folder)

    def spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the ``spans`` of each ``blob`` with findings from the current rule versions."""
        versions = [rule.version for rule in rules]
        kinds = [rule.kind for rule in rules]
        findings = (
            self.read()
            .select("blob", inline("findings"))
            .withColumn("rule_no", array_position(lit(versions), col("rule_version")))
            .where(col("rule_no") > 0)
        )
        spans = transform(
            sort_array(collect_set(struct("start", "rule_no", "end"))),
            lambda span: struct(
                lit(kinds)[span["rule_no"] - 1], span["start"], span["end"]
            ),
        )
        return findings.groupBy("blob").agg(spans.cast(SPANS_TYPE).alias("spans"))


def scan_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Replace each row's ``text`` with its ``blob_id`` and the ``spans`` of its secrets.

    The other columns identify the text's location, such as a path and a revision. They pass through
    unchanged, including nulls and duplicate rows, unless their name collides with an output column.
    Null text is treated as empty. Spans are (kind, start, end) in code points, end-exclusive,
    sorted by start and then by rule. If ``ledger_dir`` is omitted, a new ledger is created in the
    scratch directory.
    """
    ledger = BlobLedger(file_versions.sparkSession, ledger_dir)
    blob_hash = unhex(sha2(empty_if_null("text"), 256))
    packed = pack_columns(file_versions, blob=blob_hash)
    location = col("row").withField("blob_id", lower(F.hex("blob"))).dropFields("text")
    locations = materialize(packed.withColumn("row", location))

    pending_blobs = materialize_and_clean_shuffle(ledger.unseen(locations, rules))
    if not pending_blobs.isEmpty():
        contents = file_versions.select(
            blob_hash.alias("blob"), empty_if_null("text").alias("text")
        )
        deduplicated = prefilter_by_keys(
            contents, pending_blobs.select("blob")
        ).dropDuplicates(["blob"])
        ledger.record(_scan_blobs(deduplicated.join(pending_blobs, "blob"), rules))

    with_spans = salted_lookup(
        locations, ledger.spans(rules), ["blob"], "left", spread_by=()
    )
    return unpack_columns(with_spans, spans=coalesce("spans", array().cast(SPANS_TYPE)))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with the rules listed in its ``rule_versions`` and return ledger rows.

    Spark's regex extraction returns no offsets, so they are computed as a running sum of the
    lengths of the matches and the gaps before them. A blob's rows stay in the task that scanned it.
    """
    matches = concat(*[_find_rule_matches(rule) for rule in rules])
    match_window = Window.partitionBy("blob", "rule_version").orderBy("ordinal")
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select("blob", "rule_versions", inline_outer(matches))
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    pattern = lit(rule.pattern)

    def build_match_struct(segment: Column, ordinal: Column) -> Column:
        meets_min_length = lit(True)
        if rule.min_length:
            secret = regexp_extract(segment["match"], rule.pattern, rule.group)
            meets_min_length = length(secret) >= rule.min_length
        return struct(
            lit(rule.version).alias("rule_version"),
            ordinal.alias("ordinal"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            meets_min_length.alias("counts"),
        )

    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )
    is_pending = array_contains("rule_versions", rule.version)
    return when(is_pending & rlike("text", pattern), matches).otherwise(array())


def _empty_array(element_type: str) -> Column:
    return array().cast(f"array<{element_type}>")


def _collect_and_flatten(array_column: str) -> Column:
    return flatten(collect_set(array_column))
