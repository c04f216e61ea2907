"""Incrementally scan every version of every file for credentials using DataFrame operations.

Each text is content-addressed by its SHA-256 (``blob``). The *ledger* records which rule versions each blob
has been scanned with, along with the findings. A run scans only the (blob, rule version) pairs missing from
the ledger, commits them as a new release, and joins all findings back to every path containing the blob.
Duplicates, unchanged files and unchanged rules therefore need no rescan, and interrupted runs are ignored.

The ledger stores only match offsets, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkbook.operators.pruning import BloomFilter
from rinkbook.operators.skew import join_summary
from rinkbook.sources.catalog import save_tables, table_path
from rinkbook.sources.releases import finished_releases, new_release
from rinkbook.staging import materialize

LEDGER_TABLES = {
    "scans": "blob string, rule_versions array<string>",
    "findings": "blob string, rule_version string, start long, end long",
}

_BLOB_HOLDER_KEYS = ["blob", "holder"]


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Matches whose ``group`` is shorter than ``min_length`` are
    dropped afterwards.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule's definition does."""
        definition = json.dumps([self.pattern, self.group, self.min_length])
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:16]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Standard formats: PEM private keys, JSON Web Tokens, and passwords embedded in URLs.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY-----"
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:[A-Za-z0-9+/=\s]*+-----END {_KEY_LABEL})?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger: str, table: str) -> DataFrame:
    """Read one of the ``LEDGER_TABLES`` across all completed runs."""
    paths = [table_path(release, table) for release in finished_releases(spark, ledger)]
    return spark.read.schema(LEDGER_TABLES[table]).parquet(*paths)


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of the preceding gap, full match and capture group for each match in ``text``."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = {
        "gap": F.split(text, rule.pattern),
        "whole": F.regexp_extract_all(text, pattern, 0),
        "group": F.regexp_extract_all(text, pattern, rule.group),
    }
    lengths = [
        F.transform(values, lambda part: F.length(part)).alias(name)
        for name, values in parts.items()
    ]
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(is_pending & text.rlike(rule.pattern), F.arrays_zip(*lengths))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` with the rules listed in its ``rule_versions`` and return the findings."""
    lengths_by_rule = F.create_map(
        *(
            part
            for rule in rules
            for part in (F.lit(rule.version), _match_lengths(rule))
        )
    )
    matches = (
        blobs.select(
            "blob", F.explode(lengths_by_rule).alias("rule_version", "matches")
        )
        .select(
            "blob", "rule_version", F.posexplode("matches").alias("number", "match")
        )
        .select("blob", "rule_version", "number", "match.*")
        .filter(F.col("whole").isNotNull())
        .distinct()
    )
    match_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("whole")).over(match_window)
    )
    min_lengths = F.create_map(
        *(F.lit(part) for rule in rules for part in (rule.version, rule.min_length))
    )
    return with_offsets.filter(
        F.col("group") >= min_lengths[F.col("rule_version")]
    ).select(
        "blob", "rule_version", (F.col("end") - F.col("whole")).alias("start"), "end"
    )


def _find_pending_blobs(
    blob_refs: DataFrame, scans: DataFrame, wanted: Column
) -> DataFrame:
    """Return each blob that needs a scan, with its missing ``rule_versions`` and one ``holder`` to read."""
    scanned = scans.groupBy("blob").agg(
        F.flatten(F.collect_list("rule_versions")).alias("seen")
    )
    blobs = (
        blob_refs.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(scanned, "blob", "left")
    )
    missing = F.coalesce(F.array_except(wanted, "seen"), wanted)
    return blobs.select("blob", "holder", missing.alias("rule_versions")).filter(
        F.size("rule_versions") > 0
    )


def _get_pending_texts(
    texts: DataFrame, blob_refs: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return the rows of ``texts`` that contain a ``pending`` blob, with its ``rule_versions``.

    Most rows need the same rules: all of them on the first run, and a changed rule or none on later runs.
    That default is assigned without a shuffle. Of the remaining rows, only those that need a scan are
    shuffled to look up their rule versions.
    """
    required = join_summary(blob_refs, pending, _BLOB_HOLDER_KEYS, "left")
    required = materialize(
        required.select("holder", F.coalesce("rule_versions", F.array()).alias("need"))
    )
    most_common, _ = required.groupBy("need").count().orderBy(
        F.desc("count"), "need"
    ).first() or ([], 0)
    default_versions = F.lit(most_common).cast("array<string>")
    override_filter = BloomFilter(
        required.filter(F.col("need") != default_versions).select("holder")
    )

    default_texts = (
        override_filter.stopped(texts)
        .withColumn("rule_versions", default_versions)
        .filter(F.size(default_versions) > 0)
    )
    overrides = override_filter.passed(pending)
    override_texts = BloomFilter(overrides.select("holder")).passed(
        override_filter.passed(texts)
    )
    return default_texts.unionByName(
        join_summary(override_texts, overrides, _BLOB_HOLDER_KEYS)
    )


def scan_for_secrets(
    file_versions: DataFrame,
    ledger: str,
    path: Sequence[str] = ("doc_id",),
    text: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``path`` columns with its ``blob`` and ``spans``.

    ``path`` lists the columns that identify a file version, such as repository, file and commit. A span has
    ``kind``, ``start`` and ``end``, as zero-based code point offsets with an exclusive end. Spans are sorted
    by start, then by rule order. Null text is treated as empty and has no spans. Null and duplicate paths are
    preserved.
    """
    spark = file_versions.sparkSession
    rule_versions = F.lit([rule.version for rule in rules])
    content = F.coalesce(F.col(text), F.lit(""))
    hashed = file_versions.select(
        F.struct(*path).alias("path"),
        F.xxhash64(*path).alias("holder"),
        F.sha2(content, 256).alias("blob"),
        content.alias("text"),
    )
    blob_refs = materialize(hashed.drop("text"))

    unscanned = _find_pending_blobs(
        blob_refs, read_ledger(spark, ledger, "scans"), rule_versions
    )
    with new_release(spark, ledger) as release:
        pending = save_tables(spark, {"scans": unscanned}, release)["scans"]
        blobs = _get_pending_texts(hashed.drop("path"), blob_refs, pending)
        save_tables(spark, {"findings": _scan_blobs(blobs, rules)}, release)

    findings = read_ledger(spark, ledger, "findings").withColumn(
        "rule", F.array_position(rule_versions, F.col("rule_version")).cast("int")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", "end")))
    findings_by_blob = (
        findings.filter(F.col("rule") > 0)
        .groupBy("blob")
        .agg(sorted_spans.alias("found"))
    )
    kinds = F.lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        kind = F.element_at(kinds, span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.coalesce(F.transform("found", label_span), F.array())
    return join_summary(blob_refs, findings_by_blob, ["blob"], "left").select(
        "path.*", "blob", spans.alias("spans")
    )
