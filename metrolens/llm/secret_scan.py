"""Incrementally scan all versions of all texts for secrets, tracking scanned blobs in a ledger.

A blob is a distinct text, identified by its SHA-256. The ledger is a Parquet table with one row per scanned
(blob, rule version) pair. It stores the matched spans, never the secrets. Each run scans only the pairs missing from
the ledger, appends them, and joins the findings back to the input on blob id. Texts that need no scan are filtered
out before any text is shuffled. A scan and its findings are recorded in the same row, so an interrupted run loses
no data. Uses only built-in Spark expressions.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import filesystem
from metrolens.llm.support.frames import (
    column,
    let,
    columns_except,
    settle,
    unique_column_name,
)
from metrolens.operators.skew import prepare_skew_lookup

_SPANS_TYPE = "array<struct<start: long, end: long>>"
LEDGER_COLUMNS = {"blob_id": "binary", "rule_version": "string", "spans": _SPANS_TYPE}
# Bloom filter of pending blobs: the maximum number of 4 kB Spark bitmaps, and the bits each blob sets in its bitmap.
FILTER_BITMAPS, _PROBES = 4096, 4
_BITMAP_BITS = 32_768
# Fixed-width encoding. The decoder treats a leading U+FEFF as a byte-order mark, so a BOM is prepended to every slice.
_FIXED_WIDTH = "UTF-32"
_CODE_POINT_BYTES = 4
_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags ``group`` in each leftmost, non-overlapping match of a Java regex, if it meets ``min_length``.

    A match must be non-empty and end with that group; use a lookahead for trailing context. With ``whole_match``,
    ``min_length`` still applies to the group, but the span covers the full match, e.g. to include a key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so editing a rule triggers a rescan of all blobs."""
        definition = repr((self.kind, self.pattern, self.group, self.min_length)) + (
            " whole" if self.whole_match else ""
        )
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Credential assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens, tokens with a well-known prefix, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token",
        r"(?=[gsx])(?:gh[opsru]_|github_pat_|sk_live_|xox[abprs]-)[\w-]{20,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)


def scan_secrets(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger from ``versions`` and return the input rows with a ``secrets`` column.

    ``secrets`` is an array of (``kind``, ``start``, ``end``), sorted by start and then rule order. Offsets are 0-based
    code points, end exclusive. Spans of different kinds may overlap. Any existing ``secrets`` column is replaced.

    No unique key is required: paths, revisions and other columns pass through, including nulls and duplicates. Null
    text is treated as the empty blob, and texts are never truncated. Empty input returns no rows.
    """
    update_ledger(versions, ledger_dir, rules, text_col=text_col)
    rule_index = F.array_position(_rule_versions(rules), F.col("rule_version")).cast(
        "int"
    )
    spans_df = read_ledger(versions.sparkSession, ledger_dir, rules).select(
        "*", F.inline("spans")
    )
    sorted_spans = F.array_sort(
        F.collect_set(F.struct("start", rule_index.alias("rule"), "end"))
    )
    kinds = F.lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        kind = F.element_at(kinds, span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    blob_id_col = unique_column_name(versions, "blob_id")
    findings_col = unique_column_name(versions, "found")
    findings_df = (
        spans_df.groupBy("blob_id")
        .agg(F.transform(sorted_spans, label_span))
        .toDF(blob_id_col, findings_col)
    )
    joined_df = versions.withColumn(blob_id_col, _blob_id(column(text_col))).join(
        prepare_skew_lookup(findings_df, blob_id_col), blob_id_col, "left"
    )
    return joined_df.select(
        *columns_except(versions, "secrets"),
        F.coalesce(findings_col, F.array()).alias("secrets"),
    )


def update_ledger(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger, append them, and return their count."""
    if not rules:
        raise ValueError("at least one rule is needed")
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    texts_df = versions.select(_blob_id(text).alias("blob_id"), text.alias("text"))
    ledger_df = read_ledger(versions.sparkSession, ledger_dir, rules)
    scanned_df = ledger_df.groupBy("blob_id").agg(
        F.collect_set("rule_version").alias("scanned")
    )
    pending_rules = F.array_except(
        _rule_versions(rules), F.coalesce("scanned", F.array())
    )
    scan_status_df = (
        texts_df.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    )
    pending_df = settle(
        scan_status_df.select("blob_id", pending_rules.alias("pending")).filter(
            F.size("pending") > 0
        )
    )
    num_blobs, num_pairs = pending_df.agg(
        F.count("*"), F.sum(F.size("pending"))
    ).first()
    if not num_blobs:
        return 0
    candidates_df = apply_bloom_filter(texts_df, pending_df).dropDuplicates(["blob_id"])
    _scan_blobs(candidates_df.join(pending_df, "blob_id"), rules).write.mode(
        "append"
    ).parquet(ledger_dir)
    return num_pairs


def apply_bloom_filter(
    df: DataFrame, blobs: DataFrame, num_bitmaps: int = FILTER_BITMAPS
) -> DataFrame:
    """Return rows whose ``blob_id`` is in ``blobs``, plus some false positives, without shuffling ``df``.

    Broadcasts a blocked Bloom filter of at most 16 MB by default. The false positive rate is one in a million for
    a million blobs, and one in 200 for ten million.
    """

    def extract_hash_value(start: int, num_bytes: int) -> Column:
        return F.conv(F.hex(F.substring("blob_id", start, num_bytes)), 16, 10).cast(
            "long"
        )

    def is_set(bit: Column) -> Column:
        byte = F.conv(
            F.hex(F.substr("bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))),
            16,
            10,
        )
        return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1

    block = (extract_hash_value(1, 4) % num_bitmaps).alias("block")
    bits = [extract_hash_value(5 + 2 * n, 2) % _BITMAP_BITS for n in range(_PROBES)]
    probes_df = blobs.select(block, F.explode(F.array(*bits)).alias("bit"))
    bitmaps_df = (
        probes_df.repartition("block")
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    joined_df = df.select("*", block).join(F.broadcast(bitmaps_df), "block")
    return joined_df.filter(reduce(and_, map(is_set, bits))).select(*df.columns)


def read_ledger(
    spark: SparkSession, ledger_dir: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Read the ledger rows for the current versions of ``rules``. Returns no rows if the ledger does not exist."""
    if not filesystem.exists(spark, ledger_dir):
        return spark.range(0).select(
            *[
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in LEDGER_COLUMNS.items()
            ]
        )
    ledger_df = spark.read.schema(
        ", ".join(map(" ".join, LEDGER_COLUMNS.items()))
    ).parquet(ledger_dir)
    return ledger_df.filter(
        F.col("rule_version").isin([rule.version for rule in rules])
    )


def redact(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping or adjacent ``secrets`` in ``text`` with one ``mask``, preserving nulls.

    The text is sliced by offset in a fixed-width UTF-32 copy, so time and memory are linear in its length.
    """
    ends = F.concat(F.array(F.lit(0).cast("long")), F.array_sort(secrets["end"]))
    starts = F.concat(
        F.array_sort(secrets["start"]), F.array(F.length(text).cast("long") + 1)
    )
    # With starts and ends sorted independently, a gap between secrets occurs exactly where an end precedes the next start.
    candidate_gaps = F.zip_with(
        ends, starts, lambda end, start: F.array(end, start - end).cast("array<int>")
    )
    gaps = F.filter(candidate_gaps, lambda gap, index: (index == 0) | (gap[1] > 0))

    def extract_segment(encoded: Column, gap: Column) -> Column:
        segment_bytes = F.substr(
            encoded, gap[0] * _CODE_POINT_BYTES + 1, gap[1] * _CODE_POINT_BYTES
        )
        return F.decode(F.concat(F.lit(_ORDER_MARK), segment_bytes), _FIXED_WIDTH)

    segments = let(
        F.encode(text, _FIXED_WIDTH),
        lambda encoded: F.transform(gaps, lambda gap: extract_segment(encoded, gap)),
    )
    return F.when(F.size(secrets) > 0, F.array_join(segments, mask)).otherwise(text)


def _blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows for each blob's ``pending`` rules. The input is partitioned by id, so no shuffle is needed."""
    scan_exprs = [
        F.when(
            F.array_contains("pending", rule.version),
            F.struct(
                F.lit(rule.version).alias("rule_version"),
                _find_match_offsets(rule).alias("matches"),
            ),
        )
        for rule in dict.fromkeys(rules)
    ]
    pairs_df = blobs.select("blob_id", F.inline(F.array(*scan_exprs))).filter(
        "rule_version IS NOT NULL"
    )
    matches_df = pairs_df.select(
        "blob_id", "rule_version", F.posexplode_outer("matches").alias("place", "match")
    )
    cumulative_window = (
        Window.partitionBy("blob_id", "rule_version")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches_df.withColumn(
        "end", F.sum("match.advance").over(cumulative_window)
    )
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end")
    spans = F.array_sort(
        F.collect_list(F.when(F.col("match.length").isNotNull(), span))
    )
    return offsets_df.groupBy("blob_id", "rule_version").agg(
        spans.cast(_SPANS_TYPE).alias("spans")
    )


def _find_match_offsets(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the previous end, and its span length (null if the secret is too short)."""
    pattern = F.lit(rule.pattern)
    gaps = F.split("text", rule.pattern)
    full_matches = F.regexp_extract_all("text", pattern, 0)
    length_pairs = F.zip_with(
        gaps,
        full_matches,
        lambda gap, full_match: F.array(F.length(gap), F.length(full_match)),
    )

    def build_match_struct(length_pair: Column, secret: Column) -> Column:
        gap_length = length_pair[0]
        match_length = length_pair[1]
        span_length = F.when(
            F.length(secret) >= rule.min_length,
            match_length if rule.whole_match else F.length(secret),
        )
        return F.struct(
            (gap_length + match_length).alias("advance"), span_length.alias("length")
        )

    matches = F.zip_with(
        length_pairs,
        F.regexp_extract_all("text", pattern, rule.group),
        build_match_struct,
    )
    return F.when(F.col("text").rlike(rule.pattern), matches)
