"""Incrementally scan every version of every text for secrets.

Texts are content-addressed by SHA-256 (the `blob` column). A ledger records which rule versions
have scanned each blob, along with their findings. Each run scans only the (blob, rule version)
pairs missing from the ledger, so duplicates and unchanged files are scanned once, and only
changed rules are rerun. The ledger stores offsets, never the secrets themselves. The module uses
only native Spark expressions.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.text import let, text_or_empty
from cohortcast.operators.joins import find_heavy_keys, join_salted
from cohortcast.schemas import COUNT, TEXT, schema
from cohortcast.sinks.log import AppendLog
from cohortcast.workspace import checkpoint

FINDING_SCHEMA = schema(rule_version=TEXT, start=COUNT, end=COUNT)
SCANS_SCHEMA = schema(
    blob=BinaryType(), rule_versions=ArrayType(TEXT), findings=ArrayType(FINDING_SCHEMA)
)


class Rule(NamedTuple):
    """Detection rule for one kind of secret.

    Attributes:
        kind: Name under which findings are reported.
        pattern: Java regular expression that must not match the empty string. Matches are
            leftmost and non-overlapping.
        group: Capture group containing the secret. It must end where the match ends.
        min_chars: Minimum secret length. Matches with a shorter secret are dropped.
        whole_match: Whether the span covers the full match rather than just the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Hash of all fields that determine the rule's findings."""
        return hashlib.sha256(json.dumps(self).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
EXTRA_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]+)",
        1,
        32,
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]+"),
    Rule("bearer", r"Bearer\x20+([\w.~+/=-]+)", 1, 20),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
)
RULES = (*BASE_RULES, *EXTRA_RULES)
# Reports cover the whole assignment, whereas redaction preserves the variable name.
REPORT_RULES = (*[rule._replace(whole_match=True) for rule in BASE_RULES], *EXTRA_RULES)


class ScanLedger:
    """Ledger of completed scans stored under `path`. Concurrent writers are not supported.

    Both public methods take a DataFrame with a `text` column and one row per version of a path or
    document. Texts are scanned in full, and null text is treated as empty. Duplicate rows are
    treated as separate versions of the same blob. Other columns pass through, including nulls.
    Empty input produces no rows.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._scans = AppendLog(spark, path, SCANS_SCHEMA)
        self._rules = {rule.version: rule for rule in rules}

    def scan(self, versions: DataFrame) -> int:
        """Scan new (blob, rule version) pairs, record them atomically and return their count."""
        keyed_texts = versions.select(
            *_row_key_columns(versions), text_or_empty().alias("text")
        )
        applied_rules = F.flatten(F.collect_list("rule_versions"))
        pending_rules = F.array_except(F.lit(list(self._rules)), applied_rules).alias(
            "rule_versions"
        )
        with ScratchSpace() as scratch:
            pending = scratch.keep(
                keyed_texts.drop("text")
                .unionByName(
                    self._scans.read().drop("findings"), allowMissingColumns=True
                )
                .groupBy("blob")
                .agg(F.min("copy").alias("copy"), pending_rules)
                .where(F.isnotnull("copy") & (F.size("rule_versions") > 0))
            )
            n_pairs = pending.agg(F.sum(F.size("rule_versions"))).first()[0] or 0
            if n_pairs:
                texts = keyed_texts.join(pending, ["blob", "copy"]).dropDuplicates(
                    ["blob", "copy"]
                )
                self._scans.put(
                    pending.join(self._findings(texts), "blob", "left"), uuid4().hex
                )
        return n_pairs

    def with_spans(self, versions: DataFrame) -> DataFrame:
        """Add the `spans` found by the current rules to `versions`, running any pending scans.

        Each span has a `kind`, a `start` and an exclusive `end` in code points. Spans are sorted by
        start, then by rule, and may overlap. An existing `spans` column is replaced.
        """
        versions = versions.drop("spans")
        self.scan(versions)
        rule_versions = F.lit(list(self._rules))
        kinds = F.lit([rule.kind for rule in self._rules.values()])
        sortable_spans = F.transform(
            F.flatten(F.collect_list("findings")),
            lambda finding: F.struct(
                finding.start.alias("start"),
                F.array_position(rule_versions, finding.rule_version)
                .cast("int")
                .alias("rule"),
                finding.end.alias("end"),
            ),
        )
        spans = F.transform(
            F.sort_array(F.filter(sortable_spans, lambda span: span.rule > 0)),
            lambda span: F.struct(
                F.element_at(kinds, span.rule).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        findings = self._scans.read().where(F.isnotnull("findings"))
        spans_by_blob = findings.groupBy("blob").agg(spans.alias("spans"))
        keyed_rows = versions.select(
            *_row_key_columns(versions), F.struct("*").alias("row")
        )
        heavy_keys = F.broadcast(checkpoint(find_heavy_keys(keyed_rows, ["blob"])))
        return join_salted(
            keyed_rows, spans_by_blob, heavy_keys, "left", "copy"
        ).select("row.*", F.coalesce("spans", F.array()).alias("spans"))

    def _findings(self, texts: DataFrame) -> DataFrame:
        """Run each blob's `rule_versions` and return its `findings`, omitting blobs with none."""
        deltas = F.flatten(
            F.array_compact(F.array(*map(_match_end_deltas, self._rules.values())))
        )
        matches = texts.select("blob", F.posexplode(deltas)).select(
            "blob", "pos", "col.*"
        )
        end = F.sum("advance").over(
            Window.partitionBy("blob", "rule_version").orderBy("pos")
        )
        finding = F.struct(
            "rule_version", (F.col("end") - F.col("n_chars")).alias("start"), "end"
        )
        secrets = matches.withColumn("end", end).where("counts")
        return secrets.groupBy("blob").agg(F.collect_list(finding).alias("findings"))


def redact_spans(
    text: Column, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each region of `text` covered by `spans` with `placeholder`, preserving nulls."""
    # With starts and ends sorted independently, each gap runs from an end to the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), F.length(text) + 1)
    gaps = F.zip_with(
        ends,
        starts,
        lambda end, start: F.array(end + 1, start - end).cast("array<int>"),
    )
    uncovered = F.filter(gaps, lambda gap, index: (gap[1] > 0) | (index == 0))

    def extract_gaps(chars: Column) -> Column:
        return F.transform(
            uncovered, lambda gap: F.array_join(F.slice(chars, gap[0], gap[1]), "")
        )

    redacted = F.array_join(let(F.split(text, ""), extract_gaps), placeholder)
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _row_key_columns(versions: DataFrame) -> tuple[Column, Column]:
    """Return `blob` (text hash) and `copy` (hash of other columns, to distinguish a blob's rows)."""
    other_columns = [
        F.col(f"`{name}`").cast("string") for name in versions.drop("text").columns
    ]
    blob = F.unhex(F.sha2(text_or_empty(), 256))
    return blob.alias("blob"), F.xxhash64(F.lit(0), *other_columns).alias("copy")


def _match_end_deltas(rule: Rule) -> Column:
    """Return each match's end offset relative to the previous match's end, if `rule` is pending.

    Spark does not expose match offsets, so they are derived from the lengths of the matches and
    the text between them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    deltas = F.transform(
        F.filter(matches, lambda match: match.whole.isNotNull()),
        lambda match: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (F.length(match.before) + F.length(match.whole)).alias("advance"),
            F.length(match.whole if rule.whole_match else match.secret).alias(
                "n_chars"
            ),
            (F.length(match.secret) >= rule.min_chars).alias("counts"),
        ),
    )
    return F.when(
        F.array_contains("rule_versions", rule.version) & F.rlike("text", pattern),
        deltas,
    )
