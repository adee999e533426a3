"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a fixed list of candidate cutoffs. For each stratum and candidate, the labelled
documents give an exact binomial upper bound on the fraction of good documents rejected, with a
Bonferroni correction over all strata, rules and cutoffs (Angelopoulos et al., "Learn then
Test", 2021). The bounds hold simultaneously, so any selection whose bounds sum to at most the
allowed risk satisfies the guarantee. The module uses only native Spark expressions.

Texts are never truncated; null or empty text has no words and is rejected. Null is treated as a
separate stratum. Rows with a null id are dropped, and duplicate ids keep the maximum text value.
Other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.binomial import clopper_pearson_upper_bound
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.signals import with_quality_signals
from cohortcast.llm.text import deduplicate_by_id, text_or_empty
from cohortcast.operators.joins import join_lookup
from cohortcast.workspace import checkpoint


class Rule(NamedTuple):
    """Rejects documents whose `measure` (SQL over signals) exceeds the cutoff chosen from `cutoffs`."""

    measure: str
    cutoffs: tuple[float, ...]


RULES = {
    "symbols": Rule("n_symbols / n_words", (0.02, 0.05, 0.1, 0.2, 0.5, 1.0)),
    "duplicate_lines": Rule("n_dup_lines / n_lines", (0.1, 0.2, 0.3, 0.5, 0.7)),
    "repeated_words": Rule("n_repeat_words / n_words", (0.1, 0.2, 0.3, 0.4)),
    "long_words": Rule("word_chars / n_words", (7.0, 8.0, 10.0, 15.0)),
    "short_words": Rule("n_words / word_chars", (1 / 4, 1 / 3, 1 / 2)),
    "capitals": Rule("n_capitals / word_chars", (0.2, 0.4, 0.6)),
}


@dataclass(frozen=True)
class Policy:
    """Thresholds for the base rules and the risk budget for the calibrated rules.

    Attributes:
        min_words: Minimum word count to pass the base rules, which do not depend on labels.
        max_repeat_percent: Maximum percentage of words in repeated windows to pass the base rules.
        stratum: Column to stratify by. The guarantee holds for each of its values.
        risk: Maximum combined false rejection rate of the calibrated rules, measured over a
            stratum's good documents that pass the base rules.
        error: Probability, over the sampling of labelled documents, that any stratum exceeds `risk`.
        good_worth: Number of bad documents a cutoff must reject to offset one false rejection.
        rules: Rules to calibrate, keyed by name.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    stratum: str = "lang"
    risk: float = 0.05
    error: float = 0.05
    good_worth: float = 20
    rules: Mapping[str, Rule] = field(default_factory=RULES.copy)

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.error < 0.5 and self.rules):
            raise ValueError(
                "a policy needs rules, a risk in (0, 1) and an error in (0, 0.5)"
            )


DEFAULT_POLICY = Policy()


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the quality signals, `base_failed`, `failed_rules` and `kept` for each `doc_id`.

    Strata with too few labels to validate any cutoff use only the base rules.
    """
    with ScratchSpace() as scratch:
        signals = scratch.keep(measure(documents, policy))
        return checkpoint(
            apply_cutoffs(signals, choose_cutoffs(signals, labels, policy), policy)
        )


def drop_rejected(
    documents: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the `documents` that pass `evaluate_quality`, with their columns unchanged."""
    documents = deduplicate_by_id(documents)
    return documents.join(
        evaluate_quality(documents, labels, policy).where("kept"), "doc_id", "left_semi"
    )


def measure(documents: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the `stratum`, `fingerprint`, quality signals and `base_failed` for each `doc_id`."""
    # Wrap the stratum in a struct to make it a null-safe join key.
    deduped = deduplicate_by_id(
        documents.select("doc_id", "text", F.struct(policy.stratum).alias("stratum"))
    )
    signals = with_quality_signals(
        deduped.withColumn("fingerprint", F.xxhash64(text_or_empty()))
    ).drop("text")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * n_words
    return signals.withColumn(
        "base_failed", (n_words < max(1, policy.min_words)) | is_repetitive
    )


def choose_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the `cutoff` and `risk_bound` of each `rule` selected for a `stratum`.

    `labels` maps `doc_id` to a `quality` of 1 or 0. Other values are ignored, and conflicts
    resolve to 1. Duplicate texts count once because they are not independent trials. For each
    rule, the highest-gain cutoff within the risk budget is picked, with ties going to the most
    lenient. Rules are then added by descending gain until the next would exceed the budget.
    """
    valid_labels = (
        labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1)).distinct()
    )
    measures = F.array(
        *[F.expr(rule.measure).cast("double") for rule in policy.rules.values()]
    )
    holdout = (
        signals.where(~F.col("base_failed"))
        .join(valid_labels, "doc_id")
        .groupBy("stratum", "fingerprint", measures.alias("measures"))
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    candidates = [
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(float(cutoff)).alias("cutoff"),
            (F.col("measures")[index] > cutoff).alias("rejected"),
        )
        for index, (name, rule) in enumerate(policy.rules.items())
        for cutoff in rule.cutoffs
    ]
    is_good = F.col("is_good")
    is_rejected = F.col("rejected")
    candidate_stats = checkpoint(
        holdout.select("stratum", "is_good", F.inline(F.array(*candidates)))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    alpha = F.lit(policy.error / max(1, candidate_stats.count()))
    gain = F.col("bad_rejected") - policy.good_worth * F.col("good_rejected")
    rule_window = Window.partitionBy("stratum", "rule").orderBy(
        gain.desc(), F.desc("cutoff")
    )
    stratum_window = Window.partitionBy("stratum").orderBy(gain.desc(), "rule")
    return (
        candidate_stats.where(
            (gain > 0) & (F.col("good_rejected") < policy.risk * F.col("n_good"))
        )
        .withColumn(
            "risk_bound",
            clopper_pearson_upper_bound(F.col("good_rejected"), F.col("n_good"), alpha),
        )
        .where(F.col("risk_bound") <= policy.risk)
        .withColumn("choice", F.row_number().over(rule_window))
        .where(F.col("choice") == 1)
        .withColumn("spent", F.sum("risk_bound").over(stratum_window))
        .where(F.col("spent") <= policy.risk)
        .drop("choice", "spent")
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply precomputed `cutoffs` to `signals`. A measure equal to its cutoff passes."""
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(cutoff_map)
    failures = [
        F.when(F.expr(rule.measure) > F.try_element_at("cutoffs", F.lit(name)), name)
        for name, rule in policy.rules.items()
    ]
    failed_rules = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array_compact(F.array(*failures))
    )
    return (
        join_lookup(
            signals, cutoffs_by_stratum, ["stratum"], "left", spread_by="doc_id"
        )
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum", "fingerprint", "cutoffs")
    )
