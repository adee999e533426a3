"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. If the prefixes are extended by `m - 1`, they must share `m` (Wang, Li and Feng,
"Can we beat the prefix filtering?", 2012). Each set uses the `m` with the lowest estimated cost,
and a pair is verified on the full sets only if its match count reaches the smaller of its two `m`.

Each document is a set of distinct 64-bit shingle hashes, computed after lowercasing ASCII letters.
A text shorter than the shingle width has one shingle. A null or blank text has none and matches
nothing. Texts are never truncated. Rows with a null id are dropped, and duplicate ids keep the
maximum text value. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortcast.llm.batches import slice_text_batches
from cohortcast.llm.components import connected_components
from cohortcast.llm.hashing import shingle_sets
from cohortcast.llm.own_shingles import count_unshared_shingles
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.skew import heavy_keys_from_counts
from cohortcast.llm.text import deduplicate_by_id, text_or_empty
from cohortcast.operators.joins import find_heavy_keys, join_salted
from cohortcast.workspace import checkpoint

MAX_MATCHES = 8
# Cost of verifying one shingle of a candidate, relative to one prefix match.
VERIFICATION_COST = 0.1


class SimilarityConfig(NamedTuple):
    """The minimum Jaccard similarity for documents to match, and the shingle `width` in words."""

    threshold: Fraction = Fraction(3, 4)
    width: int = 5

    def least_overlap(self, size: Column, other_size: Column | None = None) -> Column:
        """Return the minimum overlap to match a set of `other_size`, or of any size if omitted."""
        numerator, denominator = self.threshold.as_integer_ratio()
        if other_size is not None:
            size = size + other_size
            denominator = numerator + denominator
        return F.call_function(
            "div", size * numerator + (denominator - 1), F.lit(denominator)
        )


NEAR_DUPLICATE = SimilarityConfig()


class SimilarityJoinResult(NamedTuple):
    """The full join result, without enumerating pairs of documents with identical shingle sets.

    Attributes:
        members: One row per `doc_id`, with `n_shingles`, `set_id` (the smallest id with the same
            shingle set) and `n_links` (the number of other documents it matches).
        pairs: One row per matching pair of distinct sets: `set_id`, `other_id` and `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityConfig = NEAR_DUPLICATE
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its cluster.

    Sets are first compared with one representative per prefix shingle, which connects a cluster
    of near duplicates in linear time. The full join then runs only between sets that are not yet
    connected, so the components are exact without enumerating all pairs within a cluster.
    """
    with ScratchSpace() as scratch:
        index = _PrefixIndex(documents, rule, scratch)
        roots = connected_components(index.links_to_leaders().drop("jaccard"), scratch)
        cross_edges = scratch.keep(index.links_across(roots).drop("jaccard"))
        if not cross_edges.isEmpty():
            roots = connected_components(roots.union(cross_edges), scratch)
        members = index.members(roots.toDF("set_id", "root"))
        component_id = F.coalesce("root", "set_id").alias("component_id")
        return checkpoint(members.select("doc_id", "n_shingles", component_id))


def similar_pairs(
    documents: DataFrame, rule: SimilarityConfig = NEAR_DUPLICATE
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct sets. Output is quadratic in the size of a cluster."""
    with ScratchSpace() as scratch:
        index = _PrefixIndex(documents, rule, scratch)
        empty_roots = (
            documents.sparkSession.range(0).select("id", "id").toDF("node", "root")
        )
        pairs = checkpoint(index.links_across(empty_roots))
        symmetric_pairs = pairs.select("set_id", "other_id").union(
            pairs.select("other_id", "set_id")
        )
        doc_counts = index.sets.select(F.col("set_id").alias("other_id"), "n_rows")
        heavy_keys = find_heavy_keys(symmetric_pairs, ["other_id"])
        neighbours = join_salted(
            symmetric_pairs, doc_counts, heavy_keys, "inner", "set_id"
        ).groupBy("set_id")
        members = index.members(neighbours.agg(F.sum("n_rows").alias("n_partners")))
        n_links = F.zeroifnull("n_partners") + F.zeroifnull(F.col("n_rows") - 1)
        members = members.select(
            "doc_id", "n_shingles", "set_id", n_links.alias("n_links")
        )
        return SimilarityJoinResult(checkpoint(members), pairs)


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = NEAR_DUPLICATE
) -> DataFrame:
    """Deduplicate `documents`, keeping the smallest id in each cluster of near duplicates."""
    documents = deduplicate_by_id(documents)
    groups = near_duplicate_groups(documents, rule)
    canonical_docs = groups.where(F.col("doc_id") == F.col("component_id"))
    return documents.join(canonical_docs, "doc_id", "left_semi")


class _PrefixIndex:
    """Index of the distinct candidate shingle sets and their adaptive prefixes."""

    def __init__(
        self, documents: DataFrame, rule: SimilarityConfig, scratch: ScratchSpace
    ):
        self._rule = rule = rule._replace(threshold=Fraction(str(rule.threshold)))
        if not 0 < rule.threshold <= 1 or rule.width < 1:
            raise ValueError(f"{rule} needs a threshold in (0, 1] and a positive width")
        self._keep = scratch.keep
        texts = deduplicate_by_id(documents.select("doc_id", "text"))
        texts = texts.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        self._documents = self._keep(
            texts.join(
                count_unshared_shingles(texts, rule.width, scratch), "doc_id", "left"
            )
            .fillna(0, "n_own")
            .mapInArrow(
                partial(_candidate_shingle_sets, rule),
                "doc_id long, n_shingles long, fingerprint binary, shingles array<long>",
            )
        )
        self.sets = self._keep(
            self._documents.where(F.isnotnull("fingerprint"))
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("set_id"),
                F.count("*").alias("n_rows"),
                F.any_value("n_shingles").alias("size"),
                F.any_value("shingles").alias("shingles"),
            )
        )
        exploded = self.sets.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        shingle_counts = exploded.groupBy("shingle").agg(F.count("*").alias("n_rows"))
        shared_counts = self._keep(shingle_counts.where(F.col("n_rows") > 1))
        shared_shingles = join_salted(
            exploded,
            shared_counts,
            heavy_keys_from_counts(shared_counts, "shingle"),
            "inner",
            "set_id",
        )
        self._prefixes = self._keep(adaptive_prefixes(shared_shingles, rule))

    def members(self, set_attributes: DataFrame) -> DataFrame:
        """Return all documents with their `set_id` and the joined columns of `set_attributes`."""
        sets = self.sets.select("fingerprint", "set_id", "n_rows").join(
            set_attributes, "set_id", "left"
        )
        documents = self._documents.drop("shingles")
        candidates = documents.where(F.isnotnull("fingerprint"))
        return (
            join_salted(
                candidates,
                sets,
                heavy_keys_from_counts(self.sets, "fingerprint"),
                "inner",
                "doc_id",
            )
            .unionByName(
                documents.where(F.isnull("fingerprint")), allowMissingColumns=True
            )
            .withColumn("set_id", F.coalesce("set_id", "doc_id"))
        )

    def links_to_leaders(self) -> DataFrame:
        """Match each set against the leader (representative set) of each of its prefix shingles."""
        postings = _postings(self._prefixes)
        posting = F.struct(
            "other_id", "other_size", "other_position", "other_n_matches"
        )
        leaders = self._keep(
            _with_other_prefix(postings)
            .groupBy("shingle")
            .agg(
                F.count("*").alias("n_rows"),
                F.min_by(posting, "oddness").alias("leader"),
            )
            .where(F.col("n_rows") > 1)
            .select("shingle", "n_rows", "leader.*")
        )
        matches = join_salted(
            postings,
            leaders,
            heavy_keys_from_counts(leaders, "shingle"),
            "inner",
            "set_id",
        )
        return self._verified(matches.where(F.col("set_id") != F.col("other_id")))

    def links_across(self, roots: DataFrame) -> DataFrame:
        """Return each matching pair across components once, with the larger set as `set_id`.

        Each shingle's postings are aggregated into buckets by component and size. A set is tested
        against the buckets first, then joined only to postings in buckets that could match it.
        """
        prefixes_with_roots = self._prefixes.drop("oddness").join(
            roots.toDF("set_id", "root"), "set_id", "left"
        )
        postings = _postings(
            self._keep(
                prefixes_with_roots.withColumn("root", F.coalesce("root", "set_id"))
            )
        )
        size = F.col("size")
        # The smaller set of a pair needs a higher overlap, so a shorter prefix is enough to index.
        index_prefix_length = (
            size - self._rule.least_overlap(size, size) + F.col("n_matches")
        )
        index_postings = _with_other_prefix(
            postings.where(F.col("position") < index_prefix_length)
        )
        cross_component_shingles = self._keep(
            postings.groupBy("shingle")
            .agg(
                F.count("*").alias("n_rows"),
                (F.min("root") < F.max("root")).alias("open"),
            )
            .where("open")
        )
        bucket_keys = ["shingle", "other_root", "other_size"]
        buckets = self._keep(
            index_postings.groupBy(*bucket_keys)
            .agg(
                F.count("*").alias("n_rows"),
                F.min("other_position").alias("other_position"),
                F.max("other_n_matches").alias("other_n_matches"),
            )
            .join(cross_component_shingles, "shingle", "left_semi")
        )
        probes = (
            join_salted(
                postings,
                buckets,
                heavy_keys_from_counts(cross_component_shingles, "shingle"),
                "inner",
                "set_id",
            )
            .where(
                (F.col("root") != F.col("other_root")) & (size >= F.col("other_size"))
            )
            .where(self._within_prefixes())
            .drop("other_position", "other_n_matches")
        )
        matches = join_salted(
            index_postings,
            probes,
            heavy_keys_from_counts(buckets, *bucket_keys),
            "inner",
            "other_id",
        )
        is_larger = (size > F.col("other_size")) | (F.col("set_id") > F.col("other_id"))
        return self._verified(matches.where(is_larger))

    def _within_prefixes(self) -> Column:
        """Check whether a shared shingle could be one of a pair's required prefix matches."""
        size = F.col("size")
        other_size = F.col("other_size")
        min_overlap = self._rule.least_overlap(size, other_size)
        remaining = F.least(
            size - F.col("position"), other_size - F.col("other_position")
        )
        return (F.least(size, other_size) >= min_overlap) & (
            remaining + _required_matches() > min_overlap
        )

    def _verified(self, matches: DataFrame) -> DataFrame:
        """Return the pairs that have enough prefix `matches` and meet the Jaccard threshold."""
        pairs = candidates = self._keep(
            matches.where(self._within_prefixes())
            .groupBy("set_id", "other_id", _required_matches().alias("needed"))
            .count()
            .where(F.col("count") >= F.col("needed"))
            .select("set_id", "other_id")
        )
        for join_key, other_key in (("set_id", "other_id"), ("other_id", "set_id")):
            sets = self.sets.select("set_id", "shingles").toDF(
                join_key, f"of_{join_key}"
            )
            pairs = join_salted(
                pairs, sets, find_heavy_keys(candidates, [join_key]), "inner", other_key
            )
        size = F.size("of_set_id").cast("long")
        other_size = F.size("of_other_id").cast("long")
        overlap = F.size(F.array_intersect("of_set_id", "of_other_id"))
        return pairs.where(
            overlap >= self._rule.least_overlap(size, other_size)
        ).select(
            "set_id",
            "other_id",
            (overlap / (size + other_size - overlap)).alias("jaccard"),
        )


def adaptive_prefixes(shared_shingles: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Choose each set's `n_matches` and build its `prefix`, skipping `n_own` unshared shingles.

    `shared_shingles` has one row per set and shared shingle, where `n_rows` counts the sets that
    contain the shingle. A prefix whose shingles occur `p` times in other sets costs `p` matches
    and yields at most `p / m` candidates with `m` matches each. A prefix is therefore extended
    over rare shingles but not frequent ones. The cost is evaluated both for a match of equal size
    and for the smallest possible match.

    `oddness` ranks sets as cluster representatives: large sets without rare shingles sort first.
    """
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("n_rows", "shingle")))
    sets = shared_shingles.groupBy("set_id", "size").agg(
        sorted_by_frequency.alias("shared")
    )
    size, n_shared = F.col("size"), F.size("shared")
    overlaps = [
        rule.least_overlap(size, other_size).cast("int") for other_size in (None, size)
    ]

    def get_prefix_length(overlap: Column, n_matches: Column) -> Column:
        return F.greatest(n_shared - overlap + n_matches, F.lit(0))

    def choose_match_count(overlap: Column) -> Column:
        def estimate_cost(n_matches: Column) -> Column:
            frequencies = F.slice(
                "shared.n_rows", 1, get_prefix_length(overlap, n_matches)
            )
            matches = F.aggregate(
                frequencies, F.lit(0.0), lambda acc, n_rows: acc + n_rows - 1
            )
            cost = matches * (1 + VERIFICATION_COST * size / n_matches)
            return F.struct(cost.alias("cost"), n_matches.alias("n_matches"))

        choices = F.sequence(F.lit(1), F.least(overlap, F.lit(MAX_MATCHES)))
        return F.array_min(F.transform(choices, estimate_cost))["n_matches"]

    rarity = -F.floor(F.log2(F.col("shared")[0]["n_rows"]))
    return (
        sets.where(n_shared >= overlaps[0])
        .withColumns(
            {
                "n_own": size - n_shared,
                "n_matches": F.least(*map(choose_match_count, overlaps)),
            }
        )
        .withColumn(
            "prefix",
            F.slice(
                "shared.shingle", 1, get_prefix_length(overlaps[0], F.col("n_matches"))
            ),
        )
        .withColumn("oddness", F.array("n_own", rarity, -size, "set_id"))
        .drop("shared")
    )


def _required_matches() -> Column:
    return F.least("n_matches", "other_n_matches")


def _postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per `shingle`, with its `position` in the full sorted set."""
    exploded = prefixes.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return exploded.withColumn("position", F.col("position") + F.col("n_own")).drop(
        "prefix", "n_own"
    )


def _with_other_prefix(postings: DataFrame) -> DataFrame:
    renames = {
        name: f"other_{name}" for name in ("size", "position", "root", "n_matches")
    }
    return postings.withColumnsRenamed({"set_id": "other_id", **renames})


def _candidate_shingle_sets(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, and its set if enough shingles are shared to match."""
    numerator, denominator = rule.threshold.as_integer_ratio()
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], rule.width)
        sizes = sets.lengths
        is_candidate = (
            sizes - batch["n_own"].to_numpy()
        ) * denominator >= sizes * numerator
        sets = sets.where(np.repeat(is_candidate, sizes))
        fingerprints = [
            xxh3_128_digest(row) if len(row) else None for row in sets.rows()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": sets.as_lists(),
            }
        )
