"""Find and remove exact and near-duplicate passages across documents.

Applies the seed-chain-align method of read mappers (Li, "Minimap2", 2018) to words: join on shared
k-mer seeds, chain the collinear matches of each document pair, and align the chains. A fast pass
checks a few long seeds against the first document containing each. Edits may break those seeds,
and that document may contain only a fragment, so a second pass uses all short seeds in the
remaining words and checks every earlier document that a lossless filter cannot rule out.

Words are compared after ASCII lowercasing. Null text has no words. Repeats within a single document
are ignored. Ids are handled as in `deduplicate_by_id`, and other columns do not affect matching.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, compress, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.frames import get_shuffle_partitions
from cohortcast.llm.batches import (
    Ragged,
    group_offsets,
    lengths_to_offsets,
    ragged_ranges,
    slice_text_batches,
)
from cohortcast.llm.chaining import (
    Run,
    align,
    allowed_edits,
    collinear_chains,
    measures,
    find_repeats_through_runs,
    drop_covered_runs,
)
from cohortcast.llm.hashing import word_keys
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.seeds import remaining_runs, seed_runs
from cohortcast.llm.text import WORD_PATTERN, deduplicate_by_id, text_or_empty
from cohortcast.operators.joins import find_heavy_keys, join_salted
from cohortcast.workspace import checkpoint

WORDS_PER_BLOCK = 256
WORD_AND_SPACE = re.compile(WORD_PATTERN + r"[\x20\x09-\x0D]*")
SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "start_word": pa.int32(),
    "end_word": pa.int32(),
    "source_doc_id": pa.int64(),
    "source_start_word": pa.int32(),
    "source_end_word": pa.int32(),
}
BUNDLES_SCHEMA = pa.schema(
    {**SPAN_FIELDS, "chains": pa.list_(pa.list_(pa.list_(pa.int32())))}
)
PASSAGES_SCHEMA = pa.schema(
    {**SPAN_FIELDS, "n_edits": pa.int32(), "identity": pa.float64()}
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search settings for matching duplicate passages.

    Attributes:
        min_words: Minimum passage length in words, in both documents.
        min_identity: Minimum identity, defined as one minus the edits per word.
        k: Seed length in words for the fast pass. Any exact match of `2k - 1` words shares a seed.
            The seeds of the second pass are derived from `min_words` and `min_identity`.
        gap_cost: Chaining penalty per skipped word, where a matched word scores 1.
    """

    min_words: int = 50
    min_identity: float = 0.8
    k: int = 8
    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        if not 0 < 2 * self.k - 1 <= self.min_words:
            raise ValueError("min_words must hold 2k - 1 words with k > 0")
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity is above 0 and at most 1")

    @cached_property
    def reach(self) -> int:
        """Search window size: every repeat contains a repeat of at most this many words."""
        return max(allowed_edits(self.min_words, self.min_identity))


FUZZY = MatchConfig()


def find_passages(documents: DataFrame, matching: MatchConfig = FUZZY) -> DataFrame:
    """Find the passages that each `doc_id` duplicates from a smaller `source_doc_id`.

    Spans are zero-based, end-exclusive word ranges; `n_edits` and `identity` measure their
    similarity. Every exact repeat of `min_words` words is covered, except possibly for fewer than
    `k` words at either end. Passages contained in another are dropped. Ties between equal spans
    are broken by fewest edits, then by smallest source.

    A repeat starts and ends with matching words. No repeat remains outside the returned passages,
    regardless of how its edits are distributed.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    texts = texts.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with ScratchSpace() as scratch:
        # The seed tables are the largest, so drop them as soon as their chains are materialized.
        with ScratchSpace() as seed_scratch:
            runs = seed_runs(texts, matching.k, matching.min_words, seed_scratch)
            bundles = scratch.keep(_build_bundles(_as_anchor_runs(runs), matching))
        passages = scratch.keep(
            _align_bundles(bundles, texts, matching, thorough=False)
        )
        with ScratchSpace() as seed_scratch:
            runs = remaining_runs(
                texts, passages, matching.min_words, matching.min_identity, seed_scratch
            )
            bundles = scratch.keep(_build_bundles(_repartition_by_pair(runs), matching))
        passages = passages.union(
            scratch.keep(_align_bundles(bundles, texts, matching, thorough=True))
        )
        doc_window = Window.partitionBy("doc_id").orderBy(
            "start_word", F.desc("end_word"), "n_edits", *list(SPAN_FIELDS)[3:]
        )
        max_prev_end = F.max("end_word").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        outermost = passages.withColumn("reach", F.zeroifnull(max_prev_end)).where(
            "end_word > reach"
        )
        return checkpoint(outermost.drop("reach"))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words in `passages`, and their trailing whitespace, from `documents`."""

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = (
            _remove_spans(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(texts, spans, strict=True)
        )
        return pa.array(cleaned_texts, pa.string())

    spans = F.collect_list(F.array("start_word", "end_word")).alias("spans")
    rows = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    with_spans = rows.join(passages.groupBy("doc_id").agg(spans), "doc_id", "left")
    cleaned_row = F.col("row").withField("text", remove_spans_udf("row.text", "spans"))
    return with_spans.select(cleaned_row.alias("row")).select("row.*")


def _repartition_by_pair(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), "doc_id", "source_id")


def _as_anchor_runs(runs: DataFrame) -> DataFrame:
    """Convert `seed_runs` output to the `remaining_runs` format, marking every run as an anchor."""
    start = F.col("start")
    length = F.col("end") - F.col("start")
    run = F.array(start, start + F.col("shift"), length, F.lit(1))
    return (
        _repartition_by_pair(runs)
        .groupBy("doc_id", "source_id")
        .agg(F.collect_list(run).alias("runs"))
    )


def _build_bundles(pairs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Chain each pair's `runs` and return anchored chains as `BUNDLES_SCHEMA` rows with an id."""
    bundles = pairs.mapInArrow(
        partial(_chain_batches, matching), from_arrow_schema(BUNDLES_SCHEMA)
    )
    return bundles.withColumn("bundle", F.monotonically_increasing_id())


def _align_bundles(
    bundles: DataFrame, texts: DataFrame, matching: MatchConfig, thorough: bool
) -> DataFrame:
    """Align the chains of already materialized `bundles` and return `PASSAGES_SCHEMA` rows."""
    with_words = bundles.join(_fetch_excerpts(bundles, texts, matching.reach), "bundle")
    return with_words.mapInArrow(
        partial(_align_batches, matching, thorough), from_arrow_schema(PASSAGES_SCHEMA)
    )


def _fetch_excerpts(bundles: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Fetch the hashed `words` and `source_words` around each `bundle`, with their start offsets.

    Texts are shuffled as blocks of words to avoid copying a long source in full to each of its
    repeats. Only blocks that a bundle needs are built.
    """

    def get_required_blocks(side: str) -> DataFrame:
        start = F.greatest(F.col(f"{side}start_word") - margin, F.lit(0))
        bounds = start, F.col(f"{side}end_word") + margin
        blocks = F.sequence(*[F.floor(bound / WORDS_PER_BLOCK) for bound in bounds])
        return bundles.select(
            "bundle", F.lit(side), f"{side}doc_id", F.explode(blocks)
        ).toDF("bundle", "side", "doc_id", "block")

    required_blocks = get_required_blocks("").union(get_required_blocks("source_"))
    blocks_by_doc = required_blocks.groupBy("doc_id").agg(
        F.collect_set("block").alias("blocks")
    )
    required_texts = texts.join(blocks_by_doc, "doc_id")
    blocks = required_texts.mapInArrow(
        _word_blocks, "doc_id long, block long, words binary"
    )
    heavy_keys = find_heavy_keys(required_blocks, ["doc_id", "block"])
    fetched = join_salted(required_blocks, blocks, heavy_keys, "inner", "bundle")
    columns = []
    for side in ("", "source_"):
        block, words = (
            F.when(F.col("side") == side, F.col(name)) for name in ("block", "words")
        )
        sorted_blocks = F.sort_array(
            F.collect_list(F.struct(block, words.alias("words")))
        )
        columns.append(F.array_compact(sorted_blocks["words"]).alias(f"{side}words"))
        columns.append((F.min(block) * WORDS_PER_BLOCK).alias(f"{side}origin"))
    return (
        fetched.repartition(get_shuffle_partitions(texts), "bundle")
        .groupBy("bundle")
        .agg(*columns)
    )


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = word_keys(batch["text"])
        row_indices = _parent_row_indices(batch["blocks"])
        block_ids = batch["blocks"].flatten().to_numpy()
        starts = block_ids * WORDS_PER_BLOCK
        sizes = np.clip(words.lengths[row_indices] - starts, 0, WORDS_PER_BLOCK)
        positions = ragged_ranges(words.offsets[row_indices] + starts, sizes)
        packed = Ragged(words.values[positions.values], positions.offsets).as_binary(
            "=u4"
        )
        columns = [batch["doc_id"].take(row_indices), block_ids, packed]
        yield pa.record_batch(columns, ["doc_id", "block", "words"])


def _chain_batches(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Chain each pair's runs and yield `BUNDLES_SCHEMA` batches.

    A bundle groups a pair's chains that need the same blocks, and has the spans of its first chain.
    """
    margins = np.array([-matching.reach, matching.reach] * 2)[:, None]
    for batch in batches:
        *fields, is_anchor = (
            batch["runs"].flatten().flatten().to_numpy().reshape(-1, 4).T.tolist()
        )
        runs = list(map(Run, *fields))
        chains = []
        row_indices = []
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["runs"]).to_numpy()
        ).tolist()
        for row_index, (start, end) in enumerate(pairwise(offsets)):
            if anchors := set(compress(runs[start:end], is_anchor[start:end])):
                matches = drop_covered_runs(runs[start:end], matching.min_words)
                for run_chain in collinear_chains(matches, matching.gap_cost):
                    if not anchors.isdisjoint(run_chain):
                        chains.append(run_chain)
                        row_indices.append(row_index)
        if chains:
            yield _to_bundle_batch(batch, np.array(row_indices), chains, margins)


def _to_bundle_batch(
    pairs: pa.RecordBatch,
    row_indices: np.ndarray,
    chains: list[list[Run]],
    margins: np.ndarray,
) -> pa.RecordBatch:
    """Group `chains` into a `BUNDLES_SCHEMA` batch; `row_indices` maps each to a row of `pairs`."""
    flat_values = np.fromiter(
        chain.from_iterable(chain.from_iterable(chains)), np.int32
    )
    runs = Ragged.of(flat_values.reshape(-1, 3), list(map(len, chains)))
    first = runs.values[runs.offsets[:-1]].T
    last = runs.values[runs.offsets[1:] - 1].T
    spans = np.array([first[0], last[0] + last[2], first[1], last[1] + last[2]])
    group_keys = np.vstack(
        [np.maximum(spans + margins, 0) // WORDS_PER_BLOCK, row_indices]
    )
    order = np.lexsort(group_keys)
    bundle_offsets = group_offsets(*group_keys[:, order])
    runs = runs.take(order)
    nested = runs.values.ravel()
    for offsets in (np.arange(0, len(nested) + 1, 3), runs.offsets, bundle_offsets):
        nested = Ragged(nested, offsets).as_lists()
    spans, row_indices = (
        spans.take(order[bundle_offsets[:-1]], 1),
        row_indices[order[bundle_offsets[:-1]]],
    )
    doc_ids, source_ids = (
        pairs[name].take(row_indices) for name in ("doc_id", "source_id")
    )
    return pa.record_batch(
        [doc_ids, *spans[:2], source_ids, *spans[2:], nested], BUNDLES_SCHEMA
    )


def _align_batches(
    matching: MatchConfig, thorough: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align bundles into `PASSAGES_SCHEMA` batches, dropping nested passages within each bundle."""
    for batch in filter(len, batches):
        blocks = pa.concat_arrays([batch["words"], batch["source_words"]])
        excerpts = list(map(b"".join, blocks.to_pylist()))
        words = np.frombuffer(b"".join(excerpts), np.uint32)
        offsets = lengths_to_offsets(list(map(len, excerpts))) // words.itemsize
        chains = batch["chains"].flatten()
        chain_ids = _parent_row_indices(chains)
        row_indices = _parent_row_indices(batch["chains"])[chain_ids]
        limits = offsets[
            [
                row_indices,
                row_indices + 1,
                row_indices + len(batch),
                row_indices + len(batch) + 1,
            ]
        ]
        origins = np.array([batch["origin"], batch["source_origin"]])
        shifts = (limits[::2] - origins[:, row_indices]).repeat(2, axis=0)
        start, source_start, length = (
            chains.flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        spans = shifts + [start, start + length, source_start, source_start + length]
        runs = np.vstack([spans, np.zeros_like(length)])
        run_indices, repeats = _find_repeats(
            runs, chain_ids, limits, words, matching, thorough
        )

        order = np.lexsort(
            (repeats[3], repeats[2], repeats[4], -repeats[1], repeats[0])
        )
        order = order[group_offsets(np.maximum.accumulate(repeats[1, order]))[:-1]]
        run_indices, repeats = run_indices[order], repeats[:, order]
        doc_ids, source_ids = (
            batch[name].take(row_indices[run_indices])
            for name in ("doc_id", "source_doc_id")
        )
        spans = repeats[:4] - shifts[:, run_indices]
        columns = [
            doc_ids,
            *spans[:2],
            source_ids,
            *spans[2:],
            repeats[4],
            measures(repeats)[1],
        ]
        yield pa.record_batch(columns, PASSAGES_SCHEMA.names).cast(PASSAGES_SCHEMA)


def _find_repeats(
    runs: np.ndarray,
    chain_ids: np.ndarray,
    limits: np.ndarray,
    words: np.ndarray,
    matching: MatchConfig,
    thorough: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Find alignments of at least `min_words` words along each chain.

    If `thorough`, also search for repeats through the chains' remaining runs. Returns the index of
    one run contained in each repeat, and the repeats themselves.
    """
    alignments = align(runs, chain_ids, limits, words, matching.min_identity)
    is_repeat = measures(alignments)[0] >= matching.min_words
    if thorough:
        remaining = np.flatnonzero(~is_repeat)
        chain_offsets = group_offsets(chain_ids)
        thresholds = matching.min_words, matching.min_identity, matching.reach
        run_indices, extra_repeats = find_repeats_through_runs(
            runs[:, remaining], limits[:, remaining], words, *thresholds
        )
        run_indices = remaining[run_indices]
        alignments[:, run_indices], is_repeat[run_indices] = (
            extra_repeats,
            np.diff(chain_offsets)[chain_ids[run_indices]] == 1,
        )
        for i in run_indices[~is_repeat[run_indices]].tolist():
            chain_slice = slice(*chain_offsets[chain_ids[i] : chain_ids[i] + 2])
            covers_run = (alignments[0, chain_slice] <= runs[0, i]) & (
                runs[1, i] <= alignments[1, chain_slice]
            )
            is_repeat[i] = not (covers_run & is_repeat[chain_slice]).any()
    return np.flatnonzero(is_repeat), alignments[:, is_repeat]


def _parent_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each flattened item of `lists`."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists))


def _remove_spans(text: str | None, spans: list[list[int]] | None) -> str | None:
    if not spans or not text:
        return text
    removed_indices = set().union(*(range(*span) for span in spans))
    word_indices = count()
    return WORD_AND_SPACE.sub(
        lambda word: "" if next(word_indices) in removed_indices else word[0], text
    )
