"""Pack documents into fixed-length training sequences using minimum bin slack.

For each sequence, a subset-sum table over the remaining lengths finds the combination with the
least slack (Gupta and Ho, 1999), starting from the longest piece (Fleszar and Hindi, 2002). The
search needs only a histogram of piece lengths, at most `capacity` rows for any corpus, so a single
plan covers all pieces. Spark then assigns pieces to the plan's slots by rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import from_values
from cohortcast.llm.batches import Ragged, ragged_ranges, slice_text_batches
from cohortcast.llm.scratch import lean_step
from cohortcast.llm.text import text_or_empty
from cohortcast.llm.tokens import TOKEN_ID_DTYPE, encoder_of, broadcast_tokenizer
from cohortcast.operators.ordering import with_position
from cohortcast.schemas import COUNT, schema
from cohortcast.workspace import create_scratch_folder

CAPACITY = 1024
SLACK_ALLOWANCES = (0, 1, 2, 4, 8)
SLOTS_SCHEMA = schema(
    length=COUNT,
    first_position=COUNT,
    n_slots=COUNT,
    first_sequence=COUNT,
    n_sequences=COUNT,
    first_offset=COUNT,
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into pieces.

    Returns the columns `doc_id`, `piece`, `start`, `length` and `ids`. Only documents longer than
    `capacity` are split; the first piece holds the remainder and the others are full. `ids` holds
    little-endian 32-bit integers. Null text is treated as empty and yields only `end_id`. Rows
    are not deduplicated or filtered, so duplicate documents are packed again and a null `doc_id`
    stays null. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_tokenize_and_split_batches, tokenizer, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, leaving no gaps.

    The result is independent of input partitioning: pieces of equal length are assigned slots in
    `doc_id`, `piece` order. `pieces` is evaluated once and materialized in the shared folder.
    Existing `sequence_id` and `offset` columns are replaced, and empty input gives empty output.
    Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    sort_columns = ["length", "doc_id", "piece", "row_id"]
    row_id = F.monotonically_increasing_id().alias("row_id")
    indexed = pieces.select(*sort_columns[:-1], row_id, F.struct("*").alias("row"))
    scratch_path = create_scratch_folder(spark).path
    with lean_step(spark):
        indexed.write.parquet(scratch_path, compression="zstd")
    materialized = spark.read.schema(indexed.schema).parquet(scratch_path)

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = F.broadcast(
        from_values(spark, _plan_slots(length_counts, capacity), SLOTS_SCHEMA)
    )
    rank = F.col("position") - F.col("first_position")
    n_sequences = F.col("n_sequences")
    # Assign consecutive ranks round-robin to spread a document's duplicates across sequences.
    slot_index = F.call_function("div", rank, n_sequences)
    assignments = (
        with_position(materialized.select(sort_columns), *sort_columns)
        .join(slots, "length")
        .where((rank >= 0) & (rank < F.col("n_slots")))
        .select(
            "row_id",
            (F.col("first_sequence") + rank % n_sequences).alias("sequence_id"),
            (F.col("first_offset") + slot_index * F.col("length")).alias("offset"),
        )
    )
    return materialized.join(assignments, "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def least_slack_plan(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (combination of lengths, sequence count) pairs that cover all of `length_counts`.

    Filling early sequences completely can exhaust the short pieces that later ones need, so plans
    that allow some slack are also tried. The plan with the fewest sequences is returned.
    """
    plans = (
        list(_plan(length_counts, capacity, allowed_slack))
        for allowed_slack in SLACK_ALLOWANCES
    )
    return min(plans, key=lambda plan: sum(n_sequences for _, n_sequences in plan))


def _plan(
    length_counts: Mapping[int, int], capacity: int, allowed_slack: int
) -> Iterator[tuple]:
    """Greedily yield (combination of lengths, sequence count) pairs.

    A combination remains the best until one of its lengths runs short, so it is computed once.
    """
    remaining = dict(sorted(length_counts.items()))
    while remaining:
        longest = next(reversed(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        combination = fullest_combination(available, capacity - longest, allowed_slack)
        combination[longest] += 1
        n_sequences = min(remaining[length] // n for length, n in combination.items())
        for length, n in combination.items():
            remaining[length] -= n * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield combination, n_sequences


def fullest_combination(
    length_counts: Mapping[int, int], max_total: int, allowed_slack: int = 0
) -> Counter:
    """Return the combination of available lengths with the largest sum not exceeding `max_total`.

    The search stops early once a sum is within `allowed_slack` of `max_total`. Bit `s` of
    `reachable` is set if some subset sums to `s`. Long pieces are tried first, since short ones are
    needed to fill later gaps. Equal lengths are added in groups of 1, 2, 4, ... (binary splitting).
    """
    reachable = 1
    capacity_mask = (2 << max_total) - 1
    steps = []
    for length in sorted(length_counts, reverse=True):
        n_usable = min(length_counts[length], max_total // length)
        group_size = 1
        while n_usable and not reachable >> max(1, max_total - allowed_slack):
            group_size = min(group_size, n_usable)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            n_usable = n_usable - group_size
            group_size = 2 * group_size
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += group_size
            total -= length * group_size
    return combination


def _plan_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `SLOTS_SCHEMA` rows mapping each length's rank ranges to sequences of equal layout."""
    position, next_position = 1, {}
    for length in sorted(length_counts):
        next_position[length] = position
        position += length_counts[length]
    first_sequence = 0
    for combination, n_sequences in least_slack_plan(length_counts, capacity):
        offset = 0
        for length, n in sorted(combination.items(), reverse=True):
            yield length, next_position[
                length
            ], n * n_sequences, first_sequence, n_sequences, offset
            next_position[length] += n * n_sequences
            offset += n * length
        first_sequence += n_sequences


def _tokenize_and_split_batches(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        token_ids = encoder_of(tokenizer.value).encode(batch["text"], end_id)
        n_full, remainder = np.divmod(token_ids.lengths - 1, capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_full + 1)
        piece_index = ragged_ranges(0, n_full + 1).values
        end = remainder[doc_index] + 1 + piece_index * capacity
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": Ragged.of(token_ids.values, length).as_binary(TOKEN_ID_DTYPE),
            }
        )
