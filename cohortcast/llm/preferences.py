"""Format chosen and rejected conversations as a shared prompt and two masked completions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import union_with_label
from cohortcast.llm.text import text_or_empty
from cohortcast.operators.joins import join_lookup
from cohortcast.operators.ordering import with_position
from cohortcast.workspace import checkpoint

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `separator`, text, `closing`, `spacing`.

    Attributes:
        trained_roles: Roles whose text and `closing` are included in the loss mask.
        missing_role: Default role for turns with a null role.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    spacing: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Return the header that precedes the text of `turn`."""
        return F.concat(F.lit(self.opening), turn.role, F.lit(self.separator))

    def render(self, turns: Column) -> Column:
        """Render `turns` as a single string."""
        suffix = F.lit(self.closing + self.spacing)
        rendered = F.transform(
            turns, lambda turn: F.concat(self.header(turn), turn.text, suffix)
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render(turns)` as [`start`, `end`) spans in code points."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + F.length(self.header(turn))
            end = start + F.length(turn.text) + len(self.closing)
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role.isin(*self.trained_roles), appended).otherwise(
                acc.spans
            )
            return F.struct(
                (end + len(self.spacing)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: long, end: long>>")
        initial = F.struct(
            F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
        )
        return F.aggregate(turns, initial, add_turn).spans


CHAT_MARKUP = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_MARKUP,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Format each `conv_id` as a `prompt` plus `chosen` and `rejected` completions with masks.

    Both inputs need `conv_id`, `turn`, `role` and `text`; other columns are ignored. The prompt
    is the common prefix of `n_prompt_turns` turns with equal role and text, so `prompt` plus a
    completion gives that side's full conversation. `is_pair` is true if both completions have a
    non-empty loss mask, so it is false when the sides are identical or one is missing.

    Turns are sorted by `turn` (nulls last), then by role and text. Rows are deduplicated, null
    text is treated as empty, and rows with a null `conv_id` are dropped. A conversation with more
    than `turns_per_row` turns is split into several rows, to be read in `part` order, so that no
    task holds all of it. Each row carries the conversation-level `is_pair`. Other conversations
    produce a single row with part 0. Text is never truncated, and empty inputs return no rows.
    """
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        text_or_empty().alias("text"),
    )
    side_dfs = [df.select("conv_id", turn.alias("turn")) for df in (chosen, rejected)]
    turns = union_with_label("side", dict(zip(SIDES, side_dfs, strict=True))).where(
        F.isnotnull("conv_id")
    )
    turn_arrays = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in SIDES
    ]
    partitioned = _partition_turns(turns, turns_per_row, template.trained_roles)
    parts = partitioned.groupBy("conv_id", "part", "has_forked", "is_pair").agg(
        *turn_arrays
    )

    is_equal = F.zip_with(
        *SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    prefix_length = (
        F.array_position(F.array_append(is_equal, False), False).cast("int") - 1
    )
    n_prompt_turns = F.col("n_prompt_turns")
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in SIDES
    }
    both_have_masks = F.least(*[F.size(f"{side}_mask") for side in SIDES]) > 0
    return (
        parts.withColumn(
            "n_prompt_turns", F.when(F.col("has_forked"), 0).otherwise(prefix_length)
        )
        .select(
            "conv_id",
            "part",
            "n_prompt_turns",
            template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
            *[
                template.render(completion).alias(side)
                for side, completion in completions.items()
            ],
            *[
                template.mask(completion).alias(f"{side}_mask")
                for side, completion in completions.items()
            ],
            "is_pair",
        )
        .withColumn("is_pair", F.coalesce("is_pair", both_have_masks))
    )


def _partition_turns(
    turns: DataFrame, turns_per_row: int, trained_roles: tuple[str, ...]
) -> DataFrame:
    """Assign each turn a `part`, and set `has_forked` if the sides diverge in an earlier part.

    For long conversations `is_pair` is computed here, because it cannot be derived from a single
    part. For all others it is null.
    """
    single_part_columns = {
        "part": F.lit(0).cast("long"),
        "has_forked": F.lit(False),
        "is_pair": F.lit(None).cast("boolean"),
    }
    oversized = (
        turns.groupBy("conv_id", "side").count().where(F.col("count") > turns_per_row)
    )
    long_conv_ids = checkpoint(
        oversized.select("conv_id", F.lit(True).alias("is_long")).distinct()
    )
    if long_conv_ids.isEmpty():
        return turns.withColumns(single_part_columns)
    flagged = join_lookup(turns, long_conv_ids, ["conv_id"], "left", spread_by="turn")
    short_turns = (
        flagged.where(F.isnull("is_long"))
        .drop("is_long")
        .withColumns(single_part_columns)
    )

    ranked = with_position(
        flagged.where("is_long").distinct(), "conv_id", "side", "turn"
    )
    offsets = ranked.groupBy("conv_id", "side").agg(F.min("position").alias("first"))
    ranked = join_lookup(
        ranked, offsets, ["conv_id", "side"], spread_by="position"
    ).withColumn("place", F.col("position") - F.col("first"))
    first_diff = F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("place")))
    is_trained = F.col("role").isin(*trained_roles)
    has_mask = [
        F.max(F.when(F.col(side) & is_trained, F.col("place"))) >= first_diff
        for side in SIDES
    ]
    divergences = (
        ranked.groupBy("conv_id", "place", "turn.role", "turn.text")
        .agg(*[F.bool_or(F.col("side") == side).alias(side) for side in SIDES])
        .groupBy("conv_id")
        .agg(
            first_diff.alias("fork"),
            F.coalesce(has_mask[0] & has_mask[1], F.lit(False)).alias("is_pair"),
        )
    )
    part = F.floor(F.col("place") / turns_per_row)
    has_forked = F.coalesce(F.col("fork") < part * turns_per_row, F.lit(False))
    long_turns = join_lookup(ranked, divergences, ["conv_id"], spread_by="position")
    return short_turns.union(
        long_turns.withColumns({"part": part, "has_forked": has_forked})[
            short_turns.columns
        ]
    )
