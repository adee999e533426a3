"""Text quality signals, computed per row with Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.text import WORD_PATTERN, text_or_empty, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
POSITION_BITS = 32


def with_quality_signals(documents: DataFrame) -> DataFrame:
    """Add the following counts, computed over the full `text`. All are 0 for null text.

    - `n_words` and `word_chars`: words and the code points they contain.
    - `n_symbols` and `n_capitals`: characters matching `SYMBOL_PATTERN` and uppercase letters.
    - `n_lines` and `n_dup_lines`: lines containing a word, and those duplicating an earlier one.
    - `n_repeat_words`: words covered by a three-word window that occurs more than once.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("suspects")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    # Give each array its own column so that higher-order functions do not recompute it.
    return (
        documents.withColumns({"words": split_words(text), "lines": lines})
        .withColumn("keys", _window_keys(F.col("words")))
        .withColumn(
            "suspects", _find_candidate_duplicates(F.col("keys"), F.col("words"))
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("words", "lines", "keys", "suspects")
    )


def _window_keys(words: Column) -> Column:
    """Return sorted window keys, with the hash in the high bits and position in the low bits."""

    def build_key(word: Column, position: Column) -> Column:
        next_words = [words[position + offset] for offset in range(1, WINDOW_WORDS)]
        return F.shiftleft(F.xxhash64(word, *next_words), POSITION_BITS).bitwiseOR(
            position
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    return F.sort_array(F.transform(first_words, build_key))


def _find_candidate_duplicates(keys: Column, words: Column) -> Column:
    """Return the text and position of the few windows with a duplicate hash, sorted by text."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        differences = (
            F.get(keys, index + offset).bitwiseXOR(key) for offset in (-1, 1)
        )
        matches_previous, matches_next = (
            F.shiftright(bits, POSITION_BITS) == 0 for bits in differences
        )
        return matches_previous | matches_next

    def decode_window(key: Column) -> Column:
        position = key.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        window_text = F.concat_ws(
            " ", *[words[position + offset] for offset in range(WINDOW_WORDS)]
        )
        return F.struct(window_text.alias("spelling"), position.alias("position"))

    return F.sort_array(F.transform(F.filter(keys, has_duplicate_hash), decode_window))


def _count_covered_words(candidates: Column) -> Column:
    def has_duplicate_text(window: Column, index: Column) -> Column:
        return window.spelling.isin(
            *[F.get(candidates, index + offset).spelling for offset in (-1, 1)]
        )

    covered_positions = F.transform(
        F.filter(candidates, has_duplicate_text),
        lambda window: F.array(
            *[window.position + offset for offset in range(WINDOW_WORDS)]
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
