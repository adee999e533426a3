"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " two  Words\n",
    "É é \u00a0 ß\u2003x 😀 数据。 \x00 \x1c\x85 end",
    "it's  I'll, we're. a.b,c <|endoftext|> 12 345\r\n\r\n  tail  ",
]


def prose(seed: object, n_words: int) -> list[str]:
    """Generate reproducible random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]


def table(spark, schema: pa.Schema, rows, extra_columns=()):
    """Create a three-partition DataFrame of `rows`, adding `extra_columns` as dummy columns."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    df = spark.createDataFrame(arrow_table).repartition(3)
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in extra_columns])


def documents(spark, rows, extra_columns=()):
    """Create a DataFrame from (doc_id, text) rows."""
    return table(spark, DOCUMENTS_SCHEMA, rows, extra_columns)


def lower_words(text: str | None) -> list[str]:
    """Split `text` into words, lowercasing ASCII letters only."""
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def reference_token_ids(tokenizer_path: str, texts, end_id: int) -> list[list[int]]:
    """Encode each text directly with the tokenizer and append `end_id`."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_ids(ids: bytes) -> list[int]:
    """Decode a binary `ids` value into a list of token IDs."""
    return np.frombuffer(ids, "<u4").tolist()


def fail_first_attempt(batches):
    """Yield all batches unchanged, then raise if this is the task's first attempt."""
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("lost by the test")
