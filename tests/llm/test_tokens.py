"""Tests that word-by-word encoding matches the tokenizer's output for full texts."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cohortcast.llm import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, prose

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
WHITESPACE_CHARS = " \n\t\r\x85\xa0\x1c\u1680\u180e\u2003\u2028\u205f\u3000"
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *".,'!aZ9éàßΣİ\u0301😀数", "'s", "'ll"]


def to_token_id_lists(ids):
    return [row.tolist() for row in ids.rows()]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_tokenizer_for_arbitrary_text(name):
    tokenizer_json = Path(tokens.resolve_tokenizer_path(name)).read_text(
        encoding="utf-8"
    )
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
            | st.text()
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            to_token_id_lists(encoder.encode(pa.array(["skipped", *texts])[1:]))
            == expected
        )

    assert_matches_tokenizer()


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 3000)
    path = tokens.resolve_tokenizer_path(TOKENIZER_FILES[0])
    encoder = tokens.Encoder(Path(path).read_text(encoding="utf-8"))
    for seed in (1, 2, 1, 3, 2):
        texts = [" ".join(prose(seed, 900)), *EDGE_CASE_TEXTS[1:]]
        assert to_token_id_lists(
            encoder.encode(pa.array(texts), 2)
        ) == reference_token_ids(path, texts, 2)


def test_falls_back_to_full_text_encoding_for_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one, two.\nthree", ""]
    actual = tokens.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert to_token_id_lists(actual) == [tokenizer.encode(text).ids for text in texts]
