"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.bpe import ByteBpe, decode, encode
from shoptrail.llm.texts import Texts
from tests.llm.brute_force import sha256
from tests.llm.samples import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, make_df

TEXT_FRAGMENTS = [
    *" \n\t 　'!1a\x00\x1c\x85é٣😀",
    "  ",
    "'s",
    "'re",
    "'ll",
    "'l",
    "ve",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def encode_with_reference(
    reference: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_tokenizer(tokenizer: ByteBpe, texts: list[str]) -> list[list[int]]:
    return tokenizer.encode(Texts.of(pa.array(texts, pa.string()))).to_pylist()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=6,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, library, texts):
    assert encode_with_tokenizer(tokenizer, texts) == encode_with_reference(
        library, texts
    )


def test_encoding_matches_reference_across_unicode_planes(tokenizer, library):
    code_points = [
        *range(0x3100),
        *range(0xE000, 0x32500, 7),
        *range(0x32500, sys.maxunicode, 997),
    ]
    texts = [f"a{chr(code_point)}1 {chr(code_point)}'s" for code_point in code_points]
    assert encode_with_tokenizer(tokenizer, texts) == encode_with_reference(
        library, texts
    )


def test_encoding_matches_reference_for_long_fragments(tokenizer, library):
    texts = [
        "a" * 49,
        "ab" * 999,
        "=" * 1001,
        " " * 500,
        generate_text(3000, 1).replace(" ", ""),
        "0123456789" * 50,
    ]
    assert encode_with_tokenizer(tokenizer, texts) == encode_with_reference(
        library, texts
    )


def test_splits_within_word_at_unmergeable_byte_pair(tokenizer):
    assert tokenizer.cuts(Texts.of(pa.array(["quiqzone"]))).tolist() == [0, 4, 8]


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = edge_case_rows()
    encoded = encode(
        make_documents_df(spark, rows), tokenizer, keep=["doc_id", "n_tokens", "a.b"]
    )
    assert encoded.columns == ["doc_id", "a.b", "token_ids", "n_tokens"]
    expected = encode_with_reference(library, [text for _, text in rows])
    assert_rows(
        encoded,
        [(doc_id, "theirs", ids, len(ids)) for (doc_id, _), ids in zip(rows, expected)],
    )
    assert_rows(
        decode(encoded, tokenizer), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decoding_matches_reference_for_invalid_and_special_ids(
    spark, tokenizer, library
):
    partial_emoji_ids = library.encode("😀").ids[:1]
    id_lists = [partial_emoji_ids, [50256, 64], [64, 99_999, 65], []]
    rows = [*enumerate(id_lists), (8, None), (9, [64, None, -1])]
    expected = [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    decoded = decode(
        make_df(spark, "doc_id int, token_ids array<int>", rows), tokenizer
    )
    assert_rows(decoded, [*expected, (8, ""), (9, "a")])


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode(encode(make_documents_df(spark, []), tokenizer), tokenizer).count() == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_round_trip_report_on_sample_corpus(spark, corpus_dir, corpus, library):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(
            corpus, encode_with_reference(library, [text for _, text in corpus])
        )
    ]
    assert_rows(queries.token_round_trip(spark, corpus_dir), expected)
