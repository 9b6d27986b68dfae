"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from weekwatch.llm import bpe, queries

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'''astmd1²é日🙂!́",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE))
    )


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
    )
)
def test_encode_batch_matches_reference(vocabulary, library, texts):
    assert bpe.encode_batch(
        vocabulary, pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(library, texts)


def test_tokenization_matches_reference_across_unicode_scripts(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x34000, 7),
    ]
    texts = [f"a{char}'s 1{char}  {char}" for char in map(chr, code_points)]
    assert bpe.encode_batch(
        vocabulary, pa.array(texts)
    ).to_pylist() == reference_token_ids(library, texts)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300) | st.just(50_256)),
        min_size=1,
    )
)
def test_decode_batch_matches_reference(vocabulary, library, lists):
    decoded = bpe.decode_batch(vocabulary, pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in lists
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_word,
        random_text(0, 200_000),
        " " * 9_999 + "x",
        "a<|endoftext|> b",
    ]
    docs = with_extra_columns(
        make_df(spark, [(None, text) for text in texts]), "token_ids decoded"
    )
    result_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary, text_col="decoded")
    assert result_df.columns == docs.columns
    expected = zip(
        texts,
        reference_token_ids(library, texts),
        [text or "" for text in texts],
        strict=True,
    )
    assert_same_rows(result_df.select("text", "token_ids", "decoded"), expected)
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    tokens_df = make_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65])],
        "doc_id bigint, token_ids array<int>",
    )
    assert_same_rows(
        bpe.decode(tokens_df, vocabulary).select("doc_id", "text"), [(1, ""), (2, "ab")]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_document_tokens_matches_reference_and_encodes_once_without_shuffle(
    spark, small_dir, library
):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_table_rows(small_dir, "documents", "doc_id text")
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, skip_special_tokens=False)),
        )
        for (doc_id, _), ids in zip(
            docs, reference_token_ids(library, [text for _, text in docs]), strict=True
        )
    ]
    tokens_df = queries.document_tokens(spark, small_dir)
    assert_same_rows(tokens_df, expected)
    plan = tokens_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encoded(") == 1 and "Exchange" not in plan
