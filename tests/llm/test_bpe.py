"""Test trie-based BPE encoding against the `tokenizers` library."""

import random
import struct
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from roadledger.llm import bpe
from roadledger.llm.bpe import MergeTable, WordBpe, decode, encode, encode_and_decode
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    check_and_collect,
    make_documents_df,
    make_edge_case_documents,
    vocabulary_file,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's we'RE they'll 'd''s x'tis",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "é ́e ΟΔΟΣ İstanbul ǅ ﬁn 한국어 日本語のテキスト 👩‍👩‍👧 ½ ٣٤ 2024",
    "a\u0085b c d​e\x1cf\x00g﻿",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!! ........... hahahahahaha "
    + "ab" * 200_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return WordBpe.from_file(vocabulary_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8")) | st.text("abeht' .!\n"),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_encoding_matches_reference_for_concatenated_tokens(tokenizer, library):
    rng = random.Random(3)
    subwords = sorted(
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    )
    text = " ".join(
        "".join(rng.choices(subwords, k=rng.randint(1, 3))) for _ in range(20_000)
    )
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(library, text)
    ]


def test_shared_prefix_is_traversed_once(tokenizer, monkeypatch):
    calls = []
    original_last_token = MergeTable._last_token
    monkeypatch.setattr(
        MergeTable,
        "_last_token",
        lambda *args: calls.append(1) or original_last_token(*args),
    )
    WordBpe(tokenizer.definition).encode(
        pa.array(["interval internal intern internal"])
    )
    assert len(calls) == len("inter" "na" "va") + 3


def cache_size_bytes(tokenizer):
    return sum(
        sys.getsizeof(word) + sys.getsizeof(ids)
        for word, ids in tokenizer._remembered.items()
    )


def test_long_texts_without_spaces_are_not_cached(tokenizer, library):
    # The texts are synthetic sequences of random CJK ideographs.
    rng = random.Random(5)
    fresh_tokenizer = WordBpe(tokenizer.definition)
    for _ in range(20):
        text = "again " + "".join(map(chr, rng.choices(range(0x4E00, 0x9FA5), k=1_000)))
        assert fresh_tokenizer.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]
    assert list(fresh_tokenizer._remembered) == ["again"]


def test_cache_eviction_enforces_size_limit_without_changing_ids(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED_BYTES", 10_000)
    fresh_tokenizer = WordBpe(tokenizer.definition)
    for start in range(0, 2_000, 200):
        text = " ".join(f"word{i}" for i in range(start, start + 400))
        assert fresh_tokenizer.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]
        assert 0 < cache_size_bytes(fresh_tokenizer) < 10_200


def test_spark_encode_and_decode_match_reference(
    spark, tokenizer, library, small_batches
):
    documents = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_documents(100)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents), "token_ids", "decoded"
    )
    encoded = [
        (doc_id, reference_token_ids(library, text)) for doc_id, text in documents
    ]
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]

    round_trip_df = decode(encode(docs_df, tokenizer), tokenizer)
    assert_same_rows(
        check_and_collect(round_trip_df, "doc_id", "token_ids", "decoded"), expected
    )
    assert_same_rows(
        check_and_collect(
            encode_and_decode(docs_df, tokenizer),
            "doc_id",
            "n_tokens",
            "packed_ids",
            "decoded",
        ),
        [
            (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), text)
            for doc_id, ids, text in expected
        ],
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [0, None, 10**6, -1, 1])], "doc_id long, token_ids array<int>"
    )
    assert_same_rows(
        decode(tokens_df, tokenizer).drop("token_ids"), [(1, ""), (2, '! "')]
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer, library):
    # The invalid byte is synthetic test data.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert encode(docs_df, tokenizer).select("token_ids").first()[
        0
    ] == reference_token_ids(library, "a�b")


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.from_file(vocabulary_file("byte_bpe_50k.json"))


def test_empty_input_returns_empty_result(spark, tokenizer):
    assert encode_and_decode(make_documents_df(spark, []), tokenizer).collect() == []
