"""Tests that prefix dynamic programming BPE matches the tokenizers library and round-trips text."""

import hashlib
import json
from array import array

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from remitlake.llm import bpe, queries, word_cache
from remitlake.llm.word_cache import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    edge_case_text_strategy,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec() -> bpe.Codec:
    return bpe.load_codec(read_tokenizer(queries.BYTE_TOKENIZER))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_codec_matches_reference_and_round_trips(library, codec, texts):
    ids, offsets = codec.words.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_with_reference(library, text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text or "" for text in texts]


@settings(max_examples=150, deadline=None)
@given(st.randoms(use_true_random=False), st.text("ab", min_size=1, max_size=60))
def test_encode_matches_reference_with_overlapping_and_unreachable_tokens(rng, text):
    vocabulary = {
        chr(codepoint): byte for byte, codepoint in bpe.byte_alphabet().items()
    }
    tokens = ["a", "b"]
    merges = []
    for _ in range(25):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in vocabulary and len(left + right) < 9:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append((left, right))
    reference = Tokenizer(models.BPE(vocabulary, merges))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert bpe.Codec(json.loads(reference.to_str())).encode_piece(
        text
    ) == encode_with_reference(reference, text)


def test_cache_overflow_and_collisions_do_not_change_token_ids(monkeypatch, library):
    monkeypatch.setattr(word_cache, "_MOST_BYTES", 2000)
    monkeypatch.setattr(word_cache, "_SLOTS", 64)
    cache = word_cache.WordCache(
        lambda word: array("I", encode_with_reference(library, word)).tobytes()
    )
    for seed in range(10):
        text = " ".join(generate_words(seed, 300))
        assert cache.encode(pa.array([text]))[0].tolist() == encode_with_reference(
            library, text
        )


def test_edge_case_rows_round_trip_independently(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, "twice"), (1, "twice"), (None, "no id")]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows).withColumn("ids", F.lit("mine")),
        queries.BYTE_TOKENIZER,
    )
    expected = [
        (
            doc_id,
            len(encode_with_reference(library, text)),
            encode_with_reference(library, text),
        )
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    decoded_rows = bpe.decode(encoded_df, queries.BYTE_TOKENIZER).collect()
    assert sorted(map(tuple, decoded_rows), key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )


def test_decode_matches_reference_for_null_unknown_and_truncated_ids(spark, library):
    rows = [
        (0, None),
        (1, [15496, 99_999, None, 995]),
        (2, encode_with_reference(library, "a🙂")[:-1]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        queries.BYTE_TOKENIZER,
    )
    assert dict(decoded_df.collect()) == {
        0: "",
        1: "Hello world",
        2: library.decode(rows[2][1], False),
    }


def test_query_digests_match_reference_on_full_table(spark, extracts_folder, library):
    expected = set()
    for doc_id, text in (
        queries.corpus_table(spark, extracts_folder, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = encode_with_reference(library, text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (array("I", ids), text.encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(queries.bpe_round_trip(spark, extracts_folder).collect()) == expected


def test_encode_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert (
        bpe.encode(create_documents_df(spark, []), queries.BYTE_TOKENIZER).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_documents_df(spark, []), queries.WORD_TOKENIZER)
