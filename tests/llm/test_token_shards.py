"""Tests that Simple-8b shards store token IDs losslessly, preserve order and support random access."""

import zlib
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitlake.llm import queries, simple8b
from remitlake.llm.token_shards import (
    read_documents,
    read_span,
    write_ids,
    write_tokenized,
)
from remitlake.llm.tokenizing import load_encoder
from remitlake.llm.word_cache import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    edge_case_text_strategy,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8),
    st.integers(0, 99),
)
def test_mixed_bit_widths_round_trip_in_full_and_per_block(runs, seed):
    rng = np.random.default_rng(seed)
    parts = [
        np.minimum(rng.integers(0, 1.1 * 2**bits, count), 2**bits - 1)
        for bits, count in runs
    ]
    ids = np.concatenate([np.empty(0, int), *parts]).astype(np.uint32)
    encoded = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(encoded.words, encoded.escapes), ids)
    for block in range(len(encoded.word_offsets) - 1):
        assert np.array_equal(
            encoded.blocks(block, block + 1),
            ids[block * simple8b.BLOCK_SIZE :][: simple8b.BLOCK_SIZE],
        )


def test_packs_maximum_ids_per_word_and_escapes_outliers():
    packed = simple8b.encode(np.array([0, 20_000, 30_000, 32_766], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 32_767 << 45 | 30_001 << 30 | 20_001 << 15 | 1
    ]
    assert simple8b.encode(np.zeros(360, np.uint32)).words.tolist() == [0, 1 << 60]
    packed_with_outlier = simple8b.encode(
        np.array([9] * 7 + [4_000_000_000] + [9] * 7, np.uint32)
    )
    assert (len(packed_with_outlier.words), packed_with_outlier.escapes.tolist()) == (
        1,
        [4_000_000_000],
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_batch_encoding_matches_per_text_reference(name):
    tokenizer_json = read_tokenizer(name)
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = load_encoder(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            edge_case_text_strategy | st.text(st.characters(max_codepoint=255)),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path, library):
    rows = [(3 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (9, "twice"),
        (9, "twice"),
    ]
    input_df = create_documents_df(spark, [*rows, (None, "no id")]).withColumn(
        "content", F.lit(1)
    )
    write_tokenized(input_df, str(tmp_path), queries.WORD_TOKENIZER, end_id=2)

    rows.sort(key=lambda row: row[0])
    sequences = [
        library.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, sequences)
    ]
    assert sorted(read_documents(spark, str(tmp_path)).collect()) == expected


def test_reads_arbitrary_spans_and_detects_corruption(spark, tmp_path):
    stream = (
        np.random.default_rng(0)
        .integers(0, 2 ** np.resize([4, 12, 16, 32], 30_000))
        .tolist()
    )
    rows = [(doc_id, stream[3000 * doc_id :][:3000]) for doc_id in range(10)] + [
        (10, None)
    ]
    write_ids(table(spark, rows, "doc_id long, ids array<long>"), str(tmp_path))
    for start, end in ((1023, 1025), (2500, 40_000), (7, 7)):
        parts = sorted(read_span(spark, str(tmp_path), start, end).collect())
        assert [token for part in parts for token in part.ids] == stream[start:end]

    with pytest.raises(ValueError, match="not empty"):
        write_ids(table(spark, rows, "doc_id long, ids array<long>"), str(tmp_path))
    # Deliberately corrupt one byte of a shard.
    shard = next(tmp_path.glob("*.s8b"))
    content = bytearray(shard.read_bytes())
    content[500] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_documents(spark, str(tmp_path)).collect()


def test_query_matches_reference_on_full_table(spark, extracts_folder, library):
    expected, offset = [], 0
    for row in (
        queries.corpus_table(spark, extracts_folder, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = library.encode(row.text, add_special_tokens=False).ids + [2]
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(array("I", ids))))
        offset += len(ids)
    assert (
        sorted(queries.token_shard_round_trip(spark, extracts_folder).collect())
        == expected
    )


def test_empty_input_produces_empty_stream(spark, tmp_path):
    write_tokenized(
        create_documents_df(spark, []), str(tmp_path), queries.WORD_TOKENIZER
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
