"""Tests that the Jaccard similarity join matches a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitlake.llm import queries
from remitlake.llm.jaccard import drop_near_duplicates, jaccard_join
from remitlake.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    generate_words,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if 100 * min(len(left_set), len(right_set))
        >= percent * max(len(left_set), len(right_set), 1)
        and 100 * (intersection_size := len(left_set & right_set))
        >= percent * (len(left_set) + len(right_set) - intersection_size)
    ]
    components = find_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingle_set), components[doc_id], degrees[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    )


def generate_edge_case_corpus() -> list[tuple]:
    base_doc = generate_words(1, 150)
    shared_prefix = generate_words(2, 60)
    long_doc = generate_words(3, 60_000)
    window_source = generate_words(4, 600)
    texts = [replace_random_words(base_doc, seed, seed % 5) for seed in range(90)]
    texts += [shared_prefix + generate_words(100 + seed, seed) for seed in range(40)]
    texts += [window_source[start : start + 100] for start in range(0, 500, 8)]
    texts += [
        long_doc,
        replace_random_words(long_doc, 5, 200),
        replace_random_words(long_doc, 6, 3000),
    ]
    # The pair with 8 and 10 shingles is exactly at the threshold; the pair with 7 and 9 is below it.
    texts += [
        generate_words(7, 12),
        generate_words(7, 14),
        generate_words(8, 11),
        generate_words(8, 13),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0bB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 50,
        "x " * 9,
        "y" * 300,
    ]
    return [((i * 7919) % 1000 - 500, text) for i, text in enumerate(texts)]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉ \n\x00", max_size=40) | st.text(), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    hashed_sets = [set(part.tolist()) for part in np.split(hashes, offsets[1:-1])]
    reference_sets = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [
        len(shingle_set) for shingle_set in reference_sets
    ]
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(reference_sets, 2)
    ]


@pytest.mark.parametrize(("width", "percent", "group_size"), [(5, 80, 128), (3, 55, 4)])
def test_components_and_degrees_match_brute_force(spark, width, percent, group_size):
    rows = generate_edge_case_corpus()
    joined_df = jaccard_join(
        create_documents_df(spark, rows), width, percent, group_size
    )
    assert sorted(joined_df.collect()) == brute_force_jaccard(rows, width, percent)


def test_query_matches_brute_force_on_full_table(spark, extracts_folder):
    rows = (
        queries.corpus_table(spark, extracts_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.jaccard_join(spark, extracts_folder).collect()
    ) == brute_force_jaccard(rows)


def test_heavily_duplicated_text_matches_its_near_duplicate(spark):
    words = generate_words(9, 80)
    duplicates_df = spark.range(2, 12_002).select(
        F.col("id").alias("doc_id"), F.lit(" ".join(words)).alias("text")
    )
    variants_df = create_documents_df(
        spark,
        [
            (0, " ".join(words[:40] + generate_words(10, 40))),
            (1, " ".join(replace_random_words(words, 1, 1))),
        ],
    )
    component_counts_df = (
        jaccard_join(duplicates_df.union(variants_df))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert sorted(component_counts_df.collect()) == [(0, 0, 1), (1, 12_000, 12_001)]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "z"),
        (3, "c"),
        (3, None),
        (4, "c"),
        (5, None),
        (6, None),
    ]
    rows += [(None, "a b")]
    conflicting_columns = dict.fromkeys(
        ("id", "rank", "row", "component_id", "size"), F.lit("mine")
    )
    input_df = (
        create_documents_df(spark, rows)
        .withColumns(conflicting_columns)
        .select(*conflicting_columns, "text", "doc_id")
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(1, "a b"), (3, "c"), (5, None), (6, None), (None, "a b")]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        ("mine",) * 5 + (text, doc_id) for doc_id, text in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
