"""Tests that the Hamming hash tables achieve high recall against brute force with no false positives."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitlake.llm.embeddings import embedding_duplicates
from remitlake.llm.itq import CodeIndex, learn_rotation, normalise_rows
from tests.llm.corpus import find_connected_components, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_at_cosines(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def test_itq_reduces_quantisation_loss_and_produces_balanced_bits():
    rng = np.random.default_rng(0)
    sample = normalise_rows(
        rng.standard_normal((20, 32))[rng.integers(20, size=2000)]
        + rng.normal(0.5, 1, (2000, 32))
    )
    centred = sample - sample.mean(axis=0)
    random_rotation, learned_rotation = (
        learn_rotation(centred, np.random.default_rng(1), iterations)
        for iterations in (0, 30)
    )
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(32))
    assert (
        np.abs(centred @ learned_rotation).sum()
        > 1.03 * np.abs(centred @ random_rotation).sum()
    )
    bit_means = np.unpackbits(
        CodeIndex.fit(sample, 2000, 0.9, 0.99).codes(sample).view(np.uint8), axis=1
    ).mean(axis=0)
    assert 0.35 < bit_means.min() and bit_means.max() < 0.65


@pytest.mark.parametrize(
    ("dimensions", "offset", "population"),
    [(64, 0, 10**4), (64, 0, 10**9), (384, 1, 10**6)],
)
def test_index_meets_recall_at_threshold_across_population_sizes(
    dimensions, offset, population
):
    rng = np.random.default_rng(2)
    vectors = normalise_rows(rng.normal(offset, 1, (3000, dimensions)))
    index = CodeIndex.fit(vectors[:1500], population, 0.9, 0.99)
    left_codes = index.codes(vectors[1500:])
    right_codes = index.codes(generate_vectors_at_cosines(vectors[1500:], 0.9, rng))
    same_bucket = np.any(
        [
            index.keys(left_codes, i) == index.keys(right_codes, i)
            for i in range(len(index.tables))
        ],
        axis=0,
    )
    assert (
        np.mean(
            same_bucket
            & (np.bitwise_count(left_codes ^ right_codes).sum(axis=1) <= index.radius)
        )
        >= 0.97
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    originals = normalise_rows(rng.standard_normal((1000, 64)))
    cosines = np.where(np.arange(1000) % 2, 0.9001, 0.8999)[:, None]
    vectors = np.vstack(
        [originals, 7 * generate_vectors_at_cosines(originals, cosines, rng)]
    )
    matched_rows = (
        embedding_duplicates(table(spark, enumerate(vectors), VECTORS_SCHEMA))
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.vec_id % 2 and tuple(row)[1:] == (1, row.vec_id % 1000, row.vec_id < 1000)
        for row in matched_rows
    )
    assert len(matched_rows) >= 0.97 * 1000


def test_skewed_buckets_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(4)
    dense_cluster = generate_vectors_at_cosines(
        normalise_rows(np.ones((150, 16))), 0.995, rng
    )
    arc = np.pad(
        [(np.cos(angle), np.sin(angle)) for angle in np.arange(12) * 0.25],
        ((0, 0), (0, 14)),
    )
    duplicates = np.repeat(dense_cluster[:2], 30, axis=0)
    vectors = rng.permutation(
        np.vstack([dense_cluster, duplicates, arc, rng.standard_normal((60, 16))])
    )
    edges = np.argwhere(
        np.triu(normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9, 1)
    ).tolist()
    components = find_connected_components(range(len(vectors)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    result_df = embedding_duplicates(
        table(spark, enumerate(vectors), VECTORS_SCHEMA), block_size=40
    )
    assert sorted(result_df.collect()) == [
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), (23, [-1.0, 2.0]), (23, [-1.0, 2.0]), (23, [1.0, 1.0])]
    result_df = embedding_duplicates(
        table(spark, rows, VECTORS_SCHEMA).withColumns(
            {"id": F.lit(0), "kept": F.lit(0)}
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    assert sorted(result_df.collect()) == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(table(spark, [], VECTORS_SCHEMA)).collect() == []
