"""Tests that the containment search matches a brute-force comparison of benchmark items and documents."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from remitlake.llm import queries
from remitlake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_words,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlaps(
    rows: list[tuple], items: list[tuple], percent: int = 80
) -> dict[tuple, float]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_shingles(words: list[str], width: int) -> set[tuple]:
        return set(zip(*(words[offset:] for offset in range(width))))

    search_items = [
        (item_id, min(5, len(item_words)), item_words)
        for item_id, text in items
        if (item_words := tokenize(text))
    ]
    search_items = [
        (item_id, width, build_shingles(item_words, width))
        for item_id, width, item_words in search_items
    ]
    overlaps = {}
    for doc_id, text in rows:
        doc_shingles = {
            width: build_shingles(tokenize(text), width)
            for width in {width for _, width, _ in search_items}
        }
        for item_id, width, item_shingles in search_items:
            if 100 * (
                intersection_size := len(item_shingles & doc_shingles[width])
            ) >= percent * len(item_shingles):
                overlaps[doc_id, item_id] = intersection_size / len(item_shingles)
    return overlaps


@pytest.mark.parametrize("percent", [80, 45])
def test_leaks_match_brute_force_across_item_lengths(spark, percent):
    passages = [
        generate_words(length, length) for length in (3, 5, 9, 14, 20, 37, 68, 69, 300)
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, " ".join(passages[4])),
        (21, None),
        (22, "?!"),
        (None, "x y"),
    ]
    excerpts = [
        replace_random_words(passage, n_edits, n_edits)
        for passage in passages
        for n_edits in range(4)
    ]
    excerpts += [
        passage[: len(passage) * tenths // 10]
        for passage in passages
        for tenths in (5, 8, 9)
    ]
    texts = [
        " ".join(generate_words(1000 + i, 200) + excerpt + generate_words(i, 50))
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        " ".join(generate_words(1, 100_000) + passages[3]),
        ",\n".join(passages[5]).upper(),
        "X-Y",
        None,
        "",
        "x",
    ]
    rows = list(enumerate(texts))

    leaks = find_leaks(
        create_documents_df(spark, rows),
        table(spark, items + items[:2], BENCHMARK_SCHEMA),
        percent=percent,
    ).collect()
    expected = brute_force_overlaps(rows, items, percent)
    assert len(leaks) == len(expected) > 20
    assert {
        (leak.doc_id, leak.item_id): leak.containment for leak in leaks
    } == pytest.approx(expected)


def test_query_matches_brute_force_on_full_table(spark, extracts_folder):
    rows = (
        queries.corpus_table(spark, extracts_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = queries.corpus_table(spark, extracts_folder, "benchmark").collect()
    expected = Counter(doc_id for doc_id, _ in brute_force_overlaps(rows, items))
    report = (
        queries.benchmark_contamination(spark, extracts_folder)
        .drop("containment")
        .collect()
    )
    assert expected and sorted(report) == sorted(
        (doc_id, doc_id in expected, expected[doc_id]) for doc_id, _ in rows
    )


def test_drop_contaminated_filters_by_text_regardless_of_doc_id(spark):
    leaked_text = " ".join(generate_words(1, 20))
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (2, leaked_text),
        (2, leaked_text),
        (None, leaked_text),
        (None, "clean"),
        (3, None),
        (3, None),
    ]
    input_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(("row", "item", "words"), F.lit(0))
    )
    clean_df = drop_contaminated(
        input_df,
        table(spark, [(0, leaked_text)], BENCHMARK_SCHEMA).withColumn(
            "doc_id", F.lit(3)
        ),
    )
    assert Counter(clean_df.collect()) == Counter(
        (doc_id, text, 0, 0, 0) for doc_id, text in rows if text != leaked_text
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    report_df = contamination_report(
        create_documents_df(spark, [(1, "a")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert report_df.collect() == [(1, False, 0, 0)]
    assert (
        find_leaks(
            create_documents_df(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
