"""Tests that each pipeline stage filters or redacts exactly the intended content."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from remitlake.llm import bpe, queries
from tests.llm.corpus import replace_random_words, generate_words, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline(spark, data_dir, rows, labels, benchmark_items) -> Counter:
    documents_df = table(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )
    tables = {
        "documents": documents_df.withColumns(
            dict.fromkeys(("score", "row", "ids", "label"), F.lit("mine"))
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return Counter(
        bpe.decode(
            corpus_pipeline.run(spark, str(data_dir)), queries.BYTE_TOKENIZER
        ).collect()
    )


@pytest.mark.parametrize("filled", [True, False])
def test_tokenizes_only_clean_deduplicated_documents(spark, tmp_path, filled):
    # The toxic text and the credential are synthetic test data.
    clean_rows = [
        (doc_id, " ".join(generate_words(doc_id, 120))) for doc_id in range(60)
    ]
    clean_rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        (62, " ".join(generate_words(62, 80_000))),
    ]
    toxic_rows = [
        (doc_id, " ".join(generate_words(doc_id, 100) + ["idiot", "moron"]))
        for doc_id in range(100, 130)
    ]
    labels = [(doc_id, 0) for doc_id in range(50)] + [
        (doc_id, 1) for doc_id in range(100, 125)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1]),
        (201, " ".join(replace_random_words(generate_words(2, 120), 0, 1))),
    ]
    benchmark_text = " ".join(generate_words(300, 20))
    contaminated_row = (300, f"{' '.join(generate_words(301, 500))} {benchmark_text}.")
    secret_template = 'the token = "{}" is live'
    rows = [
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        contaminated_row,
        (400, secret_template.format("3f9a1c7e5b2d48f6a0c4e8b1d7f3a5c9e2b6d048")),
    ]

    expected = [(doc_id, text or "") for doc_id, text in clean_rows] + [
        (400, secret_template.format("[SECRET]"))
    ]
    assert run_pipeline(
        spark, tmp_path, rows * filled, labels * filled, [(0, benchmark_text)] * filled
    ) == Counter(expected * filled)
