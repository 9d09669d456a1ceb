"""Corpus preprocessing pipeline: drop toxic, near-duplicate and contaminated documents, redact secrets, then tokenize.

Each stage takes the output of the previous stage and the directory that contains the other input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from remitlake.llm import bpe
from remitlake.llm.decontamination import drop_contaminated
from remitlake.llm.frames import materialise, materialise_result
from remitlake.llm.jaccard import drop_near_duplicates
from remitlake.llm.queries import BYTE_TOKENIZER, corpus_table, is_held_out
from remitlake.llm.secret_scan import redact_secrets, train_secret_model
from remitlake.llm.starter_findings import generate_starter_findings
from remitlake.llm.toxicity import drop_toxic, train_toxicity
from remitlake.sources.workspace import scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on `labels`.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity(
            docs, corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote a `benchmark` item. Rows are checked independently, and rows with null text are kept."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`, keeping every row. Rows without credentials are unchanged."""
    return redact_secrets(
        docs,
        train_secret_model(generate_starter_findings(spark)),
        path="source",
        length="n_chars",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and byte-level BPE `ids` for each row. Null or empty text yields no tokens."""
    return bpe.encode(docs, BYTE_TOKENIZER)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet in the shared directory."""
    docs = corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_dir(spark, "corpus-stages") as staging_dir:
        for name, stage in cleaning_stages:
            docs = materialise(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return materialise_result(
            last_stage(spark, docs, sf_dir), f"corpus-{last_name}"
        )
