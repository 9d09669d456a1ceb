"""Queries that run each corpus operator on a full table with its standard parameters, given `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `benchmark`, `embeddings`, `pages` and `conversations`, each as NAME.parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm import bpe, jaccard, token_shards, warc
from remitlake.llm.decontamination import contamination_report
from remitlake.llm.embeddings import embedding_duplicates
from remitlake.llm.secret_scan import scan_secrets, train_secret_model
from remitlake.llm.starter_findings import generate_starter_findings
from remitlake.llm.toxicity import score_toxicity, train_toxicity
from remitlake.llm.urls import Rule, classify_urls, label_by_host_words, train_url_model
from remitlake.sources.workspace import make_unique_path, scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% split held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 80% Jaccard similarity of five-word shingles."""
    return jaccard.jaccard_join(corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = corpus_table(spark, data_dir, "documents")
    model = train_toxicity(
        documents, corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret with the random forest's prediction, using `source` as the document's path."""
    return scan_secrets(
        corpus_table(spark, data_dir, "documents"),
        train_secret_model(generate_starter_findings(spark)),
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a tree model trained on labels from host keywords."""
    pages = corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(label_by_host_words(pages)), URL_RULES)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and link count, at a cosine similarity threshold of 0.9."""
    return embedding_duplicates(corpus_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        corpus_table(spark, data_dir, "documents"),
        BYTE_TOKENIZER,
        packed=True,
        with_decoded=True,
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read back each one's offset, token count and CRC-32 of its token ids."""
    shard_dir = make_unique_path(spark, "token-shards")
    token_shards.write_tokenized(
        corpus_table(spark, data_dir, "documents"),
        shard_dir,
        WORD_TOKENIZER,
        END_OF_DOCUMENT,
    )
    tokenized_df = token_shards.read_documents(spark, shard_dir, packed=True)
    return tokenized_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as whole-file gzip WARCs, normalise them, and read each record back through the index."""
    archive_dir = make_unique_path(spark, "warc")
    with scratch_dir(spark, "warc-streams") as tmp_dir:
        results = warc.normalise(
            warc.write_pages(corpus_table(spark, data_dir, "pages"), tmp_dir),
            archive_dir,
        )
    if failure := results.filter(F.col("error").isNotNull()).first():
        raise warc.MalformedArchive(f"{failure.source}: {failure.error}")

    def parse_page_id(urn_col: str) -> Column:
        return F.substring_index(urn_col, warc.PAGE_URN_PREFIX, -1).cast("long")

    records = warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, archive_dir), with_payload=False)
    )
    metadata_cols = "payload_bytes", "payload_digest", "record_type"
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        *metadata_cols,
        parse_page_id("refers_to").alias("refers_to"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least 80% of the five-word shingles of any benchmark item."""
    return contamination_report(
        corpus_table(spark, data_dir, "documents"),
        corpus_table(spark, data_dir, "benchmark"),
    )
