"""Detect benchmark contamination in documents using a size-partitioned MinHash containment search.

A short item quoted in full by a long document has almost no Jaccard similarity with it, so
fixed-length signatures would not collide. As in LSH Ensemble (Zhu et al., 2016), the indexed
sets are therefore partitioned by size, and each partition's bounds determine its parameters:

- Items are partitioned by shingle count: up to 1, 2, 4, 8 and so on. An item's signature is its k smallest shingle
  hashes (bottom-k MinHash), with k slightly above the number of misses allowed for the partition's largest item.
- A document's signature for a partition contains its hashes up to the maximum in that partition's
  signatures. It therefore grows with the document, and is sparser for partitions of long items.
- A document is a candidate for an item unless it lacks more signature hashes than the misses allowed for the
  whole item. This avoids false negatives, and a single common phrase does not produce a candidate.

Candidates are verified against the actual shingles. Only built-in DataFrame functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    row_key,
    materialise,
    materialise_result,
)
from remitlake.sources.workspace import scratch_dir

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EXTRA_SIGNATURE_HASHES = 4


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where the document contains at least `percent` of the item's shingles.

    Words are lower-cased runs of letters and digits, so matching ignores case, spacing and punctuation.
    A shingle is `shingle_width` words; a shorter item is a single shingle and must match in full. Also returns
    the `containment` score, from 0 to 1.

    Null texts and texts without words never match. Null ids are treated like any other id. Rows that share an
    id are searched separately and produce one row with the maximum containment. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    leaks = _match_benchmark_items(documents, benchmark, shingle_width, percent)
    return leaks.groupBy("row.doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Summarise `find_leaks` by id for each document row: a `contaminated` flag, `n_items` and maximum `containment`."""
    leaks = find_leaks(documents, benchmark, shingle_width, percent).groupBy(
        F.col("doc_id").alias("leaking_id")
    )
    leaks = leaks.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    report = documents.select("doc_id").join(
        leaks, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    )
    report = report.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "containment",
    )
    return report.fillna(0, ["n_items", "containment"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, as defined by `find_leaks`. All columns are preserved."""
    leaks = broadcast_if_small(
        _match_benchmark_items(documents, benchmark, shingle_width, percent).select(
            "row"
        )
    )
    return documents.join(leaks, row_key(documents) == leaks["row"], "left_anti")


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, shingle_width: int, percent: int
) -> DataFrame:
    if shingle_width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    texts = repartition_if_small(
        documents.select(row_key(documents).alias("row"), "text")
    )
    with scratch_dir(documents.sparkSession, "containment") as scratch_path:
        items = materialise(
            _build_item_signatures(benchmark, shingle_width, percent),
            f"{scratch_path}/items",
        )
        distinct_items = materialise(
            items.drop("item_id").dropDuplicates(["item"]), f"{scratch_path}/distinct"
        )
        candidates = materialise(
            _find_candidates(texts, distinct_items, shingle_width),
            f"{scratch_path}/candidates",
        )
        verified = _verify_candidates(texts, candidates, distinct_items).join(
            items.select("item", "item_id"), "item"
        )
        return materialise_result(
            verified.select("row", "item_id", "containment"), "leaks"
        )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)


def _build_shingles(words_col: str, shingle_width: Column) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words_col) - shingle_width + 1, F.lit(1))
    )
    return F.transform(
        starts,
        lambda start: F.array_join(F.slice(words_col, start, shingle_width), " "),
    )


def _build_item_signatures(
    benchmark: DataFrame, shingle_width: int, percent: int
) -> DataFrame:
    """Compute each item's `shingles`, allowed number of missing shingles (`miss`), size `partition` and `signature`.

    Items with identical words share a digest, `item`, so they are searched for only once.
    """
    tokenized = benchmark.select("item_id", _words("text").alias("words")).filter(
        F.size("words") > 0
    )
    effective_width = F.least(F.size("words"), F.lit(shingle_width))
    shingled = tokenized.select(
        "item_id",
        F.unhex(F.md5(F.array_join("words", " "))).alias("item"),
        effective_width.alias("width"),
        F.array_distinct(_build_shingles("words", effective_width)).alias("shingles"),
    )

    def get_allowed_misses(n_shingles: Column) -> Column:
        return F.floor(n_shingles * (100 - percent) / 100).cast("int")

    partition = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    hashes = F.array_sort(
        F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    signature = F.slice(
        hashes, 1, get_allowed_misses(partition) + _EXTRA_SIGNATURE_HASHES
    )
    return shingled.withColumns(
        {
            "miss": get_allowed_misses(F.size("shingles")),
            "partition": partition,
            "signature": signature,
        }
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, shingle_width: int
) -> DataFrame:
    # Collects at most `shingle_width` + 32 rows: one per power of two, and one per item length shorter than a shingle.
    required_words = F.size("shingles") - F.col("miss") + F.col("width") - 1
    bounds = F.min(required_words).alias("least_words"), F.max(
        F.array_max("signature")
    ).alias("ceiling")
    partitions = items.groupBy("width", "partition").agg(*bounds).collect()

    tokenized = texts.select("row", _words("text").alias("words"))
    signatures = [
        _build_document_signatures(
            tokenized,
            effective_width,
            [
                partition
                for partition in partitions
                if partition.width == effective_width
            ],
        )
        for effective_width in sorted({partition.width for partition in partitions})
        or [shingle_width]
    ]
    required_collisions = (F.size("signature") - F.col("miss")).alias("needed")
    inverted_index = items.select(
        "item", "width", required_collisions, F.explode("signature").alias("hash")
    )
    collisions = reduce(DataFrame.union, signatures).join(
        broadcast_if_small(inverted_index), "hash"
    )
    collision_counts = collisions.groupBy("row", "item", "width", "needed").agg(
        F.count_distinct("hash").alias("collisions")
    )
    return collision_counts.filter("collisions >= needed").select(
        "row", "item", "width"
    )


def _build_document_signatures(
    tokenized: DataFrame, shingle_width: int, partitions: list
) -> DataFrame:
    """Return each document's signatures as (`row`, `hash`) pairs, for the partitions it is long enough to match."""
    null_long = F.lit(None).cast("long")
    max_hashes = [
        F.when(F.size("words") >= partition.least_words, partition.ceiling)
        for partition in partitions
    ]
    n_shingles = F.greatest(F.size("words") - shingle_width + 1, F.lit(0))
    word_cols = [f"word_{position}" for position in range(shingle_width)]
    ngrams = F.arrays_zip(
        *[
            F.slice("words", position + 1, n_shingles)
            for position in range(shingle_width)
        ]
    )
    shingles = tokenized.withColumn(
        "ceiling", F.greatest(null_long, null_long, *max_hashes)
    )
    shingles = shingles.select("row", "ceiling", F.inline(ngrams).alias(*word_cols))
    return (
        shingles.withColumn("hash", F.xxhash64(*word_cols))
        .filter("hash <= ceiling")
        .select("row", "hash")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Verify candidates by counting exact shingle matches. A document's shingles are reused across the items it quotes."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("row", "width").distinct()), "row"
    )
    shingle = F.explode(
        F.array_distinct(_build_shingles("words", F.col("width")))
    ).alias("shingle")
    document_shingles = candidate_texts.withColumn("words", _words("text")).select(
        "row", shingle
    )

    item_shingles = items.select(
        "item",
        "miss",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    item_hashes = broadcast_if_small(
        item_shingles.select(F.xxhash64("shingle").alias("hash"))
    )
    filtered_shingles = document_shingles.join(
        item_hashes, F.xxhash64("shingle") == F.col("hash"), "left_semi"
    )
    matches = candidates.join(item_shingles, "item").join(
        filtered_shingles, ["row", "shingle"], "left_semi"
    )
    verified = (
        matches.groupBy("row", "item", "miss", "size")
        .count()
        .filter("size - count <= miss")
    )
    return verified.select(
        "row", "item", (F.col("count") / F.col("size")).alias("containment")
    )
