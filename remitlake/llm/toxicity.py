"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

Abuse is aimed at some groups more than others, so a plain classifier learns that naming them is
toxic. Here each labelled sentence that names a group is paired with copies that name other groups,
and training is penalised for any change of score within a pair.

The model is a logistic regression on words and word stems. A pair's change of logit is then the
weights times the difference of its two feature vectors. That difference is given to the regression
with both labels, which adds log cosh(change / 2) to the loss.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitlake.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    offsets_to_row_indices,
    prepare_workers,
    slice_batches,
)
from remitlake.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    materialise,
    to_valid_utf8,
)
from remitlake.llm.words import Words, build_translation_table
from remitlake.sources.workspace import scratch_dir

# Words for groups of people. Each can stand in for any other of its line.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "nonbinary",
        "straight",
        "heterosexual",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "african",
        "european",
        "american",
        "mexican",
        "indian",
        "chinese",
        "arab",
    ),
    (
        "asians",
        "latinos",
        "africans",
        "europeans",
        "americans",
        "mexicans",
        "indians",
        "arabs",
        "immigrants",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

_ASCII_SEPARATOR_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]")
_STEM_BYTES = (5, 7)
# A feature's evidence is the G statistic of its uses against the label. One text counts for a few uses at most.
_MAX_TERM_FREQUENCY = 5
_LEAST_EVIDENCE, _FULL_EVIDENCE = 6.63, 60
_RIDGE_PENALTY = 0.1
_EXAMPLES_PER_TASK = 10_000
_TRAINING_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("weight", "double")
    .add("features", VectorUDT())
)

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the words and stems that count, their weights, and the logit of a text without any."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        rows, _, terms = _vectorise(texts, self.vocabulary, self.weights)
        logits = self.intercept + np.bincount(rows, terms, len(texts))
        return np.exp(-np.logaddexp(0, -logits))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    pairing: float = 4.0,
    identities: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 40_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Learn from the `text` of those documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_examples` labelled ids are drawn, by hash. `pairing` weighs a sentence's counterfactuals
    against one example, and 0 turns the penalty off. Null ids and labels are skipped. Copies of a text count
    once, and where labels disagree 1 wins. Without examples of both kinds, all texts get the smoothed share
    of toxic ones, which is 0.25 without any.
    """
    with scratch_dir(documents.sparkSession, "toxicity") as folder:
        examples = repartition_if_small(
            _sample_training_examples(documents, labels, max_examples, folder)
        )
        size = F.coalesce(F.length("text"), F.lit(0)) + 1
        figures = (
            F.count("*"),
            F.count_if(F.col("label") == 1),
            F.sum(size * F.col("label")) / F.sum(size),
        )
        total, toxic, toxic_share = examples.agg(*figures).first()
        if not 0 < toxic < total:
            return ToxicityModel(
                np.empty(0, np.int64),
                np.empty(0),
                math.log((toxic + 0.5) / (total - toxic + 1.5)),
            )

        _, identity_features, _ = _extract_feature_hashes(
            pa.array([" ".join(terms) for terms in identities], pa.string())
        )
        scaled = dict.fromkeys(identity_features.tolist(), 1.0) | _select_features(
            examples, toxic_share, max_features
        )
        vocabulary = np.fromiter(scaled, np.int64)
        scales = np.fromiter(scaled.values(), float)
        vectors = partial(_vectorise, vocabulary=vocabulary, scales=scales)
        rows = map_batches(
            examples,
            partial(
                _build_training_rows, vectors, len(scaled) + 1, identities, pairing
            ),
            _TRAINING_SCHEMA,
        )
        # Each step of the optimiser is a job, which the sparse rows keep busy only if a task has many.
        rows = materialise(rows, f"{folder}/rows").coalesce(
            math.ceil(total / _EXAMPLES_PER_TASK)
        )
        ridge = _RIDGE_PENALTY / rows.agg(F.sum("weight")).first()[0]
        fitted = LogisticRegression(
            weightCol="weight", regParam=ridge, standardization=False, maxIter=50
        ).fit(rows)
        return ToxicityModel(
            vocabulary, fitted.coefficients.toArray()[:-1] * scales, fitted.intercept
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Each row's `doc_id`, the `score` of its whole `text` from 0 to 1, and `predicted`: 1 from `threshold` on.

    A null text scores like an empty one. Each row gives one row, also if it is repeated or has no id, so an
    empty table gives none. Other columns are ignored.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    scored = texts.select("doc_id", _score(texts, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, for which `score_toxicity` predicts 0."""
    return documents.filter(_score(documents, model) < threshold)


def generate_counterfactuals(
    text: str, identities: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Each lower-cased sentence that names a group, with copies in which every such term moves on in its line."""
    places = {
        term: (terms, place) for terms in identities for place, term in enumerate(terms)
    }
    for sentence in _SENTENCE_END_PATTERN.split(text.lower()):
        pieces = re.split(r"(\W+)", sentence)
        named = {
            index: places[piece]
            for index, piece in enumerate(pieces)
            if piece in places
        }
        copies = []
        for step in range(
            1, max((len(terms) for terms, _ in named.values()), default=0)
        ):
            for index, (terms, place) in named.items():
                pieces[index] = terms[(place + step) % len(terms)]
            copies.append("".join(pieces))
        if copies:
            yield sentence, copies


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        parts = [
            model.scores(part["text"])
            for part in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    prepare_workers(documents.sparkSession)
    return toxicity(to_valid_utf8(documents["text"]))


def _extract_feature_hashes(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number and the hash of every word and stem, and the number of words in each text."""
    words = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        _ASCII_SEPARATOR_TABLE,
    )
    owners = offsets_to_row_indices(words.offsets)
    rows, features = [owners], [words.hashes()]
    for length in _STEM_BYTES:
        longer = np.flatnonzero(words.lengths > length)
        rows.append(owners[longer])
        features.append(~words.hashes(length)[longer])
    return (
        np.concatenate(rows),
        np.concatenate(features).view(np.int64),
        np.diff(words.offsets),
    )


def _vectorise(
    texts: pa.Array, vocabulary: np.ndarray, scales: np.ndarray
) -> SparseEntries:
    """The row, column and value that each occurrence adds to the texts' feature vectors.

    Values fall with the root of the length: a long text is neither condemned by chance hits nor diluted to nothing.
    """
    rows, features, lengths = _extract_feature_hashes(texts)
    columns = (
        pc.index_in(pa.array(features), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    known = np.flatnonzero(columns >= 0)
    rows, columns = rows[known], columns[known]
    return rows, columns, 10 * scales[columns] / np.sqrt(lengths[rows] + 20)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, folder: str
) -> DataFrame:
    usable = labels.select(
        "doc_id", F.col("toxic").cast("double").alias("label")
    ).filter("label IN (0, 1)")
    present = usable.join(documents.select("doc_id"), "doc_id", "left_semi")
    drawn = (
        present.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    drawn = broadcast_if_small(
        materialise(drawn.limit(max_examples), f"{folder}/labels")
    )
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text")).join(
        drawn, "doc_id"
    )
    return materialise(
        texts.groupBy("text").agg(F.max("label").alias("label")), f"{folder}/examples"
    )


def _count_features(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        rows, features, _ = _extract_feature_hashes(batch["text"])
        uses = pa.table({"feature": features, "row": rows}).group_by(
            ["feature", "row"], use_threads=False
        )
        uses = uses.aggregate([([], "count_all")])
        counted = np.minimum(uses["count_all"].to_numpy(), _MAX_TERM_FREQUENCY)
        toxic = counted * batch["label"].to_numpy()[uses["row"].to_numpy()]
        totals = pa.table(
            {"feature": uses["feature"], "uses": counted, "toxic": toxic}
        ).group_by("feature", False)
        yield from totals.aggregate(
            [("uses", "sum"), ("toxic", "sum"), ([], "count_all")]
        ).to_batches()


def _select_features(
    examples: DataFrame, toxic_share: float, max_features: int
) -> dict[int, float]:
    """The features with most evidence, each with a scale that makes the ridge favour it over chance ones."""
    counts = map_batches(
        examples,
        _count_features,
        "feature long, uses_sum long, toxic_sum double, count_all long",
    )
    totals = (
        counts.groupBy("feature")
        .sum(*counts.columns[1:])
        .toDF("feature", "uses", "toxic", "texts")
    )

    def surprise(seen: Column, share: float) -> Column:
        return F.when(
            seen > 0, 2 * seen * F.log(seen / (F.col("uses") * share))
        ).otherwise(0)

    evidence = surprise(F.col("toxic"), toxic_share) + surprise(
        F.col("uses") - F.col("toxic"), 1 - toxic_share
    )
    telling = totals.withColumn("evidence", evidence).filter(
        f"texts > 1 AND evidence >= {_LEAST_EVIDENCE}"
    )
    best = telling.orderBy(F.desc("evidence"), "feature").limit(max_features).collect()
    return {
        row.feature: math.sqrt(min(row.evidence, _FULL_EVIDENCE) / _LEAST_EVIDENCE)
        for row in best
    }


def _build_training_rows(
    vectors: Callable[[pa.Array], SparseEntries],
    size: int,
    identities: Sequence[Sequence[str]],
    pairing: float,
    batches: Batches,
) -> Batches:
    terms = "|".join(re.escape(term) for line in identities for term in line)
    for batch in slice_batches(batches):
        yield _to_training_batch(
            batch["label"].to_numpy(), 1.0, size, *vectors(batch["text"])
        )
        if pairing and terms:
            naming = pc.match_substring_regex(
                batch["text"], rf"(^|\PL)({terms})(\PL|$)", ignore_case=True
            )
            texts = batch["text"].filter(naming).to_pylist()
            pairs = [
                {"sentence": sentence, "copy": copy, "weight": pairing / len(copies)}
                for text in texts
                for sentence, copies in generate_counterfactuals(text, identities)
                for copy in copies
            ]
            for part in slice_batches([pa.RecordBatch.from_pylist(pairs)]):
                yield from _build_pair_rows(part, vectors, size)


def _build_pair_rows(
    pairs: pa.RecordBatch, vectors: Callable[[pa.Array], SparseEntries], size: int
) -> Batches:
    """Each pair's difference, in both directions and with both labels. An added last column cancels the intercept."""
    count = pairs.num_rows
    sides = [vectors(pairs[side]) for side in ("sentence", "copy")]
    marks = np.arange(count), np.full(count, size - 1), np.full(count, 10.0)
    for plus, (rows, columns, values) in (sides, sides[::-1]):
        cells = [
            np.concatenate(parts)
            for parts in zip(plus, (rows, columns, -values), marks)
        ]
        for label in (0.0, 1.0):
            yield _to_training_batch(
                np.full(count, label), pairs["weight"].to_numpy() / 4, size, *cells
            )


def _to_training_batch(
    labels: np.ndarray,
    weight: float | np.ndarray,
    size: int,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
) -> pa.RecordBatch:
    """A batch of `_ROWS`, whose sparse vectors are the sums of the given cells."""
    cells, which = np.unique(rows * size + columns, return_inverse=True)
    offsets = np.searchsorted(cells, np.arange(len(labels) + 1) * size)
    sparse = {
        "type": np.zeros(len(labels), np.int8),
        "size": np.full(len(labels), size, np.int32),
        "indices": to_list_array((cells % size).astype(np.int32), offsets),
        "values": to_list_array(np.bincount(which, values).astype(float), offsets),
    }
    vectors = pa.record_batch(sparse).to_struct_array()
    return pa.record_batch(
        {"label": labels, "weight": np.full(len(labels), weight), "features": vectors}
    )
