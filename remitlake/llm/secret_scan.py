"""Secret scanning: high-recall regexes find candidate credentials, and a random forest filters out false positives.

The model's features are a candidate's length, character transitions, dictionary word coverage,
source path and surrounding words. It is trained on labelled findings, such as a team's triage
history or the output of `generate_starter_findings`.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from remitlake.llm.batches import Batches, map_batches, slice_batches
from remitlake.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    row_key,
    materialise_result,
    to_valid_utf8,
)
from remitlake.llm.trees import (
    Ensemble,
    sample_examples,
    feature_vector,
    fit_ensemble,
    matches_per_character,
)

# Common words in prose, identifiers and placeholders.
DICTIONARY = tuple("""
    about abstract access account address admin after and api application array auth base before buffer build cache
    change check class client code common config connection content context controller count create current data
    database default delete demo development document dummy element enter environment error event example factory
    fake field file filter first for form format from function get goes group handler here home image index info
    input insert instance interface internal international item key last library list listener load local manager
    message method model module name network new not null number object option order output page parameter password
    path placeholder private process product production project property provider public query read redacted replace
    request required resource response result sample secret server service session set settings source state static
    storage string system table test text the this time token type update user value version view with write your
    """.split())

# Context keywords that indicate a credential, a harmless identifier and a placeholder, respectively.
_CONTEXT_KEYWORD_PATTERNS = (
    "secret|token|password|passwd|pwd|passphrase|key|apikey|credentials?|auth|authorization|bearer",
    "sha|md|hash|digest|checksum|commit|revision|integrity|etag|id|uuid|guid|version|public|base|fingerprint",
    "example|sample|dummy|placeholder|fake|todo",
)
# Path patterns for tests and documentation, configuration files and generated files, respectively.
_PATH_PATTERNS = (
    r"test|example|sample|fixture|mock|docs?/|readme|\.md$",
    r"\.env|config|settings|secret|credential|\.(?:ya?ml|toml|ini|properties|pem)$",
    r"\.lock|lock\.json|\.sum$|\.min\.js|\.svg$|changelog",
)
_CHAR_TRANSITION_PATTERNS = (
    r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
    r"[a-z](?=[A-Z])",
    r"[A-Z](?=[A-Z])",
    r"[a-z](?=[a-z])",
    r"\d(?=\d)",
    r"(?i)[0-9a-f](?=[0-9a-f])",
    r"(?i)[aeiou](?=[a-z&&[^aeiou]])",
    r"[A-Za-z0-9](?=[_./-])",
    r"[^\w./+=-]",
    r"(.)(?=\1)",
)

# Overlapping candidates are prioritised by earliest start, then longest match, then the order listed here.
_CANDIDATE_PATTERNS = {
    "private_key": re.compile(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,}[A-Za-z0-9+/=])"
    ),
    "url_password": re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
    "assignment": re.compile(
        r"""[:=][ \t]{0,8}["'`]?(?!//)([^\x00-\x20"'`,;&\x7F-\U0010FFFF]{8,})"""
    ),
    "token": re.compile(r"(?<![\w+/-])([\w+/-]{20,}(?:\.[\w-]{20,})*={0,2})", re.ASCII),
}
_CONTEXT_CHARS = 48
_FINDING_SCHEMA = pa.schema(
    {
        "row": pa.struct({"doc_id": pa.int64(), "version": pa.int64()}),
        **dict.fromkeys(("path", "kind", "value", "before", "after"), pa.string()),
        **dict.fromkeys(("start", "end"), pa.int64()),
    }
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary it was trained with."""

    forest: Ensemble
    dictionary: Sequence[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a `score` column to findings that have `value`, `before`, `after` and `path` columns."""
        return self.forest.score(_with_features(findings, self.dictionary))


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 20_000,
    n_trees: int = 40,
) -> SecretModel:
    """Train a model on at most `max_examples` distinct rows of `value`, `before`, `after`, `path` and `is_secret`.

    Unlabelled rows are skipped, and null strings are treated as empty. With only one class, the model always
    predicts that class; with no rows, it never predicts a secret.
    """
    label = F.col("is_secret").cast("int").alias("label")
    labelled_df = (
        findings.select("value", "before", "after", "path", label)
        .dropna(subset="label")
        .distinct()
    )
    examples = _with_features(sample_examples(labelled_df, max_examples), dictionary)
    return SecretModel(
        fit_ensemble(
            RandomForestClassifier(numTrees=n_trees, maxDepth=10, seed=1), examples
        ),
        dictionary,
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each full `text` and return every candidate's `doc_id`, `kind`, `start`, `end`, `score` and `is_secret`.

    Offsets are zero-based and in code points. The raw value is omitted; use its `sha256` to find other occurrences.
    `path` optionally names the source path column. Null texts and empty input produce no candidates.
    Duplicate rows produce duplicate findings, null ids are kept, and other columns are ignored.
    """
    is_secret = (F.col("score") >= threshold).alias("is_secret")
    columns = (
        "row.doc_id",
        "kind",
        "start",
        "end",
        "score",
        is_secret,
        F.sha2("value", 256).alias("sha256"),
    )
    return model.score(_extract_candidates(documents, path)).select(*columns)


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    length: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects in `text` with `mask`, preserving all rows and columns.

    `length` optionally names a character count column, which is updated for redacted rows.
    """
    scored_df = materialise_result(
        model.score(_extract_candidates(documents, path)).select(
            "row", "start", "end", "score"
        ),
        "findings",
    )
    secrets = scored_df.where(F.col("score") >= threshold)
    spans = secrets.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    joined_df = documents.join(
        broadcast_if_small(spans, counted=secrets),
        row_key(documents) == spans["row"],
        "left",
    )

    text = to_valid_utf8(documents["text"])
    starts = F.array_prepend(spans["spans"]["end"], 0)
    ends = F.array_append(spans["spans"]["start"], F.length(text).cast("long"))
    masked = F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        mask,
    )
    updates = {"text": masked, length: F.length(masked)}

    def update_column(name: str) -> Column:
        original = documents[f"`{name}`"]
        return (
            F.when(spans["spans"].isNull(), original)
            .otherwise(updates[name])
            .alias(name)
            if name in updates
            else original
        )

    return joined_df.select(*map(update_column, documents.columns))


def find_candidates(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield `(start, end, kind)` for each candidate secret in `text`, in order and without overlaps."""
    spans = [
        (*match.span(1), kind)
        for kind, pattern in _CANDIDATE_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    last_end = 0
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > last_end:
            yield max(start, last_end), end, kind
            last_end = end


def _extract_candidates(documents: DataFrame, path: str | None) -> DataFrame:
    source_path = to_valid_utf8(
        F.col(path).cast("string") if path else F.lit("")
    ).alias("path")
    texts = documents.select(
        row_key(documents).alias("row"),
        source_path,
        to_valid_utf8("text").alias("text"),
    )
    return map_batches(
        repartition_if_small(texts), _scan_batches, from_arrow_schema(_FINDING_SCHEMA)
    )


def _scan_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        findings = (
            finding
            for document in batch.to_pylist()
            for finding in _iter_findings(**document)
        )
        while rows := list(islice(findings, 4096)):
            yield pa.RecordBatch.from_pylist(rows, _FINDING_SCHEMA)


def _iter_findings(row: dict, path: str | None, text: str | None) -> Iterator[dict]:
    for start, end, kind in find_candidates(text or ""):
        context = {
            "before": text[max(0, start - _CONTEXT_CHARS) : start],
            "after": text[end : end + _CONTEXT_CHARS],
        }
        yield {
            "row": row,
            "path": path,
            "kind": kind,
            "start": start,
            "end": end,
            "value": text[start:end],
            **context,
        }


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    transition_features = [
        matches_per_character(value, pattern) for pattern in _CHAR_TRANSITION_PATTERNS
    ]

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    coverage = 1 - F.try_divide(
        F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")),
        F.length(value),
    )
    path_features = [F.lower(path).rlike(pattern) for pattern in _PATH_PATTERNS]

    def normalise_context(context: Column) -> Column:
        return F.trim(
            F.lower(F.regexp_replace(context, r"\PL+|(?<=[a-z])(?=[A-Z])", " "))
        )

    context_features = [
        before.rlike(r"""[:=]\s*["'`]?$"""),
        before.rlike(r"""["'`]$"""),
        after.startswith("@"),
    ]
    for keywords in _CONTEXT_KEYWORD_PATTERNS:
        context_features += [
            normalise_context(before).rlike(rf"\b(?:{keywords})(?: \S+){{0,{gap}}}$")
            for gap in (0, 2)
        ]
        context_features += [
            normalise_context(after).rlike(rf"^(?:\S+ ){{0,2}}(?:{keywords})\b")
        ]
    features = (
        F.length(value),
        *transition_features,
        coverage,
        *path_features,
        *context_features,
    )
    return findings.withColumn("features", feature_vector(features))
