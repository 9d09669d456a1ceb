"""Filter URLs with explicit rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.frames import broadcast_if_small, materialise_result
from remitlake.llm.trees import (
    Ensemble,
    sample_examples,
    feature_vector,
    fit_ensemble,
    matches_per_character,
)

# Hostname keywords that indicate gambling, drug, adult, advertising and piracy sites.
UNWANTED_WORDS = (
    *("casino", "bet", "bets", "betting", "poker", "slots", "lottery"),
    *("pills", "viagra", "cialis"),
    *("porn", "xxx", "escort"),
    *("ads", "adserver", "banners", "popup"),
    *("warez", "keygen", "torrent"),
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_URLS = 20


class Rule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The tree ensemble, materialised statistics per host `suffix`, and the default block rate for unseen suffixes."""

    ensemble: Ensemble
    suffixes: DataFrame
    block_rate: float


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: a `url` is `blocked` if its host has a keyword as a whole word.

    The keywords are not model features, so the trees generalise the label to hosts that only look similar.
    """
    host_words = F.split(_parse_url_parts()["host"], "[^a-z]+")
    return pages.select(
        "url", F.exists(host_words, lambda word: word.isin(*keywords)).alias("blocked")
    )


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 15,
    max_depth: int = 4,
) -> UrlModel:
    """Train a URL classifier on `url` and `blocked`, skipping rows where either is null.

    Suffix statistics use all valid rows, while the trees are fitted on at most `max_examples` distinct rows.
    With single-class data the model always predicts that class; with no rows it allows every URL.
    """
    valid_df = labelled_df.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    suffix_counts = valid_df.groupBy(_parse_url_parts()["suffix"].alias("suffix"))
    suffix_counts = materialise_result(
        suffix_counts.agg(F.count("*").alias("urls"), F.sum("label").alias("blocked")),
        "url-suffixes",
    )
    num_urls, num_blocked = suffix_counts.agg(F.sum("urls"), F.sum("blocked")).first()
    block_rate = num_blocked / num_urls if num_urls else 0.0
    suffix_stats = suffix_counts.select(
        "suffix",
        (F.col("urls") / (num_urls or 1)).alias("suffix_share"),
        (
            (F.col("blocked") + _PRIOR_URLS * block_rate)
            / (F.col("urls") + _PRIOR_URLS)
        ).alias("suffix_block_rate"),
    )
    examples = _with_features(
        sample_examples(valid_df.distinct(), max_examples), suffix_stats, block_rate
    )
    estimator = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=1,
        checkpointInterval=-1,
    )
    return UrlModel(fit_ensemble(estimator, examples), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, returning `page_id`, `host`, `path`, the matching `rule`, `verdict` and `score`.

    The longest matching rule takes precedence; ties go to the longer host, then to block rules. If no rule
    matches, URLs scoring at least `threshold` are blocked. The host follows the first "://" and includes any
    port. A null URL, or one without "://", has an empty host and path. Returns one row per input row, including
    duplicates and rows with a null id, so empty input produces empty output. Other columns are ignored.
    """
    scored_df = model.ensemble.score(
        _with_features(pages.select("page_id", "url"), model.suffixes, model.block_rate)
    )
    matched_rule = F.lit(None).cast("struct<name string, verdict string>")
    host = F.col("host")
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matched_rule = F.when(is_match, rule_struct).otherwise(matched_rule)
    verdict = F.coalesce(
        matched_rule["verdict"],
        F.when(F.col("score") >= threshold, "block").otherwise("allow"),
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "score",
    )


def _parse_url_parts() -> dict[str, Column]:
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    suffix = F.regexp_extract(host, r"\.([a-z][a-z0-9-]{1,23})\.?(?::\d*)?$", 1)
    return {"host": host, "path": path, "query": query, "suffix": suffix}


def _entropy(col_name: str) -> Column:
    """Return the Shannon entropy of a string column, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.try_divide(
            F.length(F.replace(col_name, character)), F.length(col_name)
        )
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(col_name, "")), F.lit(0.0), add_entropy_term
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    lengths = [F.length(part) for part in (url, host, path, query)]
    depths = [
        F.regexp_count(host, F.lit("[^.]+")),
        F.regexp_count(path, F.lit("[^/]+")),
    ]
    ratios = [
        matches_per_character(*pair)
        for pair in ((url, r"\d"), (host, r"\d"), (host, "[^a-z0-9.]"))
    ]
    param_counts = [
        F.regexp_count(query, F.lit("[^&;]+")),
        F.regexp_count(query, F.lit(r"=\d+(?:[&;]|$)")),
    ]
    suffix_features = [
        F.length("suffix"),
        F.col("suffix_share"),
        F.coalesce("suffix_block_rate", F.lit(block_rate)),
    ]
    features = feature_vector(
        [
            *lengths,
            *depths,
            *ratios,
            _entropy("url"),
            _entropy("host"),
            *param_counts,
            *suffix_features,
        ]
    )
    enriched_df = urls.withColumns(_parse_url_parts()).join(
        broadcast_if_small(suffix_stats), "suffix", "left"
    )
    return enriched_df.withColumn("features", features)
