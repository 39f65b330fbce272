"""URL filtering: host and path rules take precedence, and gradient-boosted trees classify the remaining URLs."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from rayfold.llm.frames import join_skewed_lookup, sample_by_hash, materialize
from rayfold.runtime import partition_count_for_rows

ALLOW = "allow"
BLOCK = "block"

# Suffix statistics are computed out-of-fold so that a URL's own label never leaks into its features.
N_FOLDS = 5

# Pseudocount that smooths each suffix's block rate towards 0.5.
PRIOR_URLS = 4

_EXAMPLES_PER_TASK = 20_000


class Rule(NamedTuple):
    """An allow or block rule that matches a host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """Suffix statistics and a GBT model. With single-class training data, `constant` is used instead of the model."""

    suffix_counts: DataFrame
    trees: GBTClassificationModel | None
    constant: float = 0.0


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` to `/`, `?` or `#`; empty if null or missing `://`."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `page_id`, `url`, `host`, `path`, and longest matching `rule` with its `verdict`.

    `rule` and `verdict` are null if no rule matches. Ties go to the rule with the longer host, then to a block rule.
    """
    host, path = col("host"), col("path")
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == BLOCK,
        ),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(is_match, outcome).otherwise(best_match)
    parsed = pages.select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    return parsed.select(
        "*", best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's lexical features by name. A null URL is treated as empty, so all of its features are 0."""
    url = nvl(url, lit(""))
    host, path, query = (
        _extract_url_part(url, group_index) for group_index in (1, 2, 3)
    )

    def digit_ratio(text: Column) -> Column:
        return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "n_parameters": regexp_count(query, lit("[^?&]+")),
        "n_tracking_parameters": regexp_count(
            query, lit("[?&](utm_[a-z]+|ref|gclid|fbclid)=")
        ),
    }


def train_url_classifier(
    labelled: DataFrame,
    n_trees: int = 12,
    max_depth: int = 4,
    max_examples: int = 1_000_000,
) -> UrlClassifier:
    """Train a classifier on every `url` whose `verdict` is allow or block, ignoring other rows.

    Duplicates count once per occurrence. Suffix statistics use all labelled URLs, while the trees are fitted on a
    hash-based sample of about `max_examples` if there are more. Single-class data yields a classifier that always
    predicts that class, and empty data yields one that allows everything.
    """
    spark = labelled.sparkSession
    label = (col("verdict") == BLOCK).cast("int").alias("label")
    urls = materialize(
        labelled.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("url", label)
        .count(),
        "labelled-urls",
    )
    occurrences = urls.select(
        "label",
        "count",
        _assign_fold().alias("fold"),
        explode(array(*_suffix_hashes())).alias("suffix"),
    )

    def sum_out_of_fold(value: Column) -> Column:
        return array(
            *(
                F.sum(when(col("fold") != fold, value).otherwise(0))
                for fold in range(N_FOLDS)
            )
        )

    suffix_counts = occurrences.groupBy("suffix").agg(
        sum_out_of_fold(col("count")).alias("n_urls"),
        sum_out_of_fold(col("count") * col("label")).alias("n_blocked"),
    )
    suffix_counts = materialize(suffix_counts, "suffix-counts")

    examples = materialize(
        _add_features(
            sample_by_hash(urls, "url", urls.count(), max_examples), suffix_counts
        ),
        "examples",
    )
    n_examples, block_rate = examples.agg(count("*"), avg("label")).first()
    if block_rate in (None, 0, 1):
        return UrlClassifier(suffix_counts, None, block_rate or 0.0)
    partitioned = examples.repartitionById(
        partition_count_for_rows(spark, n_examples, _EXAMPLES_PER_TASK), F.hash("url")
    )
    vectors = partitioned.sortWithinPartitions("url", "label").withColumn(
        "features", array_to_vector("features")
    )
    gbt = GBTClassifier(
        weightCol="count", maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlClassifier(suffix_counts, gbt.fit(vectors))


def score_urls(pages: DataFrame, classifier: UrlClassifier) -> DataFrame:
    """Add `block_score`, the predicted probability that a row's `url` should be blocked."""
    if classifier.trees is None:
        return pages.withColumn("block_score", lit(classifier.constant))
    packed = pages.drop("block_score").select("url", struct("*").alias("page"))
    vectors = _add_features(packed, classifier.suffix_counts).withColumn(
        "features", array_to_vector("features")
    )
    return classifier.trees.transform(vectors).select(
        "page.*", vector_to_array("probability")[1].alias("block_score")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_score` for each row.

    If no rule matches, a URL is blocked only when its score is strictly above the threshold. A null URL is treated
    as empty. Rows with null or duplicate IDs are classified normally, and empty input gives empty output. URLs are
    never truncated, and extra columns are ignored regardless of their names.
    """
    scored = score_urls(apply_rules(pages, rules), classifier)
    verdict = nvl(
        "verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        nvl(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group_index
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character by summing n * log2(n) over the sorted characters' run lengths."""

    def n_log2_n(n: Column) -> Column:
        return n * log2(greatest(n, lit(1)))

    def accumulate(acc: Column, character: Column) -> Column:
        run_length = when(character == acc["character"], acc["run"] + 1).otherwise(1)
        total = acc["total"] + n_log2_n(run_length) - n_log2_n(run_length - 1)
        return struct(
            character.alias("character"), run_length.alias("run"), total.alias("total")
        )

    initial = struct(
        lit("").alias("character"), lit(0).alias("run"), lit(0.0).alias("total")
    )
    total = aggregate(
        sort_array(split(text, "")), initial, accumulate, lambda acc: acc["total"]
    )
    return (n_log2_n(length(text)) - total) / greatest(length(text), lit(1))


def _assign_fold() -> Column:
    return pmod(F.hash(nvl("url", lit(""))), lit(N_FOLDS))


def _suffix_hashes() -> list[Column]:
    """Return hashes of the host's last one, two and three labels, and of the path's file extension."""
    host = extract_host(col("url"))
    path = extract_path(col("url"))
    suffixes = [
        *(substring_index(host, ".", -n) for n in (1, 2, 3)),
        regexp_extract(path, r"\.\w{1,8}$", 0),
    ]
    return [
        xxhash64(lit(suffix_type), suffix)
        for suffix_type, suffix in enumerate(suffixes)
    ]


def _add_features(urls: DataFrame, suffix_counts: DataFrame) -> DataFrame:
    """Add `features`: each suffix's out-of-fold block rate and log frequency, followed by the lexical features."""
    df = urls.withColumn("features", array().cast("array<double>"))
    for suffix in _suffix_hashes():
        n_urls, n_blocked = (
            nvl(col(name)[_assign_fold()], lit(0)) for name in ("n_urls", "n_blocked")
        )
        suffix_features = array(
            (n_blocked + PRIOR_URLS / 2) / (n_urls + PRIOR_URLS),
            floor(log2(n_urls + 1)),
        )
        df = join_skewed_lookup(
            df.withColumn("suffix", suffix), suffix_counts, "suffix", "left"
        )
        df = df.select(
            *urls.columns, concat("features", suffix_features).alias("features")
        )
    return df.withColumn(
        "features", concat("features", array(*lexical_features(col("url")).values()))
    )
