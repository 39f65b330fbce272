"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998), implemented as joins of count tables.

The model is a regular DataFrame partitioned by context and is never collected. It operates on bytes, so it covers
any script without a vocabulary, and no grouping or join key has more than 256 rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    count_if,
    element_at,
    least,
    lit,
    map_from_entries,
    map_values,
    nvl,
    shiftright,
    sort_array,
    struct,
    transform_values,
    try_divide,
    when,
)

from rayfold.llm.byte_grams import N_SYMBOLS, explode_suffixes, suffix
from rayfold.llm.frames import broadcast_if_small, materialize

# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


def estimate_model(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the model from the `count` of each `lang` and `gram` of `order` bytes.

    Returns one row per `lang` and `context` of any length. `shares` maps each n-gram that extends the context to
    its discounted relative frequency, and `backoff` is the probability mass reserved for the next shorter context.
    """
    higher_order = (
        explode_suffixes(counts.select("lang", "gram"), order)
        .filter("length > 1")
        .distinct()
    )
    length = col("length") - 1
    continuations = higher_order.groupBy(
        "lang", suffix(col("gram"), length).alias("gram"), length.alias("length")
    ).count()
    counts = materialize(
        counts.withColumn("length", lit(order)).unionByName(continuations),
        "adjusted-counts",
    )

    discounts = materialize(
        counts.groupBy("lang", "length").agg(_estimate_discounts().alias("discounts")),
        "discounts",
    )
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    by_context = counts.join(broadcast_if_small(discounts), ["lang", "length"]).groupBy(
        "lang", _ngram_context()
    )
    context_stats = by_context.agg(
        F.sum("count").alias("total"),
        map_from_entries(
            sort_array(collect_list(struct("gram", col("count") - discount)))
        ).alias("kept"),
    )
    discounted_probs = transform_values("kept", lambda _, count: count / col("total"))
    backoff = aggregate(
        map_values("kept"), col("total").cast("double"), lambda acc, count: acc - count
    )
    return context_stats.select(
        "lang",
        "context",
        discounted_probs.alias("shares"),
        (backoff / col("total")).alias("backoff"),
    )


def compute_ngram_probabilities(
    ngrams: DataFrame, model: DataFrame, order: int
) -> DataFrame:
    """Compute the conditional `probability` of the last byte of each distinct `lang` and `gram` of `order` bytes.

    Each distinct suffix is joined to its context once, then interpolated from the lowest order up, starting from a
    uniform distribution over bytes. Contexts missing from the model have a backoff weight of 1.
    """
    suffixes = (
        explode_suffixes(ngrams.select("lang", "gram"), order)
        .distinct()
        .select("*", _ngram_context())
    )
    discounted_prob = nvl(col("shares")[col("gram")], lit(0.0)).alias("share")
    terms = suffixes.join(model, ["lang", "context"], "left").fillna({"backoff": 1.0})
    terms = materialize(
        terms.select("lang", "gram", "length", discounted_prob, "backoff"), "terms"
    )

    probability = (col("share") + col("backoff") * col("shorter")).alias("probability")
    interpolated = (
        terms.filter("length = 1")
        .withColumn("shorter", lit(1 / N_SYMBOLS))
        .select("lang", "gram", probability)
    )
    for length in range(2, order + 1):
        higher_order = terms.filter(col("length") == length).withColumn(
            "suffix", suffix(col("gram"), length - 1)
        )
        interpolated = higher_order.join(
            interpolated.toDF("lang", "suffix", "shorter"), ["lang", "suffix"]
        )
        interpolated = interpolated.select("lang", "gram", probability)
    return interpolated


def _ngram_context() -> Column:
    return shiftright("gram", 8).alias("context")


def _estimate_discounts() -> Column:
    """Estimate the three discounts from the counts of counts for 1 to 4."""
    n = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    base = try_divide(n[1], n[1] + 2 * n[2])
    estimates = array(
        *(
            count - (count + 1) * base * try_divide(n[count + 1], n[count])
            for count in (1, 2, 3)
        )
    )
    is_valid = (least(*n.values()) > 0) & (array_min(estimates) > 0)
    return when(is_valid, estimates).otherwise(lit(FALLBACK_DISCOUNTS))
