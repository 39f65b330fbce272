"""Sample a corpus to match target proportions of source, language and topic jointly, entirely in Spark SQL.

Token counts are aggregated into (source, language, topic) cells. Iterative proportional fitting (raking; Deming and
Stephan 1940) adjusts each cell's sampling rate until the expected token counts match all three sets of marginals,
with rates capped at 1. Each document is then sampled without replacement using its cell's probability.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, count, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    create_map,
    greatest,
    least,
    lit,
    lower,
    md5,
    nvl,
    nvl2,
    regexp_extract_all,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from rayfold.functions.draws import make_random_key, uniform
from rayfold.llm.documents import sanitized_text
from rayfold.llm.frames import (
    join_skewed_lookup,
    is_broadcastable,
    filter_most_frequent,
    materialize,
)
from rayfold.llm.topics import classify_topic

DIMENSIONS = ("source", "lang", "topic")

# If the cell table is too large to broadcast, broadcast only this many cells, those with the most documents.
MAX_HOT_CELLS = 20_000

_CALIBRATION_COLUMNS = ("probability", "misfit")
_SWEEPS_PER_CHECK = 4

# With conflicting targets, stop once no probability changes by more than this fraction of the tolerance.
_STALL_THRESHOLD = 0.1

# Rate assigned to cells that must be included in full, regardless of the other dimensions' targets.
_MAX_RATE = 1e9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target composition of the sample.

    Each dimension's target is either a mapping from value to weight, where `None` matches null and omitted values
    get zero weight, or an exponent: each value is then weighted by its token count raised to that power, so 1 keeps
    the corpus proportions and 0 makes them uniform. A value with too few tokens for its quota is included in full,
    and the shortfall is distributed proportionally over the others. `token_share` is the sample size as a fraction of
    the eligible tokens. Raking runs until it meets `tolerance` or stalls, with no limit unless `max_sweeps` is set.
    """

    source: Mapping[str | None, float] | float = 0.5
    lang: Mapping[str | None, float] | float = 0.7
    topic: Mapping[str | None, float] | float = 0.9
    token_share: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError(
                f"the token share must lie in (0, 1], not {self.token_share}"
            )
        if self.max_sweeps is None and not self.tolerance > 0:
            raise ValueError(
                f"raking without a limit of sweeps needs a positive tolerance, not {self.tolerance}"
            )


def profile_documents(
    docs: DataFrame, *passthrough_cols: Column | str, seed: int = 0
) -> DataFrame:
    """Return `passthrough_cols` plus each row's `source`, `lang`, `topic`, `n_tokens` and uniform random `draw`.

    Tokens are runs of letters and digits, so null and empty texts have none. `draw` is a hash of the seed, id and
    text, so it is identical for duplicate rows and stable across task retries. Callers with better topics or token
    counts can pass a DataFrame with these columns directly to `sample_mixture`.
    """
    words = regexp_extract_all(lower(sanitized_text()), lit(r"[\p{L}\p{N}]+"), 0)
    return docs.select(
        *passthrough_cols,
        col("source").cast("string"),
        col("lang").cast("string"),
        classify_topic(words).alias("topic"),
        size(words).cast("bigint").alias("n_tokens"),
        uniform(make_random_key(seed, "doc_id", "text"), "mixture").alias("draw"),
    )


def calibrate_sampling_rates(
    profiles: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return one row per cell with its dimensions, `n_documents`, `tokens`, sampling `probability` and `misfit`.

    `misfit` is the largest relative error between any of the cell's marginals and its target. If the probabilities
    stall or `max_sweeps` is reached before convergence, it stays above the tolerance and a warning is logged. Stalls
    occur when the targets conflict or are barely feasible. Sources then fit best because they are raked last.
    """
    cell_totals = profiles.groupBy(*DIMENSIONS).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_documents")
    )
    cells = materialize(cell_totals, "cells")
    marginals = _MarginalSums(is_broadcastable(cells))
    cells = _add_marginal_targets(marginals.gather(cells), mixture, marginals)
    for n_sweeps in count(_SWEEPS_PER_CHECK, _SWEEPS_PER_CHECK):
        cells = cells.withColumn("earlier", _sampling_probability())
        for dimension in DIMENSIONS[::-1] * _SWEEPS_PER_CHECK:
            factor = nvl(try_divide(f"{dimension}_target", "expected"), lit(0.0))
            cells = marginals.add(
                cells, dimension, "expected", col("tokens") * _sampling_probability()
            )
            cells = cells.withColumn(
                "rate", least(col("rate") * factor, lit(_MAX_RATE))
            )
        cells = marginals.settle(_add_marginal_error(cells, marginals))
        max_error, max_delta = cells.agg(
            F.max("misfit"), F.max(F.abs(_sampling_probability() - col("earlier")))
        ).first()
        if max_error is None or max_error <= mixture.tolerance:
            break
        reached_max_sweeps = (
            mixture.max_sweeps is not None and n_sweeps >= mixture.max_sweeps
        )
        if max_delta <= mixture.tolerance * _STALL_THRESHOLD or reached_max_sweeps:
            _log.warning(
                "the mixture misses a target by a share of %.3g after %d sweeps",
                max_error,
                n_sweeps,
            )
            break
    return cells.select(
        *DIMENSIONS,
        "n_documents",
        "tokens",
        _sampling_probability().alias("probability"),
        "misfit",
    )


def sample_mixture(profiles: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Add the cell's `probability` and `misfit`, and a `selected` flag, to each row from `profile_documents`.

    A null source or language is treated as a regular value. A document with no tokens gets its cell's probability,
    which is 0 if its source, language or topic has no tokens at all. Empty input produces empty output.
    """
    cell_key = md5(to_json(struct(*DIMENSIONS)))
    cells = calibrate_sampling_rates(profiles, mixture).select(
        cell_key.alias("cell"), "n_documents", *_CALIBRATION_COLUMNS
    )
    joined = _join_cells(
        profiles.drop(*_CALIBRATION_COLUMNS).withColumn("cell", cell_key), cells
    ).drop("cell")
    return joined.withColumn("selected", col("draw") < col("probability"))


def mix_documents(
    docs: DataFrame, mixture: Mixture = Mixture(), seed: int = 0
) -> DataFrame:
    """Return the input rows selected by `sample_mixture`. Texts are scanned twice rather than shuffled.

    All columns are preserved, even those named like profile columns. Long texts are weighted by their full token count.
    """
    profiles = profile_documents(docs, struct("*").alias("document"), seed=seed)
    return sample_mixture(profiles, mixture).filter("selected").select("document.*")


@dataclass(frozen=True)
class _MarginalSums:
    """Computes marginal sums over cells. Small cell tables are raked without shuffles, with identical results."""

    cells_are_few: bool

    def gather(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.cells_are_few else cells

    def settle(self, cells: DataFrame) -> DataFrame:
        return self.gather(materialize(cells, "cells"))

    def add(
        self, cells: DataFrame, dimension: str, output_col: str, value: Column
    ) -> DataFrame:
        """Add `output_col`, the sum of `value` over all cells with the same value of `dimension`."""
        if self.cells_are_few:
            return cells.withColumn(
                output_col, F.sum(value).over(Window.partitionBy(dimension))
            )
        cells = self.settle(cells).withColumn("level", struct(dimension))
        sums = materialize(
            cells.groupBy("level").agg(F.sum(value).alias(output_col)), "marginals"
        )
        return join_skewed_lookup(cells.drop(output_col), sums, "level").drop("level")


def _join_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `probability` and `misfit`. Rows matched by broadcast get a salted key to avoid skew in any shuffle join."""
    if is_broadcastable(cells):
        return df.join(broadcast(cells.drop("n_documents")), "cell", "left")
    hot_cells = filter_most_frequent(cells, col("n_documents"), MAX_HOT_CELLS)
    hot_cells = hot_cells.select("cell", struct(*_CALIBRATION_COLUMNS).alias("if_hot"))
    salted_key = nvl2("if_hot", col("draw").cast("string"), "cell")
    df = df.join(broadcast(hot_cells), "cell", "left").withColumn("cell", salted_key)
    joined = df.join(cells.drop("n_documents"), "cell", "left")
    return joined.withColumns(
        {name: nvl(f"if_hot.{name}", name) for name in _CALIBRATION_COLUMNS}
    ).drop("if_hot")


def _sampling_probability() -> Column:
    return least("rate", lit(1.0))


def _lookup_weight(dimension: str, weights: Mapping[str | None, float]) -> Column:
    map_entries = [
        (lit(value), lit(float(weight)))
        for value, weight in weights.items()
        if value is not None
    ]
    weight_map = create_map(*chain.from_iterable(map_entries)).cast(
        "map<string, double>"
    )
    return nvl2(
        dimension,
        nvl(weight_map[col(dimension)], lit(0.0)),
        lit(float(weights.get(None, 0))),
    )


def _add_marginal_targets(
    cells: DataFrame, mixture: Mixture, marginals: _MarginalSums
) -> DataFrame:
    """Add the target token count for each of a cell's three marginals, and the initial sampling `rate`."""
    targets = {dimension: getattr(mixture, dimension) for dimension in DIMENSIONS}
    explicit_weights = {
        name: _lookup_weight(name, target)
        for name, target in targets.items()
        if isinstance(target, Mapping)
    }
    is_eligible = array_min(array(lit(1.0), *explicit_weights.values())) > 0
    for name, target in targets.items():
        cells = marginals.add(
            cells, name, f"{name}_supply", when(is_eligible, col("tokens")).otherwise(0)
        )
        weight = (
            explicit_weights[name]
            if name in explicit_weights
            else F.pow(f"{name}_supply", lit(float(target)))
        )
        cells = cells.withColumn(f"{name}_weight", weight)
    cells = marginals.settle(cells).withColumn(
        "rate", when(is_eligible, mixture.token_share).otherwise(0.0)
    )

    for name, scale in _solve_tokens_per_weight(
        cells.filter("rate > 0 AND tokens > 0"), mixture.token_share
    ).items():
        supply = col(f"{name}_supply")
        quota = col(f"{name}_weight") * scale
        rate = when(is_eligible & (quota >= supply * (1 - 1e-12)), _MAX_RATE).otherwise(
            col("rate")
        )
        cells = cells.withColumns(
            {f"{name}_target": least(supply, quota), "rate": rate}
        )
    return cells.select(
        *DIMENSIONS,
        "n_documents",
        "tokens",
        "rate",
        *(f"{name}_target" for name in DIMENSIONS),
    )


def _solve_tokens_per_weight(cells: DataFrame, token_share: float) -> dict[str, float]:
    """Solve each dimension for the tokens per unit weight that fill the sample, capping each value at its supply.

    Uses water-filling: values exhausted at the current scale are capped and the remaining token budget is split
    among the others, which increases the scale. This repeats until no additional value is exhausted.
    """

    def compute_next_scale(dimension: str, scale: float) -> Column:
        supply = col(f"{dimension}_supply")
        weight = col(f"{dimension}_weight")
        tokens = col("tokens")
        is_exhausted = supply <= weight * scale
        remaining_tokens = F.sum(tokens) * token_share - F.sum(
            when(is_exhausted, tokens).otherwise(0)
        )
        remaining_weight = F.sum(when(~is_exhausted, weight * tokens / supply))
        return greatest(remaining_tokens / remaining_weight, lit(scale)).alias(
            dimension
        )

    scales = dict.fromkeys(DIMENSIONS, 0.0)
    while True:
        prev_scales, scales = (
            scales,
            cells.agg(*starmap(compute_next_scale, scales.items())).first().asDict(),
        )
        if all(
            math.isclose(prev_scales[name], scales[name], rel_tol=1e-12)
            for name in DIMENSIONS
        ):
            return scales


def _add_marginal_error(cells: DataFrame, marginals: _MarginalSums) -> DataFrame:
    cells = cells.withColumn("misfit", lit(0.0))
    for dimension in DIMENSIONS:
        cells = marginals.add(
            cells, dimension, "expected", col("tokens") * _sampling_probability()
        )
        relative_error = F.abs(try_divide("expected", f"{dimension}_target") - 1)
        cells = cells.withColumn("misfit", greatest("misfit", relative_error))
    return cells
