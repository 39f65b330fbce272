"""Full-batch training of linear heads: every update uses the exact gradient over all examples.

Examples are joined once and cached as packed matrices. Each pass is a single Spark job that returns
model-sized sums and can be shared by any number of heads and label policies.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rayfold.defaults import LEARNING_RATE, N_FEATURES
from rayfold.functions.labels import pack_labels
from rayfold.kernels.adam import Adam
from rayfold.kernels.arrays import rebatch, to_matrix
from rayfold.kernels.metrics import cross_entropy, sigmoid
from rayfold.operators.heads import load_heads, usable_features
from rayfold.operators.history import DivergenceError
from rayfold.operators.joins import skew_join
from rayfold.operators.labels import DEFAULT_POLICY, LabelPolicy, per_label_policy
from rayfold.operators.sums import cached, sum_over_partitions
from rayfold.runtime import map_in_arrow, create_local_df
from rayfold.schema import FINDINGS, N_FINDINGS

_ROWS_PER_BLOCK = 2048


class ExampleBlocks(NamedTuple):
    """A cached DataFrame with one block of examples per row, and its partition count."""

    rows: DataFrame
    n_partitions: int


class GradientResult(NamedTuple):
    """The result of one pass for a stack of heads: each head's `gradient` and, optionally, its `loss` per finding."""

    n_examples: int
    gradient: np.ndarray
    loss: np.ndarray | None = None


def build_training_examples(
    manifest: DataFrame,
    features: DataFrame,
    policy: LabelPolicy | None = DEFAULT_POLICY,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return the manifest rows that have usable `features` and `labels` that a policy can map to targets in [0, 1].

    Every policy selects the same rows. If `policy` is None, the raw labels are returned.
    """
    valid_rows = manifest.filter(
        " AND ".join(
            f"({name} BETWEEN 0 AND 1 OR {name} = -1) IS NOT FALSE" for name in FINDINGS
        )
    )
    if policy:
        valid_rows = per_label_policy(valid_rows, policy)
    valid_rows = valid_rows.select("image_path", pack_labels("double").alias("labels"))
    valid_features = usable_features(features, n_features)
    return skew_join(
        valid_rows,
        valid_features,
        "image_path",
        rows_per_task=_ROWS_PER_BLOCK,
        keys_from=manifest,
    )


@contextmanager
def cached_blocks(examples: DataFrame) -> Iterator[ExampleBlocks]:
    """Cache the examples as binary blocks that load into NumPy without per-row overhead."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _ROWS_PER_BLOCK):
            yield pa.record_batch(
                {
                    name: [to_matrix(block[name]).tobytes()]
                    for name in ("features", "labels")
                }
            )

    vectors = examples.select(
        col("features").cast("array<float>"), col("labels").cast("array<double>")
    )
    with cached(
        map_in_arrow(vectors, pack_blocks, "features binary, labels binary")
    ) as blocks_df:
        yield ExampleBlocks(blocks_df, blocks_df.rdd.getNumPartitions())


def _average_over_blocks(
    blocks: ExampleBlocks,
    block_fn: Callable[[np.ndarray, np.ndarray], Iterable],
    result_size: int,
) -> tuple | None:
    """Return the example count and the means of `block_fn(inputs, labels)`; inputs end in a bias column of ones."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for features, labels in zip(batch["features"], batch["labels"]):
                labels = np.frombuffer(labels.as_buffer(), np.float64).reshape(
                    -1, N_FINDINGS
                )
                features = np.frombuffer(features.as_buffer(), np.float32).reshape(
                    len(labels), -1
                )
                yield len(labels), *block_fn(
                    np.column_stack([features, np.ones(len(labels))]), labels.T
                )

    totals = sum_over_partitions(
        blocks.rows, blocks.n_partitions, compute_partial_sums, result_size
    )
    if totals is None:
        return None
    n_examples, *sums = totals
    return int(n_examples), *(total / n_examples for total in sums)


def compute_gradients(
    blocks: ExampleBlocks,
    heads: np.ndarray,
    policies: Sequence[LabelPolicy] = (),
    with_loss: bool = False,
) -> GradientResult | None:
    """Compute gradients for a (head, finding, weight) array in one pass, or return None if there are no examples.

    For examples with raw labels, `policies` gives one policy per head. The loss is optional because its logarithms
    cost as much as the rest of the pass; a NaN loss is also detectable from the gradient.
    """
    blank_values = np.array([policy.blank_values for policy in policies])[..., None]
    uncertain_values = np.array([policy.uncertain_values for policy in policies])[
        ..., None
    ]

    def compute_block_sums(
        inputs: np.ndarray, labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        targets = (
            np.where(
                np.isnan(labels),
                blank_values,
                np.where(labels == -1, uncertain_values, labels),
            )
            if policies
            else labels
        )
        scores = sigmoid(heads @ inputs.T)
        yield (scores - targets) @ inputs / N_FINDINGS
        if with_loss:
            yield cross_entropy(targets, scores).sum(axis=-1)

    means = _average_over_blocks(blocks, compute_block_sums, heads.size)
    if means is None:
        return None
    result = GradientResult(*means)
    if np.isnan(result.gradient).any():
        raise DivergenceError("the training loss is NaN")
    return result


def run_gradient_descent(
    blocks: ExampleBlocks,
    state: Adam,
    learning_rate: float | np.ndarray = LEARNING_RATE,
    weight_decay: float | np.ndarray = 0.0,
    *,
    policies: Sequence[LabelPolicy] = (),
    with_loss: bool = False,
) -> Iterator[tuple[GradientResult, Adam]]:
    """Run one Adam update per epoch indefinitely, yielding the pre-update gradient result and the updated state."""
    while result := compute_gradients(blocks, state.values, policies, with_loss):
        state = state.update(result.gradient, learning_rate, weight_decay)
        yield result, state


def train_head_step(
    examples: DataFrame,
    saved_heads: DataFrame,
    learning_rate: float = LEARNING_RATE,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return the exact gradient of every parameter of each saved head, and its value after the first Adam step."""
    heads = load_heads(saved_heads, n_features)
    rows = []
    stacked_heads = np.array(list(heads.values())).reshape(
        -1, N_FINDINGS, n_features + 1
    )
    with cached_blocks(examples) as blocks:
        result = compute_gradients(blocks, stacked_heads)
    if result:
        run_ids = list(heads)
        updated_heads = (
            Adam.start(stacked_heads).update(result.gradient, learning_rate).values
        )
        rows = [
            (
                run_ids[head],
                FINDINGS[finding],
                weight,
                result.n_examples,
                gradient,
                updated_heads[head, finding, weight],
            )
            for (head, finding, weight), gradient in np.ndenumerate(result.gradient)
        ]
    schema = "run_id bigint, finding string, weight_no int, n_examples bigint, gradient double, new_value double"
    return create_local_df(examples.sparkSession, rows, schema)


def fit_to_optimum(
    examples: DataFrame,
    weight_decay: float = 0.001,
    *,
    n_features: int = N_FEATURES,
    tolerance: float = 1e-7,
    max_iterations: int = 100,
) -> DataFrame:
    """Fit an L2-regularized logistic regression for each finding using Newton's method.

    The objective is the mean cross-entropy plus `weight_decay` / 2 times the sum of squared parameters. It converges
    in a few passes, each shared by all findings. If a step increases a finding's objective, it is halved and retried.
    Fitting stops once every finding's expected relative improvement is at most `tolerance`.
    """
    if not weight_decay > 0:
        raise ValueError("without weight decay the minimum need not exist")
    best_params = np.zeros((N_FINDINGS, n_features + 1))
    step = np.zeros_like(best_params)
    objective = np.full(N_FINDINGS, np.inf)
    expected_decrease = np.full(N_FINDINGS, np.inf)
    schema = "finding string, n_examples bigint, objective double, weights array<double>, bias double, n_iterations int"
    with cached_blocks(examples) as blocks:
        for iteration in range(1, max_iterations + 1):
            trial_params = best_params - step
            means = _average_over_blocks(
                blocks,
                partial(_compute_loss_derivatives, trial_params),
                trial_params.size * (n_features + 2),
            )
            if means is None:
                return create_local_df(examples.sparkSession, [], schema)
            n_examples, loss, gradient, hessian = means
            trial_objective = loss + weight_decay / 2 * (trial_params**2).sum(axis=1)
            gradient = gradient + weight_decay * trial_params
            newton_step = np.linalg.solve(
                hessian + weight_decay * np.eye(n_features + 1), gradient[..., None]
            )[..., 0]

            accepted = trial_objective <= objective
            best_params[accepted], objective[accepted] = (
                trial_params[accepted],
                trial_objective[accepted],
            )
            expected_decrease[accepted] = (gradient * newton_step).sum(axis=1)[
                accepted
            ] / 2
            step = np.where(accepted[:, None], newton_step, step / 2)
            if (expected_decrease <= tolerance * objective).all():
                solutions = zip(FINDINGS, objective.tolist(), best_params.tolist())
                rows = [
                    (name, n_examples, value, params[:-1], params[-1], iteration)
                    for name, value, params in solutions
                ]
                return create_local_df(examples.sparkSession, rows, schema)
    raise DivergenceError(f"the fit has not converged after {max_iterations} passes")


def _compute_loss_derivatives(
    head: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each finding's loss, gradient and Hessian, summed over a block."""
    logits = head @ inputs.T
    scores = sigmoid(logits)
    weighted_inputs = (
        inputs * sqrt_weights[:, None]
        for sqrt_weights in np.sqrt(scores * (1 - scores))
    )
    loss = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
    return (
        loss,
        (scores - targets) @ inputs,
        np.array([matrix.T @ matrix for matrix in weighted_inputs]),
    )
