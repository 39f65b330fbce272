"""Jobs that fit linear heads with one full-batch update per epoch: single runs, resumable runs and sweeps."""

from collections.abc import Mapping, Sequence
from itertools import islice, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rayfold.defaults import EPOCHS, LEARNING_RATE, N_FEATURES
from rayfold.functions.scores import COMPARISON_DECIMALS, macro_auc
from rayfold.kernels.adam import Adam
from rayfold.operators.fitting import (
    cached_blocks,
    run_gradient_descent,
    compute_gradients,
    build_training_examples,
)
from rayfold.operators.heads import held_out_examples
from rayfold.operators.labels import LabelPolicy
from rayfold.operators.models import LinearHead, score_rows
from rayfold.operators.splits import DEFAULT_PREPARATION, Preparation, has_patient
from rayfold.operators.tallies import compute_bounded_group_stats
from rayfold.plans.evaluation import write_test_report
from rayfold.runtime import run_concurrently, create_local_df
from rayfold.schema import FINDINGS, N_FINDINGS
from rayfold.sources.checkpoints import Checkpoints
from rayfold.sources.heads import checkpoint_head
from rayfold.sources.tables import materialize_table
from rayfold.sources.versions import record_job_start


def _init_optimizer(n_heads: int, n_features: int) -> Adam:
    return Adam.start(np.zeros((n_heads, N_FINDINGS, n_features + 1)))


def fit_head(
    examples: DataFrame,
    output_dir: str,
    epochs: int = EPOCHS,
    rate: float = LEARNING_RATE,
    *,
    run_id: int = 0,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit a zero-initialized head and save it to `head`.

    Returns the reloaded head with an `n_examples` column, or an empty DataFrame if there are no examples.
    """
    heads, n_examples = {}, 0
    with cached_blocks(examples) as blocks:
        for grad_result, state in islice(
            run_gradient_descent(blocks, _init_optimizer(1, n_features), rate), epochs
        ):
            heads = {run_id: state.values[0]}
            n_examples = grad_result.n_examples
    head_df = checkpoint_head(examples.sparkSession, heads, f"{output_dir}/head")
    return head_df.withColumn("n_examples", lit(n_examples).cast("bigint"))


def fit_with_checkpoints(
    examples: DataFrame,
    output_dir: str,
    epochs: int = EPOCHS,
    rate: float = LEARNING_RATE,
    *,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit a head for `epochs` total epochs, resuming from the last complete checkpoint, and return the history.

    The result matches an uninterrupted run. `attempt` identifies the job attempt that ran each epoch.
    """
    spark = examples.sparkSession
    attempt = record_job_start(
        spark, output_dir, {"rate": rate, "n_features": n_features}
    )
    checkpoints = Checkpoints(spark, output_dir)
    completed_epochs = checkpoints.read()
    initial_state = (
        completed_epochs[-1][0] if completed_epochs else _init_optimizer(1, n_features)
    )
    history = [epoch_metrics for _, epoch_metrics in completed_epochs]
    with cached_blocks(examples) as blocks:
        steps = run_gradient_descent(blocks, initial_state, rate, with_loss=True)
        for epoch_no, (grad_result, state) in zip(
            range(len(completed_epochs), epochs), steps
        ):
            history.append(
                (
                    epoch_no,
                    attempt,
                    grad_result.n_examples,
                    grad_result.loss.mean(),
                    np.linalg.norm(state.values),
                )
            )
            checkpoints.append(state, history[-1])
    schema = "epoch_no int, attempt int, n_examples bigint, train_loss double, weight_norm double"
    return create_local_df(spark, history, schema)


def sweep_policies(
    train: DataFrame,
    test: DataFrame,
    features: DataFrame,
    policies: Mapping[str, LabelPolicy],
    output_dir: str,
    epochs: int = EPOCHS,
    rate: float = 0.1,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit a head per label policy, save them to `heads`, and return test metrics per policy and finding.

    The examples are cached once with their raw labels, and all policies share each pass over them. The
    default learning rate is high because there are few updates.
    """
    spark = train.sparkSession
    id_column = "policy_name string"
    heads, losses = {}, []
    if policies:
        label_policies = list(policies.values())
        with cached_blocks(
            build_training_examples(train, features, None, n_features)
        ) as blocks:
            steps = run_gradient_descent(
                blocks,
                _init_optimizer(len(label_policies), n_features),
                rate,
                policies=label_policies,
            )
            weight_history = [state.values for _, state in islice(steps, epochs)]
            final_result = (
                compute_gradients(
                    blocks, weight_history[-1], label_policies, with_loss=True
                )
                if weight_history
                else None
            )
        if final_result:
            heads = dict(zip(policies, weight_history[-1]))
            loss_keys = product(policies, FINDINGS)
            losses = [
                (*key, final_result.n_examples, loss)
                for key, loss in zip(loss_keys, final_result.loss.flat)
            ]
    test_examples = held_out_examples(test, features, n_features)
    report, _ = run_concurrently(
        spark,
        lambda: write_test_report(
            test_examples,
            LinearHead(n_features),
            heads,
            f"{output_dir}/test",
            id_column,
        ),
        lambda: checkpoint_head(spark, heads, f"{output_dir}/heads", id_column),
    )
    train_metrics = create_local_df(
        spark,
        losses,
        f"{id_column}, finding string, n_examples bigint, train_loss double",
    )
    test_metrics = report.selectExpr(
        "policy_name", "finding", "n AS n_test", "auc AS test_auc", "f1 AS test_f1"
    )
    return train_metrics.join(test_metrics, ["policy_name", "finding"])


def tune_head(
    manifest: DataFrame,
    features: DataFrame,
    output_dir: str,
    rates: Sequence[float] = (0.001, 0.01, 0.1),
    weight_decays: Sequence[float] = (0.0, 0.001),
    epochs: int = EPOCHS,
    preparation: Preparation = DEFAULT_PREPARATION,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run a grid search over learning rate and weight decay, and save the best head.

    Each configuration's best epoch is selected by penalized AUC on the full validation split. All configurations
    share each pass over the training split, and all their epochs are scored in one pass over the validation split.
    Ties are broken by earliest epoch, then lowest learning rate, then lowest weight decay.
    """
    spark = manifest.sparkSession
    schema = "learning_rate double, weight_decay double, n_examples bigint, best_epoch int, valid_auc double, chosen boolean"
    param_grid = sorted(product(rates, weight_decays))
    joined_df = build_training_examples(
        manifest.filter(has_patient()), features, preparation.policy, n_features
    )
    examples = materialize_table(
        joined_df.withColumn("split", preparation.split()),
        f"{output_dir}/examples",
        "split",
    )
    split_counts = dict(examples.groupBy("split").count().collect())
    if not {"train", "valid"} <= split_counts.keys():
        return create_local_df(spark, [], schema)

    rate, decay = np.array(param_grid).T[:, :, None, None]
    with cached_blocks(examples.filter("split = 'train'")) as blocks:
        steps = islice(
            run_gradient_descent(
                blocks, _init_optimizer(len(param_grid), n_features), rate, decay
            ),
            epochs,
        )
        heads = np.stack([state.values for _, state in steps], axis=1)
    validation_df = examples.filter("split = 'valid'").withColumnRenamed(
        "labels", "targets"
    )
    aucs = _compute_split_aucs(
        validation_df, split_counts["valid"], np.concatenate(heads)
    ).reshape(len(param_grid), epochs)

    rounded_aucs = aucs.round(COMPARISON_DECIMALS)
    best_epochs = rounded_aucs.argmax(axis=1).tolist()
    best_index = int(rounded_aucs.max(axis=1).argmax())
    checkpoint_head(
        spark, {0: heads[best_index, best_epochs[best_index]]}, f"{output_dir}/head"
    )
    rows = [
        (
            *params,
            split_counts["train"] + split_counts["valid"],
            epoch_no,
            aucs[index, epoch_no],
            index == best_index,
        )
        for index, (params, epoch_no) in enumerate(zip(param_grid, best_epochs))
    ]
    return create_local_df(spark, rows, schema)


def _compute_split_aucs(
    examples: DataFrame, n_examples: int, heads: np.ndarray
) -> np.ndarray:
    scored_df = score_rows(
        examples,
        LinearHead(heads.shape[-1] - 1),
        dict(enumerate(heads)),
        "head_no int",
        ["targets"],
    )
    aucs = dict(
        compute_bounded_group_stats(scored_df, ["head_no"], n_examples)
        .groupBy("head_no")
        .agg(macro_auc())
        .collect()
    )
    return np.array([aucs[head_no] for head_no in range(len(heads))])
