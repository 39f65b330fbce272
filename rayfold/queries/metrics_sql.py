"""The results of `rayfold.queries.metrics` in DuckDB SQL, over views named after the tables.

These follow the definitions step by step, masking and padding real rows, where the jobs use closed forms.
"""

from rayfold.queries.manifests_sql import (
    LABELS,
    METADATA_COLUMNS,
    FINDING_NAMES,
    PATIENT,
    SPLIT,
)
from rayfold.schema import FINDINGS

_PASS_KEYS = "run_id, epoch_no, phase"
_BATCH_KEYS = f"{_PASS_KEYS}, batch_no"

CROSS_ENTROPY = "-(y * greatest(ln(nullif(p, 0)), -100) + (1 - y) * greatest(ln(nullif(1 - p, 0)), -100))"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"


def holds(vector: str, condition: str = "x BETWEEN 0 AND 1", length: int = 14) -> str:
    """SQL that says whether a list has `length` elements and each, as `x`, meets the condition."""
    return f"(len({vector}) = {length} AND len([x FOR x IN {vector} IF {condition}]) = {length})"


def confusion(threshold: str = "0.5") -> str:
    """SQL for the four confusion counts of cells with a target `y` and a score `p`."""
    return f"""
        count(*) FILTER (y = 0 AND p <= {threshold}) AS tn, count(*) FILTER (y = 0 AND p > {threshold}) AS fp,
        count(*) FILTER (y = 1 AND p <= {threshold}) AS fn, count(*) FILTER (y = 1 AND p > {threshold}) AS tp"""


def roc_auc_sql(cells: str, keys: str) -> str:
    """A query for the ROC AUC of each group of cells."""
    return f"""
        SELECT {keys}, sum(pos)::bigint AS n_positive, sum(neg)::bigint AS n_negative,
               sum(pos * (so_far - neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS auc
        FROM (SELECT *, sum(neg) OVER (PARTITION BY {keys} ORDER BY p) AS so_far
              FROM (SELECT {keys}, p, count(*) FILTER (y = 1) AS pos, count(*) FILTER (y = 0) AS neg
                    FROM {cells} GROUP BY ALL))
        GROUP BY ALL"""


def _mask_soft_targets_sql(cells: str, keys: str) -> str:
    return f"SELECT {keys}, if(y IN (0, 1), y, 0) AS y, if(y IN (0, 1), p, 1) AS p FROM {cells}"


def penalized_auc(cells: str, keys: str) -> str:
    """A query for the uncertainty-penalized AUC of each group of cells."""
    sentinels = f"SELECT *, unnest([0, 1]), unnest([1, 0]) FROM (SELECT DISTINCT {keys} FROM {cells})"
    padded = roc_auc_sql(
        f"({_mask_soft_targets_sql(cells, keys)} UNION ALL {sentinels})", keys
    )
    return f"SELECT {keys}, auc * (n_positive + n_negative) / (n_positive + n_negative - 2) AS auc FROM ({padded})"


_OUTPUT_CELLS = f"""cells AS (
    SELECT {_BATCH_KEYS}, slot_no, unnest({FINDING_NAMES}) AS finding, unnest(targets)::double AS y, unnest(scores)::double AS p
    FROM (SELECT DISTINCT * FROM pass_outputs WHERE {holds("targets")} AND {holds("scores")})
)"""

_BATCH_FINDINGS = f"""
WITH {_OUTPUT_CELLS}
FROM (SELECT {_BATCH_KEYS}, finding, count(*) AS n, count(*) FILTER (y NOT IN (0, 1)) AS n_masked,
             bool_or(y = 1) AS has_positive, avg({CROSS_ENTROPY}) AS loss
      FROM cells GROUP BY ALL)
JOIN ({penalized_auc("cells", f"{_BATCH_KEYS}, finding")}) USING ({_BATCH_KEYS}, finding)
"""

AUC_LOWER_BOUND = (
    f"SELECT {_BATCH_KEYS}, finding, n, n_masked, auc FROM ({_BATCH_FINDINGS})"
)

PENALIZED_CELLS = f"""
WITH {_OUTPUT_CELLS}
SELECT {_BATCH_KEYS}, slot_no, finding, if(y IN (0, 1), y, 0) AS target, if(y IN (0, 1), p, 1) AS score,
       if(y IN (0, 1), 'observed', 'masked') AS origin
FROM cells
UNION ALL SELECT DISTINCT {_BATCH_KEYS}, NULL, finding, unnest([0, 1]), unnest([1, 0]), 'sentinel' FROM cells
"""

BATCH_METRICS = f"""
SELECT {_BATCH_KEYS}, max(n) AS batch_size, avg(loss) AS loss, avg(auc) AS auc FROM ({_BATCH_FINDINGS}) GROUP BY ALL
"""

EVALUATE_PASSES = f"""
SELECT {_PASS_KEYS}, sum(batch_size)::bigint AS n_rows, count(*) AS n_batches,
       weighted_avg(loss, batch_size) AS loss, weighted_avg(auc, batch_size) AS auc
FROM ({BATCH_METRICS}) GROUP BY {_PASS_KEYS}
"""

LOSS_BY_FINDING = f"""
WITH {_OUTPUT_CELLS}
SELECT {_PASS_KEYS}, finding, count(*) AS n, count(*) FILTER (y NOT IN (0, 1)) AS n_soft, avg({CROSS_ENTROPY}) AS loss,
       avg({CROSS_ENTROPY}) FILTER (y IN (0, 1)) AS hard_loss, avg({CROSS_ENTROPY}) FILTER (y NOT IN (0, 1)) AS soft_loss
FROM cells GROUP BY ALL
"""

ROC_AUC = f"WITH {_OUTPUT_CELLS} {roc_auc_sql('cells', f'{_PASS_KEYS}, finding')}"

MASKING_PENALTY = f"""
WITH {_OUTPUT_CELLS}, masked_cells AS ({_mask_soft_targets_sql("cells", f"{_PASS_KEYS}, finding")})
SELECT {_PASS_KEYS}, finding, masked.n_positive + masked.n_negative AS n, masked.n_negative - dropped.n_negative AS n_masked,
       dropped.auc AS auc_dropped, masked.auc AS auc_masked, dropped.auc - masked.auc AS penalty
FROM ({roc_auc_sql("cells", f"{_PASS_KEYS}, finding")}) AS dropped
JOIN ({roc_auc_sql("masked_cells", f"{_PASS_KEYS}, finding")}) AS masked USING ({_PASS_KEYS}, finding)
"""

BATCH_AUC_GAP = f"""
WITH {_OUTPUT_CELLS}
SELECT {_PASS_KEYS}, finding, count(*) AS n_batches, count(*) FILTER (NOT has_positive) AS n_without_positive,
       weighted_avg(batches.auc, n) AS weighted_auc, avg(batches.auc) AS unweighted_auc, max(whole.auc) AS whole_auc
FROM ({_BATCH_FINDINGS}) AS batches
JOIN ({penalized_auc("cells", f"{_PASS_KEYS}, finding")}) AS whole USING ({_PASS_KEYS}, finding)
GROUP BY {_PASS_KEYS}, finding
"""

CHECK_DIVERGENCE = """
WITH batches AS (
    SELECT run_id, epoch_no, batch_no, coalesce(bool_or(is_nan), false) AS is_nan
    FROM (SELECT *, isnan(loss) AS is_nan FROM batch_log UNION ALL BY NAME
          SELECT *, list_bool_or([isnan(x) FOR x IN list_concat(scores, targets)]) AS is_nan FROM pass_outputs)
    WHERE phase = 'train' GROUP BY ALL
)
SELECT run_id, count(batch_no) AS n_batches, count(*) FILTER (is_nan) AS n_diverged, n_diverged > 0 AS diverged,
       min(epoch_no) FILTER (is_nan) AS first_epoch,
       first(batch_no ORDER BY epoch_no, batch_no) FILTER (is_nan) AS first_batch
FROM training_runs LEFT JOIN batches USING (run_id) GROUP BY run_id
"""

_LATEST_BATCHES = f"FROM batch_log QUALIFY row_number() OVER (PARTITION BY {_BATCH_KEYS} ORDER BY logged_at DESC) = 1"
_VALID_BATCHES = f"FROM ({_LATEST_BATCHES}) WHERE batch_size > 0 AND isfinite(loss) AND isfinite(auc)"

RUNNING_MEANS = f"""
SELECT {_BATCH_KEYS}, loss, auc, (sum(batch_size) OVER so_far)::bigint AS n_seen,
       sum(loss * batch_size) OVER so_far / n_seen AS running_loss,
       sum(auc * batch_size) OVER so_far / n_seen AS running_auc
FROM ({_VALID_BATCHES}) WINDOW so_far AS (PARTITION BY {_PASS_KEYS} ORDER BY batch_no)
"""

PROGRESS_REPORT = f"""
SELECT {_BATCH_KEYS}, count(*) OVER (PARTITION BY {_PASS_KEYS}) AS n_batches, loss, auc, running_loss, running_auc
FROM ({RUNNING_MEANS}) QUALIFY batch_no % 10 = 0
"""

RUNNING_FINDING_AUC = f"""
SELECT *, avg(batch_auc) OVER (PARTITION BY run_id, epoch_no, finding ORDER BY batch_no) AS running_auc
FROM (SELECT run_id, epoch_no, batch_no, unnest({FINDING_NAMES}) AS finding, unnest(finding_aucs) AS batch_auc
      FROM ({_LATEST_BATCHES}) WHERE phase = 'valid' AND {holds("finding_aucs", "isfinite(x)")})
"""

LEARNING_CURVES = f"""
SELECT run_id, epoch_no,
       max(loss) FILTER (phase = 'train') AS train_loss, max(loss) FILTER (phase = 'valid') AS valid_loss,
       max(auc) FILTER (phase = 'train') AS train_auc, max(auc) FILTER (phase = 'valid') AS valid_auc
FROM (SELECT {_PASS_KEYS}, weighted_avg(loss, batch_size) AS loss, weighted_avg(auc, batch_size) AS auc
      FROM ({_VALID_BATCHES}) GROUP BY {_PASS_KEYS})
GROUP BY ALL
"""

BEST_EPOCH = f"""
WITH curves AS ({LEARNING_CURVES})
SELECT run_id, max(epoch_no) AS epoch_no, arg_max(valid_auc, epoch_no) AS valid_auc,
       arg_max(valid_loss, epoch_no) AS valid_loss, count(*) AS n_saves
FROM curves
WHERE round(valid_auc, 9) > 0 AND NOT EXISTS (
    FROM curves AS earlier
    WHERE earlier.run_id = curves.run_id AND earlier.epoch_no < curves.epoch_no
      AND round(earlier.valid_auc, 9) >= round(curves.valid_auc, 9))
GROUP BY run_id
"""

MONITORED_CURVES = f"""
SELECT run_id, epoch_no, train_loss, valid_loss, train_auc, valid_auc, diverged, n_saves IS NOT NULL AS is_best
FROM (SELECT run_id, epoch_no, count(*) FILTER (phase = 'train' AND isnan(loss)) > 0 AS diverged
      FROM batch_log GROUP BY ALL)
LEFT JOIN ({LEARNING_CURVES}) USING (run_id, epoch_no)
LEFT JOIN (SELECT run_id, epoch_no, n_saves FROM ({BEST_EPOCH})) USING (run_id, epoch_no)
"""

_LATEST_SCORES = """
FROM test_scores QUALIFY row_number() OVER (PARTITION BY run_id, image_path ORDER BY scored_at DESC) = 1
"""

_TEST_CELLS = f"""pairs AS (
    FROM (SELECT run_id, sex, frontal_lateral, ap_pa,
                 unnest({FINDING_NAMES}) AS finding, unnest({LABELS}) AS y, unnest(scores)::double AS p
          FROM ({_LATEST_SCORES}) JOIN test_manifest USING (image_path) WHERE {holds("scores")})
    WHERE y IN (0, 1)
), cells AS (
    FROM (SELECT DISTINCT run_id, unnest({FINDING_NAMES}) AS finding FROM test_scores) LEFT JOIN pairs USING (run_id, finding)
)"""

EXPORT_PREDICTIONS = f"""
SELECT run_id, unnest({FINDING_NAMES}) AS finding, image_path AS subject_id, unnest(scores) AS probability
FROM ({_LATEST_SCORES}) WHERE {holds("scores")}
"""

PAIR_PREDICTIONS = f"""
SELECT run_id, image_path,
       CASE WHEN scored_at IS NULL THEN 'unscored' WHEN truth IS NULL THEN 'unlisted'
            WHEN {holds("scores")} THEN 'paired' ELSE 'bad_scores' END AS status,
       truth, if(status = 'paired', [(x > 0.5)::int FOR x IN scores], NULL) AS predictions
FROM (SELECT unnest((SELECT list(DISTINCT run_id) FROM test_scores)) AS run_id, image_path, {LABELS} AS truth
      FROM test_manifest)
FULL JOIN ({_LATEST_SCORES}) USING (run_id, image_path)
"""

# The AUC of a test pass depends on its shuffle; these are the figures that do not.
TEST_PASS_LOSSES = f"""
SELECT run_id, count(*) // 14 AS n_rows, ceil(n_rows / 64)::bigint AS n_batches,
       avg({CROSS_ENTROPY}) FILTER (y IN (0, 1)) AS loss
FROM (SELECT run_id, unnest({LABELS}) AS y, unnest(scores)::double AS p
      FROM ({_LATEST_SCORES}) JOIN test_manifest USING (image_path) WHERE {holds("scores")})
GROUP BY run_id
"""

SCORE_CALIBRATION = f"""
WITH {_TEST_CELLS}, bins AS (
    SELECT run_id, finding, least(9, floor(10 * p))::int AS bin_no, count(*) AS n,
           count(*) FILTER (y = 1) AS n_positive, avg(p) AS mean_score, avg(y) AS positive_rate,
           avg((p - y) ^ 2) AS squared_error
    FROM pairs GROUP BY ALL
)
SELECT run_id, policy_name, finding, bin_no, n, n_positive, mean_score, positive_rate,
       sum(n * squared_error) OVER whole / sum(n) OVER whole AS brier,
       sum(n * abs(mean_score - positive_rate)) OVER whole / sum(n) OVER whole AS calibration_error
FROM bins LEFT JOIN training_runs USING (run_id) WINDOW whole AS (PARTITION BY run_id, finding)
"""

POLICY_SIGNIFICANCE = f"""
WITH runs AS (
    FROM training_runs SEMI JOIN test_scores USING (run_id)
), units AS (
    SELECT baseline.run_id AS baseline_run_id, other.run_id, other.policy_name, unnest(range(1, 15)) AS place
    FROM runs baseline JOIN runs other USING (architecture, pretrained, learning_rate)
    WHERE baseline.policy_name = 'izeros_u066' AND other.policy_name != 'izeros_u066'
), latest AS (
    FROM ({_LATEST_SCORES}) WHERE {holds("scores")}
), cells AS MATERIALIZED (
    SELECT units.*, row_number() OVER () AS cell_no, {LABELS}[place] AS y, b.scores[place] AS q, r.scores[place] AS p
    FROM units JOIN latest b ON b.run_id = baseline_run_id
    JOIN latest r ON r.run_id = units.run_id AND r.image_path = b.image_path
    JOIN test_manifest m ON m.image_path = b.image_path
    WHERE {LABELS}[place] IN (0, 1)
), placements AS (
    SELECT own.baseline_run_id, own.run_id, own.place, own.cell_no, own.y,
           avg(sign(own.q::double - rival.q) * (own.y - 0.5) + 0.5) AS in_baseline,
           avg(sign(own.p::double - rival.p) * (own.y - 0.5) + 0.5) AS in_run
    FROM cells own LEFT JOIN cells rival
      ON own.baseline_run_id = rival.baseline_run_id AND own.run_id = rival.run_id AND own.place = rival.place
     AND own.y = 1 - rival.y
    GROUP BY ALL
)
SELECT *, auc - baseline_auc - 1.96 * std_error AS ci_low, auc - baseline_auc + 1.96 * std_error AS ci_high
FROM (SELECT baseline_run_id, run_id, policy_name, {FINDING_NAMES}[place] AS finding,
             count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
             avg(in_baseline) FILTER (y = 1) AS baseline_auc, avg(in_run) FILTER (y = 1) AS auc,
             sqrt(var_samp(in_run - in_baseline) FILTER (y = 1) / n_positive
                  + var_samp(in_run - in_baseline) FILTER (y = 0) / n_negative) AS std_error
      FROM units LEFT JOIN placements USING (baseline_run_id, run_id, place)
      GROUP BY baseline_run_id, run_id, policy_name, place)
"""

CONFUSION_COUNTS = f"""
WITH {_TEST_CELLS} SELECT *, {F1} AS f1 FROM (SELECT run_id, finding, {confusion()} FROM cells GROUP BY ALL)
"""

F1_SCORES = f"""
SELECT run_id, finding, tn + fp + fn + tp AS n, tp, fp, fn, f1, avg(f1) OVER (PARTITION BY run_id) AS macro_f1
FROM ({CONFUSION_COUNTS})
"""

CONFUSION_MATRICES = f"""
SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY run_id, finding, actual), 0), 0) AS rate
FROM (SELECT run_id, finding, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
             unnest([tn, fp, fn, tp]) AS n
      FROM ({CONFUSION_COUNTS}))
"""

SUBGROUP_METRICS = f"""
WITH {_TEST_CELLS}, grouped AS (
    SELECT *, unnest(['sex', 'frontal_lateral', 'ap_pa']) AS attribute_name,
           unnest([[sex], [frontal_lateral], [ap_pa]]) AS boxed_value
    FROM pairs
)
SELECT run_id, attribute_name, boxed_value[1] AS attribute_value, finding, n_positive + n_negative AS n, n_positive,
       {F1} AS f1, auc
FROM (SELECT run_id, attribute_name, boxed_value, finding, {confusion()} FROM grouped GROUP BY ALL)
JOIN ({roc_auc_sql("grouped", "run_id, attribute_name, boxed_value, finding")})
    USING (run_id, attribute_name, boxed_value, finding)
"""

THRESHOLD_SWEEP = f"""
WITH {_TEST_CELLS}
SELECT *, {F1} AS f1, row_number() OVER (PARTITION BY run_id, finding ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM (SELECT run_id, finding, threshold_pct, {confusion("threshold_pct / 100")}
      FROM (SELECT *, unnest(range(5, 100, 5))::int AS threshold_pct FROM cells) GROUP BY ALL)
"""

_RUN_AUCS = f"WITH {_TEST_CELLS} {roc_auc_sql('cells', 'run_id, finding')}"
_RUN_F1 = f"SELECT run_id, avg(f1) AS f1 FROM ({CONFUSION_COUNTS}) GROUP BY ALL"

COMPARE_POLICIES = f"""
SELECT *, if(macro_auc IS NULL, NULL, rank() OVER (PARTITION BY architecture ORDER BY round(macro_auc, 9) DESC))::int
              AS auc_rank
FROM (SELECT architecture, policy_name, count(*) AS n_runs, avg(f1) AS macro_f1, avg(auc) AS macro_auc
      FROM (SELECT run_id, avg(auc) AS auc FROM ({_RUN_AUCS}) GROUP BY ALL)
      JOIN ({_RUN_F1}) USING (run_id) JOIN training_runs USING (run_id) GROUP BY ALL)
"""

BEST_POLICY_PER_FINDING = f"""
SELECT finding, policy_name, n_runs, mean_auc,
       coalesce(blank_value, 0) AS blank_value, coalesce(uncertain_value, 0.66) AS uncertain_value
FROM (SELECT finding, policy_name, count(*) AS n_runs, avg(auc) AS mean_auc
      FROM ({_RUN_AUCS}) JOIN training_runs USING (run_id) WHERE auc IS NOT NULL GROUP BY ALL)
LEFT JOIN label_policies USING (finding, policy_name)
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY round(mean_auc, 9) DESC, policy_name) = 1
"""

_BEST_POLICY_TARGETS = ", ".join(
    f"""CASE WHEN {name} IS NULL THEN coalesce((SELECT blank_value FROM winners WHERE finding = '{name}'), 0)
             WHEN {name} = -1 THEN coalesce((SELECT uncertain_value FROM winners WHERE finding = '{name}'), 0.66)
             ELSE {name} END AS {name}"""
    for name in FINDINGS
)

SPLITS_UNDER_BEST_POLICIES = f"""
WITH winners AS MATERIALIZED ({BEST_POLICY_PER_FINDING})
SELECT {METADATA_COLUMNS}, {_BEST_POLICY_TARGETS}, {SPLIT} AS split FROM train_manifest WHERE {PATIENT} IS NOT NULL
"""

SELECT_AND_TEST = f"""
SELECT policy_name, count(*) OVER (PARTITION BY policy_name) AS n_candidates, run_id, epoch_no,
       auc AS valid_auc, loss AS valid_loss, f1 AS test_macro_f1
FROM ({EVALUATE_PASSES}) JOIN ({_RUN_F1}) USING (run_id) JOIN training_runs USING (run_id)
WHERE phase = 'valid' AND auc > 0
QUALIFY row_number() OVER (PARTITION BY policy_name ORDER BY round(auc, 9) DESC, run_id, epoch_no) = 1
"""
