"""DuckDB SQL equivalents of the non-iterative queries in `rayfold.queries.models`."""

from rayfold.queries.manifests_sql import LABELS, FINDING_NAMES
from rayfold.queries.metrics_sql import (
    CROSS_ENTROPY,
    F1,
    confusion,
    holds,
    penalized_auc,
    roc_auc_sql,
)

_SCORES = f"""scores AS (
    SELECT run_id, finding, image_path, features, 1 / (1 + exp(-bias - list_dot_product(weights, features))) AS p
    FROM (SELECT image_path, features::double[] AS features, unnest({FINDING_NAMES}) AS finding
          FROM image_features WHERE {holds("features", "isfinite(x)", 64)})
    JOIN saved_heads USING (finding)
)"""

SCORE_HEAD = f"WITH {_SCORES} SELECT run_id, image_path, finding, p AS score, (p > 0.5)::int AS prediction FROM scores"

SAVED_HEADS_REPORT = f"""
WITH {_SCORES}, cells AS (
    FROM (SELECT image_path, unnest({FINDING_NAMES}) AS finding, unnest({LABELS}) AS y FROM test_manifest)
    JOIN scores USING (image_path, finding) WHERE y IN (0, 1)
), counts AS (
    SELECT run_id, finding, count(y) AS n, {confusion()}, avg({CROSS_ENTROPY}) AS loss
    FROM saved_heads LEFT JOIN cells USING (run_id, finding) GROUP BY ALL
)
SELECT run_id, finding, n, tn, fp, fn, tp, {F1} AS f1, avg({F1}) OVER (PARTITION BY run_id) AS macro_f1, loss,
       penalized.auc AS penalized_auc, plain.auc
FROM counts
LEFT JOIN ({penalized_auc("cells", "run_id, finding")}) AS penalized USING (run_id, finding)
LEFT JOIN ({roc_auc_sql("cells", "run_id, finding")}) AS plain USING (run_id, finding)
"""

TRAIN_HEAD_STEP = f"""
WITH {_SCORES}, labelled AS (
    SELECT image_path, unnest({FINDING_NAMES}) AS finding, unnest(targets) AS y
    FROM (SELECT image_path, [if(x = -1, 0.66, coalesce(x, 0)) FOR x IN {LABELS}] AS targets FROM train_manifest)
    WHERE {holds("targets")}
), gradients AS (
    SELECT run_id, finding, weight_no, count(*) AS n_examples, avg((p - y) * feature) / 14 AS gradient
    FROM (SELECT run_id, finding, p, y, unnest(range(65))::int AS weight_no, unnest(features || [1]) AS feature
          FROM labelled JOIN scores USING (image_path, finding))
    GROUP BY ALL
)
SELECT gradients.*, (weights || [bias])[weight_no + 1] - 0.001 * gradient / (abs(gradient) + 1e-8) AS new_value
FROM gradients JOIN saved_heads USING (run_id, finding)
"""
