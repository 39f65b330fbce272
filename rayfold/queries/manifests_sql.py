"""DuckDB SQL equivalents of `rayfold.queries.manifests`, over views named after the tables."""

from rayfold.schema import FINDINGS

FINDING_NAMES = str(list(FINDINGS))
LABELS = f"[{', '.join(FINDINGS)}]"

METADATA_COLUMNS = "image_path, sex, age, frontal_lateral, ap_pa"
PATIENT = "string_split(image_path, '/')[3]"
SPLIT = f"if(('0x' || md5('6250:' || {PATIENT})[:8])::bigint / 4294967296 < 0.75, 'train', 'valid')"
_TARGETS = ", ".join(
    f"if({name} = -1, 0.66, coalesce({name}, 0)) AS {name}" for name in FINDINGS
)

PREPARE_SPLITS = f"SELECT {METADATA_COLUMNS}, {_TARGETS}, {SPLIT} AS split FROM train_manifest WHERE {PATIENT} IS NOT NULL"

LOAD_SPLIT = f"""
SELECT split_name, split_name = 'valid' AS is_test, '../' || nullif(image_path, '') AS file_path,
       {LABELS}::float[] AS labels
FROM (SELECT 'train_' || split AS split_name, * FROM ({PREPARE_SPLITS})
      UNION ALL BY NAME SELECT 'valid' AS split_name, * FROM test_manifest)
"""

READ_MANIFEST = rf"""
WITH lines AS (
    SELECT delivery_id, line_no, regexp_replace(line_text, '\r$', '') AS line FROM manifest_lines WHERE line_no > 1
), fields AS (
    SELECT *, [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
               FOR x IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)] AS f
    FROM lines
), checked AS (
    SELECT *, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(f) != 19 THEN 'field_count'
        WHEN f[1] IS NULL THEN 'bad_value'
        WHEN NOT regexp_full_match(f[3], '[+-]?\d+') OR f[3] NOTNULL AND try_cast(f[3] AS int) ISNULL THEN 'bad_value'
        WHEN list_bool_or([NOT regexp_full_match(x, '[+-]?(0*[01](\.0*)?|\.0+)') FOR x IN f[6:]]) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM fields
)
SELECT delivery_id, line_no, status,
       g[1] AS image_path, g[2] AS sex, g[3]::int AS age, g[4] AS frontal_lateral, g[5] AS ap_pa,
       {", ".join(f"g[{index}]::double AS {name}" for index, name in enumerate(FINDINGS, start=6))}
FROM (SELECT *, if(status = 'ok', f, NULL) AS g FROM checked)
"""

PREPARED_LINES = f"""
SELECT delivery_id, line_no, {METADATA_COLUMNS}, {_TARGETS}, {SPLIT} AS split
FROM ({READ_MANIFEST}) WHERE status = 'ok' AND {PATIENT} IS NOT NULL
"""

MERGE_MANIFEST_DELIVERIES = f"""
WITH winners AS (
    SELECT * EXCLUDE (line_no, received_at, line_text)
    FROM ({PREPARED_LINES}) JOIN manifest_lines USING (delivery_id, line_no)
    QUALIFY row_number() OVER (PARTITION BY image_path ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (split), NULL::bigint AS delivery_id, split
FROM ({PREPARE_SPLITS}) ANTI JOIN winners USING (image_path)
UNION ALL BY NAME FROM winners
"""

VALIDATE_MANIFESTS = f"""
WITH listed AS (
    SELECT 'train' AS manifest, image_path, {LABELS} AS labels FROM train_manifest
    UNION ALL SELECT 'test', image_path, {LABELS} FROM test_manifest
), checked AS (
    SELECT manifest,
           {PATIENT} IS NULL AS no_patient,
           count(image_path) OVER path > 1 AS repeated_path,
           image_path IS NOT NULL AND count(DISTINCT labels) OVER path > 1 AS conflicting_labels,
           list_bool_or([if(manifest = 'train', x NOT IN (1, 0, -1), x IS NULL OR x NOT IN (0, 1)) FOR x IN labels])
               AS bad_label
    FROM listed WINDOW path AS (PARTITION BY manifest, image_path)
), rules AS (
    SELECT manifest, unnest(['no_patient', 'repeated_path', 'conflicting_labels', 'bad_label']) AS rule_name
    FROM (VALUES ('train'), ('test')) AS manifests(manifest)
)
SELECT manifest, rule_name, count(no_patient) AS n_rows,
       count(*) FILTER (CASE rule_name WHEN 'no_patient' THEN no_patient WHEN 'repeated_path' THEN repeated_path
                        WHEN 'conflicting_labels' THEN conflicting_labels ELSE bad_label END) AS n_failed
FROM rules LEFT JOIN checked USING (manifest) GROUP BY ALL
"""

_POLICY_VALUES = f"""
SELECT policy_name, finding, coalesce(blank_value, 0) AS blank_value, coalesce(uncertain_value, 0.66) AS uncertain_value
FROM (SELECT DISTINCT policy_name, unnest({FINDING_NAMES}) AS finding FROM label_policies)
LEFT JOIN label_policies USING (policy_name, finding)
"""

APPLY_LABEL_POLICIES = f"""
WITH policies AS (
    SELECT policy_name, map_from_entries(list((finding, blank_value))) AS blank,
           map_from_entries(list((finding, uncertain_value))) AS uncertain
    FROM ({_POLICY_VALUES}) GROUP BY ALL
)
SELECT p.policy_name, {METADATA_COLUMNS},
       {", ".join(f"if({x} = -1, p.uncertain['{x}'], coalesce({x}, p.blank['{x}'])) AS {x}" for x in FINDINGS)}
FROM (SELECT *, unnest((SELECT list(policies) FROM policies)) AS p FROM train_manifest)
"""

LABELS_TO_LONG = f"""
SELECT *, CASE WHEN raw_label IS NULL THEN 'blank' WHEN raw_label = 1 THEN 'positive' WHEN raw_label = 0 THEN 'negative'
               WHEN raw_label = -1 THEN 'uncertain' ELSE 'invalid' END AS label_kind
FROM (SELECT image_path, unnest(range(14))::int AS finding_no, unnest({FINDING_NAMES}) AS finding, unnest({LABELS}) AS raw_label
      FROM train_manifest)
"""

EXACT_PATIENT_COUNTS = f"""
SELECT finding, label_kind, count(*) AS n_rows, count(DISTINCT {PATIENT}) AS n_patients
FROM ({LABELS_TO_LONG}) WHERE {PATIENT} IS NOT NULL GROUP BY ALL
"""

POLICY_LABEL_EFFECTS = f"""
SELECT policy_name, finding,
       count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       count(*) FILTER (target > 0 AND target < 1) AS n_soft, count(*) FILTER (target NOT BETWEEN 0 AND 1) AS n_invalid,
       avg(target) FILTER (target BETWEEN 0 AND 1) AS mean_target
FROM (SELECT *, CASE label_kind WHEN 'blank' THEN blank_value WHEN 'uncertain' THEN uncertain_value ELSE raw_label END
                    AS target
      FROM ({_POLICY_VALUES}) LEFT JOIN ({LABELS_TO_LONG}) USING (finding))
GROUP BY ALL
"""

SPLIT_PATIENTS = f"SELECT {PATIENT} AS patient, count(*) AS n_rows, split FROM ({PREPARE_SPLITS}) GROUP BY ALL"

ROWS_FOR_PATIENTS = f"SELECT * FROM train_manifest WHERE {PATIENT} IN (SELECT {PATIENT} FROM test_manifest)"

SPLIT_SIZES = f"""
WITH placed AS (
    SELECT if({PATIENT} IS NULL, 'none', {SPLIT}) AS split, {PATIENT} AS patient FROM train_manifest
    UNION ALL SELECT 'test', {PATIENT} FROM test_manifest
), sizes AS (
    SELECT split, count(placed.split) AS n_rows, count(DISTINCT patient) AS n_patients
    FROM (SELECT unnest(['train', 'valid', 'none', 'test']) AS split) LEFT JOIN placed USING (split) GROUP BY ALL
)
SELECT *, CASE split WHEN 'none' THEN 0 WHEN 'train' THEN floor(n_rows / 64) ELSE ceil(n_rows / 64) END::bigint
              AS n_batches,
       if(split = 'test', n_rows, (SELECT count(*) FROM train_manifest)) AS n_source_rows
FROM sizes
"""

SPLIT_LABEL_DISTRIBUTION = f"""
WITH cells AS (
    SELECT split, {PATIENT} AS patient, unnest({FINDING_NAMES}) AS finding, unnest({LABELS}) AS y FROM ({PREPARE_SPLITS})
), grid AS (
    SELECT split, unnest({FINDING_NAMES}) AS finding FROM (VALUES ('train'), ('valid')) AS splits(split)
)
SELECT split, finding, count(y) AS n_rows, count(DISTINCT patient) AS n_patients,
       count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
       count(*) FILTER (y > 0 AND y < 1) AS n_soft, avg(y) FILTER (y BETWEEN 0 AND 1) AS mean_label,
       (SELECT avg(y) FROM cells WHERE cells.finding = grid.finding AND y BETWEEN 0 AND 1) AS overall_mean
FROM grid LEFT JOIN cells USING (split, finding) GROUP BY split, finding
"""
