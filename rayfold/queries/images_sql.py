"""DuckDB SQL equivalent of the only query in `rayfold.queries.images` that does not need pixel data."""

READ_CHANNEL_STATS = r"""
WITH parsed AS (
    SELECT *, [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(x AS double), NULL)
               FOR x IN string_split(stats_line, ',')] AS f
    FROM training_runs
), checked AS (
    SELECT *, CASE WHEN pretrained THEN 'pretrained'
                   WHEN len(f) = 6 AND len([x FOR x IN f IF isfinite(x)]) = 6 AND list_min(f[4:]) > 0 THEN 'file'
                   ELSE 'invalid' END AS origin
    FROM parsed
)
SELECT run_id, origin, g[1] AS mean_r, g[2] AS mean_g, g[3] AS mean_b, g[4] AS std_r, g[5] AS std_g, g[6] AS std_b
FROM (SELECT *, CASE origin WHEN 'file' THEN f
                            WHEN 'pretrained' THEN [0.485, 0.456, 0.406, 0.229, 0.224, 0.225] END AS g
      FROM checked)
"""
