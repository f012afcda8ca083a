-- Direction-aware z-score per source, metric identity and model, over the same per-model values as the percentile
-- statement: (value - group mean) / sample standard deviation, negated when lower is better; NULL for a group
-- of one model or with zero variance.
WITH rows AS (
    SELECT coalesce(json_extract_string(w.line, '$.source_metadata.source_name'), '__missing_source__') AS source,
           CASE WHEN c.match = 'metric_id' THEN m.metric_id ELSE m.name_join_id END AS identity,
           w.model_id, m.score, m.lower_is_better
    FROM metric_rows m
    JOIN winning_run_records w ON m.evaluation_id = w.evaluation_id
    JOIN registry_matches c ON c.evaluation_id = m.evaluation_id AND c.metric_index = m.metric_index
),
direction AS (
    SELECT source, identity, coalesce(bool_or(lower_is_better), false) AS lower_is_better FROM rows GROUP BY 1, 2
),
values AS (
    SELECT source, identity, model_id, avg(CASE WHEN NOT isnan(score) THEN score END) AS value
    FROM rows GROUP BY 1, 2, 3
),
stats AS (
    SELECT v.source, v.identity, v.model_id, v.value, d.lower_is_better,
           avg(v.value) OVER (PARTITION BY v.source, v.identity) AS mean,
           stddev_samp(v.value) OVER (PARTITION BY v.source, v.identity) AS sd,
           count(*) OVER (PARTITION BY v.source, v.identity) AS n
    FROM values v JOIN direction d ON d.source = v.source AND d.identity = v.identity
    WHERE v.value IS NOT NULL
)
SELECT source, identity, model_id, value,
       CASE WHEN n > 1 AND sd > 0 THEN
           CASE WHEN lower_is_better THEN -((value - mean) / sd) ELSE (value - mean) / sd END
       END AS z
FROM stats
