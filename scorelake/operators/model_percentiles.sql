-- Percentile per source, metric identity and model: identity is the registry metric id for rows matched by id,
-- else the normalized name; value is the mean of non-NaN scores; models ordered worst to best by the direction
-- any row of the group declares; percentile = (rank - 1) / (n - 1), ties sharing the lowest rank, 1 when n = 1.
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
ranked AS (
    SELECT v.source, v.identity, v.model_id, v.value,
           rank() OVER (PARTITION BY v.source, v.identity
                        ORDER BY CASE WHEN d.lower_is_better THEN -v.value ELSE v.value END) AS rnk,
           count(*) OVER (PARTITION BY v.source, v.identity) AS n
    FROM values v JOIN direction d ON d.source = v.source AND d.identity = v.identity
    WHERE v.value IS NOT NULL
)
SELECT source, identity, model_id, value,
       CASE WHEN n = 1 THEN 1.0 ELSE (rnk - 1) / (n - 1) END AS percentile
FROM ranked
