-- Best models with no filters and the default limit of 20: mean score per model, source, metric name
-- (metric_name, else the evaluation name) and kind ('unknown' when NULL), best first by the direction
-- any row declares, ties by the group columns.
WITH joined AS (
    SELECT w.model_id,
           json_extract_string(w.line, '$.source_metadata.source_name') AS source_name,
           coalesce(m.metric_name, m.evaluation_name) AS metric_name,
           coalesce(m.metric_kind, 'unknown') AS metric_kind,
           m.score,
           m.lower_is_better
    FROM evaluation_metrics m JOIN winning_run_records w ON m.evaluation_id = w.evaluation_id
),
grouped AS (
    SELECT model_id, source_name, metric_name, metric_kind,
           avg(score) AS avg_score,
           count(*) AS observations,
           coalesce(bool_or(lower_is_better), false) AS lower_is_better
    FROM joined
    GROUP BY model_id, source_name, metric_name, metric_kind
)
SELECT * FROM grouped
ORDER BY CASE WHEN lower_is_better THEN avg_score ELSE -avg_score END ASC NULLS LAST,
         model_id ASC NULLS LAST, source_name ASC NULLS LAST, metric_name ASC NULLS LAST, metric_kind ASC NULLS LAST
LIMIT 20
