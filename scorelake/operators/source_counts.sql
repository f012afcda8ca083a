-- Sources: per source (the run's source_name, '__missing_source__' when NULL) its runs, distinct models and
-- metric rows of those runs.
WITH per_run AS (
    SELECT evaluation_id, count(*) AS metric_rows FROM evaluation_metrics GROUP BY evaluation_id
)
SELECT coalesce(json_extract_string(w.line, '$.source_metadata.source_name'), '__missing_source__') AS source,
       count(*) AS runs,
       count(DISTINCT w.model_id) AS models,
       CAST(coalesce(sum(p.metric_rows), 0) AS BIGINT) AS metrics
FROM winning_run_records w LEFT JOIN per_run p ON w.evaluation_id = p.evaluation_id
GROUP BY 1
